-- Reference result of the item_catalog_load job (DuckDB dialect).
select id, replace(name, 'item_', '') as name, localized_name from item_catalog
