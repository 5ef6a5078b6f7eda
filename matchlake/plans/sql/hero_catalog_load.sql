-- Reference result of the hero_catalog_load job (DuckDB dialect).
select id, replace(name, 'npc_hero_', '') as hero from hero_catalog
