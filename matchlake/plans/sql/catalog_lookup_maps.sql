-- Reference result of the catalog_lookup_maps job (DuckDB dialect).
select (select map_from_entries(list(struct_pack(k := id, v := replace(name, 'npc_hero_', '')))) from hero_catalog) as hero_names,
       (select map_from_entries(list(struct_pack(k := id, v := localized_name))) from item_catalog) as item_names
