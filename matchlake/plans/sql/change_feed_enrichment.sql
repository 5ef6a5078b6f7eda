-- Reference result of the change_feed_enrichment job (DuckDB dialect).
with t as (
    select "partition", "offset", "timestamp", value, try(decode(value)) as s from player_changes
), v as (
    select *, case when s is not null and json_valid(s) then s end as j from t
), e as (
    select *, case when j is not null and json_type(j, '$.payload') = 'OBJECT' then j end as pj from v
), d as (
    select *,
        case when value is null then 'tombstone' when pj is null then 'malformed'
             when coalesce(json_type(pj, '$.payload.after'), 'NULL') <> 'OBJECT' then 'no_after' else 'ok' end as status,
        json_extract_string(pj, '$.payload.op') as op,
        try_cast(json_extract_string(pj, '$.payload.ts_ms') as bigint) as ts_ms,
        try_cast(json_extract_string(pj, '$.payload.source.ts_ms') as bigint) as source_ts_ms
    from e
), a as (
    select ts_ms, "partition", "offset",
        try_cast(json_extract_string(pj, '$.payload.after.account_id') as bigint) as account_id,
        try_cast(json_extract_string(pj, '$.payload.after.player_slot') as int) as player_slot,
        try_cast(json_extract_string(pj, '$.payload.after.hero_id') as int) as hero_id,
        try_cast(json_extract_string(pj, '$.payload.after.item_0') as int) as item_0,
        try_cast(json_extract_string(pj, '$.payload.after.item_1') as int) as item_1,
        try_cast(json_extract_string(pj, '$.payload.after.item_2') as int) as item_2,
        try_cast(json_extract_string(pj, '$.payload.after.item_3') as int) as item_3,
        try_cast(json_extract_string(pj, '$.payload.after.item_4') as int) as item_4,
        try_cast(json_extract_string(pj, '$.payload.after.item_5') as int) as item_5,
        try_cast(json_extract_string(pj, '$.payload.after.backpack_0') as int) as backpack_0,
        try_cast(json_extract_string(pj, '$.payload.after.backpack_1') as int) as backpack_1,
        try_cast(json_extract_string(pj, '$.payload.after.backpack_2') as int) as backpack_2,
        try_cast(json_extract_string(pj, '$.payload.after.item_neutral') as int) as item_neutral,
        try_cast(json_extract_string(pj, '$.payload.after.leaver_status') as int) as leaver_status,
        try_cast(json_extract_string(pj, '$.payload.after.gold_per_min') as int) as gold_per_min,
        try_cast(json_extract_string(pj, '$.payload.after.xp_per_min') as int) as xp_per_min,
        cast(try_cast(json_extract_string(pj, '$.payload.after.radiant_win') as int) as boolean) as radiant_win,
        try_cast(json_extract_string(pj, '$.payload.after.duration') as int) as duration,
        try_cast(json_extract_string(pj, '$.payload.after.start_time') as bigint) as start_time,
        try_cast(json_extract_string(pj, '$.payload.after.match_id') as bigint) as match_id,
        try_cast(json_extract_string(pj, '$.payload.after.cluster') as int) as cluster,
        try_cast(json_extract_string(pj, '$.payload.after.lobby_type') as int) as lobby_type
    from d where status = 'ok'
), latest as (
    select * from a where match_id is not null and player_slot is not null
    qualify row_number() over (partition by match_id, player_slot order by ts_ms desc nulls last, "partition" desc, "offset" desc) = 1
), it as (select id, localized_name as n from item_catalog),
lake as (
    select account_id,
           (select n from it where it.id = backpack_0) as backpack_0, (select n from it where it.id = backpack_1) as backpack_1,
           (select n from it where it.id = backpack_2) as backpack_2, cluster, duration, gold_per_min,
           (select replace(name, 'npc_hero_', '') from hero_catalog h where h.id = hero_id) as hero,
           (select n from it where it.id = item_0) as item_0, (select n from it where it.id = item_1) as item_1,
           (select n from it where it.id = item_2) as item_2, (select n from it where it.id = item_3) as item_3,
           (select n from it where it.id = item_4) as item_4, (select n from it where it.id = item_5) as item_5,
           (select n from it where it.id = item_neutral) as item_neutral, leaver_status, lobby_type, match_id, player_slot,
           case when player_slot < 10 then radiant_win when player_slot > 10 then not radiant_win end as win,
           epoch_ms(start_time * 1000) as start_time, xp_per_min
    from latest
)
select * from lake
