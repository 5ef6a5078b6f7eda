-- Reference result of the cdc_row_history job (DuckDB dialect).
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
), dd as (
    select * from d where value is not null
    qualify row_number() over (partition by "partition", value order by "offset") = 1
), ev as (
    select "partition", "offset", op, ts_ms, source_ts_ms,
        json_type(pj, '$.payload.after') = 'OBJECT' as has_after,
        case when op = 'd' then try_cast(json_extract_string(pj, '$.payload.before.match_id') as bigint)
             else try_cast(json_extract_string(pj, '$.payload.after.match_id') as bigint) end as match_id,
        case when op = 'd' then try_cast(json_extract_string(pj, '$.payload.before.player_slot') as int)
             else try_cast(json_extract_string(pj, '$.payload.after.player_slot') as int) end as player_slot,
        try_cast(json_extract_string(pj, '$.payload.after.account_id') as bigint) as a_account_id,
        try_cast(json_extract_string(pj, '$.payload.after.player_slot') as int) as a_player_slot,
        try_cast(json_extract_string(pj, '$.payload.after.hero_id') as int) as a_hero_id,
        try_cast(json_extract_string(pj, '$.payload.after.item_0') as int) as a_item_0,
        try_cast(json_extract_string(pj, '$.payload.after.item_1') as int) as a_item_1,
        try_cast(json_extract_string(pj, '$.payload.after.item_2') as int) as a_item_2,
        try_cast(json_extract_string(pj, '$.payload.after.item_3') as int) as a_item_3,
        try_cast(json_extract_string(pj, '$.payload.after.item_4') as int) as a_item_4,
        try_cast(json_extract_string(pj, '$.payload.after.item_5') as int) as a_item_5,
        try_cast(json_extract_string(pj, '$.payload.after.backpack_0') as int) as a_backpack_0,
        try_cast(json_extract_string(pj, '$.payload.after.backpack_1') as int) as a_backpack_1,
        try_cast(json_extract_string(pj, '$.payload.after.backpack_2') as int) as a_backpack_2,
        try_cast(json_extract_string(pj, '$.payload.after.item_neutral') as int) as a_item_neutral,
        try_cast(json_extract_string(pj, '$.payload.after.leaver_status') as int) as a_leaver_status,
        try_cast(json_extract_string(pj, '$.payload.after.gold_per_min') as int) as a_gold_per_min,
        try_cast(json_extract_string(pj, '$.payload.after.xp_per_min') as int) as a_xp_per_min,
        cast(try_cast(json_extract_string(pj, '$.payload.after.radiant_win') as int) as boolean) as a_radiant_win,
        try_cast(json_extract_string(pj, '$.payload.after.duration') as int) as a_duration,
        try_cast(json_extract_string(pj, '$.payload.after.start_time') as bigint) as a_start_time,
        try_cast(json_extract_string(pj, '$.payload.after.match_id') as bigint) as a_match_id,
        try_cast(json_extract_string(pj, '$.payload.after.cluster') as int) as a_cluster,
        try_cast(json_extract_string(pj, '$.payload.after.lobby_type') as int) as a_lobby_type
    from dd where pj is not null
), k as (
    select *, lead(source_ts_ms) over (partition by match_id, player_slot
        order by source_ts_ms nulls first, ts_ms nulls first, "partition", "offset") as nxt
    from ev where match_id is not null and player_slot is not null
)
select match_id, player_slot, epoch_ms(source_ts_ms) as valid_from, epoch_ms(nxt) as valid_to, op,
       a_account_id as account_id, a_hero_id as hero_id, a_leaver_status as leaver_status, a_radiant_win as radiant_win,
       nxt is null as is_current
from k where has_after
