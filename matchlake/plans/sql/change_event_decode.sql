-- Reference result of the change_event_decode job (DuckDB dialect).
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
)
select "partition", "offset", status, op, ts_ms, source_ts_ms,
        try_cast(json_extract_string(case when status = 'ok' then pj end, '$.payload.after.account_id') as bigint) as account_id,
        try_cast(json_extract_string(case when status = 'ok' then pj end, '$.payload.after.player_slot') as int) as player_slot,
        try_cast(json_extract_string(case when status = 'ok' then pj end, '$.payload.after.hero_id') as int) as hero_id,
        try_cast(json_extract_string(case when status = 'ok' then pj end, '$.payload.after.item_0') as int) as item_0,
        try_cast(json_extract_string(case when status = 'ok' then pj end, '$.payload.after.item_1') as int) as item_1,
        try_cast(json_extract_string(case when status = 'ok' then pj end, '$.payload.after.item_2') as int) as item_2,
        try_cast(json_extract_string(case when status = 'ok' then pj end, '$.payload.after.item_3') as int) as item_3,
        try_cast(json_extract_string(case when status = 'ok' then pj end, '$.payload.after.item_4') as int) as item_4,
        try_cast(json_extract_string(case when status = 'ok' then pj end, '$.payload.after.item_5') as int) as item_5,
        try_cast(json_extract_string(case when status = 'ok' then pj end, '$.payload.after.backpack_0') as int) as backpack_0,
        try_cast(json_extract_string(case when status = 'ok' then pj end, '$.payload.after.backpack_1') as int) as backpack_1,
        try_cast(json_extract_string(case when status = 'ok' then pj end, '$.payload.after.backpack_2') as int) as backpack_2,
        try_cast(json_extract_string(case when status = 'ok' then pj end, '$.payload.after.item_neutral') as int) as item_neutral,
        try_cast(json_extract_string(case when status = 'ok' then pj end, '$.payload.after.leaver_status') as int) as leaver_status,
        try_cast(json_extract_string(case when status = 'ok' then pj end, '$.payload.after.gold_per_min') as int) as gold_per_min,
        try_cast(json_extract_string(case when status = 'ok' then pj end, '$.payload.after.xp_per_min') as int) as xp_per_min,
        cast(try_cast(json_extract_string(case when status = 'ok' then pj end, '$.payload.after.radiant_win') as int) as boolean) as radiant_win,
        try_cast(json_extract_string(case when status = 'ok' then pj end, '$.payload.after.duration') as int) as duration,
        try_cast(json_extract_string(case when status = 'ok' then pj end, '$.payload.after.start_time') as bigint) as start_time,
        try_cast(json_extract_string(case when status = 'ok' then pj end, '$.payload.after.match_id') as bigint) as match_id,
        try_cast(json_extract_string(case when status = 'ok' then pj end, '$.payload.after.cluster') as int) as cluster,
        try_cast(json_extract_string(case when status = 'ok' then pj end, '$.payload.after.lobby_type') as int) as lobby_type
from d
