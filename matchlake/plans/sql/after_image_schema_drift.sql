-- Reference result of the after_image_schema_drift job (DuckDB dialect).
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
), k as (
    select "timestamp", try_cast(json_extract_string(pj, '$.payload.after.match_id') as bigint) as mid,
           unnest(list_distinct(json_keys(pj, '$.payload.after'))) as field
    from d where status = 'ok'
)
select field, count(*) as messages, min("timestamp") at time zone 'UTC' as first_seen, min(mid) as example_match_id
from k where field not in ('account_id', 'player_slot', 'hero_id', 'item_0', 'item_1', 'item_2', 'item_3', 'item_4', 'item_5', 'backpack_0', 'backpack_1', 'backpack_2', 'item_neutral', 'leaver_status', 'gold_per_min', 'xp_per_min', 'radiant_win', 'duration', 'start_time', 'match_id', 'cluster', 'lobby_type')
group by field
