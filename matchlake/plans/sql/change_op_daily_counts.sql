-- Reference result of the change_op_daily_counts job (DuckDB dialect).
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
select cast("timestamp" at time zone 'UTC' as date) as day,
       case when status in ('tombstone', 'malformed') then status else coalesce(op, 'malformed') end as kind,
       count(*) as messages
from d group by 1, 2
