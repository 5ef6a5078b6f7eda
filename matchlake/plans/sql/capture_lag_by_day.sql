-- Reference result of the capture_lag_by_day job (DuckDB dialect).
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
), l as (
    select cast(epoch_ms(source_ts_ms) as date) as day, ts_ms - source_ts_ms as lag_ms
    from d where pj is not null and ts_ms is not null and source_ts_ms is not null
), r as (
    select *, row_number() over (partition by day order by lag_ms) as rn, count(*) over (partition by day) as n from l
)
select day, any_value(n) as messages, min(lag_ms) as min_lag_ms,
       min(lag_ms) filter (where rn >= n / 2.0) as median_lag_ms, max(lag_ms) as max_lag_ms, avg(lag_ms) as avg_lag_ms
from r group by day
