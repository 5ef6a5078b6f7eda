-- Reference result of the overdue_match_details job (DuckDB dialect).
with ok as (
    select polled_at, try_cast(body as json) as b from match_listings where http_status = 200 and json_valid(body)
), u as (
    select * from ok where try_cast(json_extract_string(b, '$.result.status') as int) = 1
), m as (
    select polled_at, unnest(range(0, coalesce(json_array_length(b, '$.result.matches'), 0)::bigint)) as i, b from u
), l as (
    select try_cast(json_extract_string(b, '$.result.matches[' || i || '].match_id') as bigint) as match_id, min(polled_at) as first_listed_at
    from m group by 1
), clock as (
    select max(t) as t from (select polled_at as t from match_listings union all select fetched_at from match_details)
)
select match_id, first_listed_at at time zone 'UTC' as first_listed_at, (first_listed_at + interval 24 hours) at time zone 'UTC' as deadline
from l where match_id is not null and first_listed_at + interval 24 hours < (select t from clock)
  and not exists (select 1 from match_details d where d.result.match_id = l.match_id and d.result.error is null
                  and d.fetched_at <= l.first_listed_at + interval 24 hours)
