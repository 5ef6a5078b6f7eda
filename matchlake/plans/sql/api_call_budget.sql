-- Reference result of the api_call_budget job (DuckDB dialect).
with l as (
    select cast(polled_at at time zone 'UTC' as date) as day, count(distinct file_name) as n from match_listings group by 1
), m as (
    select cast(fetched_at at time zone 'UTC' as date) as day, count(distinct file_name) as n from match_details group by 1
), j as (
    select coalesce(l.day, m.day) as day, coalesce(l.n, 0) as listing_calls, coalesce(m.n, 0) as detail_calls
    from l full join m on l.day = m.day
)
select day, listing_calls, detail_calls, listing_calls + detail_calls as total_calls,
       (listing_calls + detail_calls) / 100000.0 as quota_share, listing_calls + detail_calls > 100000 as over_quota
from j
