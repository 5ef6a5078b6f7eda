-- Reference result of the concurrent_matches_by_cluster job (DuckDB dialect).
with cur as (
    select result.cluster as cluster, result.start_time as s, result.start_time + result.duration as e from match_details
    where result is not null and result.match_id is not null and result.error is null
    qualify row_number() over (partition by result.match_id order by fetched_at desc nulls last, file_name desc nulls last) = 1
), pieces as (
    select cluster, d as day, greatest(s, d * 86400) as s, least(e, (d + 1) * 86400) as e
    from (select cluster, s, e, unnest(range(s // 86400, (e - 1) // 86400 + 1)) as d from cur where e > s)
), counted as (
    select a.cluster, a.day, a.s, count(*) as n
    from (select distinct cluster, day, s from pieces) a
    join pieces b on a.cluster is not distinct from b.cluster and a.day = b.day and b.s <= a.s and a.s < b.e
    group by all
), total as (select cluster, day, sum(e - s)::bigint as match_seconds from pieces group by all)
select c.cluster, date '1970-01-01' + c.day::int as day, n as peak_matches, epoch_ms(c.s * 1000) as peak_start, match_seconds
from counted c join total t on c.cluster is not distinct from t.cluster and c.day = t.day
qualify row_number() over (partition by c.cluster, c.day order by n desc, c.s) = 1
