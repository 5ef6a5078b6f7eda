-- Reference result of the duration_histogram job (DuckDB dialect).
with usable as (
    select * from match_details
    where result is not null and result.match_id is not null and result.error is null
), cur as (
    select * from usable
    qualify row_number() over (partition by result.match_id order by fetched_at desc, file_name desc) = 1
)
select (floor(result.duration / 300) * 300)::int as bucket_start, count(*) as matches,
       count(*) filter (where result.radiant_win) as radiant_wins,
       count(*) filter (where result.radiant_win is null) as unknown_results
from cur where result.duration is not null group by 1
