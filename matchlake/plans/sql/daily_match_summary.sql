-- Reference result of the daily_match_summary job (DuckDB dialect).
with usable as (
    select * from match_details
    where result is not null and result.match_id is not null and result.error is null
), cur as (
    select * from usable
    qualify row_number() over (partition by result.match_id order by fetched_at desc, file_name desc) = 1
)
select cast(epoch_ms(result.start_time * 1000) as date) as day, result.lobby_type as lobby_type, count(*) as matches,
       avg(result.duration) as avg_duration, sum(coalesce(len(result.players), 0))::bigint as players
from cur group by 1, 2
