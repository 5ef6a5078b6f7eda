-- Reference result of the change_replay_dedupe job (DuckDB dialect).
select "partition", min("offset") as "offset", arg_min("timestamp", "offset") at time zone 'UTC' as "timestamp",
       count(*) as copies
from player_changes where value is not null group by "partition", value
union all
select "partition", "offset", "timestamp" at time zone 'UTC', 1 from player_changes where value is null
