-- Reference result of the gold_advantage_win_rate job (DuckDB dialect).
with usable as (
    select * from match_details
    where result is not null and result.match_id is not null and result.error is null
), cur as (
    select * from usable
    qualify row_number() over (partition by result.match_id order by fetched_at desc, file_name desc) = 1
), pl as (
    select result.match_id as match_id, result.start_time as start_time, result.radiant_win as radiant_win,
           result.duration as duration, result.cluster as cluster, result.lobby_type as lobby_type,
           unnest(result.players) as p
    from cur
), wp as (
    select *, row_number() over () as rid,
           case when p.player_slot < 10 then radiant_win when p.player_slot > 10 then not radiant_win end as win,
           case when p.player_slot < 10 then 0 when p.player_slot > 10 then 1 end as side,
           cast(epoch_ms(start_time * 1000) as date) as day
    from pl
), m as (
    select match_id, avg(p.gold_per_min) filter (where side = 0) as a, avg(p.gold_per_min) filter (where side = 1) as b,
           any_value(radiant_win) as radiant_win
    from wp where side is not null and p.gold_per_min is not null group by match_id
)
select (floor((a - b) / 50) * 50)::int as advantage_from, count(*) as matches,
       count(*) filter (where radiant_win) as radiant_wins,
       (count(*) filter (where radiant_win))::double / count(*) as radiant_win_rate
from m where a is not null and b is not null and radiant_win is not null group by 1
