-- Reference result of the rolling_hero_win_rate job (DuckDB dialect).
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
), d as (
    select p.hero_id as hero_id, day, count(*) as picks, count(*) filter (where win) as wins, count(win) as known
    from wp where p.hero_id is not null and day is not null group by 1, 2
)
select hero_id, day,
       sum(picks) over w as picks_7d, sum(wins) over w as wins_7d,
       sum(wins) over w / nullif(sum(known) over w, 0) as win_rate_7d
from d window w as (partition by hero_id order by day range between interval 6 days preceding and current row)
