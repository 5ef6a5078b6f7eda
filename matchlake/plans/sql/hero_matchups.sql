-- Reference result of the hero_matchups job (DuckDB dialect).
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
), r as (
    select match_id, side, radiant_win, p.hero_id as hero_id from wp where side is not null and p.hero_id is not null
)
select x.hero_id, y.hero_id as opponent_id, count(*) as games,
       count(*) filter (where (x.side = 0 and x.radiant_win) or (x.side = 1 and not x.radiant_win)) as wins,
       (count(*) filter (where (x.side = 0 and x.radiant_win) or (x.side = 1 and not x.radiant_win)))::double
         / nullif(count(x.radiant_win), 0) as win_rate
from r x join r y on x.match_id = y.match_id and x.side <> y.side
group by x.hero_id, y.hero_id
