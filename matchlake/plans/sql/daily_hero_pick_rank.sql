-- Reference result of the daily_hero_pick_rank job (DuckDB dialect).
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
    select day, p.hero_id as hero_id, count(*) as picks from wp
    where p.hero_id is not null and day is not null group by 1, 2
)
select d.day, d.hero_id, replace(h.name, 'npc_hero_', '') as hero, d.picks,
       row_number() over (partition by d.day order by d.picks desc, d.hero_id)::int as rank,
       d.picks / sum(d.picks) over (partition by d.day) as pick_share
from d left join hero_catalog h on h.id = d.hero_id
