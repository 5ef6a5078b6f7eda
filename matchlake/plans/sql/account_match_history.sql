-- Reference result of the account_match_history job (DuckDB dialect).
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
), a as (
    select * from wp where p.account_id is not null and p.account_id <> 4294967295
), top as (
    select p.account_id as account_id, p.hero_id as hero_id,
           row_number() over (partition by p.account_id order by count(*) desc, p.hero_id) as r
    from a where p.hero_id is not null group by 1, 2
)
select a.p.account_id as account_id, count(distinct match_id) as matches, count(*) filter (where win) as wins,
       count(*) filter (where not win) as losses, count(distinct a.p.hero_id) as heroes,
       epoch_ms(min(start_time) * 1000) as first_played, epoch_ms(max(start_time) * 1000) as last_played,
       any_value(top.hero_id) as top_hero
from a left join top on top.account_id = a.p.account_id and top.r = 1
group by a.p.account_id
