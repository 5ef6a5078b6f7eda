-- Reference result of the stat_outlier_players job (DuckDB dialect).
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
    select match_id, p.player_slot as player_slot, p.hero_id as hero_id, p.gold_per_min as gold_per_min from wp
    where p.hero_id is not null and p.gold_per_min is not null
), st as (
    select hero_id, avg(gold_per_min) as m, stddev_pop(gold_per_min) as sd from r group by 1
)
select r.match_id, r.player_slot, r.hero_id, r.gold_per_min, (r.gold_per_min - st.m) / st.sd as z
from r join st using (hero_id) where st.sd > 0 and abs((r.gold_per_min - st.m) / st.sd) > 3
