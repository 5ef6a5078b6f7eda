-- Reference result of the hero_item_win_rates job (DuckDB dialect).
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
), s as (
    select p.hero_id as hero_id, win, unnest(list_sort(list_distinct(list_filter([p.item_0, p.item_1, p.item_2, p.item_3, p.item_4, p.item_5, p.backpack_0, p.backpack_1, p.backpack_2, p.item_neutral], lambda x: x is not null and x <> 0)))) as item_id from wp
)
select hero_id, item_id, count(*) as carriers, count(*) filter (where win) as wins,
       (count(*) filter (where win))::double / nullif(count(win), 0) as win_rate
from s group by hero_id, item_id
