-- Reference result of the loadout_daily_batch job (DuckDB dialect).
with usable as (
    select * from match_details
    where result is not null and result.match_id is not null and result.error is null
), cur as (
    select * from usable
    qualify row_number() over (partition by result.match_id order by fetched_at desc, file_name desc) = 1
), pl as (
    select result.match_id as match_id, result.start_time as start_time, result.radiant_win as radiant_win,
           result.duration as duration, unnest(result.players) as p, unnest(generate_series(1, len(result.players))) as position
    from cur
), it as (select id, replace(name, 'item_', '') as n from item_catalog),
h as (select id, replace(name, 'npc_hero_', '') as n from hero_catalog),
rows as (
    select match_id, p.player_slot as player_slot, p.account_id as account_id, duration,
           year(epoch_ms(start_time * 1000))::int as year, month(epoch_ms(start_time * 1000))::int as month,
           day(epoch_ms(start_time * 1000))::int as day,
           (select n from h where h.id = p.hero_id) as hero,
           [(select n from it where it.id = p.item_0), (select n from it where it.id = p.item_1),
            (select n from it where it.id = p.item_2), (select n from it where it.id = p.item_3),
            (select n from it where it.id = p.item_4), (select n from it where it.id = p.item_5),
            (select n from it where it.id = p.backpack_0), (select n from it where it.id = p.backpack_1),
            (select n from it where it.id = p.backpack_2), (select n from it where it.id = p.item_neutral)] as items,
           p.xp_per_min as xp_per_min, p.gold_per_min as gold_per_min,
           case when p.player_slot < 10 then radiant_win when p.player_slot > 10 then not radiant_win end as win,
           position
    from pl
)
select match_id, player_slot, account_id, duration, year, month, day, hero, items,
       list_sort(list_distinct(list_filter(items, lambda x: x is not null))) as item_set, xp_per_min, gold_per_min, win
from rows
