-- Reference result of the landed_details_to_lake job (DuckDB dialect).
with files as (
    select * from match_details qualify row_number() over (partition by file_name) = 1
), usable as (
    select * from files where result is not null and result.match_id is not null and result.error is null
), pl as (
    select fetched_at, file_name, result.match_id as match_id, result.radiant_win as radiant_win, result.duration as duration,
           result.start_time as start_time, result.cluster as cluster, result.lobby_type as lobby_type,
           unnest(result.players) as p, unnest(range(len(result.players))) as position
    from usable
), latest as (
    select * from pl where p.player_slot is not null
    qualify row_number() over (partition by match_id, p.player_slot order by fetched_at desc, file_name desc, position desc) = 1
), it as (select id, localized_name as n from item_catalog)
select p.account_id as account_id,
       (select n from it where it.id = p.backpack_0) as backpack_0, (select n from it where it.id = p.backpack_1) as backpack_1,
       (select n from it where it.id = p.backpack_2) as backpack_2, cluster, duration, p.gold_per_min as gold_per_min,
       (select replace(name, 'npc_hero_', '') from hero_catalog h where h.id = p.hero_id) as hero,
       (select n from it where it.id = p.item_0) as item_0, (select n from it where it.id = p.item_1) as item_1,
       (select n from it where it.id = p.item_2) as item_2, (select n from it where it.id = p.item_3) as item_3,
       (select n from it where it.id = p.item_4) as item_4, (select n from it where it.id = p.item_5) as item_5,
       (select n from it where it.id = p.item_neutral) as item_neutral, p.leaver_status as leaver_status, lobby_type, match_id,
       p.player_slot as player_slot,
       case when p.player_slot < 10 then radiant_win when p.player_slot > 10 then not radiant_win end as win,
       epoch_ms(start_time * 1000) as start_time, p.xp_per_min as xp_per_min
from latest
