-- Reference result of the zipped_player_rows job (DuckDB dialect).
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
)
select match_id, start_time, radiant_win, duration, cluster, lobby_type, p.account_id as account_id, p.player_slot as player_slot, p.hero_id as hero_id, p.item_0 as item_0, p.item_1 as item_1, p.item_2 as item_2, p.item_3 as item_3, p.item_4 as item_4, p.item_5 as item_5, p.backpack_0 as backpack_0, p.backpack_1 as backpack_1, p.backpack_2 as backpack_2, p.item_neutral as item_neutral, p.leaver_status as leaver_status, p.gold_per_min as gold_per_min, p.xp_per_min as xp_per_min from pl
