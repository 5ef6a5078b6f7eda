-- Reference result of the wide_match_rows job (DuckDB dialect).
with usable as (
    select * from match_details
    where result is not null and result.match_id is not null and result.error is null
), cur as (
    select * from usable
    qualify row_number() over (partition by result.match_id order by fetched_at desc, file_name desc) = 1
)
select result.match_id as match_id, result.match_seq_num as match_seq_num, result.start_time as start_time, result.radiant_win as radiant_win,
       result.duration as duration, result.cluster as cluster, result.lobby_type as lobby_type,
       result.players[1].account_id as p1_account_id,
       result.players[1].player_slot as p1_player_slot,
       result.players[1].hero_id as p1_hero_id,
       result.players[1].item_0 as p1_item_0,
       result.players[1].item_1 as p1_item_1,
       result.players[1].item_2 as p1_item_2,
       result.players[1].item_3 as p1_item_3,
       result.players[1].item_4 as p1_item_4,
       result.players[1].item_5 as p1_item_5,
       result.players[1].backpack_0 as p1_backpack_0,
       result.players[1].backpack_1 as p1_backpack_1,
       result.players[1].backpack_2 as p1_backpack_2,
       result.players[1].item_neutral as p1_item_neutral,
       result.players[1].leaver_status as p1_leaver_status,
       result.players[1].gold_per_min as p1_gold_per_min,
       result.players[1].xp_per_min as p1_xp_per_min,
       result.players[2].account_id as p2_account_id,
       result.players[2].player_slot as p2_player_slot,
       result.players[2].hero_id as p2_hero_id,
       result.players[2].item_0 as p2_item_0,
       result.players[2].item_1 as p2_item_1,
       result.players[2].item_2 as p2_item_2,
       result.players[2].item_3 as p2_item_3,
       result.players[2].item_4 as p2_item_4,
       result.players[2].item_5 as p2_item_5,
       result.players[2].backpack_0 as p2_backpack_0,
       result.players[2].backpack_1 as p2_backpack_1,
       result.players[2].backpack_2 as p2_backpack_2,
       result.players[2].item_neutral as p2_item_neutral,
       result.players[2].leaver_status as p2_leaver_status,
       result.players[2].gold_per_min as p2_gold_per_min,
       result.players[2].xp_per_min as p2_xp_per_min,
       result.players[3].account_id as p3_account_id,
       result.players[3].player_slot as p3_player_slot,
       result.players[3].hero_id as p3_hero_id,
       result.players[3].item_0 as p3_item_0,
       result.players[3].item_1 as p3_item_1,
       result.players[3].item_2 as p3_item_2,
       result.players[3].item_3 as p3_item_3,
       result.players[3].item_4 as p3_item_4,
       result.players[3].item_5 as p3_item_5,
       result.players[3].backpack_0 as p3_backpack_0,
       result.players[3].backpack_1 as p3_backpack_1,
       result.players[3].backpack_2 as p3_backpack_2,
       result.players[3].item_neutral as p3_item_neutral,
       result.players[3].leaver_status as p3_leaver_status,
       result.players[3].gold_per_min as p3_gold_per_min,
       result.players[3].xp_per_min as p3_xp_per_min,
       result.players[4].account_id as p4_account_id,
       result.players[4].player_slot as p4_player_slot,
       result.players[4].hero_id as p4_hero_id,
       result.players[4].item_0 as p4_item_0,
       result.players[4].item_1 as p4_item_1,
       result.players[4].item_2 as p4_item_2,
       result.players[4].item_3 as p4_item_3,
       result.players[4].item_4 as p4_item_4,
       result.players[4].item_5 as p4_item_5,
       result.players[4].backpack_0 as p4_backpack_0,
       result.players[4].backpack_1 as p4_backpack_1,
       result.players[4].backpack_2 as p4_backpack_2,
       result.players[4].item_neutral as p4_item_neutral,
       result.players[4].leaver_status as p4_leaver_status,
       result.players[4].gold_per_min as p4_gold_per_min,
       result.players[4].xp_per_min as p4_xp_per_min,
       result.players[5].account_id as p5_account_id,
       result.players[5].player_slot as p5_player_slot,
       result.players[5].hero_id as p5_hero_id,
       result.players[5].item_0 as p5_item_0,
       result.players[5].item_1 as p5_item_1,
       result.players[5].item_2 as p5_item_2,
       result.players[5].item_3 as p5_item_3,
       result.players[5].item_4 as p5_item_4,
       result.players[5].item_5 as p5_item_5,
       result.players[5].backpack_0 as p5_backpack_0,
       result.players[5].backpack_1 as p5_backpack_1,
       result.players[5].backpack_2 as p5_backpack_2,
       result.players[5].item_neutral as p5_item_neutral,
       result.players[5].leaver_status as p5_leaver_status,
       result.players[5].gold_per_min as p5_gold_per_min,
       result.players[5].xp_per_min as p5_xp_per_min,
       result.players[6].account_id as p6_account_id,
       result.players[6].player_slot as p6_player_slot,
       result.players[6].hero_id as p6_hero_id,
       result.players[6].item_0 as p6_item_0,
       result.players[6].item_1 as p6_item_1,
       result.players[6].item_2 as p6_item_2,
       result.players[6].item_3 as p6_item_3,
       result.players[6].item_4 as p6_item_4,
       result.players[6].item_5 as p6_item_5,
       result.players[6].backpack_0 as p6_backpack_0,
       result.players[6].backpack_1 as p6_backpack_1,
       result.players[6].backpack_2 as p6_backpack_2,
       result.players[6].item_neutral as p6_item_neutral,
       result.players[6].leaver_status as p6_leaver_status,
       result.players[6].gold_per_min as p6_gold_per_min,
       result.players[6].xp_per_min as p6_xp_per_min,
       result.players[7].account_id as p7_account_id,
       result.players[7].player_slot as p7_player_slot,
       result.players[7].hero_id as p7_hero_id,
       result.players[7].item_0 as p7_item_0,
       result.players[7].item_1 as p7_item_1,
       result.players[7].item_2 as p7_item_2,
       result.players[7].item_3 as p7_item_3,
       result.players[7].item_4 as p7_item_4,
       result.players[7].item_5 as p7_item_5,
       result.players[7].backpack_0 as p7_backpack_0,
       result.players[7].backpack_1 as p7_backpack_1,
       result.players[7].backpack_2 as p7_backpack_2,
       result.players[7].item_neutral as p7_item_neutral,
       result.players[7].leaver_status as p7_leaver_status,
       result.players[7].gold_per_min as p7_gold_per_min,
       result.players[7].xp_per_min as p7_xp_per_min,
       result.players[8].account_id as p8_account_id,
       result.players[8].player_slot as p8_player_slot,
       result.players[8].hero_id as p8_hero_id,
       result.players[8].item_0 as p8_item_0,
       result.players[8].item_1 as p8_item_1,
       result.players[8].item_2 as p8_item_2,
       result.players[8].item_3 as p8_item_3,
       result.players[8].item_4 as p8_item_4,
       result.players[8].item_5 as p8_item_5,
       result.players[8].backpack_0 as p8_backpack_0,
       result.players[8].backpack_1 as p8_backpack_1,
       result.players[8].backpack_2 as p8_backpack_2,
       result.players[8].item_neutral as p8_item_neutral,
       result.players[8].leaver_status as p8_leaver_status,
       result.players[8].gold_per_min as p8_gold_per_min,
       result.players[8].xp_per_min as p8_xp_per_min,
       result.players[9].account_id as p9_account_id,
       result.players[9].player_slot as p9_player_slot,
       result.players[9].hero_id as p9_hero_id,
       result.players[9].item_0 as p9_item_0,
       result.players[9].item_1 as p9_item_1,
       result.players[9].item_2 as p9_item_2,
       result.players[9].item_3 as p9_item_3,
       result.players[9].item_4 as p9_item_4,
       result.players[9].item_5 as p9_item_5,
       result.players[9].backpack_0 as p9_backpack_0,
       result.players[9].backpack_1 as p9_backpack_1,
       result.players[9].backpack_2 as p9_backpack_2,
       result.players[9].item_neutral as p9_item_neutral,
       result.players[9].leaver_status as p9_leaver_status,
       result.players[9].gold_per_min as p9_gold_per_min,
       result.players[9].xp_per_min as p9_xp_per_min,
       result.players[10].account_id as p10_account_id,
       result.players[10].player_slot as p10_player_slot,
       result.players[10].hero_id as p10_hero_id,
       result.players[10].item_0 as p10_item_0,
       result.players[10].item_1 as p10_item_1,
       result.players[10].item_2 as p10_item_2,
       result.players[10].item_3 as p10_item_3,
       result.players[10].item_4 as p10_item_4,
       result.players[10].item_5 as p10_item_5,
       result.players[10].backpack_0 as p10_backpack_0,
       result.players[10].backpack_1 as p10_backpack_1,
       result.players[10].backpack_2 as p10_backpack_2,
       result.players[10].item_neutral as p10_item_neutral,
       result.players[10].leaver_status as p10_leaver_status,
       result.players[10].gold_per_min as p10_gold_per_min,
       result.players[10].xp_per_min as p10_xp_per_min,
       list_transform(result.players[11:], lambda p: row(p.account_id, p.player_slot, p.hero_id, p.item_0, p.item_1, p.item_2, p.item_3, p.item_4, p.item_5, p.backpack_0, p.backpack_1, p.backpack_2, p.item_neutral, p.leaver_status, p.gold_per_min, p.xp_per_min)) as more_players
from cur
