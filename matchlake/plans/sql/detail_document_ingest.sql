-- Reference result of the detail_document_ingest job (DuckDB dialect).
with usable as (
    select * from match_details where result is not null and result.match_id is not null and result.error is null
), pl as (
    select result.radiant_win as radiant_win, result.duration as duration, result.start_time as start_time,
           result.match_id as match_id, result.cluster as cluster, result.lobby_type as lobby_type,
           unnest(result.players) as p
    from usable
)
select p.account_id, p.player_slot, p.hero_id, p.item_0, p.item_1, p.item_2, p.item_3, p.item_4, p.item_5,
       p.backpack_0, p.backpack_1, p.backpack_2, p.item_neutral, p.leaver_status, p.gold_per_min, p.xp_per_min,
       radiant_win, duration, start_time, match_id, cluster, lobby_type
from pl
