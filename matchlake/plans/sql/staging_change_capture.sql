-- Reference result of the staging_change_capture job (DuckDB dialect).
with new as (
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
), marked as (
    select account_id, player_slot, hero_id, item_0, item_1, item_2, item_3, item_4, item_5, backpack_0, backpack_1, backpack_2, item_neutral, leaver_status, gold_per_min, xp_per_min, radiant_win, duration, start_time, match_id, cluster, lobby_type, 1 as a, 0 as b from new
    union all
    select account_id, player_slot, hero_id, item_0, item_1, item_2, item_3, item_4, item_5, backpack_0, backpack_1, backpack_2, item_neutral, leaver_status, gold_per_min, xp_per_min, radiant_win, duration, start_time, match_id, cluster, lobby_type, 0 as a, 1 as b from staged_players
), c as (
    select account_id, player_slot, hero_id, item_0, item_1, item_2, item_3, item_4, item_5, backpack_0, backpack_1, backpack_2, item_neutral, leaver_status, gold_per_min, xp_per_min, radiant_win, duration, start_time, match_id, cluster, lobby_type, sum(a) as a, sum(b) as b from marked group by all
)
select 'c' as op, account_id, player_slot, hero_id, item_0, item_1, item_2, item_3, item_4, item_5, backpack_0, backpack_1, backpack_2, item_neutral, leaver_status, gold_per_min, xp_per_min, radiant_win, duration, start_time, match_id, cluster, lobby_type from c, range((a - b)::bigint) where a > b
union all
select 'd' as op, account_id, player_slot, hero_id, item_0, item_1, item_2, item_3, item_4, item_5, backpack_0, backpack_1, backpack_2, item_neutral, leaver_status, gold_per_min, xp_per_min, radiant_win, duration, start_time, match_id, cluster, lobby_type from c, range((b - a)::bigint) where b > a
