-- Reference result of the cdc_current_state job (DuckDB dialect).
with t as (
    select "partition", "offset", "timestamp", value, try(decode(value)) as s from player_changes
), v as (
    select *, case when s is not null and json_valid(s) then s end as j from t
), e as (
    select *, case when j is not null and json_type(j, '$.payload') = 'OBJECT' then j end as pj from v
), d as (
    select *,
        case when value is null then 'tombstone' when pj is null then 'malformed'
             when coalesce(json_type(pj, '$.payload.after'), 'NULL') <> 'OBJECT' then 'no_after' else 'ok' end as status,
        json_extract_string(pj, '$.payload.op') as op,
        try_cast(json_extract_string(pj, '$.payload.ts_ms') as bigint) as ts_ms,
        try_cast(json_extract_string(pj, '$.payload.source.ts_ms') as bigint) as source_ts_ms
    from e
), dd as (
    select * from d where value is not null
    qualify row_number() over (partition by "partition", value order by "offset") = 1
), ev as (
    select "partition", "offset", op, ts_ms, source_ts_ms,
        json_type(pj, '$.payload.before') = 'OBJECT' as has_before,
        json_type(pj, '$.payload.after') = 'OBJECT' as has_after,
        try_cast(json_extract_string(pj, '$.payload.before.account_id') as bigint) as b_account_id,
        try_cast(json_extract_string(pj, '$.payload.before.player_slot') as int) as b_player_slot,
        try_cast(json_extract_string(pj, '$.payload.before.hero_id') as int) as b_hero_id,
        try_cast(json_extract_string(pj, '$.payload.before.item_0') as int) as b_item_0,
        try_cast(json_extract_string(pj, '$.payload.before.item_1') as int) as b_item_1,
        try_cast(json_extract_string(pj, '$.payload.before.item_2') as int) as b_item_2,
        try_cast(json_extract_string(pj, '$.payload.before.item_3') as int) as b_item_3,
        try_cast(json_extract_string(pj, '$.payload.before.item_4') as int) as b_item_4,
        try_cast(json_extract_string(pj, '$.payload.before.item_5') as int) as b_item_5,
        try_cast(json_extract_string(pj, '$.payload.before.backpack_0') as int) as b_backpack_0,
        try_cast(json_extract_string(pj, '$.payload.before.backpack_1') as int) as b_backpack_1,
        try_cast(json_extract_string(pj, '$.payload.before.backpack_2') as int) as b_backpack_2,
        try_cast(json_extract_string(pj, '$.payload.before.item_neutral') as int) as b_item_neutral,
        try_cast(json_extract_string(pj, '$.payload.before.leaver_status') as int) as b_leaver_status,
        try_cast(json_extract_string(pj, '$.payload.before.gold_per_min') as int) as b_gold_per_min,
        try_cast(json_extract_string(pj, '$.payload.before.xp_per_min') as int) as b_xp_per_min,
        cast(try_cast(json_extract_string(pj, '$.payload.before.radiant_win') as int) as boolean) as b_radiant_win,
        try_cast(json_extract_string(pj, '$.payload.before.duration') as int) as b_duration,
        try_cast(json_extract_string(pj, '$.payload.before.start_time') as bigint) as b_start_time,
        try_cast(json_extract_string(pj, '$.payload.before.match_id') as bigint) as b_match_id,
        try_cast(json_extract_string(pj, '$.payload.before.cluster') as int) as b_cluster,
        try_cast(json_extract_string(pj, '$.payload.before.lobby_type') as int) as b_lobby_type,
        try_cast(json_extract_string(pj, '$.payload.after.account_id') as bigint) as a_account_id,
        try_cast(json_extract_string(pj, '$.payload.after.player_slot') as int) as a_player_slot,
        try_cast(json_extract_string(pj, '$.payload.after.hero_id') as int) as a_hero_id,
        try_cast(json_extract_string(pj, '$.payload.after.item_0') as int) as a_item_0,
        try_cast(json_extract_string(pj, '$.payload.after.item_1') as int) as a_item_1,
        try_cast(json_extract_string(pj, '$.payload.after.item_2') as int) as a_item_2,
        try_cast(json_extract_string(pj, '$.payload.after.item_3') as int) as a_item_3,
        try_cast(json_extract_string(pj, '$.payload.after.item_4') as int) as a_item_4,
        try_cast(json_extract_string(pj, '$.payload.after.item_5') as int) as a_item_5,
        try_cast(json_extract_string(pj, '$.payload.after.backpack_0') as int) as a_backpack_0,
        try_cast(json_extract_string(pj, '$.payload.after.backpack_1') as int) as a_backpack_1,
        try_cast(json_extract_string(pj, '$.payload.after.backpack_2') as int) as a_backpack_2,
        try_cast(json_extract_string(pj, '$.payload.after.item_neutral') as int) as a_item_neutral,
        try_cast(json_extract_string(pj, '$.payload.after.leaver_status') as int) as a_leaver_status,
        try_cast(json_extract_string(pj, '$.payload.after.gold_per_min') as int) as a_gold_per_min,
        try_cast(json_extract_string(pj, '$.payload.after.xp_per_min') as int) as a_xp_per_min,
        cast(try_cast(json_extract_string(pj, '$.payload.after.radiant_win') as int) as boolean) as a_radiant_win,
        try_cast(json_extract_string(pj, '$.payload.after.duration') as int) as a_duration,
        try_cast(json_extract_string(pj, '$.payload.after.start_time') as bigint) as a_start_time,
        try_cast(json_extract_string(pj, '$.payload.after.match_id') as bigint) as a_match_id,
        try_cast(json_extract_string(pj, '$.payload.after.cluster') as int) as a_cluster,
        try_cast(json_extract_string(pj, '$.payload.after.lobby_type') as int) as a_lobby_type
    from dd where pj is not null 
), steps as (
    select b_account_id as account_id, b_player_slot as player_slot, b_hero_id as hero_id, b_item_0 as item_0, b_item_1 as item_1, b_item_2 as item_2, b_item_3 as item_3, b_item_4 as item_4, b_item_5 as item_5, b_backpack_0 as backpack_0, b_backpack_1 as backpack_1, b_backpack_2 as backpack_2, b_item_neutral as item_neutral, b_leaver_status as leaver_status, b_gold_per_min as gold_per_min, b_xp_per_min as xp_per_min, b_radiant_win as radiant_win, b_duration as duration, b_start_time as start_time, b_match_id as match_id, b_cluster as cluster, b_lobby_type as lobby_type, -1 as delta, source_ts_ms, ts_ms, "partition", "offset", 0 as sub
    from ev where op in ('u', 'd') and has_before
    union all
    select a_account_id as account_id, a_player_slot as player_slot, a_hero_id as hero_id, a_item_0 as item_0, a_item_1 as item_1, a_item_2 as item_2, a_item_3 as item_3, a_item_4 as item_4, a_item_5 as item_5, a_backpack_0 as backpack_0, a_backpack_1 as backpack_1, a_backpack_2 as backpack_2, a_item_neutral as item_neutral, a_leaver_status as leaver_status, a_gold_per_min as gold_per_min, a_xp_per_min as xp_per_min, a_radiant_win as radiant_win, a_duration as duration, a_start_time as start_time, a_match_id as match_id, a_cluster as cluster, a_lobby_type as lobby_type, 1 as delta, source_ts_ms, ts_ms, "partition", "offset", 1 as sub
    from ev where op in ('r', 'c', 'u') and has_after
), run as (
    select *, sum(delta) over (partition by account_id, player_slot, hero_id, item_0, item_1, item_2, item_3, item_4, item_5, backpack_0, backpack_1, backpack_2, item_neutral, leaver_status, gold_per_min, xp_per_min, radiant_win, duration, start_time, match_id, cluster, lobby_type
        order by source_ts_ms nulls first, ts_ms nulls first, "partition", "offset", sub
        rows between unbounded preceding and current row) as s
    from steps
), fin as (
    select account_id, player_slot, hero_id, item_0, item_1, item_2, item_3, item_4, item_5, backpack_0, backpack_1, backpack_2, item_neutral, leaver_status, gold_per_min, xp_per_min, radiant_win, duration, start_time, match_id, cluster, lobby_type, sum(delta) - least(0, min(s)) as copies from run group by all
)
select account_id, player_slot, hero_id, item_0, item_1, item_2, item_3, item_4, item_5, backpack_0, backpack_1, backpack_2, item_neutral, leaver_status, gold_per_min, xp_per_min, radiant_win, duration, start_time, match_id, cluster, lobby_type from fin, range(copies::bigint) where copies > 0
