-- Reference result of the pre_match_player_form job (DuckDB dialect).
with usable as (
    select * from match_details
    where result is not null and result.match_id is not null and result.error is null
), cur as (
    select * from usable
    qualify row_number() over (partition by result.match_id order by fetched_at desc, file_name desc) = 1
), pl as (
    select result.match_id as match_id, result.start_time as start_time, result.radiant_win as radiant_win,
           result.start_time + result.duration as end_time, unnest(result.players) as p
    from cur
), f as (
    select row_number() over () as rid, match_id, start_time, end_time, p.account_id as account_id,
           p.player_slot as player_slot, p.hero_id as hero_id,
           case when p.player_slot < 10 then radiant_win when p.player_slot > 10 then not radiant_win end as win
    from pl where p.account_id is not null and p.account_id <> 4294967295 and start_time is not null
)
select any_value(a.match_id) as match_id, any_value(a.player_slot) as player_slot, any_value(a.account_id) as account_id,
       count(b.rid) as games, count(*) filter (where b.win) as wins,
       count(*) filter (where a.start_time - b.end_time <= 604800) as games_7d,
       count(*) filter (where b.win and a.start_time - b.end_time <= 604800) as wins_7d,
       count(*) filter (where a.hero_id = b.hero_id) as hero_games,
       any_value(a.start_time) - max(b.end_time) as rest_seconds
from f a left join f b on a.account_id = b.account_id and a.match_id <> b.match_id and b.end_time <= a.start_time
group by a.rid
