-- Reference result of the daily_active_accounts job (DuckDB dialect).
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
)
select day, count(*) as player_rows,
       count(distinct p.account_id) filter (where p.account_id is not null and p.account_id <> 4294967295) as accounts,
       count(*) filter (where p.account_id = 4294967295) as anonymous_rows,
       count(*) filter (where p.account_id is null) as null_accounts
from wp where day is not null group by day
