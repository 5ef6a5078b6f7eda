-- Reference result of the live_play_sessions job (DuckDB dialect).
with t as (
    select "partition", "offset", value, try(decode(value)) as s from player_changes
), j as (
    select *, json_extract(s, '$.payload') as p from t where s is not null and json_valid(s) and json_type(s, '$.payload.after') = 'OBJECT'
), a as (
    select "partition", "offset", try_cast(json_extract_string(p, '$.ts_ms') as bigint) as ts_ms,
        try_cast(json_extract_string(p, '$.after.match_id') as bigint) as match_id,
        try_cast(json_extract_string(p, '$.after.player_slot') as int) as player_slot,
        try_cast(json_extract_string(p, '$.after.account_id') as bigint) as account_id,
        try_cast(json_extract_string(p, '$.after.start_time') as bigint) as start_time,
        try_cast(json_extract_string(p, '$.after.duration') as int) as duration,
        cast(try_cast(json_extract_string(p, '$.after.radiant_win') as int) as boolean) as radiant_win
    from j
), latest as (
    select * from a where match_id is not null and player_slot is not null
    qualify row_number() over (partition by match_id, player_slot order by ts_ms desc nulls last, "partition" desc, "offset" desc) = 1
), m as (
    select account_id, match_id, start_time, start_time + coalesce(duration, 0) as e,
           case when player_slot < 10 then radiant_win when player_slot > 10 then not radiant_win end as win
    from latest where account_id is not null and account_id <> 4294967295 and start_time is not null
    qualify row_number() over (partition by account_id, match_id order by player_slot) = 1
), g as (
    select *, max(e) over (partition by account_id order by start_time, match_id
                           rows between unbounded preceding and 1 preceding) as prev_end from m
), h as (
    select *, sum(case when prev_end is null or start_time - prev_end > 1800 then 1 else 0 end)
              over (partition by account_id order by start_time, match_id rows between unbounded preceding and current row) as session_no
    from g
)
select account_id, session_no::int as session_no, epoch_ms(min(start_time) * 1000) as session_start,
       epoch_ms(max(e) * 1000) as session_end, count(*) as matches, count(*) filter (where win) as wins
from h group by account_id, session_no
