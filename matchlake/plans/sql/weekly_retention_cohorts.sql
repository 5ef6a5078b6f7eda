-- Reference result of the weekly_retention_cohorts job (DuckDB dialect).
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
), act as (
    select distinct p.account_id as account_id, cast(date_trunc('week', day) as date) as week from wp
    where p.account_id is not null and p.account_id <> 4294967295 and start_time is not null
), coh as (
    select account_id, min(week) as cohort_week from act group by 1
)
select coh.cohort_week, (datediff('day', coh.cohort_week, act.week) // 7)::int as week_offset,
       count(*) as active_accounts, any_value(sz.n) as cohort_size
from act join coh using (account_id)
join (select cohort_week, count(*) as n from coh group by 1) sz on sz.cohort_week = coh.cohort_week
group by 1, 2
