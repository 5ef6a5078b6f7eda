-- Reference result of the rolling_active_accounts job (DuckDB dialect), exact.
with usable as (
    select * from match_details
    where result is not null and result.match_id is not null and result.error is null
), cur as (
    select * from usable
    qualify row_number() over (partition by result.match_id order by fetched_at desc, file_name desc) = 1
), pl as (
    select result.start_time as start_time, unnest(result.players) as p from cur
), a as (
    select distinct cast(epoch_ms(start_time * 1000) as date) as day, p.account_id as account_id
    from pl where start_time is not null and p.account_id is not null and p.account_id <> 4294967295
), near as (
    select d.day as day, a.account_id as account_id, min(d.day - a.day) as latest,
           max(case when d.day - a.day between 7 and 13 then 1 else 0 end) as week_before
    from (select distinct day from a) d join a on a.day between d.day - 29 and d.day
    group by d.day, a.account_id
)
select day, count(*) filter (where latest = 0) as accounts_1d, count(*) filter (where latest < 7) as accounts_7d,
       count(*) as accounts_30d, count(*) filter (where latest < 7 and week_before = 1) as retained_7d
from near group by day
