-- Reference result of the listing_poll_latency job (DuckDB dialect).
with ok as (
    select file_name, polled_at, try_cast(body as json) as b from match_listings
    where http_status = 200 and json_valid(body)
), u as (
    select * from ok where try_cast(json_extract_string(b, '$.result.status') as int) = 1
), m as (
    select file_name, polled_at, unnest(range(0, coalesce(json_array_length(b, '$.result.matches'), 0)::bigint)) as i, b from u
), e as (
    select file_name, polled_at, i,
           try_cast(json_extract_string(b, '$.result.matches[' || i || '].match_id') as bigint) as match_id,
           try_cast(json_extract_string(b, '$.result.matches[' || i || '].match_seq_num') as bigint) as match_seq_num,
           try_cast(json_extract_string(b, '$.result.matches[' || i || '].start_time') as bigint) as start_time,
           try_cast(json_extract_string(b, '$.result.matches[' || i || '].lobby_type') as int) as lobby_type,
           coalesce(json_array_length(b, '$.result.matches[' || i || '].players'), 0)::int as roster_size
    from m
), listed as (
    select match_id, min(polled_at) as first_listed_at, arg_min(start_time, (polled_at, file_name, i)) as listed_start
    from e where match_id is not null group by match_id
), usable as (
    select * from match_details where result is not null and result.match_id is not null and result.error is null
), fetched as (
    select result.match_id as match_id, min(fetched_at) as first_fetched_at from usable group by 1
), cur as (
    select result.match_id as match_id, result.start_time as detail_start from usable
    qualify row_number() over (partition by result.match_id order by fetched_at desc, file_name desc) = 1
), lm as (
    select coalesce(l.match_id, f.match_id) as match_id, l.first_listed_at, l.listed_start, f.first_fetched_at
    from listed l full join fetched f on l.match_id = f.match_id
), s as (
    select lm.*, coalesce(c.detail_start, lm.listed_start) as st from lm left join cur c on c.match_id = lm.match_id
), x as (
    select cast(epoch_ms(st * 1000) as date) as day,
           floor(epoch_us(first_listed_at) / 1000000)::bigint - st as listing_delay_s,
           floor(epoch_us(first_fetched_at) / 1000000)::bigint - st as fetch_delay_s,
           first_listed_at is not null as listed, first_fetched_at is not null as fetched
    from s
)
select day, count(*) as matches, count(*) filter (where listed) as listed_matches,
       count(*) filter (where fetched) as fetched_matches, avg(listing_delay_s) as avg_listing_delay_s,
       max(listing_delay_s) as max_listing_delay_s, avg(fetch_delay_s) as avg_fetch_delay_s,
       max(fetch_delay_s) as max_fetch_delay_s
from x group by day
