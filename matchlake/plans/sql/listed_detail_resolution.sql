-- Reference result of the listed_detail_resolution job (DuckDB dialect).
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
), usable as (
    select * from match_details where result is not null and result.match_id is not null and result.error is null
), cur as (
    select result.match_id as match_id, file_name, fetched_at at time zone 'UTC' as fetched_at,
           coalesce(len(result.players), 0)::int as player_count
    from usable qualify row_number() over (partition by result.match_id order by fetched_at desc, file_name desc) = 1
), f as (
    select result.match_id as match_id, count(distinct file_name) as fetches from usable group by 1
), l as (select distinct match_id from e where match_id is not null)
select coalesce(l.match_id, cur.match_id) as match_id,
       case when l.match_id is not null and cur.match_id is not null then 'fetched'
            when l.match_id is not null then 'missing' else 'unlisted' end as status,
       cur.file_name, cur.fetched_at, cur.player_count, f.fetches
from l full join cur on l.match_id = cur.match_id left join f on f.match_id = cur.match_id
