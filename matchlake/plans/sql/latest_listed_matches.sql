-- Reference result of the latest_listed_matches job (DuckDB dialect).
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
)
select match_id, row_number() over (order by match_id desc)::int as rank
from (select distinct match_id from e where match_id is not null) order by match_id desc limit 10
