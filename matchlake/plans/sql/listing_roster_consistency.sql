-- Reference result of the listing_roster_consistency job (DuckDB dialect).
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
           coalesce(json_array_length(b, '$.result.matches[' || i || '].players'), 0)::int as roster_size,
           json_extract(b, '$.result.matches[' || i || '].players') as players
    from m
), latest as (
    select match_id, players, roster_size from e where match_id is not null
    qualify row_number() over (partition by match_id order by polled_at desc, file_name desc, i) = 1
), usable as (
    select * from match_details where result is not null and result.match_id is not null and result.error is null
), cur as (
    select result.match_id as match_id, result.players as players from usable
    qualify row_number() over (partition by result.match_id order by fetched_at desc, file_name desc) = 1
), both_ as (
    select l.match_id, l.players as lp, l.roster_size as listed_players, c.players as dp,
           coalesce(len(c.players), 0)::int as detail_players
    from latest l join cur c on c.match_id = l.match_id
), ls as (
    select match_id, unnest(range(0, listed_players)) as j, lp from both_
), l1 as (
    select match_id, try_cast(json_extract_string(lp, '$[' || j || '].player_slot') as int) as slot,
           try_cast(json_extract_string(lp, '$[' || j || '].account_id') as bigint) as acc,
           try_cast(json_extract_string(lp, '$[' || j || '].hero_id') as int) as hero
    from ls qualify row_number() over (partition by match_id, slot order by j) = 1
), ds as (
    select match_id, unnest(dp) as p, unnest(generate_series(1, len(dp))) as j from both_
), d1 as (
    select match_id, p.player_slot as slot, p.account_id as acc, p.hero_id as hero
    from ds qualify row_number() over (partition by match_id, p.player_slot order by j) = 1
), bad as (
    select coalesce(l1.match_id, d1.match_id) as match_id, count(*) as n
    from l1 full join d1 on l1.match_id = d1.match_id and l1.slot is not distinct from d1.slot
    where l1.match_id is null or d1.match_id is null or l1.acc is distinct from d1.acc or l1.hero is distinct from d1.hero
    group by 1
)
select both_.match_id, listed_players, detail_players, coalesce(bad.n, 0)::int as mismatched_slots
from both_ left join bad using (match_id)
