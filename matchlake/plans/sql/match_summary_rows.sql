-- Reference result of the match_summary_rows job (DuckDB dialect).
with usable as (
    select * from match_details
    where result is not null and result.match_id is not null and result.error is null
), cur as (
    select * from usable
    qualify row_number() over (partition by result.match_id order by fetched_at desc, file_name desc) = 1
), f as (
    select result.match_id as match_id, count(distinct file_name) as fetches,
           min(fetched_at) at time zone 'UTC' as first_fetched_at, max(fetched_at) at time zone 'UTC' as last_fetched_at
    from usable group by 1
)
select result.match_id as match_id, epoch_ms(result.start_time * 1000) as start_time, result.radiant_win as radiant_win,
       result.duration as duration, result.lobby_type as lobby_type, result.cluster as cluster,
       coalesce(len(result.players), 0)::int as roster_size,
       coalesce(len(list_filter(result.players, lambda x: x.player_slot < 10)), 0)::int as radiant_players,
       coalesce(len(list_filter(result.players, lambda x: x.player_slot > 10)), 0)::int as dire_players,
       coalesce(len(list_filter(result.players, lambda x: x.account_id = 4294967295)), 0)::int as anonymous_players,
       f.fetches, f.first_fetched_at, f.last_fetched_at
from cur join f on f.match_id = cur.result.match_id
