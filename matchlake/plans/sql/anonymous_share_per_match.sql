-- Reference result of the anonymous_share_per_match job (DuckDB dialect).
with usable as (
    select * from match_details
    where result is not null and result.match_id is not null and result.error is null
), cur as (
    select * from usable
    qualify row_number() over (partition by result.match_id order by fetched_at desc, file_name desc) = 1
), m as (
    select result.match_id as match_id, coalesce(len(result.players), 0)::int as roster_size,
           coalesce(len(list_filter(result.players, lambda x: x.account_id = 4294967295)), 0)::int as anonymous_players,
           coalesce(len(list_filter(result.players, lambda x: x.account_id is null)), 0)::int as null_accounts
    from cur
)
select *, case when roster_size > 0 then anonymous_players / roster_size end as anonymous_share from m
