-- Reference result of the hero_level_timing job (DuckDB dialect).
with cur as (
    select result.match_id as match_id, result.players as players from match_details
    where result is not null and result.match_id is not null and result.error is null
    qualify row_number() over (partition by result.match_id order by fetched_at desc nulls last, file_name desc nulls last) = 1
), p as (
    select match_id, unnest(players) as p, generate_subscripts(players, 1) as i from cur
), u as (
    select match_id, i, p.hero_id as hero_id, unnest(p.ability_upgrades) as u from p
), reached as (
    select match_id, i, hero_id, u.level as level, min(u.time) as t from u
    where u.level is not null and u.time is not null group by all
)
select hero_id, level, count(*) as players, min(t) as earliest_s, quantile_disc(t, 0.5) as median_s, avg(t) as avg_s
from reached group by all
