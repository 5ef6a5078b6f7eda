-- Reference result of the co_play_components job (DuckDB dialect).
with recursive usable as (
    select * from match_details where result is not null and result.match_id is not null and result.error is null
), cur as (
    select * from usable
    qualify row_number() over (partition by result.match_id order by fetched_at desc, file_name desc) = 1
), ids as (
    select distinct result.match_id as m, unnest(result.players).account_id as a from cur
), acc as (
    select * from ids where a is not null and a <> 4294967295
), edges as (
    select x.a as src, y.a as dst from acc x join acc y on x.m = y.m
), reach(node, label) as (
    select distinct a, a from acc
    union
    select e.dst, r.label from reach r join edges e on e.src = r.node
), comp as (
    select node, min(label) as component_id from reach group by node
)
select node as account_id, component_id, count(*) over (partition by component_id) as component_size from comp
