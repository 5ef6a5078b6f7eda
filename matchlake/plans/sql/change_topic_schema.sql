-- Reference result of the change_topic_schema job (DuckDB dialect).
with t as (
    select row_number() over () as id, try(decode(value)) as s from player_changes
), m as (
    select id, case when json_valid(s) then s::json end as j from t where s is not null
), places as (
    select m.id, replace(regexp_replace(substr(n.fullkey, 3), '\[\d+\]', '[]', 'g'), '"', '') as path,
           case when n.type in ('BIGINT', 'UBIGINT', 'HUGEINT') then 'integer' when n.type = 'DOUBLE' then 'fraction'
                when n.type = 'VARCHAR' then 'string' else lower(n.type) end as type
    from m, json_tree(m.j) n where json_type(m.j, '$.payload') = 'OBJECT' and n.fullkey <> '$'
)
select path, list_sort(list(distinct type)) as types, count(distinct id) as messages from places group by path
