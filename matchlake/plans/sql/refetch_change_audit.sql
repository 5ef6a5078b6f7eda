-- Reference result of the refetch_change_audit job (DuckDB dialect).
with usable as (
    select * from match_details where result is not null and result.match_id is not null and result.error is null
), firsts as (
    select result.match_id as match_id, file_name, result from usable
    qualify row_number() over (partition by result.match_id order by fetched_at, file_name) = 1
), curs as (
    select result.match_id as match_id, file_name, result from usable
    qualify row_number() over (partition by result.match_id order by fetched_at desc, file_name desc) = 1
), pairs as (
    select f.match_id, f.file_name as first_file, c.file_name as current_file,
           f.result.radiant_win is distinct from c.result.radiant_win as result_changed, f.result as fr, c.result as cr
    from firsts f join curs c using (match_id) where f.file_name <> c.file_name
), fp as (
    select match_id, unnest(fr.players) as p, unnest(generate_series(1, len(fr.players))) as i from pairs
), cp as (
    select match_id, unnest(cr.players) as p, unnest(generate_series(1, len(cr.players))) as i from pairs
), f1 as (
    select match_id, p.player_slot as slot, struct_pack(a := p.account_id, h := p.hero_id, i0 := p.item_0, i1 := p.item_1,
        i2 := p.item_2, i3 := p.item_3, i4 := p.item_4, i5 := p.item_5, b0 := p.backpack_0, b1 := p.backpack_1,
        b2 := p.backpack_2, n := p.item_neutral, l := p.leaver_status, g := p.gold_per_min, x := p.xp_per_min) as v
    from fp qualify row_number() over (partition by match_id, p.player_slot order by i) = 1
), c1 as (
    select match_id, p.player_slot as slot, struct_pack(a := p.account_id, h := p.hero_id, i0 := p.item_0, i1 := p.item_1,
        i2 := p.item_2, i3 := p.item_3, i4 := p.item_4, i5 := p.item_5, b0 := p.backpack_0, b1 := p.backpack_1,
        b2 := p.backpack_2, n := p.item_neutral, l := p.leaver_status, g := p.gold_per_min, x := p.xp_per_min) as v
    from cp qualify row_number() over (partition by match_id, p.player_slot order by i) = 1
), diff as (
    select coalesce(f1.match_id, c1.match_id) as match_id, count(*) as n
    from f1 full join c1 on f1.match_id = c1.match_id and f1.slot is not distinct from c1.slot
    where f1.match_id is null or c1.match_id is null or f1.v is distinct from c1.v
    group by 1
)
select pairs.match_id, first_file, current_file, result_changed, coalesce(diff.n, 0)::int as players_changed
from pairs left join diff using (match_id)
where result_changed or coalesce(diff.n, 0) > 0
