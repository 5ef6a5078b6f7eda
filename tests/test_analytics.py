"""Jobs without reference SQL, checked against brute force, laws or held-out accuracy."""

from __future__ import annotations

import math
import json
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlake.plans import approx, changes, details, listings, models, pairs
from tests.helpers import duck

PLAYERS_SQL = """
with usable as (
    select * from match_details where result is not null and result.match_id is not null and result.error is null
), cur as (
    select * from usable
    qualify row_number() over (partition by result.match_id order by fetched_at desc, file_name desc) = 1
)
select result.match_id as match_id, result.start_time as start_time, result.radiant_win as radiant_win,
       unnest(result.players) as p from cur
"""
SLOTS = ["item_0", "item_1", "item_2", "item_3", "item_4", "item_5", "backpack_0", "backpack_1", "backpack_2",
         "item_neutral"]


@pytest.fixture(scope="module")
def sf01(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def players(sf01):
    out = []
    for match_id, start, rw, p in duck(sf01).sql(PLAYERS_SQL).fetchall():
        out.append(dict(p, match_id=match_id, start_time=start, radiant_win=rw))
    return out


def _item_set(p):
    return tuple(sorted({p[s] for s in SLOTS if p[s] not in (None, 0)}))


def test_frequent_item_builds_equal_exhaustive_counting(spark, sf01, players):
    sets = [frozenset(_item_set(p)) for p in players]
    need = math.ceil(0.01 * len(sets))
    expected = {}
    level = {frozenset([i]) for s in sets for i in s}
    while level:
        counts = {c: sum(1 for s in sets if c <= s) for c in level}
        frequent = {c: n for c, n in counts.items() if n >= need}
        expected.update(frequent)
        level = {a | b for a in frequent for b in frequent if len(a | b) == len(a) + 1}
    got = {frozenset(r["items"]): r["freq"] for r in pairs.frequent_item_builds(spark, sf01).collect()}
    assert got == expected
    for s, f in got.items():
        for sub in (s - {x} for x in s):
            if sub:
                assert got[sub] >= f


def test_association_rules_follow_from_itemsets(spark, sf01, players):
    n = len(players)
    freq = {tuple(r["items"]): r["freq"] for r in pairs.frequent_item_builds(spark, sf01).collect()}
    expected = {}
    for items, f in freq.items():
        if len(items) < 2:
            continue
        for y in items:
            x = tuple(i for i in items if i != y)
            conf = f / freq[x]
            if conf >= 0.3:
                expected[(x, y)] = (round(conf, 9), round(f / n, 9), round(conf / (freq[(y,)] / n), 9))
    got = {(tuple(r.antecedent), r.consequent): (round(r.confidence, 9), round(r.support, 9), round(r.lift, 9))
           for r in pairs.item_association_rules(spark, sf01).collect()}
    assert got == expected


def test_hero_counter_pagerank_equals_power_iteration(spark, sf01):
    m = pairs.hero_matchups(spark, sf01).collect()
    nodes = sorted({r.hero_id for r in m})
    idx = {h: i for i, h in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for r in m:
        if r.wins > 0:
            w[idx[r.hero_id], idx[r.opponent_id]] += r.wins  # edge opponent -> hero
    out = w.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(10_000):
        flow = w @ np.where(out > 0, r / np.where(out > 0, out, 1), 0)
        new = 0.85 * flow + (0.85 * r[out == 0].sum() + 0.15) / n
        done = np.abs(new - r).sum() < 1e-12
        r = new
        if done:
            break
    got = {row.hero_id: row for row in pairs.hero_counter_pagerank(spark, sf01).collect()}
    assert abs(sum(g.rank_value for g in got.values()) - 1.0) < 1e-9
    for h in nodes:
        assert abs(got[h].rank_value - r[idx[h]]) < 1e-9
    order = sorted(nodes, key=lambda h: (-got[h].rank_value, h))
    assert [got[h].position for h in order] == list(range(1, n + 1))


def _identified(players):
    return [p for p in players if p["account_id"] is not None and p["account_id"] != 4294967295]


def _rank_ok(values, reported, q, tol_frac):
    values = sorted(values)
    n = len(values)
    target = max(1, math.ceil(q * n))
    lo = values.index(reported) + 1
    hi = n - values[::-1].index(reported)
    slack = tol_frac * n
    return lo - slack <= target <= hi + slack


def test_approx_gpm_quantiles_respect_rank_bound(spark, sf01, players):
    by_hero = defaultdict(list)
    for p in players:
        if p["hero_id"] is not None and p["gold_per_min"] is not None:
            by_hero[p["hero_id"]].append(p["gold_per_min"])
    for r in approx.approx_gpm_quantiles_by_hero(spark, sf01).collect():
        vals = by_hero[r.hero_id]
        assert r.picks == len(vals)
        for q, v in ((0.25, r.gpm_p25), (0.5, r.gpm_p50), (0.75, r.gpm_p75)):
            assert _rank_ok(vals, v, q, 0.01)


def test_approx_daily_distinct_accounts_within_bound(spark, sf01, players):
    import datetime as dt
    exact = defaultdict(set)
    rows = Counter()
    for p in _identified(players):
        if p["start_time"] is None:
            continue
        d = dt.datetime.fromtimestamp(p["start_time"], dt.timezone.utc).date()
        exact[d].add(p["account_id"])
        rows[d] += 1
    got = approx.approx_daily_distinct_accounts(spark, sf01).collect()
    assert {r.day for r in got} == set(exact)
    for r in got:
        n = len(exact[r.day])
        assert r.player_rows == rows[r.day]
        assert (r.accounts_approx == n) if n < 100 else abs(r.accounts_approx - n) <= 0.05 * n


def test_approx_top_items_within_bound(spark, sf01, players):
    uses = Counter(p[s] for p in players for s in SLOTS if p[s] not in (None, 0))
    total = sum(uses.values())
    got = approx.approx_top_items(spark, sf01).collect()
    assert [r["rank"] for r in got] == list(range(1, 21))
    for r in got:
        assert abs(r.uses_approx - uses[r.item_id]) <= 0.001 * total
    kth = sorted(uses.values(), reverse=True)[19]
    must = {i for i, c in uses.items() if c > kth + 0.002 * total}
    assert must <= {r.item_id for r in got}


def test_capture_lag_quantiles_respect_rank_bound(spark, sf01):
    lags = defaultdict(list)
    for (v,) in duck(sf01).sql("select decode(value) from player_changes where try(decode(value)) is not null").fetchall():
        try:
            pay = json.loads(v)["payload"]
            lag, src = pay["ts_ms"] - pay["source"]["ts_ms"], pay["source"]["ts_ms"]
        except (ValueError, KeyError, TypeError):
            continue
        import datetime as dt
        lags[dt.datetime.fromtimestamp(src / 1000, dt.timezone.utc).date()].append(lag)
    for r in changes.capture_lag_quantiles_approx(spark, sf01).collect():
        assert r.messages == len(lags[r.day])
        for q, v in ((0.5, r.p50_lag_ms), (0.9, r.p90_lag_ms), (0.99, r.p99_lag_ms)):
            assert _rank_ok(lags[r.day], v, q, 0.01)


def test_staging_change_capture_turns_snapshot_into_documents(spark, sf01):
    new = Counter(tuple(r) for r in details.staging_rows(spark.read.parquet(f"{sf01}/match_details.parquet")).collect())
    old = Counter(tuple(r) for r in spark.read.parquet(f"{sf01}/staged_players.parquet").collect())
    events = details.staging_change_capture(spark, sf01).collect()
    bag = Counter(old)
    for e in events:
        row = tuple(e)[1:]
        bag[row] += 1 if e.op == "c" else -1
        assert bag[row] >= 0
    assert +bag == +new


def test_listing_roster_consistency_brute_force(spark, sf01):
    con = duck(sf01)
    listings_rows = con.sql("select file_name, polled_at, body from match_listings where http_status = 200").fetchall()
    latest = {}
    for file_name, polled_at, body in listings_rows:
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, dict) or (doc.get("result") or {}).get("status") != 1:
            continue
        for i, m in enumerate(doc["result"].get("matches") or []):
            if m.get("match_id") is None:
                continue
            k = (polled_at, file_name, -i)
            if m["match_id"] not in latest or k > latest[m["match_id"]][0]:
                latest[m["match_id"]] = (k, m.get("players") or [])
    detail = {m: ps or [] for m, ps in con.sql(
        "with u as (select * from match_details where result is not null and result.match_id is not null and "
        "result.error is null) select result.match_id, result.players from u qualify row_number() over "
        "(partition by result.match_id order by fetched_at desc, file_name desc) = 1").fetchall()}

    def first(ps):
        out = {}
        for p in ps:
            out.setdefault(p.get("player_slot"), (p.get("account_id"), p.get("hero_id")))
        return out

    expected = {}
    for m, (_, lp) in latest.items():
        if m in detail:
            a, b = first(lp), first(detail[m])
            bad = sum(1 for s in set(a) | set(b) if a.get(s, "missing") != b.get(s, "missing"))
            expected[m] = (len(lp), len(detail[m]), bad)
    got = {r.match_id: (r.listed_players, r.detail_players, r.mismatched_slots)
           for r in listings.listing_roster_consistency(spark, sf01).collect()}
    assert got == expected


def test_sample_schema_inference_sees_the_after_image(spark, sf01):
    fields = {r.field: r for r in changes.sample_schema_inference(spark, sf01).collect()}
    assert "payload.after.match_id" in fields and fields["payload.after.match_id"].agrees
    assert "payload.source.ts_ms" in fields


def test_win_probability_model_held_out_quality(spark, data_root):
    from pyspark.ml.functions import vector_to_array

    tables = f"{data_root}/sf0.1"
    scored = models.win_probability_model(spark, tables)
    assert scored.where((F.col("p_radiant_win") < 0) | (F.col("p_radiant_win") > 1)).count() == 0
    players = models.current_players(spark, tables)
    max_hero = players.agg(F.max("hero_id")).first()[0]
    feats = models.hero_pick_features(players, max_hero + 1)
    docs = models.current_docs(spark, tables).select("match_id", F.col("result.radiant_win").alias("rw"))
    data = docs.join(feats, "match_id").where(F.col("rw").isNotNull()).withColumn("label", F.col("rw").cast("double"))
    assert data.count() >= 4000
    # Every match id in the tables is a multiple of 100, so the fold is taken
    # from a hash of the id rather than from the id's last digit.
    fold = F.pmod(F.xxhash64("match_id"), F.lit(5))
    train, test = data.where(fold != 0), data.where(fold == 0)
    model = models.fit_win_model(train)
    pred = model.transform(test).select("label", vector_to_array("probability")[1].alias("p")).collect()
    y = np.array([r.label for r in pred])
    p = np.clip(np.array([r.p for r in pred]), 1e-12, 1 - 1e-12)
    logloss = float(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))
    order = np.argsort(p)
    ranks = np.empty(len(p))
    ranks[order] = np.arange(1, len(p) + 1)
    pos = y == 1
    auc = (ranks[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())
    assert auc >= 0.60 and logloss < 0.69, (auc, logloss)


def test_item_build_clusters_cover_every_player(spark, sf01, players):
    got = models.item_build_clusters(spark, sf01).collect()
    assert sum(r.players for r in got) == len(players)
    assert abs(sum(r.share for r in got) - 1.0) < 1e-9
