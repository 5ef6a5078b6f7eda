"""Building blocks on small rows built here, including odd ones (NULLs, repeats, bad JSON)."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

import pytest

from matchlake.functions.columns import as_set, item_id_set, pack_array, player_outcome, strip_marker, utc_date
from matchlake.operators import cdc
from matchlake.operators.changes import encode_envelopes
from matchlake.operators.lookup import (DuplicateCatalogId, catalog_to_map, literal_map, multi_lookup_join,
                                        multi_map_lookup)
from matchlake.operators.tables import keyed_upsert, precombine
from matchlake.schemas import ITEM_SLOTS, STAGING_COLUMNS, STAGING_SCHEMA, TOPIC_SCHEMA
from matchlake.sources.changes import decode_messages, decoded_events


def test_player_outcome_every_slot_and_result(spark):
    slots = [0, 4, 10, 128, 132, None]
    results = [True, False, None]
    df = spark.createDataFrame([(s, r) for s in slots for r in results], "slot int, rw boolean")
    got = {(r.slot, r.rw): r.win for r in df.select("slot", "rw", player_outcome("slot", "rw").alias("win")).collect()}
    for s in slots:
        for r in results:
            if s is None or s == 10 or r is None:
                expected = None
            else:
                expected = r if s < 10 else (not r)
            assert got[(s, r)] == expected, (s, r)


def test_player_outcome_can_treat_unknown_as_loss_of_first_side(spark):
    df = spark.createDataFrame([(0, None), (130, None)], "slot int, rw boolean")
    got = [r.w for r in df.select(player_outcome("slot", "rw", null_as=False).alias("w")).orderBy("slot").collect()]
    assert got == [False, True]


def test_strip_marker_removes_every_occurrence(spark):
    df = spark.createDataFrame([("item_recipe_item_blade",), ("npc_hero_x",), ("no marker",), ("mid_item_dle",)], "n string")
    got = [r.s for r in df.select(strip_marker("n", "item_").alias("s")).collect()]
    assert got == ["recipe_blade", "npc_hero_x", "no marker", "mid_dle"]


def test_utc_dates_either_side_of_midnight_and_year_end(spark):
    secs = [1861919999, 1861920000, 1861833599]  # 2028-12-31 23:59:59, 2029-01-01 00:00:00, 2028-12-30 23:59:59
    df = spark.createDataFrame([(s,) for s in secs], "s bigint")
    got = [r.d for r in df.select(utc_date("s").alias("d")).collect()]
    assert got == [dt.date(2028, 12, 31), dt.date(2029, 1, 1), dt.date(2028, 12, 30)]


def test_items_array_keeps_nulls_and_repeats_set_does_not(spark):
    df = spark.createDataFrame([("b", "a", None, "b"), (None, None, None, None)], "x string, y string, z string, w string")
    r = df.select(pack_array(["x", "y", "z", "w"]).alias("a")).select("a", as_set("a").alias("s")).collect()
    assert r[0].a == ["b", "a", None, "b"] and r[0].s == ["a", "b"]
    assert r[1].s == []


def test_item_id_set_ignores_empty_slots(spark):
    vals = [5, 0, None, 5, 7, 0, 0, 0, 3, None]
    df = spark.createDataFrame([tuple(vals)], ", ".join(f"{c} int" for c in ITEM_SLOTS))
    assert df.select(item_id_set().alias("s")).first().s == [3, 5, 7]


def test_join_lookup_equals_map_lookup(spark):
    dim = spark.createDataFrame([(1, "one"), (2, "two"), (3, "three")], "id int, name string")
    fact = spark.createDataFrame([(1, 2), (0, None), (9, 3)], "a int, b int")
    joined = multi_lookup_join(fact, dim, {"a": "a", "b": "b"}).orderBy("a").collect()
    mapping = literal_map([(1, "one"), (2, "two"), (3, "three")])
    mapped = multi_map_lookup(fact, mapping, {"a": "a", "b": "b"}).orderBy("a").collect()
    assert sorted(map(tuple, joined), key=str) == sorted(map(tuple, mapped), key=str)
    assert sorted(map(tuple, joined), key=str) == sorted([("one", "two"), (None, None), (None, "three")], key=str)


def test_duplicate_catalog_id_is_rejected(spark):
    dim = spark.createDataFrame([(1, "one"), (1, "uno")], "id int, name string")
    fact = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(DuplicateCatalogId):
        multi_lookup_join(fact, dim, {"a": "a"})
    with pytest.raises(Exception):
        catalog_to_map(dim).collect()


def _envelope(op, before, after, src_ms=1000, ts_ms=1500):
    def img(r):
        if r is None:
            return None
        d = dict(zip(STAGING_COLUMNS, r))
        d["radiant_win"] = None if d["radiant_win"] is None else int(d["radiant_win"])
        return d
    return json.dumps({"schema": {"type": "struct"}, "payload": {
        "before": img(before), "after": img(after), "op": op, "ts_ms": ts_ms,
        "source": {"ts_ms": src_ms, "db": "x"}, "transaction": None}}).encode()


def _row(match_id, slot, hero=1, rw=True):
    r = [None] * 22
    d = dict(zip(STAGING_COLUMNS, r))
    d.update(match_id=match_id, player_slot=slot, hero_id=hero, radiant_win=rw, account_id=7)
    return tuple(d[c] for c in STAGING_COLUMNS)


def _topic(spark, values):
    now = dt.datetime(2029, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("t", 0, i, now + dt.timedelta(seconds=i), 0, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_decode_classifies_every_kind_of_message(spark):
    # Made-up messages for the test: an insert, a delete, a tombstone, truncated
    # JSON, JSON without a payload, a non-UTF-8 value and an extra field.
    extra = json.loads(_envelope("c", None, _row(5, 1)))
    extra["payload"]["after"]["rank_tier"] = 42
    values = [
        _envelope("c", None, _row(5, 1)),
        _envelope("d", _row(5, 1), None),
        None,
        _envelope("c", None, _row(5, 2))[:40],
        b'{"other": 1}',
        b"\xff\xfe{}",
        json.dumps(extra).encode(),
    ]
    got = [r.status for r in decode_messages(_topic(spark, values)).orderBy("offset").collect()]
    assert got == ["ok", "no_after", "tombstone", "malformed", "malformed", "malformed", "ok"]


def test_radiant_win_travels_as_integer(spark):
    ev = decoded_events(_topic(spark, [_envelope("c", None, _row(5, 1, rw=False)),
                                       _envelope("c", None, _row(5, 2, rw=True))])).orderBy("offset").collect()
    assert [e.after.radiant_win for e in ev] == [False, True]


def _simulate(events):
    """Apply change events one by one to a multiset (the definition of the replay)."""
    bag = Counter()
    for op, before, after in events:
        if op in ("u", "d") and before is not None and bag[before] > 0:
            bag[before] -= 1
        if op in ("r", "c", "u") and after is not None:
            bag[after] += 1
    return +bag


def test_multiset_replay_equals_step_by_step_simulation(spark):
    rnd = random.Random(3)
    pool = [_row(1, 0), _row(1, 1), _row(2, 0, hero=None), _row(2, 0, hero=None, rw=None)]
    events = []
    for i in range(400):
        op = rnd.choice("rcud")
        before = rnd.choice(pool) if op in "ud" else None
        after = rnd.choice(pool) if op in "rcu" else None
        events.append((op, before, after, 86_400_000 * (i // 37) + i, i))
    rows = [(op, b, a, src, ts, 0, i) for i, (op, b, a, src, ts) in enumerate(events)]
    schema = (f"op string, before struct<{', '.join(f'{f.name}: {f.dataType.simpleString()}' for f in STAGING_SCHEMA)}>, "
              f"after struct<{', '.join(f'{f.name}: {f.dataType.simpleString()}' for f in STAGING_SCHEMA)}>, "
              "source_ts_ms bigint, ts_ms bigint, partition int, offset bigint")
    df = spark.createDataFrame(rows, schema)
    got = Counter(tuple(r) for r in cdc.replay_multiset(df).collect())
    assert got == _simulate([(op, b, a) for op, b, a, _, _ in events])


def test_repeat_rows_splits_large_counts(spark):
    df = spark.createDataFrame([("a", 10), ("b", 1), ("c", 0), ("d", 7)], "k string, n long")
    got = Counter(r.k for r in cdc.repeat_rows(df, "n", chunk=3).collect())
    assert got == Counter({"a": 10, "b": 1, "d": 7})


def test_multiset_diff_applied_to_old_gives_new(spark):
    old = [_row(1, 0), _row(1, 0), _row(1, 1), _row(3, 4, hero=None)]
    new = [_row(1, 0), _row(1, 1), _row(1, 1), _row(2, 2), _row(3, 4, hero=None)]
    d = cdc.multiset_diff(spark.createDataFrame(new, STAGING_SCHEMA), spark.createDataFrame(old, STAGING_SCHEMA))
    bag = Counter(old)
    for r in d.collect():
        row = tuple(r[c] for c in STAGING_COLUMNS)
        bag[row] += 1 if r.op == "c" else -1
    assert +bag == Counter(new)
    assert cdc.multiset_diff(spark.createDataFrame(old, STAGING_SCHEMA),
                             spark.createDataFrame(old, STAGING_SCHEMA)).count() == 0


def test_encoded_envelopes_decode_to_their_events(spark):
    rows = [("c",) + _row(1, 0), ("d",) + _row(2, 129, rw=None), ("c",) + _row(3, 4, hero=None)]
    events = spark.createDataFrame(rows, "op string, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in STAGING_SCHEMA))
    topic = encode_envelopes(events, topic="t", partitions=2)
    back = decoded_events(topic).collect()
    got = sorted((e.op,) + tuple((e.after if e.op == "c" else e.before)[c] for c in STAGING_COLUMNS) for e in back)
    assert got == sorted(rows)
    offsets = sorted((r.partition, r.offset) for r in topic.collect())
    for p in {p for p, _ in offsets}:
        assert [o for q, o in offsets if q == p] == list(range(len([1 for q, _ in offsets if q == p])))


def test_precombine_keeps_latest_and_drops_null_keys(spark):
    df = spark.createDataFrame([(1, 1, 5, "a"), (1, 1, 9, "b"), (1, 2, 1, "c"), (None, 1, 10, "d")],
                               "k1 int, k2 int, o int, v string")
    got = sorted(tuple(r) for r in precombine(df, ["k1", "k2"], ["o"]).collect())
    assert got == [(1, 1, 9, "b"), (1, 2, 1, "c")]


def test_keyed_upsert_is_idempotent_and_leaves_other_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    schema = "k int, p int, o int, v string"
    keyed_upsert(spark, spark.createDataFrame([(1, 0, 1, "a"), (2, 1, 1, "b")], schema), path, ["k"], ["o"], ["p"])
    batch = spark.createDataFrame([(1, 0, 2, "a2"), (1, 0, 0, "old"), (3, 0, 1, "c")], schema)
    keyed_upsert(spark, batch, path, ["k"], ["o"], ["p"])
    once = sorted(tuple(r) for r in spark.read.parquet(path).select("k", "p", "o", "v").collect())
    keyed_upsert(spark, batch, path, ["k"], ["o"], ["p"])
    twice = sorted(tuple(r) for r in spark.read.parquet(path).select("k", "p", "o", "v").collect())
    assert once == twice == [(1, 0, 2, "a2"), (2, 1, 1, "b"), (3, 0, 1, "c")]


def test_declared_staging_types_are_not_widened():
    types = {f.name: f.dataType.simpleString() for f in STAGING_SCHEMA}
    assert types["player_slot"] == "int" and types["account_id"] == "bigint" and types["radiant_win"] == "boolean"


def test_zip_flatten_pads_short_arrays_and_keeps_empty_rows_when_outer(spark):
    from matchlake.operators.reshape import zip_flatten

    df = spark.createDataFrame([(1, [1, 2], ["a"]), (2, [], []), (3, None, None)], "m int, xs array<int>, ys array<string>")
    inner = sorted(tuple(r) for r in zip_flatten(df, {"m": "m"}, {"x": "xs", "y": "ys"}).collect())
    assert inner == [(1, 1, "a"), (1, 2, None)]
    outer = zip_flatten(df, {"m": "m"}, {"x": "xs", "y": "ys"}, outer=True).collect()
    assert sorted(r.m for r in outer) == [1, 1, 2, 3]


def test_widen_by_position_fills_missing_and_drops_extra(spark):
    from matchlake.operators.reshape import widen_by_position

    df = spark.createDataFrame([(1, [(5,), (6,), (7,)])], "m int, ps array<struct<h:int>>")
    r = widen_by_position(df, "ps", ["h"], n=2, keep={"m": "m"}).first()
    assert (r.m, r.p1_h, r.p2_h) == (1, 5, 6)
    r = widen_by_position(df, "ps", ["h"], n=4, keep={"m": "m"}).first()
    assert (r.p3_h, r.p4_h) == (7, None)


def test_conform_renames_orders_and_casts(spark):
    from pyspark.sql import types as T

    from matchlake.operators.reshape import conform

    df = spark.createDataFrame([(1, 0, "x")], "radiant_win int, slot int, extra string")
    target = T.StructType([T.StructField("player_slot", T.IntegerType()), T.StructField("win", T.BooleanType()),
                           T.StructField("hero", T.StringType())])
    r = conform(df, target, {"radiant_win": "win", "slot": "player_slot"}).first()
    assert tuple(r) == (0, True, None)


def test_dense_ids_are_dense_and_unique_for_wide_keys(spark):
    from matchlake.operators.graph import dense_ids

    keys = spark.createDataFrame([(2**40 + i * 7,) for i in range(500)] + [(-5,)], "k bigint")
    got = dense_ids(spark, keys, "k", "id", buckets=7).collect()
    assert sorted(r.id for r in got) == list(range(501))
    assert len({r.k for r in got}) == 501
