"""A single very active key: results must equal brute force when work is split by day."""

from __future__ import annotations

import json
import random
from datetime import datetime, timezone

from matchlake.plans import changes
from matchlake.schemas import DETAIL_TABLE_SCHEMA, STAGING_COLUMNS, TOPIC_SCHEMA

PLAYER_KEYS = [f.name for f in DETAIL_TABLE_SCHEMA["result"].dataType["players"].dataType.elementType.fields]


def _player(account, slot):
    p = dict.fromkeys(PLAYER_KEYS)
    p.update(account_id=account, player_slot=slot, hero_id=1)
    return p


def _details_rows(matches):
    rows = []
    for mid, start, duration, rw, accounts_ in matches:
        result = dict.fromkeys(DETAIL_TABLE_SCHEMA["result"].dataType.names)
        result.update(match_id=mid, start_time=start, duration=duration, radiant_win=rw,
                      players=[_player(a, s) for a, s in accounts_])
        rows.append((f"f{mid}", datetime.fromtimestamp(start + 7200, timezone.utc), result))
    return rows


def _envelope(op, before, after, src_ms, ts_ms):
    def img(r):
        if r is None:
            return None
        d = dict(zip(STAGING_COLUMNS, r))
        d["radiant_win"] = None if d["radiant_win"] is None else int(d["radiant_win"])
        return d
    return json.dumps({"payload": {"before": img(before), "after": img(after), "op": op, "ts_ms": ts_ms,
                                   "source": {"ts_ms": src_ms}}}).encode()


def test_history_of_a_very_active_key_equals_brute_force(spark, tmp_path):
    # Made-up change feed: one (match, slot) key changes 500 times over many days.
    rnd = random.Random(9)
    src = 1_861_900_000_000
    values, events = [], []
    prev = None
    for i in range(500):
        row = dict.fromkeys(STAGING_COLUMNS)
        row.update(match_id=7, player_slot=3, hero_id=i, radiant_win=i % 2 == 0)
        row = tuple(row[c] for c in STAGING_COLUMNS)
        op = "r" if prev is None else rnd.choice("uuc")
        src += rnd.choice([0, 1000, 3_600_000, 86_400_000, 200_000_000])
        values.append(_envelope(op, prev if op == "u" else None, row, src, src + 5))
        events.append((src, src + 5, i, op, row))
        prev = row
    base = datetime(2029, 1, 1, tzinfo=timezone.utc)
    rows = [("t", 0, i, base, 0, None, v) for i, v in enumerate(values)]
    (tmp_path / "tables").mkdir()
    spark.createDataFrame(rows, TOPIC_SCHEMA).write.parquet(str(tmp_path / "tables" / "player_changes.parquet"))
    events.sort(key=lambda e: (e[0], e[1], e[2]))
    expected = []
    for k, (s, _, _, op, row) in enumerate(events):
        nxt = events[k + 1][0] if k + 1 < len(events) else None
        expected.append((s, nxt, op, dict(zip(STAGING_COLUMNS, row))["hero_id"]))

    def ms(ts):
        return None if ts is None else int(ts.replace(tzinfo=timezone.utc).timestamp() * 1000)

    def order(e):
        return (e[0], e[1] is None, e[1] or 0, e[2], e[3])

    got = [(ms(r.valid_from), ms(r.valid_to), r.op, r.hero_id)
           for r in changes.cdc_row_history(spark, str(tmp_path / "tables")).collect()]
    assert sorted(got, key=order) == sorted(expected, key=order)
