"""Live play sessions are the same however the topic arrives."""

from __future__ import annotations

import json
from matchlake.streaming.sessions import joined
from tests.helpers import rows


def test_a_late_match_joins_two_sessions(spark):
    # Made-up matches as (account, start, end, matches, wins).
    first, last, late = (7, 0, 1000, 1, 1), (7, 4000, 5000, 1, 0), (7, 2500, 3000, 1, 1)
    sessions = lambda *m: rows(joined(spark.createDataFrame(m, "a long, start long, end long, matches long, wins long"), ["a"], 1800).collect())
    assert sessions(last, first) == [(7, 1, 0, 1000, 1, 1), (7, 2, 4000, 5000, 1, 0)]
    assert sessions(last, first, late) == [(7, 1, 0, 5000, 3, 2)]
