"""Totals as of a moment, and the form of players before a match, against brute force."""

from __future__ import annotations

import random

from matchlake.operators.asof import totals_as_of


def test_totals_as_of_equal_brute_force(spark):
    rng = random.Random(3)
    moment = lambda: rng.choice([None, 0, -5, 86_399, 86_400, rng.randint(0, 400_000)])
    facts = [(rng.choice([None, 1, 1, 1, 2]), moment(), rng.choice([None, 1, 5]), rng.randint(0, 99)) for _ in range(400)]
    questions = [(rng.choice([None, 1, 1, 2, 3]), moment(), i) for i in range(200)]
    got = totals_as_of(spark.createDataFrame(facts, "k int, at long, n long, top int"),
                       spark.createDataFrame(questions, "k int, at long, id int"), ["k"], ["n"], ["top"]).collect()
    want = {}
    for k, at, i in questions:
        if at is not None:
            past = [f for f in facts if f[0] == k and f[1] is not None and f[1] <= at]
            want[i] = (sum(f[2] or 0 for f in past), max((f[3] for f in past), default=None))
    assert len(got) == len(want) and {r.id: (r.n, r.top) for r in got} == want
