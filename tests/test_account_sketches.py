"""Merged daily sketches against exact counts, with more accounts than a sketch holds."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from matchlake.plans.approx import accounts_in_ranges, daily_account_sketches


def test_any_range_of_days_is_within_the_error(spark):
    first = datetime.date(2029, 1, 1)
    players = spark.range(400_000).select(
        F.pmod(F.xxhash64("id"), F.lit(90_000)).alias("account_id"),
        F.date_add(F.lit(first), F.pmod(F.hash("id"), F.lit(40)).cast("int")).alias("day"))
    rng = random.Random(2)
    spans = sorted({tuple(sorted(rng.choices(range(-3, 45), k=2))) for _ in range(12)} | {(-3, -1), (0, 39), (5, 5)})
    day = lambda n: first + datetime.timedelta(n)
    ranges = spark.createDataFrame([(day(a), day(b)) for a, b in spans], "first_day date, last_day date")
    got = accounts_in_ranges(daily_account_sketches(players), ranges).select(
        "first_day", "last_day", F.theta_sketch_estimate("accounts").alias("n")).collect()
    want = {(r.first_day, r.last_day): r.n for r in players.join(ranges, F.col("day").between(F.col("first_day"), F.col("last_day")))
            .groupBy("first_day", "last_day").agg(F.count_distinct("account_id").alias("n")).collect()}
    assert max(want.values()) > 80_000 and (day(-3), day(-1)) not in want
    assert {(r.first_day, r.last_day) for r in got} == set(want)
    assert all(abs(r.n - want[r.first_day, r.last_day]) <= 0.05 * want[r.first_day, r.last_day] for r in got)
