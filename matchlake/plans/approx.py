"""Approximate dashboard statistics from mergeable sketches.

Each sketch is built per task and merged, so one pass over the data suffices
and the state per group is bounded no matter how many rows the group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.functions.columns import is_identified
from matchlake.operators.tables import written
from matchlake.plans.common import current_players
from matchlake.schemas import ITEM_SLOTS


def approx_daily_distinct_accounts(spark: SparkSession, base_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct identified accounts per UTC day (HyperLogLog sketch, exact for small days).

    With ``lg_k`` = 14 the relative standard error is about 0.8%; while a day
    holds few accounts the sketch stores them as a list and counts exactly.
    """
    p = current_players(spark, base_dir).where(F.col("day").isNotNull() & is_identified("account_id"))
    return p.groupBy("day").agg(
        F.count(F.lit(1)).alias("player_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("account_id", lg_k)).alias("accounts_approx"),
    )


def daily_account_sketches(players: DataFrame, lg_k: int = 14) -> DataFrame:
    """(day, accounts): a theta sketch of the identified accounts that played on each UTC day.

    Sketches can be stored, merged and intersected.  One takes at most about
    16 bytes times two to the ``lg_k``, and is exact up to two to the ``lg_k`` accounts.
    """
    return (players.where(F.col("day").isNotNull() & is_identified("account_id"))
            .groupBy("day").agg(F.theta_sketch_agg("account_id", lg_k).alias("accounts")))


def accounts_in_ranges(sketches: DataFrame, ranges: DataFrame, lg_k: int = 14) -> DataFrame:
    """``ranges`` with ``accounts``, the merged sketch of all days from ``first_day`` to ``last_day``.

    An account that played on several of the days counts once.  Ranges without
    any stored day are left out.
    """
    days = ranges.withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    return days.join(sketches, "day").groupBy(*ranges.columns).agg(F.theta_union_agg("accounts", lg_k).alias("accounts"))


def rolling_active_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts active over the 1, 7 and 30 days up to each day, and how many of the week's were there the week before.

    All figures come from one small sketch per day; player rows are read once.
    With the default sketches the standard error is below 1% of the accounts in
    the days concerned, and there is none up to 16,384 accounts.
    """
    sketches = written(daily_account_sketches(current_players(spark, base_dir)), "daily-accounts")
    spans = {"today": (0, 0), "week": (6, 0), "month": (29, 0), "week_before": (13, 7)}
    ranges = sketches.select(F.col("day").alias("of_day"), F.inline(F.array(*(
        F.struct(F.lit(name).alias("span"), F.date_sub("day", first).alias("first_day"), F.date_sub("day", last).alias("last_day"))
        for name, (first, last) in spans.items()))))
    merged = accounts_in_ranges(sketches, ranges).groupBy(F.col("of_day").alias("day")).agg(
        *(F.max(F.when(F.col("span") == name, F.col("accounts"))).alias(name) for name in spans))
    return merged.select(
        "day", *(F.theta_sketch_estimate(span).alias(c) for span, c in (("today", "accounts_1d"), ("week", "accounts_7d"), ("month", "accounts_30d"))),
        F.coalesce(F.theta_sketch_estimate(F.theta_intersection("week", "week_before")), F.lit(0)).alias("retained_7d"))


def approx_gpm_quantiles_by_hero(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of gold per minute per hero (rank error at most picks / accuracy)."""
    p = current_players(spark, base_dir).where(F.col("hero_id").isNotNull() & F.col("gold_per_min").isNotNull())
    q = F.percentile_approx("gold_per_min", [0.25, 0.5, 0.75], accuracy)
    return p.groupBy("hero_id").agg(F.count(F.lit(1)).alias("picks"), q.alias("_q")).select(
        "hero_id", "picks",
        F.col("_q")[0].cast("int").alias("gpm_p25"),
        F.col("_q")[1].cast("int").alias("gpm_p50"),
        F.col("_q")[2].cast("int").alias("gpm_p75"),
    )


def approx_top_items(spark: SparkSession, base_dir: str, k: int = 20, max_tracked: int = 10_000) -> DataFrame:
    """The ``k`` most used items over all slots from one frequent-items sketch.

    The sketch tracks at most ``max_tracked`` items; its count error is below
    3.5 / max_tracked of all slot uses (0.035% with the default).
    """
    p = current_players(spark, base_dir)
    uses = p.select(F.explode(F.array(*[F.col(c) for c in ITEM_SLOTS])).alias("item_id")).where(
        F.col("item_id").isNotNull() & (F.col("item_id") != 0))
    top = uses.agg(F.expr(f"approx_top_k(item_id, {int(k)}, {int(max_tracked)})").alias("t"))
    rows = top.select(F.inline("t")).select(F.col("item").cast("int").alias("item_id"),
                                            F.col("count").cast("bigint").alias("uses_approx"))
    w = Window.orderBy(F.col("uses_approx").desc(), F.col("item_id").asc())
    return rows.select(F.row_number().over(w).cast("int").alias("rank"), "item_id", "uses_approx")
