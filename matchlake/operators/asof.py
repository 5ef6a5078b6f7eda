"""As-of join: what was known about a key at a moment in its history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIECE_SECONDS = 86_400


def totals_as_of(facts: DataFrame, questions: DataFrame, keys: list[str], sums: list[str], latest: list[str] | None = None) -> DataFrame:
    """``questions`` with the totals over all facts of the same key up to each question's time.

    Both tables have the ``keys`` and ``at``, a time in whole seconds.  A fact of
    the very same second counts.  ``sums`` are added up (0 where there is no
    fact), and of the columns in ``latest`` the greatest value is taken (NULL
    where there is none).  NULL keys are a key of their own; rows without a time
    are left out.

    Facts and questions are sorted together instead of being paired.  That is
    done for each key and day, and the totals of the key's earlier days are added
    afterwards, so the whole history of a very busy key is never sorted in one task.
    """
    latest = latest or []
    asked = [c for c in questions.columns if c not in (*keys, "at")]
    rows = (facts.select(*keys, "at", *sums, *latest)
            .unionByName(questions.withColumn("_is_question", F.lit(True)), allowMissingColumns=True)
            .where("at IS NOT NULL").withColumn("_piece", F.floor(F.col("at") / PIECE_SECONDS)))
    totals = {**{c: F.sum(c) for c in sums}, **{c: F.max(c) for c in latest}}
    until_now = Window.partitionBy(*keys, "_piece").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = rows.select(*keys, "_piece", "at", *asked, "_is_question", *(t.over(until_now).alias(c) for c, t in totals.items()))
    earlier = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(*keys, "_piece").agg(*(t.alias(c) for c, t in totals.items()))
              .select(*(F.col(k).alias(f"_of_{k}") for k in (*keys, "_piece")),
                      *(t.over(earlier).alias(f"_before_{c}") for c, t in totals.items())))
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in (*keys, "_piece")]
    return within.where("_is_question").join(before, same).select(
        *keys, "at", *asked,
        *((F.coalesce(c, F.lit(0)) + F.coalesce(f"_before_{c}", F.lit(0))).alias(c) for c in sums),
        *(F.greatest(c, f"_before_{c}").alias(c) for c in latest))
