"""Item-set mining: in-row pair generation, frequent itemsets and association rules.

Frequent itemsets use Spark ML's parallel FP-growth, which counts items,
builds conditional trees per item group on the executors and never gathers
the transactions in one place.  Rules are derived from the itemsets with joins.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unordered_pairs(arr: Column, make: Callable[[Column, Column], Column]) -> Column:
    """All (x, y) with x before y in ``arr``, built by ``make`` (inside the row, no shuffle)."""
    return F.flatten(F.transform(
        arr,
        lambda x, i: F.transform(F.slice(arr, i + 2, F.greatest(F.size(arr) - i - 1, F.lit(0))),
                                 lambda y: make(x, y)),
    ))


def frequent_itemsets(transactions: DataFrame, items_col: str, min_support: float,
                      num_partitions: int | None = None) -> DataFrame:
    """(items ascending array<int>, freq) for every set in >= ceil(min_support * N) transactions.

    N counts every transaction, empty ones included; each transaction's items
    must be distinct.
    """
    from pyspark.ml.fpm import FPGrowth

    fp = FPGrowth(itemsCol=items_col, minSupport=min_support, minConfidence=1.0)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    model = fp.fit(transactions.select(F.coalesce(F.col(items_col), F.array().cast("array<int>")).alias(items_col)))
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("freq"))


def min_count(min_support: float, n: int) -> int:
    return int(math.ceil(min_support * n))


def association_rules(freq: DataFrame, n: int, min_confidence: float) -> DataFrame:
    """Rules X -> y for each frequent F with |F| >= 2 and y in F, X = F minus y.

    confidence = freq(F) / freq(X); support = freq(F) / N;
    lift = confidence / (freq({y}) / N).  Every subset of a frequent set is
    frequent, so both lookups always find their set.
    """
    big = freq.where(F.size("items") >= 2).select(
        F.col("items").alias("f_items"), F.col("freq").alias("f_freq"), F.explode("items").alias("consequent"))
    big = big.withColumn("antecedent", F.array_remove("f_items", F.col("consequent")))
    ante = freq.select(F.col("items").alias("antecedent"), F.col("freq").alias("x_freq"))
    single = freq.where(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("freq").alias("y_freq"))
    r = big.join(ante, "antecedent").join(single, "consequent")
    conf = F.col("f_freq") / F.col("x_freq")
    out = r.select(
        "antecedent", "consequent", conf.alias("confidence"),
        (F.col("f_freq") / F.lit(float(n))).alias("support"),
        (conf / (F.col("y_freq") / F.lit(float(n)))).alias("lift"),
    )
    return out.where(F.col("confidence") >= min_confidence)
