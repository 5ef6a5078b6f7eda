"""Pair statistics: hero synergy and matchups, item co-occurrence, itemsets, PageRank.

Pairs are never enumerated over raw rows of a group.  Player rows are first
reduced to (match, side, hero) counts, so a pair's weight is the product of two
counts and the pairs formed per match are bounded by its distinct heroes, not
by its roster.  Player rows come from current documents, which are already
hash-partitioned by match id; grouping by (match, ...) therefore reuses that
partitioning and the pairs are formed inside each row without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.functions.columns import item_id_set
from matchlake.operators.graph import pagerank
from matchlake.operators.itemsets import association_rules, frequent_itemsets, unordered_pairs
from matchlake.operators.tables import written
from matchlake.plans.common import current_players


def _side_heroes(spark: SparkSession, base_dir: str) -> DataFrame:
    """(match_id, side, hero_id, n, radiant_win) for rows with a side and a hero."""
    p = current_players(spark, base_dir).where(F.col("side").isNotNull() & F.col("hero_id").isNotNull())
    return p.groupBy("match_id", "side", "hero_id").agg(
        F.count(F.lit(1)).alias("n"), F.first("radiant_win", ignorenulls=True).alias("radiant_win"))


def _side_won(side_col: F.Column, radiant_win: F.Column) -> F.Column:
    return F.when(side_col == 0, radiant_win).when(side_col == 1, ~radiant_win)


def hero_pair_synergy(spark: SparkSession, base_dir: str, min_games: int = 1) -> DataFrame:
    """Games and wins of each unordered pair of different heroes on the same side."""
    sh = _side_heroes(spark, base_dir)
    per_side = sh.groupBy("match_id", "side").agg(
        F.array_sort(F.collect_list(F.struct("hero_id", "n"))).alias("h"),
        F.first("radiant_win", ignorenulls=True).alias("radiant_win"))
    pairs = per_side.select(
        _side_won(F.col("side"), F.col("radiant_win")).alias("won"),
        F.inline(unordered_pairs(F.col("h"), lambda x, y: F.struct(
            x["hero_id"].alias("hero_a"), y["hero_id"].alias("hero_b"), (x["n"] * y["n"]).alias("w")))),
    )
    out = pairs.groupBy("hero_a", "hero_b").agg(
        F.sum("w").alias("games"),
        F.sum(F.when(F.col("won"), F.col("w")).otherwise(0)).alias("wins"),
        F.sum(F.when(F.col("won").isNotNull(), F.col("w")).otherwise(0)).alias("_known"),
    )
    return out.where(F.col("games") >= min_games).select(
        "hero_a", "hero_b", F.col("games").cast("bigint").alias("games"), F.col("wins").cast("bigint").alias("wins"),
        (F.col("wins") / F.nullif(F.col("_known"), F.lit(0))).alias("win_rate"))


def hero_matchups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Games and wins of each hero against each hero on the opposing side (ordered pairs)."""
    sh = _side_heroes(spark, base_dir)
    per_match = sh.groupBy("match_id").agg(
        F.collect_list(F.when(F.col("side") == 0, F.struct("hero_id", "n"))).alias("a"),
        F.collect_list(F.when(F.col("side") == 1, F.struct("hero_id", "n"))).alias("b"),
        F.first("radiant_win", ignorenulls=True).alias("radiant_win"))

    def cross(xs: str, ys: str, won: F.Column) -> F.Column:
        return F.flatten(F.transform(F.col(xs), lambda x: F.transform(F.col(ys), lambda y: F.struct(
            x["hero_id"].alias("hero_id"), y["hero_id"].alias("opponent_id"),
            (x["n"] * y["n"]).alias("w"), won.alias("won")))))

    rw = F.col("radiant_win")
    pairs = per_match.select(F.inline(F.concat(cross("a", "b", rw), cross("b", "a", ~rw))))
    out = pairs.groupBy("hero_id", "opponent_id").agg(
        F.sum("w").alias("games"),
        F.sum(F.when(F.col("won"), F.col("w")).otherwise(0)).alias("wins"),
        F.sum(F.when(F.col("won").isNotNull(), F.col("w")).otherwise(0)).alias("_known"),
    )
    return out.select(
        "hero_id", "opponent_id", F.col("games").cast("bigint").alias("games"),
        F.col("wins").cast("bigint").alias("wins"),
        (F.col("wins") / F.nullif(F.col("_known"), F.lit(0))).alias("win_rate"))


def _item_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_players(spark, base_dir).select(item_id_set().alias("items"))


def item_pair_cooccurrence(spark: SparkSession, base_dir: str, min_carriers: int = 20) -> DataFrame:
    """Pairs of items carried together, with the number of players carrying both.

    Identical item sets are counted once first (partial aggregation), so
    common builds expand into pairs once, with a weight.
    """
    sets = _item_sets(spark, base_dir).groupBy("items").agg(F.count(F.lit(1)).alias("n"))
    pairs = sets.select("n", F.inline(unordered_pairs(F.col("items"), lambda x, y: F.struct(
        x.alias("item_a"), y.alias("item_b")))))
    out = pairs.groupBy("item_a", "item_b").agg(F.sum("n").alias("carriers"))
    return out.where(F.col("carriers") >= min_carriers)


def frequent_item_builds(spark: SparkSession, base_dir: str, min_support: float = 0.01) -> DataFrame:
    """Item sets contained in at least ceil(min_support * N) players' item sets (N counts empty sets)."""
    return frequent_itemsets(_item_sets(spark, base_dir), "items", min_support)


def item_association_rules(spark: SparkSession, base_dir: str, min_support: float = 0.01,
                           min_confidence: float = 0.3) -> DataFrame:
    """Rules X -> y between frequent item sets, with confidence, support and lift."""
    sets = _item_sets(spark, base_dir)
    freq = written(frequent_itemsets(sets, "items", min_support), "frequent_itemsets")
    return association_rules(freq, sets.count(), min_confidence)


def hero_counter_pagerank(spark: SparkSession, base_dir: str, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank over the who-beats-whom graph: an edge y -> x weighted by x's wins against y."""
    m = hero_matchups(spark, base_dir).persist()
    nodes = m.select(F.col("hero_id").alias("id")).distinct()
    edges = m.where(F.col("wins") > 0).select(
        F.col("opponent_id").alias("src"), F.col("hero_id").alias("dst"), F.col("wins").cast("double").alias("weight"))
    ranks = pagerank(spark, nodes, edges, damping=damping, tol=tol)
    m.unpersist()
    w = F.row_number().over(Window.orderBy(F.col("rank_value").desc(), F.col("id").asc()))
    return ranks.select(F.col("id").alias("hero_id"), "rank_value", w.cast("int").alias("position"))
