"""Dashboard tables computed from each match's current detail document.

Every job starts from the current document per match (latest usable fetch)
and, where it needs players, from that document's player rows.  All grouping is
done with partial (map-side) aggregation before the shuffle, so hot keys (one
day, one hero, one cluster) are pre-reduced in every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.functions.columns import epoch_to_timestamp, is_identified, item_id_set, safe_ratio, utc_date
from matchlake.operators.bootstrap import bootstrap_totals
from matchlake.operators.tables import written
from matchlake.plans.common import current_docs, current_players, hero_dimension, table, win_counts
from matchlake.schemas import ITEM_SLOTS, PLACEHOLDER_ACCOUNT, SIDE_THRESHOLD
from matchlake.sources.details import usable_details


def hero_daily_win_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Picks, wins and win rate per hero per UTC day of match start."""
    p = current_players(spark, base_dir)
    return p.groupBy("day", "hero_id").agg(*win_counts()).select("day", "hero_id", "picks", "wins", "win_rate")


def item_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slot uses, carriers, wins and win rate per item id across the ten slots."""
    p = current_players(spark, base_dir)
    ids = F.filter(F.array(*[F.col(c) for c in ITEM_SLOTS]), lambda x: x.isNotNull() & (x != 0))
    per_item = p.select(
        "win",
        F.inline(F.transform(F.array_distinct(ids),
                             lambda x: F.struct(x.alias("item_id"),
                                                F.size(F.filter(ids, lambda y: y == x)).alias("uses")))),
    )
    agg = per_item.groupBy("item_id").agg(
        F.sum("uses").alias("uses"),
        F.count(F.lit(1)).alias("carriers"),
        F.count_if("win").alias("wins"),
        (F.count_if("win") / F.nullif(F.count("win"), F.lit(0))).alias("win_rate"),
    )
    items = table(spark, base_dir, "item_catalog").select(F.col("id").alias("item_id"), "localized_name")
    return agg.join(items, "item_id", "left").select(
        "item_id", "localized_name", "uses", "carriers", "wins", "win_rate")


def daily_match_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches, mean duration and players per UTC day and lobby type, each match once."""
    d = current_docs(spark, base_dir, ["player_slot"])
    return d.groupBy(utc_date("result.start_time").alias("day"), F.col("result.lobby_type").alias("lobby_type")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg("result.duration").alias("avg_duration"),
        F.sum(F.coalesce(F.size("result.players"), F.lit(0))).cast("bigint").alias("players"),
    )


def duration_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches per five-minute duration bucket, with first-side wins and unknown results."""
    d = current_docs(spark, base_dir, ["player_slot"]).where(F.col("result.duration").isNotNull())
    bucket = (F.floor(F.col("result.duration") / 300) * 300).cast("int")
    return d.groupBy(bucket.alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("result.radiant_win")).alias("radiant_wins"),
        F.count_if(F.col("result.radiant_win").isNull()).alias("unknown_results"),
    )


def _roster_size() -> F.Column:
    return F.coalesce(F.size("result.players"), F.lit(0))


def _count_players(pred) -> F.Column:
    return F.coalesce(F.size(F.filter(F.col("result.players"), pred)), F.lit(0))


def anonymous_share_per_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per match: roster size, placeholder accounts, NULL accounts and the placeholder share."""
    d = current_docs(spark, base_dir, ["account_id"])
    anon = _count_players(lambda p: p["account_id"] == F.lit(PLACEHOLDER_ACCOUNT))
    return d.select(
        "match_id",
        _roster_size().alias("roster_size"),
        anon.alias("anonymous_players"),
        _count_players(lambda p: p["account_id"].isNull()).alias("null_accounts"),
    ).withColumn("anonymous_share", safe_ratio("anonymous_players", "roster_size"))


def match_summary_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per match: current result and timing, roster make-up and fetch history."""
    details = table(spark, base_dir, "match_details")
    fetches = usable_details(details).groupBy(F.col("result.match_id").alias("match_id")).agg(
        F.count_distinct("file_name").alias("fetches"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    cur = current_docs(spark, base_dir, ["player_slot", "account_id"]).select(
        "match_id",
        epoch_to_timestamp("result.start_time").alias("start_time"),
        F.col("result.radiant_win").alias("radiant_win"),
        F.col("result.duration").alias("duration"),
        F.col("result.lobby_type").alias("lobby_type"),
        F.col("result.cluster").alias("cluster"),
        _roster_size().alias("roster_size"),
        _count_players(lambda p: p["player_slot"] < SIDE_THRESHOLD).alias("radiant_players"),
        _count_players(lambda p: p["player_slot"] > SIDE_THRESHOLD).alias("dire_players"),
        _count_players(lambda p: p["account_id"] == F.lit(PLACEHOLDER_ACCOUNT)).alias("anonymous_players"),
    )
    return cur.join(fetches, "match_id", "inner")


def daily_active_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct identified accounts and hidden-player rows per UTC day of match start."""
    p = current_players(spark, base_dir).where(F.col("day").isNotNull())
    return p.groupBy("day").agg(
        F.count(F.lit(1)).alias("player_rows"),
        F.count_distinct(F.when(is_identified("account_id"), F.col("account_id"))).alias("accounts"),
        F.count_if(F.col("account_id") == F.lit(PLACEHOLDER_ACCOUNT)).alias("anonymous_rows"),
        F.count_if(F.col("account_id").isNull()).alias("null_accounts"),
    )


def leaver_rate_by_cluster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of players who abandoned their match, per server cluster and lobby type."""
    p = current_players(spark, base_dir)
    leaver = F.col("leaver_status") > 0
    return p.groupBy("cluster", "lobby_type").agg(
        F.count(F.lit(1)).alias("player_rows"),
        F.count_if(leaver).alias("leavers"),
        (F.count_if(leaver) / F.nullif(F.count("leaver_status"), F.lit(0))).alias("leaver_rate"),
        F.count_distinct(F.when(leaver, F.col("match_id"))).alias("matches_with_leaver"),
    )


def daily_hero_pick_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heroes ranked by picks within each UTC day, with their share of the day's picks."""
    p = current_players(spark, base_dir).where(F.col("hero_id").isNotNull() & F.col("day").isNotNull())
    daily = p.groupBy("day", "hero_id").agg(F.count(F.lit(1)).alias("picks"))
    w = Window.partitionBy("day")
    ranked = daily.select(
        "day", "hero_id", "picks",
        F.row_number().over(w.orderBy(F.col("picks").desc(), F.col("hero_id").asc())).alias("rank"),
        (F.col("picks") / F.sum("picks").over(w)).alias("pick_share"),
    )
    heroes = hero_dimension(spark, base_dir).withColumnRenamed("id", "hero_id")
    return ranked.join(heroes, "hero_id", "left").select(
        "day", "hero_id", "hero", "picks", "rank", "pick_share")


def rolling_hero_win_rate(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    """Trailing ``days``-day picks, wins and win rate per hero, on each day it was picked.

    Rows are first reduced to one row per (hero, day); the range window then
    runs over at most one row per day and hero.
    """
    p = current_players(spark, base_dir).where(F.col("hero_id").isNotNull() & F.col("day").isNotNull())
    daily = p.groupBy("hero_id", "day").agg(
        F.count(F.lit(1)).alias("picks"),
        F.count_if("win").alias("wins"),
        F.count("win").alias("known"),
    ).withColumn("_d", F.unix_date("day"))
    w = Window.partitionBy("hero_id").orderBy("_d").rangeBetween(-(days - 1), 0)
    return daily.select(
        "hero_id", "day",
        F.sum("picks").over(w).alias("picks_7d"),
        F.sum("wins").over(w).alias("wins_7d"),
        (F.sum("wins").over(w) / F.nullif(F.sum("known").over(w), F.lit(0))).alias("win_rate_7d"),
    )


def stat_outlier_players(spark: SparkSession, base_dir: str, threshold: float = 3.0) -> DataFrame:
    """Players whose gold per minute is more than ``threshold`` standard deviations off their hero's mean.

    The figures per hero are written first: Spark then knows how small they are
    and leaves the player rows where they are.
    """
    p = current_players(spark, base_dir).where(F.col("hero_id").isNotNull() & F.col("gold_per_min").isNotNull())
    stats = written(p.groupBy("hero_id").agg(F.avg("gold_per_min").alias("_mean"), F.stddev_pop("gold_per_min").alias("_sd")),
                    "hero_gold")
    z = (F.col("gold_per_min") - F.col("_mean")) / F.col("_sd")
    return (p.join(stats, "hero_id").where(F.col("_sd") > 0)
            .select("match_id", "player_slot", "hero_id", "gold_per_min", z.alias("z"))
            .where(F.abs(F.col("z")) > threshold))


def hero_item_win_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Carriers, wins and win rate per (hero, item)."""
    p = current_players(spark, base_dir)
    x = p.select("hero_id", "win", F.explode(item_id_set()).alias("item_id"))
    return x.groupBy("hero_id", "item_id").agg(
        F.count(F.lit(1)).alias("carriers"),
        F.count_if("win").alias("wins"),
        (F.count_if("win") / F.nullif(F.count("win"), F.lit(0))).alias("win_rate"),
    )


def top_items_per_hero(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` items most often carried by players of each hero."""
    p = current_players(spark, base_dir).where(F.col("hero_id").isNotNull())
    carriers = p.select("hero_id", F.explode(item_id_set()).alias("item_id")).groupBy("hero_id", "item_id").count()
    w = Window.partitionBy("hero_id").orderBy(F.col("count").desc(), F.col("item_id").asc())
    top = carriers.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    items = table(spark, base_dir, "item_catalog").select(F.col("id").alias("item_id"), "localized_name")
    return top.join(items, "item_id", "left").select(
        "hero_id", F.col("rank").cast("int").alias("rank"), "item_id", "localized_name",
        F.col("count").alias("carriers"))


def hero_pick_rate_by_lobby(spark: SparkSession, base_dir: str) -> DataFrame:
    """Picks, wins and win rate per hero and lobby type, and the hero's share of that lobby's picks."""
    p = current_players(spark, base_dir).where(F.col("hero_id").isNotNull())
    g = p.groupBy("lobby_type", "hero_id").agg(*win_counts())
    return g.select("lobby_type", "hero_id", "picks", "wins", "win_rate",
                    (F.col("picks") / F.sum("picks").over(Window.partitionBy("lobby_type"))).alias("pick_share"))


def gold_advantage_win_rate(spark: SparkSession, base_dir: str, step: int = 50) -> DataFrame:
    """First-side results by the gap in mean gold per minute between the sides.

    Per match with a known result and players with gold per minute on both
    sides: advantage = first side's mean minus second side's mean, cut into
    buckets of ``step``.  One row per bucket: matches and first-side wins.
    """
    p = current_players(spark, base_dir).where(F.col("side").isNotNull() & F.col("gold_per_min").isNotNull())
    per_match = p.groupBy("match_id").agg(
        F.avg(F.when(F.col("side") == 0, F.col("gold_per_min"))).alias("_a"),
        F.avg(F.when(F.col("side") == 1, F.col("gold_per_min"))).alias("_b"),
        F.first("radiant_win", ignorenulls=True).alias("radiant_win"),
    ).where(F.col("_a").isNotNull() & F.col("_b").isNotNull() & F.col("radiant_win").isNotNull())
    bucket = (F.floor((F.col("_a") - F.col("_b")) / F.lit(step)) * step).cast("int")
    return per_match.groupBy(bucket.alias("advantage_from")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if("radiant_win").alias("radiant_wins"),
        (F.count_if("radiant_win") / F.count(F.lit(1))).alias("radiant_win_rate"),
    )


def hero_strength_intervals(spark: SparkSession, base_dir: str, draws: int = 2000) -> DataFrame:
    """Heroes by win rate, with 95% intervals of the rate and of the position.

    The intervals come from ``draws`` bootstrap draws of whole matches, since the
    ten players of a match win and lose together.  Heroes whose positions overlap
    can't be told apart by these matches.
    """
    p = current_players(spark, base_dir).where("hero_id IS NOT NULL AND win IS NOT NULL")
    best_first = F.col("win_rate").desc()
    # One row per hero is left here, so a window over all of them is small.
    heroes = (p.groupBy("hero_id").agg(F.count("*").alias("games"), (F.count_if("win") / F.count("*")).alias("win_rate"))
              .withColumn("position", F.rank().over(Window.orderBy(best_first))))
    drawn = (bootstrap_totals(p.select("match_id", "hero_id", F.col("win").alias("hit")), "match_id", "hero_id", draws)
             .withColumn("win_rate", F.col("hits") / F.col("n"))
             .withColumn("position", F.rank().over(Window.partitionBy("draw").orderBy(best_first))))
    # With an accuracy above the number of draws, the percentiles are exact.
    ends = lambda c: F.percentile_approx(c, [0.025, 0.975], 10 * draws).alias(f"{c}s")
    intervals = drawn.groupBy("hero_id").agg(ends("win_rate"), ends("position"))
    return heroes.join(intervals, "hero_id", "left").select(
        "hero_id", "games", "win_rate", F.col("win_rates")[0].alias("rate_low"), F.col("win_rates")[1].alias("rate_high"),
        "position", F.col("positions")[0].alias("position_low"), F.col("positions")[1].alias("position_high"))
