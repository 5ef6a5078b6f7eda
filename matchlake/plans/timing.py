"""Jobs about time: load of the game servers, and how fast players advance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.plans.common import current_docs, table
from matchlake.sources.details import current_documents, slim_details

DAY_S = 86_400


def concurrent_matches_by_cluster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most matches running at once per server cluster and UTC day, when that began, and the playing time.

    Matches are cut at midnight.  Starts and ends are summed per second before
    the running total, so a busy cluster has at most one row per second of a day
    to put in order.
    """
    docs = current_docs(spark, base_dir, ["player_slot"])
    runs = docs.select("result.cluster", F.col("result.start_time").alias("start"),
                       (F.col("result.start_time") + F.col("result.duration")).alias("end")).where("end > start")
    days = F.sequence(F.floor(F.col("start") / DAY_S), F.floor((F.col("end") - 1) / DAY_S))
    pieces = runs.withColumn("day", F.explode(days))
    midnight = F.col("day") * DAY_S
    changes = pieces.select("cluster", "day", F.inline(F.array(
        F.struct(F.greatest(F.col("start") - midnight, F.lit(0)).alias("second"), F.lit(1).alias("change")),
        F.struct(F.least(F.col("end") - midnight, F.lit(DAY_S)).alias("second"), F.lit(-1).alias("change")))))
    seconds = changes.groupBy("cluster", "day", "second").agg(F.sum("change").alias("change"))
    running = F.sum("change").over(Window.partitionBy("cluster", "day").orderBy("second"))
    peaks = seconds.withColumn("running", running).groupBy("cluster", "day").agg(
        F.max(F.struct("running", (-F.col("second")).alias("before"))).alias("peak"), F.sum(-F.col("change") * F.col("second")).alias("match_seconds"))
    return peaks.select(
        "cluster", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), F.col("peak.running").alias("peak_matches"),
        F.timestamp_seconds(midnight - F.col("peak.before")).alias("peak_start"), "match_seconds")


def _levels_reached(upgrades: Column) -> Column:
    """(level, time) of the first upgrade at each level; entries without a level or time don't count."""
    times = F.transform(upgrades, lambda u: F.struct(u["level"].alias("level"), u["time"].alias("time")))
    by_level = F.sort_array(F.filter(times, lambda t: t["level"].isNotNull() & t["time"].isNotNull()))
    # Sorted once per player: a plain expression would be computed again for each entry.
    return F.get(F.transform(F.array(by_level), lambda s: F.filter(
        s, lambda t, i: (i == 0) | (t["level"] != F.get(s, i - 1)["level"]))), F.lit(0))


def hero_level_timing(spark: SparkSession, base_dir: str) -> DataFrame:
    """When players of each hero reach each level: how many do, and the earliest, median and mean second.

    A level is reached with its first ability upgrade.  That is found within each
    player's list before the documents are shuffled, and only lists of numbers
    travel with them.  The median is read off the counts per second, so no group
    has more rows than a match has seconds.
    """
    details = slim_details(table(spark, base_dir, "match_details"), ["hero_id", "ability_upgrades"])
    reached = F.transform("result.players", lambda p: F.get(F.transform(
        F.array(_levels_reached(p["ability_upgrades"])), lambda r: F.struct(
            p["hero_id"].alias("hero_id"), r["level"].alias("level"), r["time"].alias("time"))), F.lit(0)))
    docs = current_documents(details.withColumn("result", F.col("result").withField("players", reached)))
    players = docs.select(F.inline("result.players"))
    counts = (players.select("hero_id", F.inline(F.arrays_zip("level", "time")))
              .groupBy("hero_id", "level", "time").agg(F.count("*").alias("n")))
    group = Window.partitionBy("hero_id", "level")
    half = counts.withColumns({"so_far": F.sum("n").over(group.orderBy("time")), "all": F.sum("n").over(group)})
    return half.groupBy("hero_id", "level").agg(
        F.sum("n").alias("players"), F.min("time").alias("earliest_s"),
        F.min(F.when(2 * F.col("so_far") >= F.col("all"), F.col("time"))).alias("median_s"),
        (F.sum(F.col("n") * F.col("time")) / F.sum("n")).alias("avg_s"))
