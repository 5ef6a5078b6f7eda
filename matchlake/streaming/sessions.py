"""Play sessions of every account, kept current by the live job.

The lake's upsert tells which rows a micro-batch added and replaced.  The weeks
in which these matches started are the only ones whose sessions can have changed;
they are computed again from the lake and replace their partitions of the
``sessions`` table.  Readers join sessions across the ends of weeks and number
them, so an account's whole history is never needed at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchlake.functions.columns import epoch_to_timestamp, is_identified
from matchlake.operators.tables import path_exists
from matchlake.streaming import enrichment as live
from matchlake.streaming.queries import checkpointed_query

WEEK_S = 7 * 86_400
GAP_S = 1800
SESSION_SCHEMA = "account_id long, start long, end long, matches long, wins long, week long"


def sessions_path(sinks: live.Sinks) -> str:
    return f"{sinks.root}/sessions"


def _week(start_time: str) -> Column:
    return F.floor(F.unix_timestamp(start_time) / WEEK_S)


def joined(parts: DataFrame, keys: list[str], gap_s: int) -> DataFrame:
    """Sessions of rows (start, end, matches, wins) per ``keys``, with ``session_no`` from 1.

    The rows are matches or sessions of shorter periods.  One that starts more
    than ``gap_s`` after the latest end before it opens a session.
    """
    by_start = Window.partitionBy(*keys).orderBy("start", "end")
    end_before = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") - end_before <= gap_s, 0).otherwise(1)
    number = F.sum("_opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    return parts.withColumn("_opens", opens).withColumn("session_no", number).groupBy(*keys, "session_no").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("matches").alias("matches"), F.sum("wins").alias("wins"))


def week_sessions(lake: DataFrame, weeks: list[int], gap_s: int = GAP_S) -> DataFrame:
    """Sessions of each account within each of ``weeks``; a row without an account stands for each week itself."""
    start = F.unix_timestamp("start_time")
    matches = (lake.withColumn("week", _week("start_time")).where(F.col("week").isin(weeks) & is_identified("account_id"))
               .groupBy("account_id", "week", "match_id")
               .agg(F.min_by(F.struct(start.alias("start"), (start + F.coalesce("duration", F.lit(0))).alias("end"),
                                      F.coalesce(F.col("win").cast("long"), F.lit(0)).alias("wins")), "player_slot").alias("m"))
               .select("account_id", "week", "m.*", F.lit(1).alias("matches")))
    # Also written for a week that has lost its last match, so that its old partition is replaced.
    markers = lake.sparkSession.createDataFrame([(None, 0, 0, 0, 0, w) for w in weeks], SESSION_SCHEMA)
    return joined(matches, ["account_id", "week"], gap_s).select(*markers.columns).unionByName(markers)


def update_sessions(spark: SparkSession, sinks: live.Sinks, batch_id: int, gap_s: int = GAP_S) -> None:
    """Bring the sessions up to date with what a finished batch changed in the lake; can be repeated."""
    merge = spark.read.parquet(live.merge_decision(sinks, batch_id))
    changed = merge.where((F.col("_keep") == (F.col("_src") == 1)) & F.col("start_time").isNotNull())
    weeks = [r.week for r in changed.select(_week("start_time").alias("week")).distinct().collect()]
    if weeks:
        (week_sessions(live.read_lake(spark, sinks), weeks, gap_s).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("week").parquet(sessions_path(sinks)))


def start_sessions(spark: SparkSession, topic: DataFrame, heroes: DataFrame, items: DataFrame, sinks: live.Sinks,
                   trigger: dict | None = None, wait: bool = False, gap_s: int = GAP_S) -> StreamingQuery:
    """Start the live job with sessions beside its other tables; resumes from ``sinks.checkpoint``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        live.write_batch(spark, sinks, heroes, items, batch, batch_id)
        update_sessions(spark, sinks, batch_id, gap_s)

    return checkpointed_query(topic.writeStream.foreachBatch(live.forgetting(spark, sinks, write)), "live_play_sessions",
                              sinks.checkpoint, trigger, wait)


def read_sessions(spark: SparkSession, sinks: live.Sinks, gap_s: int = GAP_S) -> DataFrame:
    """Current sessions: account_id, session_no (from 1), session_start, session_end, matches, wins."""
    path = sessions_path(sinks)
    stored = spark.read.schema(SESSION_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], SESSION_SCHEMA)
    return joined(stored.where("matches > 0"), ["account_id"], gap_s).select(
        "account_id", "session_no", epoch_to_timestamp("start").alias("session_start"),
        epoch_to_timestamp("end").alias("session_end"), "matches", "wins")
