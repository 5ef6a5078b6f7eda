"""Watching the listing and detail streams together for matches that were listed but not fetched in time.

Both streams are reduced to one row per match: when it was first listed, when it
was first fetched, and the latest time seen.  These are minima and maxima, so late,
repeated and re-run rows leave them as they are, in any order of arrival.  Spark
keeps them in the state of a streaming aggregation; each micro-batch writes the
matches it changed to a folder of its own, and the folders together give the
current state by the same minima and maxima.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchlake.operators.tables import path_exists, staging_append
from matchlake.sources.listings import parse_listings
from matchlake.streaming.queries import checkpointed_query

STATE_SCHEMA = "match_id long, first_listed_at timestamp, first_fetched_at timestamp, seen_at timestamp, batch_id long"
REPORT_COLUMNS = ["match_id", "first_listed_at", "deadline"]


@dataclass
class Watch:
    """The tables of the job, all below one shared folder, and how long a match may wait for its details."""

    root: str
    max_wait: str = "24 hours"

    @property
    def state(self) -> str:
        return f"{self.root}/matches"

    @property
    def alerts(self) -> str:
        return f"{self.root}/alerts"


def sightings(listings: DataFrame, details: DataFrame) -> DataFrame:
    """(match_id, listed_at, fetched_at, seen_at) from both streams; unusable rows have no match but still tell the time."""
    listed = parse_listings(listings)
    ids = F.when(F.col("usable"), F.array_distinct(F.col("doc.result.matches.match_id")))
    listed = listed.select(F.explode_outer(ids).alias("match_id"), F.col("polled_at").alias("listed_at"),
                           F.lit(None).cast("timestamp").alias("fetched_at"), F.col("polled_at").alias("seen_at"))
    match_id = F.when(F.col("result.error").isNull(), F.col("result.match_id"))
    fetched = details.select(match_id.alias("match_id"), F.lit(None).cast("timestamp").alias("listed_at"), "fetched_at",
                             F.col("fetched_at").alias("seen_at"))
    return listed.unionByName(fetched)


def _first(seen: DataFrame, listed: str, fetched: str) -> DataFrame:
    return seen.groupBy("match_id").agg(F.min(listed).alias("first_listed_at"), F.min(fetched).alias("first_fetched_at"),
                                        F.max("seen_at").alias("seen_at"))


def overdue(spark: SparkSession, watch: Watch) -> DataFrame:
    """Listed matches whose deadline has passed without a usable response, as far as the streams have been read."""
    if not path_exists(spark, watch.state):
        return spark.createDataFrame([], "match_id long, first_listed_at timestamp, deadline timestamp")
    stored = spark.read.schema(STATE_SCHEMA).parquet(watch.state)
    now = stored.agg(F.max("seen_at")).first()[0]
    deadline = F.col("first_listed_at") + F.expr(f"INTERVAL {watch.max_wait}")
    return (_first(stored.where("match_id is not null"), "first_listed_at", "first_fetched_at").withColumn("deadline", deadline)
            .where((F.col("deadline") < F.lit(now)) & (F.col("first_fetched_at").isNull() | (F.col("first_fetched_at") > F.col("deadline"))))
            .select(*REPORT_COLUMNS))


def start_watch(spark: SparkSession, listings: DataFrame, details: DataFrame, watch: Watch, trigger: dict | None = None,
                wait: bool = False) -> StreamingQuery:
    """Start watching both streams; resumes from the checkpoint below ``watch.root``.

    ``watch.alerts`` gets every match once, in the batch that finds it overdue.  A
    response fetched in time but landed after that takes the match off
    :func:`overdue`, not off the alerts already sent.
    """
    def each(changed: DataFrame, batch_id: int) -> None:
        staging_append(changed, watch.state, batch_id)
        new = overdue(spark, watch)
        if path_exists(spark, watch.alerts):
            sent = spark.read.schema("match_id long, batch_id long").parquet(watch.alerts).where(F.col("batch_id") < batch_id)
            new = new.join(sent, "match_id", "left_anti")
        staging_append(new.select(*REPORT_COLUMNS), watch.alerts, batch_id)

    matches = _first(sightings(listings, details), "listed_at", "fetched_at")
    return checkpointed_query(matches.writeStream.outputMode("update").foreachBatch(each), "overdue_match_details",
                              f"{watch.root}/_checkpoint", trigger, wait)
