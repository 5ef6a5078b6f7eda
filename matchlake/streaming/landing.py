"""From landed match-detail responses to the lake, in one stream that can stop anywhere.

A micro-batch of landed responses passes through every table in turn:

1. files      names of the responses taken so far, so that a response that lands
              again, even days later, is not taken twice;
2. rejected   responses that hold no match, with the reason;
3. staging    one row per player, as fetched;
4. topic      one insert event per staging row, in the envelope of a change feed;
5. lake, serving, quarantine: written from the events by the live enrichment job.

Each batch has a folder of its own in the first four, written in overwrite mode.
A batch that is run again after a stop therefore replaces what it had written, and
the enrichment skips the tables it had finished.  An event carries the fetch time,
the file and the row's place in it, and the lake keeps the newest by these, so
responses may land in any order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchlake.operators.changes import encode_envelopes, next_offsets
from matchlake.operators.tables import list_names, staging_append
from matchlake.schemas import STAGING_COLUMNS, TOPIC_SCHEMA
from matchlake.sources.details import player_rows, rejected_details, slim_details, usable_details
from matchlake.streaming import enrichment as live
from matchlake.streaming.queries import checkpointed_query

TOPIC = "staging.player_rows"
FILE_SCHEMA = "file_name string, fetched_at timestamp, batch_id long"
OFFSET_SCHEMA = "partition int, next long"


@dataclass
class Landing:
    """The tables of the job, all below one shared folder."""

    root: str

    @property
    def sinks(self) -> live.Sinks:
        return live.Sinks(self.root, keep_summary=False, order=live.FETCH_ORDER)

    def table(self, name: str) -> str:
        """Location of ``files``, ``rejected``, ``staged_players``, ``topic`` or ``offsets``."""
        return f"{self.root}/{name}"


def new_files(spark: SparkSession, details: DataFrame, tables: Landing, batch_id: int) -> DataFrame:
    """The responses of a batch that no earlier batch has taken, each once.

    Copies of a response have the same fetch time, so only that stretch of the
    list of earlier files is read.
    """
    batch = details.dropDuplicates(["file_name"])
    earlier = [n for n in list_names(spark, tables.table("files")) if n.startswith("batch_id=") and int(n[9:]) < batch_id]
    if not earlier:
        return batch
    first, last = details.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    taken = spark.read.schema(FILE_SCHEMA).parquet(tables.table("files")).where(
        (F.col("batch_id") < batch_id) & F.col("fetched_at").between(first, last))
    return batch.join(taken.select("file_name"), "file_name", "left_anti")


def _first_offsets(spark: SparkSession, tables: Landing, batch_id: int) -> dict[int, int]:
    """Where each topic partition goes on, as the last batch before ``batch_id`` left it."""
    earlier = [int(n[9:]) for n in list_names(spark, tables.table("offsets")) if n.startswith("batch_id=") and int(n[9:]) < batch_id]
    if not earlier:
        return {}
    stored = spark.read.schema(OFFSET_SCHEMA).parquet(f"{tables.table('offsets')}/batch_id={max(earlier)}")
    return {r.partition: r.next for r in stored.collect()}


def land_batch(spark: SparkSession, tables: Landing, heroes: DataFrame, items: DataFrame, details: DataFrame, batch_id: int) -> None:
    """Carry one micro-batch of landed responses through every table."""
    topic = f"{tables.table('topic')}/batch_id={batch_id}"
    if not live.is_done(spark, tables.sinks, "topic", batch_id):
        documents = new_files(spark, slim_details(details), tables, batch_id).persist()
        try:
            staging_append(rejected_details(documents), tables.table("rejected"), batch_id)
            origin = F.struct(F.col("file_name").alias("file"), F.unix_micros("fetched_at").alias("pos"), F.col("position").alias("row"))
            players = player_rows(usable_details(documents), with_position=True, keep=("file_name", "fetched_at"))
            staging_append(players.select(*STAGING_COLUMNS), tables.table("staged_players"), batch_id)
            offsets = _first_offsets(spark, tables, batch_id)
            events = players.select(F.lit("c").alias("op"), *STAGING_COLUMNS, origin.alias("origin"))
            staging_append(encode_envelopes(events, TOPIC, first_offsets=offsets, origin="origin"), tables.table("topic"), batch_id)
            offsets |= next_offsets(spark.read.schema(TOPIC_SCHEMA).parquet(topic))
            staging_append(spark.createDataFrame(list(offsets.items()), OFFSET_SCHEMA).coalesce(1), tables.table("offsets"), batch_id)
            staging_append(documents.select("file_name", "fetched_at"), tables.table("files"), batch_id)
        finally:
            documents.unpersist()
        live.mark_done(spark, tables.sinks, "topic", batch_id)
    live.write_batch(spark, tables.sinks, heroes, items, spark.read.schema(TOPIC_SCHEMA).parquet(topic), batch_id)


def start_landing(spark: SparkSession, details: DataFrame, heroes: DataFrame, items: DataFrame, tables: Landing,
                  trigger: dict | None = None, wait: bool = False) -> StreamingQuery:
    """Start the job on a stream of landed responses; it resumes from its checkpoint below ``tables.root``."""
    heroes, items = heroes.persist(), items.persist()
    each = live.forgetting(spark, tables.sinks, lambda batch, batch_id: land_batch(spark, tables, heroes, items, batch, batch_id))
    return checkpointed_query(details.writeStream.foreachBatch(each), "landed_details_to_lake", tables.sinks.checkpoint, trigger, wait)
