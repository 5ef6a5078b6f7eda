"""Jobs over the staging table's change topic.

They decode the envelope once per message with an explicit schema, then
classify, count, de-duplicate or replay the events.  Replays of the whole feed
(current state, state as of a moment, row history) first drop messages the
connector sent again, then order events by commit time, capture time,
partition and offset.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.operators import cdc
from matchlake.plans.common import table
from matchlake.schemas import ENVELOPE_SCHEMA, STAGING_COLUMNS
from matchlake.session import run_dir
from matchlake.sources import topic_schema
from matchlake.sources.changes import MALFORMED, OK, TOMBSTONE, decode_messages, decoded_events, image_columns

NULL_KEY = "null_key"


def _changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "player_changes")


def change_event_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message decoded: status, op, capture and commit time, and the 22 after-image columns."""
    d = decode_messages(_changes(spark, base_dir))
    ok = F.col("status") == OK
    after = [F.when(ok, c) for c in image_columns("after")]
    return d.select(
        "partition", "offset", "status",
        F.when(F.col("parsed"), F.col("_env.payload.op")).alias("op"),
        F.when(F.col("parsed"), F.col("_env.payload.ts_ms")).alias("ts_ms"),
        F.when(F.col("parsed"), F.col("_env.payload.source.ts_ms")).alias("source_ts_ms"),
        *[a.alias(n) for a, n in zip(after, STAGING_COLUMNS)],
    )


def change_reject_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Messages the enrichment cannot use, with the first reason, written to a quarantine table."""
    d = decode_messages(_changes(spark, base_dir))
    reason = (
        F.when(F.col("status") != OK, F.col("status"))
        .when(F.col("_env.payload.after.match_id").isNull() | F.col("_env.payload.after.player_slot").isNull(),
              F.lit(NULL_KEY))
    )
    rejects = d.select("partition", "offset", "timestamp", reason.alias("reason"), "value").where(
        F.col("reason").isNotNull())
    path = out_dir or run_dir(spark, "change_quarantine")
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.schema(rejects.schema).parquet(path)


def change_replay_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per group of replayed copies: least offset, its timestamp and the group size."""
    return cdc.replay_dedupe(_changes(spark, base_dir)).select("partition", "offset", "timestamp", "copies")


def _lag_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    d = decode_messages(_changes(spark, base_dir)).where(F.col("parsed"))
    ts, src = F.col("_env.payload.ts_ms"), F.col("_env.payload.source.ts_ms")
    return d.where(ts.isNotNull() & src.isNotNull()).select(
        F.to_date(F.timestamp_millis(src)).alias("day"), (ts - src).alias("lag_ms"))


def capture_lag_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commit-to-capture lag per UTC commit day: count, min, lower median, max and mean."""
    m = _lag_messages(spark, base_dir)
    # Exact lower median without sorting a day's messages: count each distinct
    # lag per day (partial aggregation), then walk the distinct lags in order.
    per_lag = m.groupBy("day", "lag_ms").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("day").orderBy("lag_ms")
    per_lag = per_lag.withColumn("_cum", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "_total", F.sum("_n").over(Window.partitionBy("day")))
    return per_lag.groupBy("day").agg(
        F.sum("_n").alias("messages"),
        F.min("lag_ms").alias("min_lag_ms"),
        F.min(F.when(F.col("_cum") * 2 >= F.col("_total"), F.col("lag_ms"))).alias("median_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"),
        (F.sum(F.col("lag_ms") * F.col("_n")) / F.sum("_n")).alias("avg_lag_ms"),
    )


def capture_lag_quantiles_approx(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of capture lag per UTC day.

    ``percentile_approx`` keeps a mergeable quantile summary per day whose rank
    error is at most 1/accuracy of the day's messages, and it returns actual lags.
    """
    m = _lag_messages(spark, base_dir)
    q = F.percentile_approx("lag_ms", [0.5, 0.9, 0.99], accuracy)
    return m.groupBy("day").agg(F.count(F.lit(1)).alias("messages"), q.alias("_q")).select(
        "day", "messages",
        F.col("_q")[0].cast("bigint").alias("p50_lag_ms"),
        F.col("_q")[1].cast("bigint").alias("p90_lag_ms"),
        F.col("_q")[2].cast("bigint").alias("p99_lag_ms"),
    )


def change_op_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per UTC arrival day and kind: tombstone, malformed or the op code."""
    d = decode_messages(_changes(spark, base_dir))
    kind = (F.when(F.col("status") == TOMBSTONE, F.lit(TOMBSTONE))
            .when(F.col("status") == MALFORMED, F.lit(MALFORMED))
            .otherwise(F.coalesce(F.col("_env.payload.op"), F.lit(MALFORMED))))
    return d.groupBy(F.to_date("timestamp").alias("day"), kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("messages"))


def _replay_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded usable events with replayed copies removed."""
    return cdc.first_copy_events(_changes(spark, base_dir))


def cdc_current_state(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The staging table's current content, replayed from the whole change feed and written out."""
    rows = cdc.replay_multiset(_replay_events(spark, base_dir))
    path = out_dir or run_dir(spark, "staging_state")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


DEFAULT_AS_OF = _dt.datetime(2029, 2, 10, 12, 0, 0, tzinfo=_dt.timezone.utc)


def staging_state_as_of(spark: SparkSession, base_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The staging table's content as it stood at ``as_of`` (UTC), from the change feed."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    as_of_ms = int(as_of.timestamp() * 1000)
    ev = _replay_events(spark, base_dir).where(F.col("source_ts_ms") <= F.lit(as_of_ms))
    return cdc.replay_multiset(ev)


def cdc_row_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity intervals of each (match, slot) row version from the change feed."""
    return cdc.history(_replay_events(spark, base_dir))


def latest_row_per_player_slot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest after-image per (match_id, player_slot), by capture time, partition, offset.

    ``max_by`` over a (ts_ms, partition, offset) struct aggregates partially in
    each task, so replays and hot keys are reduced before the shuffle.
    """
    ev = decoded_events(_changes(spark, base_dir)).where(
        F.col("after").isNotNull() & F.col("after.match_id").isNotNull() & F.col("after.player_slot").isNotNull())
    latest = ev.groupBy(F.col("after.match_id").alias("match_id"), F.col("after.player_slot").alias("player_slot")).agg(
        F.max_by("after", F.struct("ts_ms", "partition", "offset")).alias("a"))
    rest = [c for c in STAGING_COLUMNS if c not in ("match_id", "player_slot")]
    return latest.select("match_id", "player_slot", *[F.col(f"a.{c}").alias(c) for c in rest])


def after_image_schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields seen in after-images that are not among the 22 staging columns."""
    keys_schema = T.StructType([T.StructField("payload", T.StructType([
        T.StructField("after", T.MapType(T.StringType(), T.StringType()))]))])
    d = decode_messages(_changes(spark, base_dir)).where(F.col("parsed") & F.col("_env.payload.after").isNotNull())
    keys = F.map_keys(F.from_json(F.col("value").cast("string"), keys_schema)["payload"]["after"])
    declared = F.array(*[F.lit(c) for c in STAGING_COLUMNS])
    extra = d.select("timestamp", F.col("_env.payload.after.match_id").alias("mid"),
                     F.explode(F.array_distinct(F.array_except(keys, declared))).alias("field"))
    return extra.groupBy("field").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_seen"),
        F.min("mid").alias("example_match_id"),
    )


def late_arrival_report(spark: SparkSession, base_dir: str, late_after_s: int = 86_400) -> DataFrame:
    """Per UTC arrival day: messages, messages about matches that started over a day earlier, worst lateness."""
    d = decode_messages(_changes(spark, base_dir)).where(F.col("parsed"))
    start = F.coalesce(
        F.when(F.col("_env.payload.after").isNotNull(), F.col("_env.payload.after.start_time")),
        F.when(F.col("_env.payload.after").isNull(), F.col("_env.payload.before.start_time")),
    )
    arrived_s = F.floor(F.unix_micros("timestamp") / F.lit(1_000_000))
    x = d.select(F.to_date("timestamp").alias("day"), (arrived_s - start).alias("lateness_s")).where(
        F.col("lateness_s").isNotNull())
    return x.groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("lateness_s") > late_after_s).alias("late_messages"),
        F.max("lateness_s").cast("bigint").alias("max_lateness_s"),
    )


def _leaf_fields(dt: T.DataType, prefix: str = "") -> list[tuple[str, str]]:
    out: list[tuple[str, str]] = []
    if isinstance(dt, T.StructType):
        for f in dt.fields:
            out += _leaf_fields(f.dataType, f"{prefix}{f.name}" if not prefix else f"{prefix}.{f.name}")
    else:
        out.append((prefix, dt.simpleString()))
    return out


def change_topic_schema(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every path that any message of the change topic has: its JSON types, and how many messages have it.

    A schema that reads all of them is stored in ``<out>/schema``; a stream gets it
    with ``sources.topic_schema.stored_schema``.  Messages that are no JSON or have no
    payload are left out.
    """
    value = F.col("value").cast("string")
    text = F.when(F.is_valid_utf8(value), value)
    messages = _changes(spark, base_dir)
    topic_schema.store_schema(spark, topic_schema.merged_schema(messages, text, "payload"), f"{out_dir or run_dir(spark, 'topic_schema')}/schema")
    return topic_schema.message_places(messages, text, "payload")


def sample_schema_inference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Infer the change stream's read schema from one sample message and compare it to the declared one.

    The sample is the first message (lowest partition, then offset) whose
    value parses.  One row per leaf field of the inferred schema (the per-message
    ``schema`` block excluded): its path, inferred type, declared type (NULL when
    the declared envelope does not read it) and whether they agree.
    """
    from matchlake.sources.documents import schema_from_sample

    inferred = schema_from_sample(spark, _changes(spark, base_dir))
    declared = dict(_leaf_fields(ENVELOPE_SCHEMA))
    rows = [(path, typ, declared.get(path)) for path, typ in _leaf_fields(inferred) if not path.startswith("schema")]
    schema = "field string, inferred_type string, declared_type string"
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("agrees", F.col("inferred_type") == F.col("declared_type"))
