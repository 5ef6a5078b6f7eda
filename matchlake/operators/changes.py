"""Change capture: turning staging rows into change-envelope messages.

``change_capture`` compares new table content with old content and yields
change events; ``encode_envelopes`` writes each event in the envelope layout
the change topic carries (``payload.before``, ``payload.after``, ``op``,
``ts_ms`` and ``source``), with ``radiant_win`` as 0/1 and explicit JSON
``null`` for absent images and fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.cdc import multiset_diff
from matchlake.schemas import STAGING_COLUMNS


def _image(prefix_cols: list[str]) -> F.Column:
    fields = []
    for c in prefix_cols:
        col = F.col(c)
        if c == "radiant_win":
            col = col.cast("int")
        fields.append(col.alias(c))
    return F.struct(*fields)


def change_capture(new: DataFrame, old: DataFrame | None = None, keys: list[str] | None = None) -> DataFrame:
    """Change events (op, before, after) that turn ``old`` into ``new``.

    Without ``old`` every row of ``new`` is an insert.  Without ``keys`` the
    table is a multiset and only inserts and deletes are produced.  With
    ``keys`` rows are matched on the key: a changed row is an update carrying
    both images, a vanished key a delete, a new key an insert.
    """
    image = _image(STAGING_COLUMNS)
    if old is None:
        return new.select(F.lit("c").alias("op"), F.lit(None).cast(image_type(new)).alias("before"),
                          image.alias("after"))
    if not keys:
        d = multiset_diff(new, old)
        img = _image(STAGING_COLUMNS)
        none = F.lit(None).cast(image_type(new))
        return d.select("op", F.when(F.col("op") == "d", img).otherwise(none).alias("before"),
                        F.when(F.col("op") == "c", img).otherwise(none).alias("after"))
    n = new.select(*keys, image.alias("after"))
    o = old.select(*keys, image.alias("before"))
    j = n.join(o, keys, "full_outer")
    op = (F.when(F.col("before").isNull(), F.lit("c"))
          .when(F.col("after").isNull(), F.lit("d"))
          .when(~F.col("before").eqNullSafe(F.col("after")), F.lit("u")))
    return j.select(op.alias("op"), "before", "after").where(F.col("op").isNotNull())


def image_type(df: DataFrame) -> str:
    parts = []
    for f in df.select(*STAGING_COLUMNS).schema.fields:
        t = "int" if f.name == "radiant_win" else f.dataType.simpleString()
        parts.append(f"{f.name}: {t}")
    return "struct<" + ", ".join(parts) + ">"


def encode_envelopes(events: DataFrame, topic: str, partitions: int | None = None,
                     key_cols: tuple[str, ...] = ("match_id", "player_slot"),
                     connector: str = "spark", db: str = "staging", table: str = "player_rows",
                     first_offsets: dict[int, int] | None = None, origin: str | None = None) -> DataFrame:
    """Encode change events as topic rows (topic, partition, offset, timestamp, key, value).

    ``events`` is either (op, before, after) or op plus the 22 staging columns
    (the row is the after-image for inserts and the before-image for deletes).
    Messages are hash-partitioned on the row key so one key's changes stay in
    order on one partition; ``key`` holds it as JSON.  Offsets are dense within
    each partition, from ``first_offsets`` on (default 0), and are derived from
    the row position without a sort.  ``source.pos`` repeats the offset, so that
    equal rows give different messages and none is taken for a re-sent copy.
    ``origin`` names a struct column (file string, pos bigint, row int) that tells
    where a row comes from; it then stands in ``source`` instead.
    """
    extra = [origin] if origin else []
    if "after" not in events.columns:
        img = _image(STAGING_COLUMNS)
        none = F.lit(None).cast(image_type(events))
        events = events.select(
            "op", *STAGING_COLUMNS, *extra,
            F.when(F.col("op") == "d", img).otherwise(none).alias("before"),
            F.when(F.col("op") != "d", img).otherwise(none).alias("after"),
        )
    row = F.when(F.col("after").isNotNull(), F.col("after")).otherwise(F.col("before"))
    key = F.struct(*[row[k].alias(k) for k in key_cols])
    pid = F.spark_partition_id()
    first = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for kv in first_offsets.items() for x in kv]), pid),
                       F.lit(0)) if first_offsets else F.lit(0)
    placed = events.select("op", "before", "after", key.alias("_key"), *extra).repartition(
        partitions or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_key").select(
        "*", pid.alias("partition"),
        (first + F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)).alias("offset"))
    now_ms = F.unix_millis(F.current_timestamp())
    source = F.struct(
        F.lit("1").alias("version"), F.lit(connector).alias("connector"), F.lit(topic).alias("name"),
        now_ms.alias("ts_ms"), F.lit("false").alias("snapshot"), F.lit(db).alias("db"),
        F.lit(table).alias("table"),
        *([F.col(f"{origin}.{c}").alias(c) for c in ("file", "pos", "row")] if origin
          else [F.col("offset").alias("pos"), F.lit(0).alias("row")]),
    )
    payload = F.struct(F.col("before"), F.col("after"), source.alias("source"), F.col("op"),
                       now_ms.alias("ts_ms"), F.lit(None).cast("string").alias("transaction"))
    value = F.to_json(F.struct(payload.alias("payload")), {"ignoreNullFields": "false"})
    return placed.select(
        F.lit(topic).alias("topic"), "partition", "offset",
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestamp_type"),
        F.encode(F.to_json("_key", {"ignoreNullFields": "false"}), "UTF-8").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
    )


def next_offsets(topic: DataFrame) -> dict[int, int]:
    """The offset that follows the last stored one, for each partition of a landed topic."""
    return {r["partition"]: r["last"] + 1 for r in topic.groupBy("partition").agg(F.max("offset").alias("last")).collect()}


def write_topic(messages: DataFrame, topic: str, servers: str | None = None, path: str | None = None,
                options: dict | None = None) -> None:
    """Publish encoded change messages.

    With ``servers`` the ``key``/``value`` columns go to the Kafka topic through
    Spark's Kafka sink (the broker assigns offsets).  Otherwise the topic rows
    are appended as Parquet to ``path``, the landed-topic layout the stream
    readers here consume.
    """
    if servers:
        w = (messages.select("key", "value").write.format("kafka")
             .option("kafka.bootstrap.servers", servers).option("topic", topic))
        for k, v in (options or {}).items():
            w = w.option(k, v)
        w.save()
        return
    if path is None:
        raise ValueError("either servers or path is required")
    messages.write.mode("append").parquet(path)
