"""Change-data operators: replay removal, multiset replay and multiset diff.

The staging table has no key, so its content is a *multiset* of 22-column
rows.  Replaying its change feed is done per distinct row value: every event
adds one copy of its after-image (+1) and/or removes one copy of its
before-image (-1, a no-op when no copy exists).  The copies of one row value
therefore follow a counter floored at zero, and the final count after the
steps d_1..d_n is

    S_n - min(0, min_k S_k)        with S_k = d_1 + ... + d_k,

so the replay needs only prefix sums, never a sequential loop.  The prefix
minimum is computed per (row value, day) first and the day summaries are then
combined in day order, so even a row value that occurs in a third of all events
is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.schemas import STAGING_COLUMNS

# Rows repeated more often than this are split into chunks spread over tasks.
REPEAT_CHUNK = 4096

EVENT_ORDER = ["source_ts_ms", "ts_ms", "partition", "offset"]


def value_digest(value: str = "value") -> Column:
    """Identity of a message value: its SHA-256 digest and length.

    Grouping on 40 bytes instead of the value itself keeps whole messages out
    of the shuffle; two different values sharing both is not a practical
    concern (a 256-bit digest collision).
    """
    return F.struct(F.sha2(F.col(value), 256).alias("sha256"), F.length(F.col(value)).alias("bytes"))


def replay_dedupe(messages: DataFrame) -> DataFrame:
    """Collapse messages that were sent again: same partition, byte-identical value.

    One row per group of copies with the least offset, that row's timestamp and
    ``copies``.  NULL values (tombstones) are never copies of one another.
    The grouping aggregates partially in every task and shuffles only the
    value's digest, so a message replayed very many times is reduced before
    the shuffle and message bodies never cross it.
    """
    values = messages.where(F.col("value").isNotNull())
    grouped = values.groupBy("partition", value_digest().alias("_digest")).agg(
        F.min("offset").alias("offset"),
        F.min_by("timestamp", "offset").alias("timestamp"),
        F.count(F.lit(1)).alias("copies"),
    ).drop("_digest")
    tombstones = messages.where(F.col("value").isNull()).select(
        "partition", "offset", "timestamp", F.lit(1).cast("bigint").alias("copies"))
    return grouped.unionByName(tombstones)


def first_copy_events(messages: DataFrame) -> DataFrame:
    """Decoded usable events, keeping only the first copy (least offset) of replayed values.

    Messages are decoded where they are read, and only the compact decoded
    event (not the message text) is shuffled to remove the copies.
    """
    from matchlake.sources.changes import decoded_events

    keyed = messages.where(F.col("value").isNotNull()).withColumn("_digest", value_digest())
    ev = decoded_events(keyed, keep=["_digest"])
    cols = [c for c in ev.columns if c != "_digest"]
    first = ev.groupBy("partition", "_digest").agg(F.min_by(F.struct(*cols), "offset").alias("_e"))
    return first.select("_e.*")


def repeat_rows(df: DataFrame, count_col: str, chunk: int = REPEAT_CHUNK) -> DataFrame:
    """Emit each row ``count_col`` times (rows with a count <= 0 vanish).

    Rows needing at most ``chunk`` copies are expanded in place.  Larger counts
    are cut into chunks of ``chunk`` copies which are redistributed over tasks
    before expansion, so one heavily repeated row never lands in a single task.
    """
    n = F.col(count_col)
    small = df.where((n > 0) & (n <= chunk))
    small = small.select(*[c for c in df.columns if c != count_col],
                         F.explode(F.array_repeat(F.lit(0), n.cast("int"))).alias("_r")).drop("_r")
    big = df.where(n > chunk)
    pieces = big.select(
        *[c for c in df.columns if c != count_col],
        F.explode(F.sequence(F.lit(0).cast("long"), ((n - 1) / chunk).cast("long"))).alias("_chunk"),
        n.cast("long").alias("_n"),
    ).withColumn("_take", F.least(F.lit(chunk).cast("long"), F.col("_n") - F.col("_chunk") * chunk))
    pieces = pieces.repartition(F.xxhash64(*[c for c in df.columns if c != count_col], "_chunk"))
    big = pieces.select(*[c for c in df.columns if c != count_col],
                        F.explode(F.array_repeat(F.lit(0), F.col("_take").cast("int"))).alias("_r")).drop("_r")
    return small.unionByName(big)


def _steps(events: DataFrame) -> DataFrame:
    """+1 for each after-image added, -1 for each before-image removed."""
    order = [F.col(c) for c in EVENT_ORDER]
    removes = events.where(F.col("op").isin("u", "d") & F.col("before").isNotNull()).select(
        F.col("before").alias("row"), F.lit(-1).alias("delta"), *order, F.lit(0).alias("sub"))
    adds = events.where(F.col("op").isin("r", "c", "u") & F.col("after").isNotNull()).select(
        F.col("after").alias("row"), F.lit(1).alias("delta"), *order, F.lit(1).alias("sub"))
    return removes.unionByName(adds)


def replay_counts(events: DataFrame) -> DataFrame:
    """Final copies per distinct row value after applying ``events`` in order.

    ``events`` has op, before, after (22-column structs) and the ordering
    columns source_ts_ms, ts_ms, partition, offset.  Returns (row, copies).
    """
    s = _steps(events).withColumn("_bucket", F.floor(F.col("source_ts_ms") / F.lit(86_400_000)))
    w = (Window.partitionBy("row", "_bucket")
         .orderBy(*[F.col(c).asc_nulls_first() for c in EVENT_ORDER], F.col("sub"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    s = s.withColumn("_run", F.sum("delta").over(w))
    per_bucket = s.groupBy("row", "_bucket").agg(
        F.sum("delta").alias("_t"), F.least(F.lit(0), F.min("_run")).alias("_m"))
    w2 = (Window.partitionBy("row").orderBy(F.col("_bucket").asc_nulls_first())
          .rowsBetween(Window.unboundedPreceding, -1))
    per_bucket = per_bucket.withColumn("_before", F.coalesce(F.sum("_t").over(w2), F.lit(0)))
    final = per_bucket.groupBy("row").agg(
        (F.sum("_t") - F.least(F.lit(0), F.min(F.col("_before") + F.col("_m")))).alias("copies"))
    return final


def replay_multiset(events: DataFrame) -> DataFrame:
    """The multiset of 22-column rows that results from replaying ``events``."""
    counts = replay_counts(events)
    rows = repeat_rows(counts, "copies")
    return rows.select(*[F.col(f"row.{c}").alias(c) for c in STAGING_COLUMNS])


def multiset_diff(new: DataFrame, old: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Insert ('c') and delete ('d') rows that turn multiset ``old`` into ``new``.

    Rows compare on all ``columns`` with NULL equal to NULL (grouping
    semantics).  A row occurring a times in ``new`` and b times in ``old`` gives
    max(a-b, 0) inserts and max(b-a, 0) deletes.
    """
    cols = columns or STAGING_COLUMNS
    both = (new.select(*cols, F.lit(1).alias("_a"), F.lit(0).alias("_b"))
            .unionByName(old.select(*cols, F.lit(0).alias("_a"), F.lit(1).alias("_b"))))
    counts = both.groupBy(*cols).agg(F.sum("_a").alias("_a"), F.sum("_b").alias("_b"))
    counts = counts.where(F.col("_a") != F.col("_b"))
    ins = counts.where(F.col("_a") > F.col("_b")).select(
        F.lit("c").alias("op"), *cols, (F.col("_a") - F.col("_b")).alias("_n"))
    dels = counts.where(F.col("_b") > F.col("_a")).select(
        F.lit("d").alias("op"), *cols, (F.col("_b") - F.col("_a")).alias("_n"))
    return repeat_rows(ins.unionByName(dels), "_n")


def history(events: DataFrame) -> DataFrame:
    """Validity intervals per (match_id, player_slot) from ordered change events.

    The key is taken from the after-image, or from the before-image for deletes.
    ``valid_to`` is the source time of the key's next event of any kind.
    """
    img = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    k = events.select("*", img["match_id"].alias("match_id"), img["player_slot"].alias("player_slot"))
    k = k.where(F.col("match_id").isNotNull() & F.col("player_slot").isNotNull())
    # Successors are found per (key, day) and, for a day's last event, from the
    # first event of the key's next day: no key is ever sorted as a whole.
    key = ["match_id", "player_slot"]
    k = k.withColumn("_day", F.coalesce(F.floor(F.col("source_ts_ms") / F.lit(86_400_000)), F.lit(-(2 ** 62))))
    w = Window.partitionBy(*key, "_day").orderBy(*[F.col(c).asc_nulls_first() for c in EVENT_ORDER])
    k = k.withColumn("_next_local", F.lead("source_ts_ms").over(w)).withColumn(
        "_has_next", F.lead(F.lit(1)).over(w).isNotNull())
    firsts = k.groupBy(*key, "_day").agg(
        F.min_by("source_ts_ms", F.struct(*[F.col(c) for c in EVENT_ORDER])).alias("_first_src"))
    wk = Window.partitionBy(*key).orderBy("_day")
    firsts = firsts.select(*key, "_day", F.lead("_first_src").over(wk).alias("_next_day_src"),
                           F.lead(F.lit(1)).over(wk).isNotNull().alias("_has_next_day"))
    k = k.join(firsts, [*key, "_day"])
    valid_to = F.timestamp_millis(
        F.when(F.col("_has_next"), F.col("_next_local")).when(F.col("_has_next_day"), F.col("_next_day_src")))
    return k.where(F.col("after").isNotNull()).select(
        "match_id", "player_slot",
        F.timestamp_millis("source_ts_ms").alias("valid_from"),
        valid_to.alias("valid_to"),
        "op",
        F.col("after.account_id").alias("account_id"),
        F.col("after.hero_id").alias("hero_id"),
        F.col("after.leaver_status").alias("leaver_status"),
        F.col("after.radiant_win").alias("radiant_win"),
        valid_to.isNull().alias("is_current"),
    )

