"""Jobs over the landed "latest matches" listing polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.functions.columns import count_mismatched, first_per_key
from matchlake.plans.common import table
from matchlake.schemas import TABLE_SCHEMAS
from matchlake.session import prepare, run_dir, table_path
from matchlake.sources.details import current_documents, slim_details, usable_details
from matchlake.sources.listings import listed_ids, listed_matches, parse_listings
from matchlake.sources.tables import table_stream
from matchlake.streaming.overdue import Watch, overdue, start_watch

DAILY_QUOTA = 100_000


def _listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "match_listings")


def listing_poll_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse listings with a fixed schema; one row per listed match; quarantine unusable responses.

    Writes ``<out>/listed_matches`` and ``<out>/quarantine`` and returns the
    listed-match table as read back.  The first listing of a match (earliest
    poll, then smallest file name) supplies its fields; ``times_listed`` counts
    distinct landed files, so a file landed twice counts once.
    """
    raw = _listings(spark, base_dir)
    parsed = parse_listings(raw)
    quarantine = parsed.where(~F.col("usable")).select("file_name", "polled_at", "http_status", "reason")
    entries = listed_matches(raw).where(F.col("match_id").isNotNull())
    first = F.min_by(
        F.struct(
            "match_seq_num", "start_time", "lobby_type",
            F.coalesce(F.size("players"), F.lit(0)).alias("roster_size"),
            F.col("polled_at").alias("first_listed_at"),
        ),
        F.struct("polled_at", "file_name", "entry_index"),
    )
    listed = entries.groupBy("match_id").agg(first.alias("f"), F.count_distinct("file_name").alias("times_listed"))
    listed = listed.select("match_id", "f.*", "times_listed")
    path = out_dir or run_dir(spark, "listing_ingest")
    quarantine.write.mode("overwrite").parquet(f"{path}/quarantine")
    listed.write.mode("overwrite").parquet(f"{path}/listed_matches")
    return spark.read.schema(listed.schema).parquet(f"{path}/listed_matches")


def latest_listed_matches(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` greatest listed match ids (newest means greatest id), rank 1 first.

    A global top-k: Spark keeps k rows per task and merges them, never sorting
    the whole input.
    """
    ids = listed_ids(_listings(spark, base_dir))
    top = ids.orderBy(F.col("match_id").desc()).limit(k)
    w = Window.orderBy(F.col("match_id").desc())
    return top.select("match_id", F.row_number().over(w).cast("int").alias("rank"))


def listed_detail_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed ids against fetched detail documents: fetched, missing or unlisted."""
    listed = listed_ids(_listings(spark, base_dir)).withColumn("_listed", F.lit(True))
    details = table(spark, base_dir, "match_details")
    fetched_stats = usable_details(details).groupBy(F.col("result.match_id").alias("match_id")).agg(
        F.count_distinct("file_name").alias("fetches"))
    current = current_documents(slim_details(details, ["player_slot"])).select(
        "match_id", "file_name", "fetched_at",
        F.coalesce(F.size("result.players"), F.lit(0)).alias("player_count"))
    fetched = current.join(fetched_stats, "match_id").withColumn("_fetched", F.lit(True))
    both = listed.join(fetched, "match_id", "full_outer")
    status = (F.when(F.col("_listed") & F.col("_fetched"), F.lit("fetched"))
              .when(F.col("_listed"), F.lit("missing")).otherwise(F.lit("unlisted")))
    return both.select("match_id", status.alias("status"), "file_name", "fetched_at", "player_count", "fetches")


def listing_roster_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compare each match's roster in its latest listing with its current detail document.

    Rosters are compared slot by slot (first element of a repeated slot);
    a slot mismatches when it is in one roster only or its account or hero
    differs (NULL-safe).
    """
    entries = listed_matches(_listings(spark, base_dir)).where(F.col("match_id").isNotNull())
    latest = entries.groupBy("match_id").agg(
        F.max_by("players", F.struct("polled_at", "file_name", F.col("entry_index") * -1)).alias("lp"))
    details = current_documents(slim_details(table(spark, base_dir, "match_details"),
                                             ["player_slot", "account_id", "hero_id"])).select(
        "match_id", F.col("result.players").alias("dp"))
    j = latest.join(details, "match_id")

    def slim(arr: str) -> F.Column:
        return F.coalesce(
            F.transform(F.col(arr), lambda p: F.struct(p["player_slot"].alias("player_slot"),
                                                       p["account_id"].alias("account_id"),
                                                       p["hero_id"].alias("hero_id"))),
            F.array().cast("array<struct<player_slot:int,account_id:bigint,hero_id:int>>"))

    # As columns of their own, the rosters are built once per match and not again for every slot.
    rosters = j.select(
        "match_id",
        F.coalesce(F.size("lp"), F.lit(0)).alias("listed_players"),
        F.coalesce(F.size("dp"), F.lit(0)).alias("detail_players"),
        first_per_key(slim("lp"), "player_slot").alias("listed"), first_per_key(slim("dp"), "player_slot").alias("detail"))
    return rosters.select("match_id", "listed_players", "detail_players",
                          count_mismatched("listed", "detail", "player_slot").cast("int").alias("mismatched_slots"))


def listing_sequence_gaps(spark: SparkSession, base_dir: str, bucket_bits: int = 20) -> DataFrame:
    """Holes between consecutive sequence numbers seen by the listing polls.

    Sequence numbers are cut into ranges of 2**bucket_bits; each range finds its
    inner gaps with a window over that range only, and the gaps between ranges
    come from a small per-range (min, max) table.  No step needs all numbers in
    one task.
    """
    seqs = (listed_matches(_listings(spark, base_dir)).where(F.col("match_seq_num").isNotNull())
            .select(F.col("match_seq_num").alias("seq")).distinct()
            .withColumn("_b", F.shiftright("seq", bucket_bits)))
    w = Window.partitionBy("_b").orderBy("seq")
    inner = seqs.select(F.lag("seq").over(w).alias("prev_seq"), F.col("seq").alias("next_seq"))
    ranges = seqs.groupBy("_b").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"))
    rw = Window.orderBy("_b")
    across = ranges.select(F.lag("hi").over(rw).alias("prev_seq"), F.col("lo").alias("next_seq"))
    gaps = inner.unionByName(across).where(F.col("prev_seq").isNotNull())
    return gaps.select("prev_seq", "next_seq", (F.col("next_seq") - F.col("prev_seq") - 1).alias("missing")).where(
        F.col("missing") > 0)


def api_call_budget(spark: SparkSession, base_dir: str, quota: int = DAILY_QUOTA) -> DataFrame:
    """Web API calls per UTC day (listing and detail files, each landed file once) against the quota."""
    lc = _listings(spark, base_dir).groupBy(F.to_date("polled_at").alias("day")).agg(
        F.count_distinct("file_name").alias("listing_calls"))
    dc = table(spark, base_dir, "match_details").groupBy(F.to_date("fetched_at").alias("day")).agg(
        F.count_distinct("file_name").alias("detail_calls"))
    j = lc.join(dc, "day", "full_outer").select(
        "day", F.coalesce("listing_calls", F.lit(0)).alias("listing_calls"),
        F.coalesce("detail_calls", F.lit(0)).alias("detail_calls"))
    total = F.col("listing_calls") + F.col("detail_calls")
    return j.select("day", "listing_calls", "detail_calls", total.alias("total_calls"),
                    (total / F.lit(float(quota))).alias("quota_share"), (total > quota).alias("over_quota"))


def raw_text_marker_replace(spark: SparkSession, base_dir: str, old: str = "item_", new: str = "") -> DataFrame:
    """Replace every occurrence of ``old`` by ``new`` in raw listing bodies, before any parsing."""
    if not old:
        raise ValueError("old must be non-empty")
    l = _listings(spark, base_dir)
    return l.select("file_name", "polled_at", F.replace(F.col("body"), F.lit(old), F.lit(new)).alias("body"))


def listing_poll_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long after a match starts it is first listed and first fetched, per UTC day of match start.

    Per match: the first usable listing that names it and the first usable
    detail fetch.  The start time is the current detail document's, else the
    first listing's.  Delays are whole seconds from start to poll or fetch.
    One row per day: matches seen, how many were listed and fetched, and the
    mean and worst delay of each step.
    """
    entries = listed_matches(_listings(spark, base_dir)).where(F.col("match_id").isNotNull())
    listed = entries.groupBy("match_id").agg(
        F.min("polled_at").alias("first_listed_at"),
        F.min_by("start_time", F.struct("polled_at", "file_name", "entry_index")).alias("listed_start"))
    details = table(spark, base_dir, "match_details")
    fetched = usable_details(details).groupBy(F.col("result.match_id").alias("match_id")).agg(
        F.min("fetched_at").alias("first_fetched_at"))
    current = current_documents(slim_details(details, ["player_slot"])).select(
        "match_id", F.col("result.start_time").alias("detail_start"))
    m = (listed.join(fetched, "match_id", "full_outer").join(current, "match_id", "left")
         .withColumn("start", F.coalesce("detail_start", "listed_start")))
    def secs(c: F.Column) -> F.Column:
        return F.floor(F.unix_micros(c) / F.lit(1_000_000))

    m = m.select(
        F.to_date(F.timestamp_seconds("start")).alias("day"),
        (secs(F.col("first_listed_at")) - F.col("start")).alias("listing_delay_s"),
        (secs(F.col("first_fetched_at")) - F.col("start")).alias("fetch_delay_s"),
        F.col("first_listed_at").isNotNull().alias("listed"),
        F.col("first_fetched_at").isNotNull().alias("fetched"),
    )
    return m.groupBy("day").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if("listed").alias("listed_matches"),
        F.count_if("fetched").alias("fetched_matches"),
        F.avg("listing_delay_s").alias("avg_listing_delay_s"),
        F.max("listing_delay_s").cast("bigint").alias("max_listing_delay_s"),
        F.avg("fetch_delay_s").alias("avg_fetch_delay_s"),
        F.max("fetch_delay_s").cast("bigint").alias("max_fetch_delay_s"),
    )


def overdue_match_details(spark: SparkSession, base_dir: str, root: str | None = None, max_wait: str = "24 hours",
                          max_files: int | None = None) -> DataFrame:
    """Listed matches whose details did not arrive within ``max_wait`` of the first listing, so that they can be fetched.

    Both landed tables are read as streams.  With the same ``root`` a later run
    takes up what has landed since.
    """
    prepare(spark)
    watch = Watch(root or run_dir(spark, "overdue"), max_wait)
    listings, details = (table_stream(spark, table_path(base_dir, t), TABLE_SCHEMAS[t], max_files) for t in ("match_listings", "match_details"))
    start_watch(spark, listings, details, watch, wait=True)
    return overdue(spark, watch)
