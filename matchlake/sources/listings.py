"""Match-listing responses ("latest matches" polls).

A landed listing is *usable* when the call returned HTTP 200, the body parses
as JSON and ``result.status`` is 1.  Rate-limit pages, error bodies and
truncated JSON are quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.schemas import CORRUPT_FIELD, LISTING_BODY_SCHEMA
from matchlake.sources.changes import has_object

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD}


def parse_listings(listings: DataFrame) -> DataFrame:
    """Add ``doc`` (parsed body), ``usable`` and ``reason`` (NULL when usable)."""
    doc = F.from_json(F.col("body"), LISTING_BODY_SCHEMA, _JSON_OPTIONS)
    out = listings.withColumn("doc", doc)
    parsed = has_object(F.col("body"), "result") & F.col("doc").isNotNull()
    reason = (
        F.when(F.coalesce(F.col("http_status"), F.lit(-1)) != 200, F.lit("http_status"))
        .when(~F.coalesce(parsed, F.lit(False)), F.lit("unparsable"))
        .when(F.coalesce(F.col("doc.result.status"), F.lit(-1)) != 1, F.lit("api_status"))
    )
    return out.withColumn("reason", reason).withColumn("usable", F.col("reason").isNull())


def listed_matches(listings: DataFrame) -> DataFrame:
    """One row per match entry of every usable listing (repeats kept).

    Columns: file_name, polled_at, entry_index and the entry's fields
    (match_id, match_seq_num, start_time, lobby_type, players).
    """
    p = parse_listings(listings).where(F.col("usable"))
    return p.select(
        "file_name", "polled_at",
        F.posexplode(F.col("doc.result.matches")).alias("entry_index", "m"),
    ).select(
        "file_name", "polled_at", "entry_index",
        F.col("m.match_id").alias("match_id"),
        F.col("m.match_seq_num").alias("match_seq_num"),
        F.col("m.start_time").alias("start_time"),
        F.col("m.lobby_type").alias("lobby_type"),
        F.col("m.players").alias("players"),
    )


def listed_ids(listings: DataFrame) -> DataFrame:
    """Distinct non-NULL match ids named by usable listings."""
    return listed_matches(listings).where(F.col("match_id").isNotNull()).select("match_id").distinct()
