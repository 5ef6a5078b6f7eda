"""Jobs that compare what the pipeline stored with what it should hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.functions.columns import player_outcome
from matchlake.operators.tables import precombine
from matchlake.plans.common import table
from matchlake.plans.lake import lake_rows
from matchlake.schemas import MATCH_FIELDS, PLAYER_FIELDS
from matchlake.sources.details import slim_details, usable_details
from matchlake.streaming import enrichment as live

DAY_S = 86_400


def _catalogs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return live.catalogs(table(spark, base_dir, "hero_catalog"), table(spark, base_dir, "item_catalog"))


def _images(spark: SparkSession, base_dir: str) -> DataFrame:
    return live.usable_images(live.classify(table(spark, base_dir, "player_changes")))


def _fetched_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched row per (match_id, player_slot), from the latest fetched document that holds the slot."""
    docs = usable_details(slim_details(table(spark, base_dir, "match_details")))
    players = docs.select("fetched_at", "file_name", *[F.col(f"result.{c}") for c in MATCH_FIELDS],
                          F.posexplode("result.players").alias("position", "p"))
    rows = players.select("fetched_at", "file_name", "position", *MATCH_FIELDS, *[F.col(f"p.{c}") for c in PLAYER_FIELDS])
    latest = precombine(rows, live.LAKE_KEYS, ["fetched_at", "file_name", "position"])
    return live.enrich(latest, *_catalogs(spark, base_dir))


def lake_source_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Player rows on which the enriched lake and the fetched match details disagree.

    ``status`` tells which side lacks the row, or that values differ;
    ``differing_columns`` then names the columns.  NULL equals NULL.
    """
    values = sorted(set(live.ENRICHED_COLUMNS) - set(live.LAKE_KEYS))
    lake, source = (rows.select(*live.LAKE_KEYS, F.struct(*values).alias(side)) for side, rows in (
        ("lake", lake_rows(spark, base_dir)), ("source", _fetched_rows(spark, base_dir))))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"lake.{c}").eqNullSafe(F.col(f"source.{c}")), F.lit(c)) for c in values]))
    status = (F.when(F.col("lake").isNull(), "missing_in_lake").when(F.col("source").isNull(), "missing_in_source")
              .when(F.size(differing) > 0, "different"))
    return (lake.join(source, live.LAKE_KEYS, "full_outer")
            .select(*live.LAKE_KEYS, status.alias("status"), F.when(status == "different", differing).alias("differing_columns"))
            .where("status IS NOT NULL"))


def lake_serving_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day of match start: serving rows, lake rows, and why the serving table has more.

    The serving table keeps every message it was sent.  Its rows are counted by
    value first, so copies cost nothing further on; the value with the latest
    message of its key is the lake's row.
    """
    serving = live.enrich(_images(spark, base_dir), *_catalogs(spark, base_dir))
    versions = serving.groupBy(*live.ENRICHED_COLUMNS).agg(F.count("*").alias("n"), F.max(F.struct(*live.ORDER)).alias("latest"))
    newest = versions.groupBy(*live.LAKE_KEYS).agg(F.max("latest").alias("newest"))
    in_lake = F.col("latest").eqNullSafe(F.col("newest"))
    return versions.join(newest, live.LAKE_KEYS).groupBy(F.to_date("start_time").alias("day")).agg(
        F.sum("n").alias("serving_rows"),
        F.count_if(in_lake).alias("lake_rows"),
        F.sum(F.when(in_lake, F.col("n") - 1).otherwise(0)).alias("repeated_rows"),
        F.sum(F.when(in_lake, 0).otherwise(F.col("n"))).alias("replaced_rows"),
    )


def daily_figure_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily picks and wins per hero that changed after their UTC day had closed.

    Only the last version of a player row on each arrival day can be in the
    state at a midnight, so versions are reduced to one per row and day before
    they are put in order.
    """
    row = F.struct("hero_id", F.floor(F.col("start_time") / DAY_S).alias("day"),
                   player_outcome("player_slot", "radiant_win").alias("win"))
    versions = (_images(spark, base_dir).where("_ts_ms IS NOT NULL")
                .groupBy(*live.LAKE_KEYS, F.floor(F.col("_ts_ms") / (DAY_S * 1000)).alias("arrived"))
                .agg(F.max_by(row, F.struct(*live.ORDER)).alias("row")))
    replaced = F.lead("arrived").over(Window.partitionBy(*live.LAKE_KEYS).orderBy("arrived"))
    states = versions.select("row.*", "arrived", replaced.alias("replaced")).where("day IS NOT NULL")
    published = (F.col("arrived") <= F.col("day")) & F.coalesce(F.col("replaced") > F.col("day"), F.lit(True))
    current = F.col("replaced").isNull()
    figures = states.groupBy(F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "hero_id").agg(
        F.count_if(published).alias("published_picks"), F.count_if(current).alias("current_picks"),
        F.count_if(published & F.col("win")).alias("published_wins"), F.count_if(current & F.col("win")).alias("current_wins"))
    return figures.where("published_picks != current_picks OR published_wins != current_wins")
