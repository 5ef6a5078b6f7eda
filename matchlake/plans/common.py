"""Inputs shared by the jobs: landed tables, current documents, player rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.columns import player_outcome, side, utc_date
from matchlake.schemas import HERO_MARKER, ITEM_MARKER
from matchlake.session import prepare
from matchlake.sources.details import current_documents, player_rows, slim_details
from matchlake.sources.tables import read_table


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base_dir, name)


def current_docs(spark: SparkSession, base_dir: str, player_fields: list[str] | None = None) -> DataFrame:
    """Current document per match, reading only the match fields and ``player_fields``."""
    return current_documents(slim_details(table(spark, base_dir, "match_details"), player_fields))


def current_players(spark: SparkSession, base_dir: str, **kwargs) -> DataFrame:
    """Player rows of every match's current document, with ``win``, ``side`` and ``day``."""
    rows = player_rows(current_docs(spark, base_dir), **kwargs)
    return rows.withColumns({
        "win": player_outcome("player_slot", "radiant_win"),
        "side": side("player_slot"),
        "day": utc_date("start_time"),
    })


def hero_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """(id, hero): catalog ids with the internal marker removed from the name."""
    h = table(spark, base_dir, "hero_catalog")
    return h.select("id", F.replace(F.col("name"), F.lit(HERO_MARKER), F.lit("")).alias("hero"))


def item_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """(id, name, localized_name): internal name without its marker, display name as is."""
    i = table(spark, base_dir, "item_catalog")
    return i.select("id", F.replace(F.col("name"), F.lit(ITEM_MARKER), F.lit("")).alias("name"),
                    "localized_name")


def win_counts(win: str | Column = "win") -> list[Column]:
    """picks / wins / win_rate aggregates over a boolean win column."""
    w = F.col(win) if isinstance(win, str) else win
    return [
        F.count(F.lit(1)).alias("picks"),
        F.count_if(w).alias("wins"),
        (F.count_if(w) / F.nullif(F.count(w), F.lit(0))).alias("win_rate"),
    ]
