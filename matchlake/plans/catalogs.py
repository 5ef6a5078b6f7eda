"""Hero and item dimensions, as tables and as id -> name maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.plans.common import hero_dimension, item_dimension, table
from matchlake.session import run_dir


def hero_catalog_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hero dimension (id, hero) with the internal marker removed; written and read back."""
    heroes = hero_dimension(spark, base_dir)
    path = out_dir or run_dir(spark, "hero_dimension")
    heroes.write.mode("overwrite").parquet(path)
    return spark.read.schema(heroes.schema).parquet(path)


def item_catalog_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Item dimension (id, name, localized_name): stripped internal name and display name."""
    items = item_dimension(spark, base_dir)
    path = out_dir or run_dir(spark, "item_dimension")
    items.write.mode("overwrite").parquet(path)
    return spark.read.schema(items.schema).parquet(path)


def catalog_lookup_maps(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: hero id -> short name and item id -> display name maps; fails on a repeated id."""
    heroes = hero_dimension(spark, base_dir).select("id", F.col("hero").alias("name"), F.lit(True).alias("_hero"))
    items = table(spark, base_dir, "item_catalog").select(
        "id", F.col("localized_name").alias("name"), F.lit(False).alias("_hero"))
    entry = F.struct("id", "name")
    return heroes.unionByName(items).agg(
        F.map_from_entries(F.collect_list(F.when(F.col("_hero"), entry))).alias("hero_names"),
        F.map_from_entries(F.collect_list(F.when(~F.col("_hero"), entry))).alias("item_names"),
    )
