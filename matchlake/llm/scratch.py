"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.session import run_dir

ROW_KEY = "_row_key"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and read it back.

    The returned frame has no lineage, so a lost executor costs at most one
    read of the written files, and the planner knows the table's size.  What was
    shuffled for it is removed from the executors' disks once it is written.
    """
    path = run_dir(df.sparkSession, name)
    before = df.sparkSession.conf.get(SHUFFLE_CLEANUP)
    df.sparkSession.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        df.sparkSession.conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(df: DataFrame) -> DataFrame:
    """``df`` with a different number in ROW_KEY for every row; written, so that each reading sees the same numbers."""
    return written(df.withColumn(ROW_KEY, F.monotonically_increasing_id()), "keyed-rows")
