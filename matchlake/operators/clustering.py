"""A table layout for lookups by either of two columns.

Sorting by one column scatters the values of the other over all files.  Here the
first column is cut into slices of equal size, and rows are sorted by the second
column within each slice: upwards in one slice, downwards in the next, so that a
file across a border still holds few values of either.  With n files, a lookup
by one of the columns reads about the square root of n.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators.tables import list_names, touch


def clustered(df: DataFrame, first: str, second: str, files: int, common: list | None = None) -> DataFrame:
    """``df`` in up to ``files`` partitions of similar size, for lookups by ``first`` or ``second``.

    Both columns are whole numbers.  Rows whose ``second`` is NULL or one of the
    ``common`` values, which nobody looks up, lie apart and are sorted by ``first``.
    """
    searched = F.coalesce(~F.col(second).isin(common or []), F.lit(False))
    slices = max(1, round(math.sqrt(files)))
    borders = df.where(searched).agg(
        F.percentile_approx(first, [i / slices for i in range(1, slices)] or [0.5], 100 * slices)).first()[0] or []
    slice_no = F.size(F.filter(F.lit(borders), lambda b: b < F.col(first))) if borders else F.lit(0)
    upwards = F.when(slice_no % 2 == 0, F.col(second)).otherwise(-F.col(second))
    order = [searched, F.when(searched, slice_no), F.when(searched, upwards), F.col(first)]
    return df.repartitionByRange(files, *order).sortWithinPartitions(*order)


def write_clustered(df: DataFrame, path: str, first: str, second: str, files: int = 64, common: list | None = None) -> None:
    """Write ``df`` as the new version of the table at ``path``, laid out by :func:`clustered`.

    Readers get the version before until this one is complete.
    """
    spark = df.sparkSession
    version = max((int(v) for v in list_names(spark, path) if v.isdigit()), default=-1) + 1
    clustered(df, first, second, files, common).write.parquet(f"{path}/{version}")
    if spark.read.schema(df.schema).parquet(f"{path}/{version}").count() != df.count():
        raise RuntimeError(f"{path}/{version} does not hold all rows: was their table written to meanwhile?")
    touch(spark, f"{path}/_complete/{version}")


def read_clustered(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the newest complete version, with ``file_no``, the number of the file that holds them."""
    current = f"{path}/{max(map(int, list_names(spark, f'{path}/_complete')))}"
    names = sorted(n for n in list_names(spark, current) if n.startswith("part-"))
    numbers = spark.createDataFrame(list(enumerate(names)), "file_no int, _file string")
    rows = spark.read.parquet(current)
    return rows.select("*", F.col("_metadata.file_name").alias("_file")).join(F.broadcast(numbers), "_file").drop("_file")
