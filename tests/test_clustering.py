"""The layout for lookups by two columns reads few files for either."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from matchlake.operators import clustering
from tests.helpers import rows


def _share_read(table, column, common=()):
    """Mean share of the files that a lookup of one value of ``column`` reads."""
    files = table.groupBy("file_no").agg(F.min(column).alias("low"), F.max(column).alias("high")).collect()
    values = [r[0] for r in table.select(column).distinct().collect() if r[0] is not None and r[0] not in common]
    return sum(f.low is not None and f.low <= v <= f.high for v in values for f in files) / len(values) / len(files)


@pytest.mark.parametrize("hot", [0, 30])
def test_lookups_by_either_column_read_few_files(spark, tmp_path, hot):
    # Invented players; 40 % are hidden behind the account -1 or NULL, and one account may play in 30 % of the rows.
    draw = F.pmod(F.xxhash64("id", F.lit("kind")), F.lit(100))
    table = spark.range(40_000).select(
        F.floor(F.col("id") / 10).alias("m"),
        F.when(draw < 20, -1).when(draw < 40, None).when(draw < 40 + hot, 77)
        .otherwise(F.pmod(F.xxhash64("id"), F.lit(3000))).cast("long").alias("a"), "id")
    clustering.write_clustered(table, str(tmp_path), "m", "a", common=[-1])
    got = clustering.read_clustered(spark, str(tmp_path))
    assert rows(got.drop("file_no").collect()) == rows(table.collect())
    sizes = [r["count"] for r in got.groupBy("file_no").count().collect()]
    assert 55 <= len(sizes) <= 64 and max(sizes) < 2 * sum(sizes) / len(sizes)
    assert _share_read(got, "m") < 0.25 and _share_read(got, "a", [-1]) < 0.25


def test_readers_keep_the_version_before_until_the_new_one_is_complete(spark, tmp_path):
    table = spark.range(100).select("id", (F.col("id") % 7).alias("a"))
    clustering.write_clustered(table, str(tmp_path), "id", "a", files=4)
    table.limit(5).write.parquet(f"{tmp_path}/1")  # a run that was stopped
    assert clustering.read_clustered(spark, str(tmp_path)).count() == 100
    clustering.write_clustered(table.where("id < 50"), str(tmp_path), "id", "a", files=1)
    assert clustering.read_clustered(spark, str(tmp_path)).count() == 50
    clustering.write_clustered(table.where("false"), str(tmp_path), "id", "a")
    assert clustering.read_clustered(spark, str(tmp_path)).count() == 0
