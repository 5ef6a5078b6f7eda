"""Table sinks: append, partitioned layout, keyed upsert, compaction, JDBC.

Plain Parquet has no merge, so ``keyed_upsert`` implements copy-on-write per
partition: it reads only the partitions a batch touches, keeps the newest row
per key and overwrites just those partitions (dynamic partition overwrite).
The partition columns must be a function of the key, so a key never moves
between partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.session import run_dir


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (parents included)."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries in a folder (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder this library wrote earlier in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back: computed once, and of a size the planner knows."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staging_append(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a batch of raw rows to a keyless table; nothing is de-duplicated.

    Each batch has its own folder, so a batch that is run again after a failure
    replaces what it had written.
    """
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def partitioned_layout(df: DataFrame, path: str, cols: list[str], order_by: list[Column] | None = None,
                       mode: str = "overwrite") -> None:
    """Write ``column=value`` directories, rows ordered within each partition value.

    Rows are range-partitioned on the partition columns plus the order, so one
    large partition value (a busy day) is spread over several tasks, each writing
    its own sorted file, instead of falling into a single task.
    """
    order = order_by or []
    if order:
        df = df.repartitionByRange(*[F.col(c) for c in cols], *order)
        df = df.sortWithinPartitions(*[F.col(c) for c in cols], *order)
    df.write.mode(mode).partitionBy(*cols).parquet(path)


def precombine(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep the row with the greatest ``order`` per key (``order`` must break all ties).

    ``max_by`` over a struct aggregates partially in every task, so a key with
    very many versions is reduced before the shuffle.  Rows whose key has a
    NULL part are dropped: they cannot be addressed by the key.
    """
    payload = [c for c in df.columns if c not in keys]
    ok = F.lit(True)
    for k in keys:
        ok = ok & F.col(k).isNotNull()
    latest = df.where(ok).groupBy(*keys).agg(
        F.max_by(F.struct(*payload), F.struct(*[F.col(c) for c in order])).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in payload]).select(*df.columns)


def touched_partitions(stored: DataFrame, incoming: DataFrame, partition_by: list[str]) -> DataFrame:
    """The stored rows in the partitions ``incoming`` touches, reading only those partitions.

    The touched values of each partition column are collected and written into
    the scan's partition filter, so Spark lists and reads only those
    directories.  With several partition columns, combinations of touched values
    are read too; their rows are written back unchanged.
    """
    values = incoming.select(*partition_by).distinct().collect()
    touched = stored
    for c in partition_by:
        known = list({v[c] for v in values if v[c] is not None})
        null = F.col(c).isNull() if any(v[c] is None for v in values) else F.lit(False)
        touched = touched.where(F.col(c).isin(known) | null)
    return touched


def upsert_merge(spark: SparkSession, batch: DataFrame, path: str, keys: list[str], order: list[str],
                 partition_by: list[str], decision: str, schema: T.StructType | None = None) -> DataFrame:
    """Decide an upsert without touching the table.

    Returns every incoming row (precombined to one per key) and every stored row
    of the partitions the batch touches, with ``_src`` (0 stored, 1 incoming)
    and ``_keep`` (true for the newest row per key; a stored row wins a tie, so
    replaying a batch changes nothing).  Only the touched partitions are read
    (see :func:`touched_partitions`).  The result is written to the folder
    ``decision``: it holds the stored rows while their files are replaced, so an
    interrupted overwrite can be repeated from it.
    """
    incoming = precombine(batch, keys, order).withColumn("_src", F.lit(1))
    if path_exists(spark, path):
        cols = [c for c in incoming.columns if c != "_src"]
        stored = spark.read.schema(schema or incoming.drop("_src").schema).parquet(path)
        stored_touched = touched_partitions(stored, incoming, partition_by).select(*cols).withColumn("_src", F.lit(0))
        w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order], F.col("_src").asc())
        merge = stored_touched.unionByName(incoming).withColumn("_keep", F.row_number().over(w) == 1)
    else:
        merge = incoming.withColumn("_keep", F.lit(True))
    merge.write.mode("overwrite").parquet(decision)
    return spark.read.schema(merge.schema).parquet(decision)


def write_merge(merge: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite the touched partitions with the kept rows of an :func:`upsert_merge`."""
    kept = merge.where(F.col("_keep")).drop("_src", "_keep").hint("rebalance", *partition_by)
    (kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def keyed_upsert(spark: SparkSession, batch: DataFrame, path: str, keys: list[str], order: list[str],
                 partition_by: list[str], schema: T.StructType | None = None) -> DataFrame:
    """Upsert ``batch`` into the Parquet table at ``path``; returns the merge decision.

    Copy-on-write per partition: precombine the batch, read the stored rows of
    the touched partitions, keep the newest row per key, overwrite only those
    partitions.  Upserting the same batch twice leaves the table unchanged.
    """
    merge = upsert_merge(spark, batch, path, keys, order, partition_by, run_dir(spark, "upsert"), schema)
    write_merge(merge, path, partition_by)
    return merge


def compact_layout(spark: SparkSession, src: str, dst: str, partition_by: list[str], derive: dict[str, Column],
                   schema: T.StructType, order_by: list[Column] | None = None) -> DataFrame:
    """Rewrite the table at ``src`` into a new layout at ``dst`` without changing its rows.

    ``src`` stays as it is, so a job that writes to it can go on; readers use
    ``dst`` once this returns.
    """
    old = spark.read.schema(schema).parquet(src)
    new = old.withColumns(derive)
    partitioned_layout(new, dst, partition_by, order_by=order_by)
    compacted = spark.read.schema(new.schema).parquet(dst)
    if compacted.count() != old.count():
        raise RuntimeError(f"{dst} does not hold the rows of {src}: was it written to meanwhile?")
    return compacted


def jdbc_append(df: DataFrame, url: str, table: str, **options) -> None:
    """Append rows to a SQL table through JDBC; the server coerces types.

    At-least-once: a retried batch appends its rows again.
    """
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode("append")
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()
