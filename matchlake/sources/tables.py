"""Readers for the landed Parquet tables.

Each table is read with its declared schema, so a job that needs only a few
columns (or a few nested fields of ``match_details.result``) reads only those:
Spark prunes the Parquet scan to the fields the plan references.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchlake.schemas import TABLE_SCHEMAS
from matchlake.session import table_path


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``base_dir`` (``<base_dir>/<name>.parquet``)."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def table_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed table at ``path``, a Parquet file or a folder of part files, as a stream.

    A stream source takes a folder or a pattern, not a single file.  The last
    letter is therefore given as a pattern, which matches only ``path`` itself.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
