"""File and topic sources: raw JSON documents, sample-based schemas and streams.

* ``json_document_scan``   pretty-printed API responses, one document per file.
* ``schema_from_sample``   a read schema inferred from one sample message.
* ``landed_document_stream`` responses picked up incrementally as they land.
* ``topic_stream``         the change topic as a stream: Kafka when servers are
                           given, otherwise a folder of landed topic rows with
                           the same columns (``partition``, ``offset``,
                           ``timestamp``, ``value``, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.schemas import DETAIL_DOCUMENT_SCHEMA, TOPIC_SCHEMA


def json_document_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read multi-line JSON documents (one per file) with an explicit schema.

    ``_source_file`` records the file each document came from.
    """
    reader = spark.read.option("multiLine", True).option("mode", "PERMISSIVE")
    reader = reader.schema(schema or DETAIL_DOCUMENT_SCHEMA)
    return reader.json(path).withColumn("_source_file", F.col("_metadata.file_path"))


def schema_from_sample(spark: SparkSession, messages: DataFrame, value: str = "value") -> T.StructType:
    """Infer the JSON schema of a topic's values from one sample message.

    The sample is the first message, by partition then offset, whose value is
    JSON with a non-NULL ``payload.after`` object; only that one value is brought
    to the driver, where Spark's JSON inference runs on it.
    """
    text = F.col(value).cast("string")
    has_after = F.get_json_object(text, "$.payload.after").isNotNull()
    sample = (messages.where(F.col(value).isNotNull() & has_after)
              .orderBy("partition", "offset").select(text.alias("v")).limit(1).collect())
    if not sample:
        return T.StructType([])
    ddl = spark.range(1).select(F.schema_of_json(F.lit(sample[0]["v"]))).first()[0]
    return T.StructType.fromDDL(ddl)


def landed_document_stream(spark: SparkSession, directory: str, schema: T.StructType | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream JSON responses as files land in ``directory``."""
    reader = spark.readStream.schema(schema or DETAIL_DOCUMENT_SCHEMA).option("multiLine", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(directory)


def topic_stream(spark: SparkSession, topics: str | None = None, servers: str | None = None,
                 starting_offsets: str = "earliest", path: str | None = None,
                 max_offsets_per_trigger: int | None = None, max_files_per_trigger: int | None = None,
                 options: dict | None = None) -> DataFrame:
    """The change topic as a stream with Kafka's columns.

    With ``servers`` this subscribes to ``topics`` through Spark's Kafka source
    (the connector must be on the classpath).  With ``path`` it reads landed topic
    rows (Parquet with the same columns) incrementally, which is how the jobs run
    where no broker is reachable.
    """
    if servers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", servers)
                  .option("subscribe", topics)
                  .option("startingOffsets", starting_offsets))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    if path is None:
        raise ValueError("either servers or path is required")
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
