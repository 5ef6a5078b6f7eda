"""The schema of a whole JSON topic: every place in any message, with its types, and a schema to read them all with."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Places that a task counts before it hands them on.
PLACES_HELD = 100_000


class _Fraction(float):
    """A number written with a decimal point or an exponent."""


def _no_json(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "integer", _Fraction: "fraction", type(None): "null"}


def places(value: object, path: str | None = None) -> Iterator[tuple[str, str]]:
    """(path, type) of every value inside a parsed JSON value, itself included unless it is the whole message."""
    if path is not None:
        yield path, _TYPES[type(value)]
    if isinstance(value, dict):
        for key, inner in value.items():
            yield from places(inner, key if path is None else f"{path}.{key}")
    elif isinstance(value, list):
        for inner in value:
            yield from places(inner, f"{path or ''}[]")


def message_places(messages: DataFrame, text: Column, required: str) -> DataFrame:
    """(path, types, messages) over all messages that are one JSON value with an object in the field ``required``.

    Each message counts once for a path, whatever the path holds and however
    often.  Tasks count before they hand on, so little more than the schema itself is shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for message in batch.column(0).to_pylist():
                try:
                    value = json.loads(message, parse_float=_Fraction, parse_int=lambda digits: 0, parse_constant=_no_json)
                except (ValueError, TypeError):
                    continue
                if isinstance(value, dict) and isinstance(value.get(required), dict):
                    inside = set(places(value))
                    found.update(inside)
                    found.update((path, None) for path in {path for path, _ in inside})
            if len(found) > PLACES_HELD:
                yield _counted(found)
                found.clear()
        yield _counted(found)

    counted = messages.where(text.isNotNull()).select(text.alias("text")).mapInArrow(count, "path string, type string, messages long")
    return counted.groupBy("path").agg(F.sort_array(F.collect_set("type")).alias("types"),
                                       F.sum(F.when(F.col("type").isNull(), F.col("messages"))).alias("messages"))


def _counted(found: Counter) -> pa.RecordBatch:
    path, kind = zip(*found) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(path, pa.string()), pa.array(kind, pa.string()), pa.array(list(found.values()), pa.int64())],
                                      ["path", "type", "messages"])


def merged_schema(messages: DataFrame, text: Column, required: str) -> T.StructType:
    """A schema that reads every field of every message, found in one pass over the topic.

    Values of different types in one place are read as VARIANT, and places that are always null as strings.
    """
    value = F.try_parse_json(text)
    wanted = F.schema_of_variant(F.try_variant_get(value, f"$.{required}", "variant")).startswith("OBJECT")
    merged = messages.where(wanted).agg(F.schema_of_variant_agg(value)).first()[0]
    if not merged.startswith("OBJECT<"):
        return T.StructType([])
    merged = re.sub(r"(^|[ <])OBJECT(?=<)", r"\1STRUCT", merged)
    return T.DataType.fromDDL(re.sub(r"([ <])VOID(?=[,>])", r"\1STRING", merged))


def store_schema(spark: SparkSession, schema: T.StructType, path: str) -> None:
    """Write a schema as JSON text into the folder ``path``."""
    spark.createDataFrame([(schema.json(),)], "value string").coalesce(1).write.mode("overwrite").text(path)


def stored_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema that :func:`store_schema` wrote, for a stream to read with."""
    return T.StructType.fromJson(json.loads(spark.read.text(path, wholetext=True).first()[0]))
