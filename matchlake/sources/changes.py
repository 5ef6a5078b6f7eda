"""Decoding the staging table's change topic.

A message's ``value`` is a UTF-8 JSON envelope ``{"schema": ..., "payload":
{"before", "after", "source", "op", "ts_ms", "transaction"}}``.  It is parsed
once with an explicit schema that leaves out the per-message ``schema`` block;
the parse is a built-in JVM expression, so decoding stays in generated code.

Every message is classified:

* ``tombstone``  the value is NULL (a delete is followed by one);
* ``malformed``  not valid UTF-8, not one JSON value, or no ``payload`` object
                 (a field of another type than declared is NULL, not malformed);
* ``no_after``   the payload has no after-image (deletes);
* ``ok``         an after-image is present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.schemas import ENVELOPE_SCHEMA, STAGING_COLUMNS

TOMBSTONE = "tombstone"
MALFORMED = "malformed"
NO_AFTER = "no_after"
OK = "ok"

# What from_json would otherwise accept beyond JSON.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def envelope(value: Column) -> Column:
    """The envelope struct of a binary message value; NULL if it isn't exactly one JSON object in UTF-8.

    The text is parsed as a list of envelopes, so that anything after the first
    value is an error or a second element.
    """
    text = value.cast("string")
    values = F.from_json(F.when(F.is_valid_utf8(text), F.concat(F.lit("["), text, F.lit("]"))),
                         T.ArrayType(ENVELOPE_SCHEMA), _STRICT)
    return F.get(F.transform(F.array(values), lambda v: F.when(F.size(v) == 1, F.get(v, F.lit(0)))), F.lit(0))


def has_object(text: Column, field: str) -> Column:
    """Whether a text is exactly one JSON value whose ``field`` is an object.

    ``from_json`` also accepts single quotes and text after the value.  The
    strict parser doesn't, once the text is wrapped in a list.
    """
    values = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    kind = F.schema_of_variant(F.try_variant_get(values, f"$[0].{field}", "variant"))
    return F.coalesce(F.try_variant_get(values, "$[1]", "variant").isNull() & kind.startswith("OBJECT"), F.lit(False))


def decode_messages(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_env`` (parsed envelope), ``parsed`` (usable envelope) and ``status``.

    ``parsed`` is true when the value is valid UTF-8 JSON with a ``payload`` object.
    """
    # A filter on the result can't move below ``explode``, where it would parse every message again.
    out = df.select("*", F.explode(F.array(envelope(F.col(value)))).alias("_env"))
    parsed = F.col("_env.payload").isNotNull()
    status = (
        F.when(F.col(value).isNull(), F.lit(TOMBSTONE))
        .when(~parsed, F.lit(MALFORMED))
        .when(F.col("_env.payload.after").isNull(), F.lit(NO_AFTER))
        .otherwise(F.lit(OK))
    )
    return out.withColumn("parsed", parsed).withColumn("status", status)


def image_columns(image: str, prefix: str = "") -> list[Column]:
    """The 22 staging columns of a decoded image (``after`` or ``before``).

    ``radiant_win`` travels as 0/1 and becomes a boolean.
    """
    cols = []
    for name in STAGING_COLUMNS:
        c = F.col(f"_env.payload.{image}.{name}")
        if name == "radiant_win":
            c = c.cast("boolean")
        cols.append(c.alias(prefix + name))
    return cols


def image_struct(image: str) -> Column:
    """The 22-column image as one struct with a boolean ``radiant_win``."""
    return F.struct(*image_columns(image))


def decoded_events(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Usable envelopes with their ordering fields and both images.

    Columns: partition, offset, timestamp, op, ts_ms, source_ts_ms, before,
    after (structs of the 22 staging columns, NULL when absent), plus the
    input columns named in ``keep``.
    """
    d = decode_messages(df).where(F.col("parsed"))
    before = F.when(F.col("_env.payload.before").isNotNull(), image_struct("before"))
    after = F.when(F.col("_env.payload.after").isNotNull(), image_struct("after"))
    return d.select(
        "partition", "offset", "timestamp",
        F.col("_env.payload.op").alias("op"),
        F.col("_env.payload.ts_ms").alias("ts_ms"),
        F.col("_env.payload.source.ts_ms").alias("source_ts_ms"),
        before.alias("before"),
        after.alias("after"),
        *(keep or []),
    )
