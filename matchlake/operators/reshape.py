"""Reshaping nested documents: parallel arrays, wide rows, catalog documents, conforming.

All of these are projections (plus one generator), so they run inside one
stage next to the scan, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def zip_flatten(df: DataFrame, parents: dict[str, str], arrays: dict[str, str], outer: bool = False) -> DataFrame:
    """Zip parallel arrays element by element and emit one row per position.

    ``parents`` maps output name -> column kept on every row; ``arrays`` maps
    output name -> array column.  Arrays are aliased before zipping, so the
    element fields carry the output names.  Shorter arrays are padded with
    NULL.  Rows whose arrays are all NULL or empty vanish unless ``outer``.
    """
    zipped = F.arrays_zip(*[F.col(src).alias(name) for name, src in arrays.items()])
    gen = F.inline_outer(zipped) if outer else F.inline(zipped)
    return df.select(*[F.col(src).alias(name) for name, src in parents.items()], gen)


def widen_by_position(df: DataFrame, array: str, fields: list[str], n: int = 10,
                      keep: dict[str, str] | None = None, prefix: str = "p", rest: str = "rest") -> DataFrame:
    """Element i of ``array`` becomes columns ``{prefix}{i+1}_{field}`` for i < n.

    Goes by array position, not by any slot value.  Missing elements give
    NULL (``try_element_at`` never fails past the end); elements past the
    ``n``-th stay together in the array column ``rest``.
    """
    cols: list[Column] = [F.col(src).alias(name) for name, src in (keep or {}).items()]
    for i in range(n):
        el = F.try_element_at(F.col(array), F.lit(i + 1))
        cols += [el[f].alias(f"{prefix}{i + 1}_{f}") for f in fields]
    more = F.slice(F.col(array), n + 1, F.greatest(F.size(array) - n, F.lit(0)))
    return df.select(*cols, F.transform(more, lambda el: F.struct(*[el[f].alias(f) for f in fields])).alias(rest))


def catalog_rows(df: DataFrame, array: str, id_field: str = "id", name_field: str = "name",
                 extra: list[str] | None = None) -> DataFrame:
    """A catalog document (one row holding an array of entries) -> one row per entry."""
    entries = df.select(F.explode(F.col(array)).alias("_e"))
    return entries.select(F.col(f"_e.{id_field}").alias("id"), F.col(f"_e.{name_field}").alias("name"),
                          *[F.col(f"_e.{c}").alias(c) for c in (extra or [])])


def conform(df: DataFrame, schema: T.StructType, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename, drop, order and cast columns to match a target table's schema.

    Integers become booleans by a plain cast (non-zero is true); strings become
    timestamps by parsing.  Target columns missing from ``df`` are NULL.
    """
    src = df
    for old, new in (renames or {}).items():
        src = src.withColumnRenamed(old, new)
    cols = []
    for f in schema.fields:
        if f.name in src.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return src.select(*cols)
