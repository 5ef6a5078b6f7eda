"""Dimension lookups: replacing ids with names from the hero and item catalogs.

Two equivalent strategies are offered:

* ``lookup_join`` / ``multi_lookup_join``: left equi-joins.  Spark broadcasts a
  small catalog, so the fact side is not shuffled and the ten item roles reuse
  one broadcast; it picks another join for a large one.
* ``map_lookup`` / ``multi_map_lookup``: a join-free lookup in an id -> name map
  column, for streams or narrow projections.

A missing id, an empty slot (0) and a NULL id all give NULL, and the fact row
survives.  Catalog ids must be unique; a repeated id would multiply fact rows in
a join, so it is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DuplicateCatalogId(ValueError):
    """A catalog holds the same id more than once."""


def check_unique_ids(dim: DataFrame, id_col: str = "id") -> DataFrame:
    """Fail when ``id_col`` repeats in ``dim``; returns ``dim`` unchanged."""
    dup = dim.groupBy(id_col).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateCatalogId(f"catalog id {dup[0][0]!r} occurs {dup[0][1]} times")
    return dim


def lookup_join(fact: DataFrame, dim: DataFrame, column: str, out: str,
                id_col: str = "id", name_col: str = "name", drop: bool = True,
                checked: bool = False) -> DataFrame:
    """Left-join ``dim`` on ``fact[column] = dim[id_col]`` and add ``dim[name_col]`` as ``out``."""
    return multi_lookup_join(fact, dim, {column: out}, id_col, name_col, drop, checked)


def multi_lookup_join(fact: DataFrame, dim: DataFrame, roles: dict[str, str],
                      id_col: str = "id", name_col: str = "name", drop: bool = True,
                      checked: bool = False) -> DataFrame:
    """One dimension in several roles: ``roles`` maps fact column -> output column.

    With ``drop`` the id column is replaced by the name in its position.
    """
    small = dim.select(F.col(id_col).alias("_lk_id"), F.col(name_col).alias("_lk_name"))
    if not checked:
        check_unique_ids(small, "_lk_id")
    out = fact
    for i, (column, target) in enumerate(roles.items()):
        d = small.select(F.col("_lk_id").alias(f"_lk_id{i}"), F.col("_lk_name").alias(f"_lk_name{i}"))
        out = out.join(d, out[column] == d[f"_lk_id{i}"], "left")
    cols = []
    for c in fact.columns:
        if c in roles:
            i = list(roles).index(c)
            if not drop:
                cols.append(F.col(c))
            cols.append(F.col(f"_lk_name{i}").alias(roles[c]))
        else:
            cols.append(F.col(c))
    return out.select(*cols)


def catalog_to_map(dim: DataFrame, id_col: str = "id", name_col: str = "name") -> DataFrame:
    """Fold a catalog into one row holding an id -> name map.

    ``map_from_entries`` raises on a repeated id (Spark's default map-key policy),
    so a catalog with duplicates fails instead of silently choosing a name.
    The partial ``collect_list`` runs per partition before one small merge.
    """
    return dim.agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(id_col), F.col(name_col)))).alias("names")
    )


def map_lookup(df: DataFrame, mapping: Column, column: str, out: str, drop: bool = True) -> DataFrame:
    """Join-free lookup of ``column`` in the map column ``mapping``."""
    return multi_map_lookup(df, mapping, {column: out}, drop)


def multi_map_lookup(df: DataFrame, mapping: Column, roles: dict[str, str], drop: bool = True) -> DataFrame:
    """Replace several id columns by their names in one projection."""
    cols = []
    for c in df.columns:
        if c in roles:
            if not drop:
                cols.append(F.col(c))
            cols.append(F.try_element_at(mapping, F.col(c)).alias(roles[c]))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def literal_map(pairs: list[tuple[int, str]]) -> Column:
    """A constant id -> name map, folded by the optimizer into the plan."""
    if not pairs:
        return F.create_map().cast("map<int,string>")
    keys = F.array(*[F.lit(k) for k, _ in pairs])
    vals = F.array(*[F.lit(v) for _, v in pairs])
    return F.map_from_arrays(keys, vals)
