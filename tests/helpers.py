"""Helpers for comparing Spark results with reference SQL and with brute force."""

from __future__ import annotations

import datetime
import decimal
import importlib
import math
import pkgutil

import duckdb

import matchlake.plans

TABLES = ["hero_catalog", "item_catalog", "match_listings", "match_details", "staged_players", "player_changes"]


def job(name: str):
    """The job function called ``name`` in one of the plan modules."""
    for m in pkgutil.iter_modules(matchlake.plans.__path__):
        mod = importlib.import_module(f"matchlake.plans.{m.name}")
        f = getattr(mod, name, None)
        if callable(f):
            return f
    raise KeyError(name)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def norm(v, digits: int = 9):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def rows(records, digits: int = 9) -> list[tuple]:
    """Rows as sorted, normalised tuples (order-free multiset comparison)."""
    return sorted((tuple(norm(x, digits) for x in r) for r in records), key=_key)
