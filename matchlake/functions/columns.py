"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlake.schemas import ITEM_SLOTS, PLACEHOLDER_ACCOUNT, SIDE_THRESHOLD


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def side(slot: str | Column, threshold: int = SIDE_THRESHOLD) -> Column:
    """0 for the first side (slot below threshold), 1 for the second, else NULL."""
    s = _col(slot)
    return F.when(s < threshold, F.lit(0)).when(s > threshold, F.lit(1))


def player_outcome(slot: str | Column, first_side_won: str | Column,
                   threshold: int = SIDE_THRESHOLD, null_as: bool | None = None) -> Column:
    """A player's own result from the team result.

    The first side's players take ``first_side_won``; the second side's take its
    negation.  A slot equal to the threshold, a NULL slot or a NULL team result
    gives NULL, unless ``null_as`` names the value an unknown team result maps
    to on the first side (the second side then gets its negation).
    """
    s, w = _col(slot), _col(first_side_won)
    if null_as is not None:
        w = F.coalesce(w, F.lit(null_as))
    return F.when(s < threshold, w).when(s > threshold, ~w)


def radiant_win_from_int(c: str | Column) -> Column:
    """The change feed carries the team result as 0/1; map it to a boolean."""
    return _col(c).cast("boolean")


def epoch_to_timestamp(c: str | Column) -> Column:
    """Epoch seconds -> TIMESTAMP (an instant; shown in the session zone, UTC)."""
    return F.timestamp_seconds(_col(c))


def epoch_ms_to_timestamp(c: str | Column) -> Column:
    return F.timestamp_millis(_col(c))


def utc_date(epoch_seconds: str | Column) -> Column:
    """UTC calendar date of an epoch-seconds value (session zone pinned to UTC)."""
    return F.to_date(F.timestamp_seconds(_col(epoch_seconds)))


def date_parts(ts: str | Column) -> list[Column]:
    """year, month and day-of-month columns of a timestamp."""
    t = _col(ts)
    return [F.year(t).alias("year"), F.month(t).alias("month"), F.dayofmonth(t).alias("day")]


def strip_marker(c: str | Column, marker: str) -> Column:
    """Remove every literal occurrence of ``marker`` (case-sensitive, anywhere)."""
    return F.replace(_col(c), F.lit(marker), F.lit(""))


def pack_array(cols: list[str | Column]) -> Column:
    """Several columns into one array, in the given order, NULLs and repeats kept."""
    return F.array(*[_col(c) for c in cols])


def as_set(arr: str | Column) -> Column:
    """An array as a set: NULLs dropped, distinct, sorted ascending."""
    return F.array_sort(F.array_distinct(F.array_compact(_col(arr))))


def item_id_set(slots: list[str] | None = None) -> Column:
    """Distinct non-NULL, non-zero item ids across the ten slots, ascending."""
    arr = F.array(*[F.col(c) for c in (slots or ITEM_SLOTS)])
    return F.array_sort(F.array_distinct(F.filter(arr, lambda x: x.isNotNull() & (x != 0))))


def is_identified(account: str | Column) -> Column:
    """True for a real account id: not NULL and not the shared placeholder."""
    a = _col(account)
    return a.isNotNull() & (a != F.lit(PLACEHOLDER_ACCOUNT))


def week_monday(d: str | Column) -> Column:
    """The Monday of the week that contains date ``d``."""
    return F.date_trunc("week", _col(d)).cast("date")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    n, d = _col(num), _col(den)
    return F.when(d > 0, n.cast("double") / d)


def first_per_key(arr: str | Column, key: str) -> Column:
    """Array elements whose ``key`` field did not occur in an earlier element (NULL-safe)."""
    a = _col(arr)
    return F.filter(a, lambda p, i: ~F.exists(F.slice(a, 1, i), lambda q: q[key].eqNullSafe(p[key])))


def count_mismatched(a: str | Column, b: str | Column, key: str) -> Column:
    """Keys present in only one of two arrays, or whose elements differ (NULL-safe).

    Both arrays should hold one element per key (see :func:`first_per_key`);
    the comparison runs inside the row, so no shuffle is needed.
    """
    x, y = _col(a), _col(b)
    keys = F.array_distinct(F.concat(F.transform(x, lambda p: p[key]), F.transform(y, lambda p: p[key])))

    def at(arr: Column, k: Column) -> Column:
        return F.try_element_at(F.filter(arr, lambda p: p[key].eqNullSafe(k)), F.lit(1))

    return F.size(F.filter(keys, lambda k: ~at(x, k).eqNullSafe(at(y, k))))
