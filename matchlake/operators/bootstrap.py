"""Bootstrap totals of a large table in one pass.

Drawing whole units (here matches) with replacement gives each unit a number of
copies that is close to Poisson distributed with mean one.  These numbers come
from a hash of the unit and the draw.  So every task can weigh its rows on its
own, all rows of a unit get the same weights wherever they are, and reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Poisson(1) numbers by the 16 bits of hash that choose them.
COPIES = np.searchsorted(np.cumsum([exp(-1) / factorial(k) for k in range(10)]) * 2**16, np.arange(2**16), side="right").astype(np.uint8)
# Totals of so many groups are held by a task at a time.
GROUPS_HELD = 1000


def _mixed(z: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser."""
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def copies(units: np.ndarray, draws: int) -> np.ndarray:
    """How often each draw holds each unit: one row per unit (an int64 id), one column per draw."""
    steps = np.arange(1, -(-draws // 4) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return COPIES[_mixed(_mixed(units.astype(np.uint64))[:, None] + steps).view(np.uint16)[:, :draws]]


def bootstrap_totals(rows: DataFrame, unit: str, group: str, draws: int) -> DataFrame:
    """(group, draw, n, hits): rows and hits of every group in each of ``draws`` draws that holds the group.

    ``rows`` has the ``unit`` (a whole number), the ``group`` (an int) and
    ``hit``, a boolean; none is NULL.
    """
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for g, (n, hits) in totals.items():
                held = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(held), g, np.int32)), pa.array(held.astype(np.int32)),
                     pa.array(n[held].astype(np.int64)), pa.array(hits[held].astype(np.int64))], [group, "draw", "n", "hits"])
            totals.clear()

        for batch in batches:
            units, unit_at = np.unique(batch.column(0).to_numpy(zero_copy_only=False), return_inverse=True)
            groups = batch.column(1).to_numpy(zero_copy_only=False)
            hit = batch.column(2).to_numpy(zero_copy_only=False)
            weights = copies(units, draws)
            order = np.argsort(groups, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1):
                if not len(part):
                    continue
                of_part = weights[unit_at[part]]
                added = np.stack([of_part.sum(0, dtype=np.int64), of_part[hit[part]].sum(0, dtype=np.int64)])
                g = int(groups[part[0]])
                totals[g] = totals[g] + added if g in totals else added
                if len(totals) >= GROUPS_HELD:
                    yield from flush()
        yield from flush()

    return (rows.select(F.col(unit).cast("long"), F.col(group).cast("int"), "hit")
            .mapInArrow(weigh, f"{group} int, draw int, n long, hits long")
            .groupBy(group, "draw").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")))
