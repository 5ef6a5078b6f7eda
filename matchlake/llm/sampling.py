"""Small samples of large tables for the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def lowest_hashes(rows: DataFrame, n: int, population: int) -> list[Row]:
    """The up to ``n`` rows with the smallest ``h``, a 64-bit hash in the first column.

    ``rows`` are all or some of ``population`` rows.  Sorting with a limit makes
    every task send ``n`` rows to the driver.  So a small range of hashes is tried
    first, and a wider one only while too few rows are found: all tasks together
    send a small multiple of ``n``, however many there are.
    """
    share = 4 * n / max(1, population)
    while True:
        part = rows if share >= 1 else rows.where(F.col("h") < F.lit(int(share * 2**64) - 2**63))
        found = part.orderBy(*rows.columns).limit(n).collect()
        if len(found) == n or share >= 1:
            return found
        share *= 8
