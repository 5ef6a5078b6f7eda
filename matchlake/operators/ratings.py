"""Sequential Elo ratings, replayed per independent group of players.

Elo is order dependent: a match's update uses the ratings its players had just
before it.  Players who never share a match (directly or through others) never
affect each other, so replaying several co-play components together in start
order gives exactly the ratings of replaying each alone.  Components are hashed
into buckets, and each bucket is replayed in start order with
``applyInPandas``, all buckets in parallel.  A bucket holds whole components,
so no component is split.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ELO_SCHEMA = "account_id bigint, rating double, rated_matches bigint"


def _replay(k: float, initial: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["start_time", "match_id", "side"], na_position="last", kind="mergesort")
        match = pdf["match_id"].to_numpy()
        side = pdf["side"].to_numpy()
        won_first = pdf["radiant_win"].to_numpy()
        accs = pdf["account_id"].to_numpy()
        codes, uniq = pd.factorize(accs)
        rating = np.full(len(uniq), initial, dtype=np.float64)
        count = np.zeros(len(uniq), dtype=np.int64)
        starts = np.flatnonzero(np.r_[True, match[1:] != match[:-1]])
        ends = np.r_[starts[1:], len(match)]
        for s, e in zip(starts, ends):
            c, sd = codes[s:e], side[s:e]
            a, b = c[sd == 0], c[sd == 1]
            ra, rb = rating[a].mean(), rating[b].mean()
            ea = 1.0 / (1.0 + 10.0 ** ((rb - ra) / 400.0))
            eb = 1.0 / (1.0 + 10.0 ** ((ra - rb) / 400.0))
            first = bool(won_first[s])
            rating[a] += k * ((1.0 if first else 0.0) - ea)
            rating[b] += k * ((0.0 if first else 1.0) - eb)
            count[a] += 1
            count[b] += 1
        return pd.DataFrame({"account_id": uniq.astype("int64"), "rating": rating, "rated_matches": count})

    return run


def elo_by_component(rows: DataFrame, k: float = 32.0, initial: float = 1500.0, buckets: int | None = None) -> DataFrame:
    """Elo per account from rated rows.

    ``rows`` holds one row per (match, eligible account): match_id, start_time,
    radiant_win, side (0 first, 1 second), account_id and component.  Every
    match in ``rows`` has eligible accounts on both sides, and all accounts of
    a match share one component.
    """
    spark = rows.sparkSession
    n = buckets or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cols = rows.select(F.pmod(F.xxhash64("component"), F.lit(n)).alias("_bucket"),
                       "match_id", "start_time", "radiant_win", "side", "account_id")
    return cols.groupBy("_bucket").applyInPandas(_replay(k, initial), ELO_SCHEMA)
