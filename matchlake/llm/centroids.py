"""K-means clustering of embeddings with Orchard's nearest-centroid search.

Every centroid keeps a list of the other centroids by distance.  A vector starts
at one centroid and walks that one's list; whenever it meets a closer centroid it
goes on with the list of that one, and skips those it has already seen.  By the
triangle inequality, no centroid further from the current one than twice the
current distance can be nearer, so the walk ends there.  It ends strictly beyond
that distance, which keeps ties exact.

All arithmetic is on integers, so results do not depend on the order of rows or
on how they are dealt over tasks.  Tasks return one sum per cluster; only the
centroids themselves ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Components below this size keep every squared distance of up to 1,024 components within 64 bits.
LARGEST = 1 << 25
# Vectors that one step of the search handles together.
BLOCK = 8192


def integer_vectors(df: DataFrame, id_col: str, vector_col: str, dims: int, scale: int = 1024) -> DataFrame:
    """(id, vector) with every component x as the integer floor(scale * x).

    Rows are left out whose vector is NULL, has another number of components,
    or has a component that is NULL, not finite, or not below ``LARGEST`` once scaled.
    Repeated ids and NULL ids stay.
    """
    scaled = F.transform(F.col(vector_col), lambda x: x.cast("double") * scale)
    fits = F.forall(scaled, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return (df.where((F.size(vector_col) == dims) & fits)
            .select(F.col(id_col).alias("id"), F.transform(scaled, lambda x: F.floor(x).cast("int")).alias("vector")))


def seeded_start(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The vectors of the ``k`` ids with the smallest SHA-256 of ``<seed>:<id>``, in that order.

    Fewer vectors give fewer centroids.  Rows with a NULL id are taken last.
    """
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = vectors.orderBy(F.asc_nulls_last(order), "vector").select("vector").limit(k).collect()
    return np.array([r.vector for r in rows], np.int64)


class NearestCentroid:
    """Finds the nearest of some integer centroids; of equally near ones, that of the smaller number.

    Holds k * k distances, so it is meant for thousands of centroids, not millions.
    """

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        apart = np.array([((centroids - c) ** 2).sum(1) for c in centroids]).reshape(len(centroids), len(centroids))
        self.neighbours = np.argsort(apart, axis=1, kind="stable")
        # A squared distance d is within reach of a neighbour at squared distance a if a <= 4 * d.
        self.reach = (np.take_along_axis(apart, self.neighbours, 1) - 1) // 4

    def __call__(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of the nearest centroid, squared distance to it) of every row."""
        parts = [self._search(vectors[i:i + BLOCK]) for i in range(0, len(vectors), BLOCK)]
        return tuple(np.concatenate(p) for p in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 2

    def _search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        k = len(self.centroids)
        nearest = np.zeros(len(vectors), np.int64)
        distance = ((vectors - self.centroids[0]) ** 2).sum(1)
        seen = np.zeros((len(vectors), k), bool)
        seen[:, 0] = True
        place = np.zeros(len(vectors), np.int64)
        walking = np.arange(len(vectors))
        while True:
            walking = walking[place[walking] < k]
            walking = walking[self.reach[nearest[walking], place[walking]] < distance[walking]]
            if not len(walking):
                return nearest, distance
            met = self.neighbours[nearest[walking], place[walking]]
            place[walking] += 1
            new = ~seen[walking, met]
            rows, met = walking[new], met[new]
            seen[rows, met] = True
            d = ((vectors[rows] - self.centroids[met]) ** 2).sum(1)
            closer = (d < distance[rows]) | ((d == distance[rows]) & (met < nearest[rows]))
            rows = rows[closer]
            nearest[rows], distance[rows], place[rows] = met[closer], d[closer], 0


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(1, len(column))).astype(np.int64)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floor of the mean of the vectors nearest to it; one without vectors stays."""
    k, dims = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = NearestCentroid(centroids)
        total = np.zeros((k, dims + 1), np.int64)
        for batch in batches:
            rows = _matrix(batch.column("vector"))
            cluster = find(rows)[0]
            order = np.argsort(cluster, kind="stable")
            found, first, size = np.unique(cluster[order], return_index=True, return_counts=True)
            if len(found):
                total[found, :-1] += np.add.reduceat(rows[order], first, axis=0)
                total[found, -1] += size
        cluster, place = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(total[cluster, place])],
                                         ["cluster", "place", "total"])

    parts = vectors.select("vector").mapInArrow(sums, "cluster long, place long, total long")
    total = np.zeros((k, dims + 1), np.int64)
    for r in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect():
        total[r.cluster, r.place] = r.total
    count = total[:, -1:]
    return np.where(count > 0, total[:, :-1] // np.maximum(count, 1), centroids)


def fit(vectors: DataFrame, start: np.ndarray, rounds: int) -> np.ndarray:
    """The centroids after ``rounds`` rounds of assigning all vectors and moving the centroids.

    ``vectors`` has the integer arrays ``vector`` and is read once a round: pass a written table.
    """
    centroids = start
    for _ in range(rounds if len(start) else 0):
        centroids = _moved(vectors, centroids)
    return centroids


def nearest_centroid(vector: Column, centroids: np.ndarray) -> Column:
    """Struct (cluster int, distance long): the nearest centroid of an integer vector and the squared distance."""

    @F.arrow_udf("cluster int, distance long")
    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        find = NearestCentroid(centroids)
        for batch in batches:
            cluster, distance = find(_matrix(batch))
            yield pa.StructArray.from_arrays([pa.array(cluster, pa.int32()), pa.array(distance)], ["cluster", "distance"])

    return nearest(vector)
