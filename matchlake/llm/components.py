"""Connected components of a graph given as an edge table.

Alternating star contraction: every node repeatedly hands its neighbours to the
smallest node it knows, until each component is a star around its smallest
node.  That takes a logarithmic number of rounds.  Each round is a ``min`` per
node, combined inside the tasks before it is shuffled, and a join that adaptive
execution splits where a node has very many neighbours.  It only splits joins of
tables as they are read, so the minima are written first.  Only a count and a
checksum of the edges reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.scratch import written


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root) for every node that has an edge to another node and is not itself a root.

    ``root`` is the smallest node of the component.  Edges may repeat and point
    either way; edges with a NULL end and self-loops connect nothing.
    """
    stars = written(edges.where(F.col(a) != F.col(b))
                    .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "components")
    before = None
    while (now := _checksum(stars)) != before:
        before = now
        stars = written(_small_star(written(_large_star(stars), "components")), "components")
    return stars


def _checksum(stars: DataFrame) -> tuple:
    """Row count and order-free checksum of an edge table."""
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    low = written(both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low")), "components")
    return (both.join(low, "node").where("root > node")
            .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    low = written(edges.groupBy("node").agg(F.min("root").alias("low")), "components")
    moved = edges.join(low, "node").where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
    return moved.union(low.select("node", F.col("low").alias("root"))).distinct()
