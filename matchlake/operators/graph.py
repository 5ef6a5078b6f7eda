"""Graph algorithms as iterated DataFrame joins: PageRank and connected components.

Each iteration is one join plus one aggregation; only a single number (the
change since the last iteration) is brought to the driver to decide whether to
stop.  Every iteration's state is written as a table into the session's
checkpoint folder and read back, which cuts the lineage each time.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.operators.tables import remove_tree
from matchlake.session import run_dir

# Power-iteration steps planned together between two written tables.
STEPS_PER_WRITE = 4


class _Steps:
    """Writes each iteration's state as a table under the checkpoint folder and reads it back.

    Reading the written table starts a fresh lineage, so an iteration's plan
    never grows and a lost executor recomputes at most one iteration.  The
    folder of an iteration is removed once the next one is written.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = run_dir(spark, name)
        self.prev: str | None = None

    def save(self, df: DataFrame, i: int) -> DataFrame:
        path = f"{self.root}/{i}"
        df.write.mode("overwrite").parquet(path)
        out = self.spark.read.parquet(path)
        if self.prev is not None:
            remove_tree(self.spark, self.prev)
        self.prev = path
        return out


def pagerank(spark: SparkSession, nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
             tol: float = 1e-10) -> DataFrame:
    """Weighted PageRank: (id, rank_value), ranks summing to 1.

    ``nodes`` has ``id``; ``edges`` has ``src``, ``dst`` and a positive
    ``weight``.  A node passes ``damping`` of its rank along its out-edges in
    proportion to weight; a node without out-edges spreads it over all nodes;
    every node also receives (1 - damping) / N.  Starts uniform and stops when
    the L1 change falls below ``tol``.
    """
    steps = _Steps(spark, "pagerank")
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(0.0).alias("rank_value"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    norm = edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
    norm = _Steps(spark, "pagerank_edges").save(norm, 0)
    nd = nodes.join(out_w.select(F.col("src").alias("id"), F.lit(False).alias("_dangling")), "id", "left").select(
        "id", F.coalesce("_dangling", F.lit(True)).alias("dangling"))
    ranks = steps.save(nd.select("id", "dangling", F.lit(1.0 / n).alias("r"), F.lit(0.0).alias("_old")), 0)
    dangling_mass = ranks.where("dangling").agg(F.sum("r")).first()[0] or 0.0
    # Without dangling nodes no global sum is needed between steps, so several
    # steps are chained in one plan and written once; the stop test uses the
    # change of the last step of each chain.
    chain = 1 if dangling_mass > 0 or nd.where("dangling").limit(1).count() > 0 else STEPS_PER_WRITE

    def step(ranks: DataFrame, base: float) -> DataFrame:
        r_src = ranks.select(F.col("id").alias("src"), "r")
        flow = norm.join(r_src, "src").groupBy("dst").agg(
            F.sum(F.col("p") * F.col("r")).alias("_in")).withColumnRenamed("dst", "id")
        return ranks.drop("_old").join(flow, "id", "left").select(
            "id", "dangling", (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("r"),
            F.col("r").alias("_old"))

    i = 0
    while True:
        new = ranks
        for _ in range(chain):
            new = step(new, (damping * dangling_mass + (1.0 - damping)) / n)
            i += 1
        ranks = steps.save(new, i)
        change, dangling_mass = ranks.agg(
            F.sum(F.abs(F.col("r") - F.col("_old"))), F.sum(F.when(F.col("dangling"), F.col("r")))).first()
        change, dangling_mass = change or 0.0, dangling_mass or 0.0
        if change < tol:
            break
    return ranks.select("id", F.col("r").alias("rank_value"))


def connected_components(spark: SparkSession, memberships: DataFrame) -> DataFrame:
    """Components of the graph linking members of a common group.

    ``memberships`` has ``node`` and ``group`` (e.g. account and match).  Two
    nodes are linked when they share a group.  Returns (node, component,
    component_size) with the component named by its smallest node id.

    Labels live on groups.  Only nodes that belong to two or more groups can
    join groups, so each round moves labels through those connector
    memberships only: every connector takes the smallest label of its groups
    and every group the smallest label of its connectors.  Each round then
    hooks (every label takes the smallest new label among the groups carrying
    it) and jumps (every label takes its label's label), so a minimum travels
    up whole label trees per round and few rounds are needed even for long
    chains.  Labels only decrease and stay inside their component, so the
    fixed point is the component's smallest group.  No group or component is
    gathered in one task: what is aggregated per label is written before it is
    joined, since adaptive execution only splits a hot key between tables as
    they are read.
    """
    m = _Steps(spark, "components_edges").save(memberships.select("node", "group").distinct(), 0)
    connectors = m.groupBy("node").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") > 1).select("node")
    cm = _Steps(spark, "components_links").save(m.join(connectors, "node"), 0)
    steps, lowered, hooks, hookings = (_Steps(spark, f"components{part}") for part in ("", "_lowered", "_hooks", "_hooked"))
    labels = steps.save(cm.select("group").distinct().select(
        "group", F.col("group").alias("label"), F.lit(True).alias("_moved")), 0)
    for i in count(1):
        cur = labels.select("group", "label")
        per_node = cm.join(cur, "group").groupBy("node").agg(F.min("label").alias("_c"))
        per_group = cm.join(per_node, "node").groupBy("group").agg(F.min("_c").alias("_g"))
        step = lowered.save(cur.join(per_group, "group", "left").select(
            "group", "label", F.least("label", F.coalesce("_g", "label")).alias("_lower")), i)
        # Hooking: every label also takes the smallest lower label among the
        # groups that carry it, so a minimum climbs a whole label tree per round.
        hook = hooks.save(step.groupBy("label").agg(F.min("_lower").alias("_h")), i)
        hooked = step.join(hook, "label", "left").select("group", F.least("_lower", "_h").alias("label"))
        hooked = hookings.save(hooked.join(
            hook.withColumnRenamed("label", "group").withColumnRenamed("_h", "_rh"), "group", "left").select(
            "group", F.least("label", F.coalesce("_rh", "label")).alias("label")), i)
        parent = hooked.select(F.col("group").alias("label"), F.col("label").alias("_pl"))
        jumped = hooked.join(parent, "label", "left").select(
            "group", F.least("label", F.coalesce("_pl", "label")).alias("label"))
        new = jumped.join(cur.withColumnRenamed("label", "_old"), "group").select(
            "group", "label", (F.col("label") < F.col("_old")).alias("_moved"))
        labels = steps.save(new, i)
        if labels.where("_moved").limit(1).count() == 0:
            break
    group_label = m.join(labels.select("group", "label"), "group", "left").select(
        "node", F.coalesce("label", "group").alias("_gl"))
    node_label = _Steps(spark, "components_nodes").save(group_label.groupBy("node").agg(F.min("_gl").alias("_gl")), 0)
    smallest = _Steps(spark, "components_smallest").save(node_label.groupBy("_gl").agg(
        F.min("node").alias("component"), F.count(F.lit(1)).alias("component_size")), 0)
    return node_label.join(smallest, "_gl").select("node", "component", "component_size")


def dense_ids(spark: SparkSession, keys: DataFrame, key: str, out: str, buckets: int | None = None) -> DataFrame:
    """Attach a dense 32-bit id (0..n-1) to each distinct ``key`` (for ML models that need int ids).

    Keys are hashed into buckets, numbered within
    their bucket, and shifted by the sizes of the earlier buckets (a table with
    one row per bucket), so no step orders all keys in one task.
    """
    n = buckets or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    b = keys.select(key).distinct().withColumn("_b", F.pmod(F.xxhash64(key), F.lit(n)))
    b = b.withColumn("_rn", F.row_number().over(Window.partitionBy("_b").orderBy(key)) - 1)
    sizes = b.groupBy("_b").agg(F.count(F.lit(1)).alias("_size"))
    sizes = sizes.withColumn("_start", F.coalesce(F.sum("_size").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return b.join(sizes.select("_b", "_start"), "_b").select(key, (F.col("_start") + F.col("_rn")).cast("int").alias(out))
