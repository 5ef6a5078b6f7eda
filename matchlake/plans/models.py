"""Models trained with Spark ML: win probability from hero picks, item-build archetypes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.functions.columns import item_id_set
from matchlake.plans.common import current_docs, current_players, table


def hero_pick_features(players: DataFrame, n_heroes: int) -> DataFrame:
    """Per match: a vector with +1 per first-side pick and -1 per second-side pick of each hero id."""
    from pyspark.ml.functions import array_to_vector

    picks = players.where(F.col("side").isNotNull() & F.col("hero_id").isNotNull()).select(
        "match_id", "hero_id", F.when(F.col("side") == 0, 1.0).otherwise(-1.0).alias("sign"))
    per_match = picks.groupBy("match_id").agg(F.collect_list(F.struct("hero_id", "sign")).alias("_p"))
    dense = F.transform(
        F.sequence(F.lit(0), F.lit(n_heroes - 1)),
        lambda i: F.aggregate(F.filter(F.col("_p"), lambda x: x["hero_id"] == i), F.lit(0.0),
                              lambda acc, x: acc + x["sign"]),
    )
    return per_match.select("match_id", array_to_vector(dense).alias("features"))


def fit_win_model(labelled: DataFrame, reg: float = 0.02):
    from pyspark.ml.classification import LogisticRegression

    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0,
                            maxIter=100, tol=1e-6, standardization=False)
    return lr.fit(labelled)


def win_probability_model(spark: SparkSession, base_dir: str, reg: float = 0.02) -> DataFrame:
    """Probability that the first side wins, learned from which heroes each side picked.

    Logistic regression on a signed hero-pick vector, fitted on matches with a
    known result and applied to every match with a non-empty roster.
    """
    from pyspark.ml.functions import vector_to_array

    docs = current_docs(spark, base_dir, ["player_slot"]).where(F.size("result.players") > 0)
    players = current_players(spark, base_dir)
    max_hero = players.agg(F.max("hero_id")).first()[0] or 0
    feats = hero_pick_features(players, max_hero + 1)
    matches = docs.select("match_id", F.col("result.radiant_win").alias("radiant_win"))
    data = matches.join(feats, "match_id").unionByName(
        _zero_features(matches.join(feats, "match_id", "left_anti"), max_hero + 1))
    data = data.persist()
    labelled = data.where(F.col("radiant_win").isNotNull()).withColumn("label", F.col("radiant_win").cast("double"))
    if labelled.isEmpty():
        return data.select("match_id", F.lit(0.5).alias("p_radiant_win"))
    model = fit_win_model(labelled, reg)
    scored = model.transform(data)
    return scored.select("match_id", vector_to_array("probability")[1].alias("p_radiant_win"))


def _zero_features(matches: DataFrame, n: int) -> DataFrame:
    from pyspark.ml.functions import array_to_vector

    zeros: Column = F.array_repeat(F.lit(0.0), n)
    return matches.select("match_id", "radiant_win", array_to_vector(zeros).alias("features"))


def item_build_clusters(spark: SparkSession, base_dir: str, k: int = 8, top_items: int = 5,
                        seed: int = 11) -> DataFrame:
    """Archetypes of player item builds: k-means over item-presence vectors.

    One row per cluster: its size and share of players, its players' win
    rate and the display names of its most carried items.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import CountVectorizer

    p = current_players(spark, base_dir).select("win", item_id_set().alias("ids"))
    p = p.withColumn("tokens", F.transform("ids", lambda x: x.cast("string"))).persist()
    if p.where(F.size("ids") > 0).isEmpty():
        schema = "cluster_id int, players bigint, share double, win_rate double, top_items array<string>"
        return spark.createDataFrame([], schema)
    cv = CountVectorizer(inputCol="tokens", outputCol="features", binary=True, minDF=1.0,
                         vocabSize=p.select(F.explode("ids")).distinct().count()).fit(p)
    vec = cv.transform(p).persist()
    km = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster_id", maxIter=20, tol=1e-4).fit(vec)
    assigned = km.transform(vec).select("cluster_id", "win", "ids").persist()
    total = assigned.count()
    sizes = assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("players"),
        (F.count_if("win") / F.nullif(F.count("win"), F.lit(0))).alias("win_rate"),
    ).withColumn("share", F.col("players") / F.lit(float(max(total, 1))))
    carried = assigned.select("cluster_id", F.explode("ids").alias("item_id")).groupBy("cluster_id", "item_id").count()
    w = Window.partitionBy("cluster_id").orderBy(F.col("count").desc(), F.col("item_id").asc())
    top = carried.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top_items)
    names = table(spark, base_dir, "item_catalog").select(F.col("id").alias("item_id"), "localized_name")
    top = top.join(names, "item_id", "left").groupBy("cluster_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_r", F.coalesce("localized_name", F.col("item_id").cast(
            "string")).alias("n")))), lambda x: x["n"]).alias("top_items"))
    return sizes.join(top, "cluster_id", "left").select(
        F.col("cluster_id").cast("int"), "players", "share", "win_rate", "top_items")
