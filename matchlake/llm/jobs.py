"""The corpus jobs: each applies one operator to a whole landed table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm import (centroids, decontaminate, language, linededup, maintext, mixing, quality, setjoin, simhash,
                           tokencount, toxicity, turntrie, urlrules)
from matchlake.llm.scratch import written
from matchlake.session import prepare, table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(table_path(tables_dir, name))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it belongs to.

    ``fingerprint`` is the SimHash of its 3-word shingles as 16 hexadecimal
    digits; ``component_id`` is the smallest doc_id linked to it by steps of at
    most three differing bits.
    """
    prints = written(simhash.fingerprints(_table(spark, tables_dir, "documents"), shingle_words=3), "fingerprints")
    return simhash.near_duplicate_groups(prints, max_bits=3).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each benchmark item found in a document: where, and how similar the passage is.

    One row per document and item: doc_id, item_id, similarity (0.8 to 1),
    first_word and n_words of the passage.
    """
    docs = _table(spark, tables_dir, "documents")
    found = decontaminate.leaked_items(F.col("text"), _table(spark, tables_dir, "benchmark"))
    return docs.select("doc_id", F.explode(found).alias("leak")).select("doc_id", "leak.*")


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of ``folds`` equal folds, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with the sentences that cause it.

    The model learns from the labels of four fifths of the documents;
    ``held_out`` marks the others.  ``predicted`` is 1 from a score of 0.5 on.
    """
    docs = _table(spark, tables_dir, "documents")
    held_out = in_fold("doc_id", 5, 0)
    model = toxicity.train(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("t"))
            .select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"),
                    F.col("t.sentences").alias("toxic_sentences")))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every document with its class of equal and nearly equal lines.

    ``removed`` marks all lines of a class but its first, which is at
    (first_doc_id, first_line_no); ``n_links`` counts the different lines at
    most one edit per 20 characters away.
    """
    classes = linededup.line_classes(_table(spark, tables_dir, "documents"))
    return classes.select(
        F.col("id").alias("doc_id"), "line_no", F.col("first_id").alias("first_doc_id"), "first_line_no", "n_links",
        (~(F.col("id").eqNullSafe(F.col("first_id")) & (F.col("line_no") == F.col("first_line_no")))).alias("removed"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document.

    Sources weigh 5, 2 and 1 in turn and together give one and a half times all
    words; no source is used more than twice.
    """
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix(docs, weights=(5, 2, 1), total=1.5, most_repeats=2).select(
        "doc_id", "size", "source_size", "target", "taken")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document.

    The model learns from three quarters of the documents; ``held_out`` marks
    the others.  ``score`` is the language's share of the evidence.
    """
    docs = _table(spark, tables_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = language.train(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language.language(F.col("text"), model).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and tokens of every document, to plan and price a training run.

    The vocabulary is ``piece_bpe_32k.model`` in ``tokenizer_dir``, or in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    scores = tokencount.unigram_scores(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return _table(spark, tables_dir, "documents").select(
        "doc_id", mixing.word_count(F.col("text")).alias("n_words"), tokencount.token_count(F.col("text"), scores).alias("n_tokens"))


# (verdict, host, path) of the crawl's URL rules.
CRAWL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the crawl's rules block or allow the URL of each page, and by which rule."""
    rules = spark.createDataFrame(CRAWL_RULES, "verdict string, host string, path string")
    return urlrules.judge_urls(_table(spark, tables_dir, "pages"), rules).withColumnRenamed("id", "page_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality figures of every document, and whether the quality rules keep it."""
    return quality.judge(_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, without menus, adverts, notices, comments and markup."""
    pages = _table(spark, tables_dir, "pages")
    text = maintext.main_text(F.col("html"), maintext.train(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every 64-component embedding after ten rounds of k-means with eight centroids.

    ``distance`` is the squared distance to the centroid in units of 1/1024;
    ``cluster_inertia`` and ``inertia`` are its sums over the cluster and over
    all vectors; ``centroid_sha256`` tells whether two runs ended alike.
    """
    vectors = written(centroids.integer_vectors(_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", dims=64), "vectors")
    final = centroids.fit(vectors, centroids.seeded_start(vectors, k=8, seed=3), rounds=10)
    nearest = written(vectors.select(F.col("id").alias("vec_id"), centroids.nearest_centroid(F.col("vector"), final).alias("c"))
                      .select("vec_id", "c.*"), "clusters")
    inertia = {r.cluster: r.inertia for r in nearest.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    figures = spark.createDataFrame(
        [(c, inertia.get(c, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, row)).encode()).hexdigest())
         for c, row in enumerate(final.tolist())],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return nearest.join(F.broadcast(figures), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of all beginnings that conversations share, to plan prefix caching and to split training sets by branch.

    The landed conversations are first made into branches: up to three turns of
    each come from the first one of its family of twenty.
    """
    turns = turntrie.numbered_turns(_table(spark, tables_dir, "conversations"), "conv_id", "turn", "role", "text")
    return turntrie.prefix_trie(turntrie.rebranched(turns, family=20, longest=3))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document's set of 4-word shingles, and the group of documents it is linked to.

    Two documents are linked when 85 % of all their shingles are in both.
    """
    return setjoin.similar_documents(_table(spark, tables_dir, "documents"), shingle_words=4, percent=85).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
