"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A 64-bit fingerprint summarises a text's word shingles.  Two fingerprints at
most three bits apart agree, up to one bit, in one of their two halves.  So
each fingerprint is indexed under both halves and under every variant of a half
with one set bit deleted: two halves that differ in one bit meet where the half
that has the bit set lets go of it.  An equality grouping on these keys finds
all candidate pairs, and the full distance is then checked.

Texts with equal fingerprints are one node from the start, so copies never form
pairs.  A key that very many fingerprints share is cut into blocks, and every
two blocks meet in a group of their own.  A group returns the links that span
its clusters, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.components import connected_components
from matchlake.llm.scratch import ROW_KEY, with_row_key, written

SEED = 42
# Fingerprints of one index key that one task compares with each other at a time.
BLOCK = 4096
# Pairs held in memory before they are reduced to spanning links.
PAIRS_HELD = 1 << 20


def fingerprint_of(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    A-Z are lower-cased, words are runs of characters other than ASCII white
    space, and a bit is 1 if it is set in over half of the shingles' XXH64
    hashes.  A text shorter than a shingle is one shingle; a text without words
    (or NULL) has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    hashed = xxhash.xxh64_intdigest
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.array([hashed(b" ".join(s), SEED) for s in shingles], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(len(part), 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint) of every row of ``docs``; the fingerprint is a signed 64-bit integer."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col).cast("string")).alias("fingerprint"))


def near_duplicate_groups(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """(id, fingerprint, component) for every row of ``prints`` (id, fingerprint).

    ``component`` is the smallest id that can be reached over links of at most
    ``max_bits`` differing bits, the row's own id included.  A row with a NULL
    id takes part like any other, but never names its group, unless the group
    has no other id.  ``prints`` is read several times: pass a written table.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves guarantee at most three differing bits")
    nodes = prints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    roots = connected_components(_links(nodes.select("fingerprint"), max_bits))
    named = nodes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = named.groupBy("root").agg(F.min("id").alias("component"))
    # Written, so that adaptive execution can split the join below at a fingerprint that very many rows share.
    groups = written(named.join(smallest, "root").select("fingerprint", "component"), "fingerprint-groups")
    return prints.join(groups, "fingerprint").select("id", "fingerprint", "component")


def _links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect the fingerprints at most ``max_bits`` apart, directly or in steps."""
    low = F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("fingerprint", 32)
    halves = [half.bitwiseOR(F.lit(side << 32)) for side, half in enumerate((low, high))]
    keys = nodes.select("fingerprint", F.explode(F.concat(F.array(*halves), *map(_one_bit_deleted, halves))).alias("key"))
    hot = written(keys.groupBy("key").count().where(F.col("count") > BLOCK).select(
        "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "shared-keys")
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    meetings = (keys.join(hot, "key", "left").withColumn("own", own)
                .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
                .select("key", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "fingerprint"))
    group = ["key", "one", "two"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group_no, prints in _whole_groups(batches):
            a, b = spanning_links(group_no, prints, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return (meetings.repartition(*group).sortWithinPartitions(*group)
            .mapInArrow(link, "a long, b long").distinct())


def _one_bit_deleted(half: Column) -> Column:
    """All variants of a 32-bit half with one of its set bits cleared."""
    bits = F.array(*(F.lit(1 << i).cast("long") for i in range(32)))
    return F.transform(F.filter(bits, lambda bit: half.bitwiseAND(bit) != 0), lambda bit: half.bitwiseXOR(bit))


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(group number, fingerprint) arrays of sorted rows, never splitting a group between two yields."""
    held = np.empty((4, 0), np.int64)
    for batch in batches:
        held = np.hstack([held, np.array([c.to_numpy(zero_copy_only=False) for c in batch.columns], np.int64)])
        starts = np.flatnonzero((held[:3, 1:] != held[:3, :-1]).any(0)) + 1
        if len(starts):
            done, held = held[:, :starts[-1]], held[:, starts[-1]:]
            yield _group_numbers(done), done[3]
    if held.shape[1]:
        yield _group_numbers(held), held[3]


def _group_numbers(rows: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum((rows[:3, 1:] != rows[:3, :-1]).any(0))])


def spanning_links(group: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of the same group that join each cluster of close ones.

    ``group`` is sorted.  Rows are compared with the row 1, 2, 3, ... places
    further on, all groups at once, until no group is that long.
    """
    root = np.arange(len(group))
    left, right, held = [], [], 0
    here, step = root[:-1], 1
    while len(here := here[here + step < len(group)]) and len(here := here[group[here] == group[here + step]]):
        close = here[np.bitwise_count((prints[here] ^ prints[here + step]).view(np.uint64)) <= max_bits]
        left.append(close)
        right.append(close + step)
        held += len(close)
        if held > PAIRS_HELD:
            root = _merge(root, np.concatenate(left), np.concatenate(right))
            left, right, held = [], [], 0
        step += 1
    if held:
        root = _merge(root, np.concatenate(left), np.concatenate(right))
    moved = np.flatnonzero(root != np.arange(len(root)))
    links = np.unique(np.stack([prints[moved], prints[root[moved]]]), axis=1)
    return links[0], links[1]


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Point every row at the smallest row of its cluster, after joining the pairs (a, b)."""
    root = root.copy()
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return root
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (jumped := root[root]).tobytes() != root.tobytes():
            root = jumped


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                  max_bits: int = 3) -> DataFrame:
    """``docs`` with only one row of each near-duplicate group: that of the smallest id.

    Ids need not be unique: rows are told apart by a key of their own.  A row
    without an id stays only if no row of its group has one.
    """
    rows = with_row_key(docs)
    place = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col(ROW_KEY).alias("row"))
    prints = written(fingerprints(rows.select(place.alias("place"), text_col), "place", text_col, shingle_words), "fingerprints")
    kept = written(near_duplicate_groups(prints, max_bits).where("id.row = component.row").select(F.col("id.row").alias(ROW_KEY)), "kept-rows")
    return rows.join(kept, ROW_KEY, "left_semi").select(*docs.columns)
