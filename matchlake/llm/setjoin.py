"""Documents whose sets of word shingles are nearly equal, found through a matrix of tokens and groups.

Comparing every document with every other is out of the question, and joining
them on common shingles brings together all that quote the same passage.  Here
similar documents are first put into groups, and for every token (the hash of a
shingle) the groups that hold it are stored.  A document can only be similar to a
member of a group if the group as a whole holds enough of its tokens.  Only groups
that pass this bound are opened, and their members compared exactly.

* **Copies**: documents with equal sets are one set from here on.
* **Sketch**: the matrix holds the ``SKETCH`` least tokens of every set, which is
  all of a short text.  Similar sets have a known number of these in common, but
  for one pair in 10^10.
* **Candidates**: a set that shares fewer with all others together is done.  That
  rules out most documents before any text is read again.  The rest are held to the
  same test with all their tokens: each must share nearly all of them.
* **Groups**: a candidate joins the set whose tokens are the most common, of those
  that half of its sketch agrees with, if the two are similar; of equally common ones,
  the one with the fewest tokens of its own.  So all members of a group are linked.
  Where copies were edited, that set is the text they come from or one close to it,
  and more similar to them than they are to each other.
* **Bound**: tokens that one group alone holds can't link it to another.  That
  leaves little of a group of very many copies.
* **Sizes**: a set with many tokens that no other set has can only be similar to a
  smaller one.  So the matrix stores, by size, only sets with few such tokens, and each
  set looks there for those that are no larger.  Copies with too many edits of their
  own don't meet each other.
* **Rare tokens first**: a document looks up only as many of its tokens, the
  rarest, as it needs to find every group that can pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.components import connected_components
from matchlake.llm.scratch import written

# Hashes of words that a task remembers.
WORDS_HELD = 1 << 20
SKETCH = 32
# Classes into which the sizes that similar sets may have are divided.
SIZE_CLASSES = 4
# Share of similar pairs that may have fewer tokens of their sketches in common than is asked for.
MISSED = 1e-10


class _WordHashes(dict):
    """XXH64 of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_HELD:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingle_hashes(text: str | None, shingle_words: int, word_hashes: dict) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    A-Z are lower-cased; words are runs of characters other than ASCII white
    space.  A text with fewer words than a shingle has its whole sequence as its only
    shingle; a text without words, or NULL, has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < shingle_words:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), len(words))], np.uint64)
    hashes = np.fromiter(map(word_hashes.__getitem__, words), np.uint64, len(words))
    n = len(words) - shingle_words + 1
    mixed = np.zeros(n, np.uint64)
    for i in range(shingle_words):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
    # Spread the sums, so that their order is random.
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def shingle_sketches(text: Column, shingle_words: int) -> Column:
    """Struct of the size of a text's shingle set, two hashes of the whole set, and its least tokens."""

    @F.arrow_udf("n_shingles long, set_a long, set_b long, sketch array<long>")
    def sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        word_hashes = _WordHashes()
        for batch in batches:
            tokens = [shingle_hashes(t, shingle_words, word_hashes) for t in batch.to_pylist()]
            whole = [np.array([xxhash.xxh64_intdigest(t.tobytes(), seed) for t in tokens], np.uint64).view(np.int64) for seed in (0, 1)]
            least = pa.array([t[:SKETCH].view(np.int64) for t in tokens], pa.list_(pa.int64()))
            yield pa.StructArray.from_arrays([pa.array([len(t) for t in tokens], pa.int64()), *map(pa.array, whole), least],
                                             ["n_shingles", "set_a", "set_b", "sketch"])

    return sketches(text)


def shingle_tokens(text: Column, shingle_words: int) -> Column:
    """All tokens of a text, without repeats."""

    @F.arrow_udf("array<long>")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        word_hashes = _WordHashes()
        for batch in batches:
            yield pa.array([shingle_hashes(t, shingle_words, word_hashes).view(np.int64) for t in batch.to_pylist()], pa.list_(pa.int64()))

    return tokens(text)


def similar_texts(a: Column, b: Column, shingle_words: int, percent: int) -> Column:
    """Whether at least ``percent`` of the shingles that either text has are in both."""

    @F.arrow_udf("boolean")
    def similar(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        word_hashes = _WordHashes()
        last, known = None, None
        for batch in batches:
            found = []
            for one, other in zip(*(c.to_pylist() for c in batch)):
                if other != last:
                    last, known = other, shingle_hashes(other, shingle_words, word_hashes)
                tokens = shingle_hashes(one, shingle_words, word_hashes)
                both = len(np.intersect1d(tokens, known, assume_unique=True))
                found.append(100 * both >= percent * (len(tokens) + len(known) - both))
            yield pa.array(found, pa.bool_())

    return similar(a, b)


class _Candidates:
    """Sets that may be similar to others, and their texts (set, text).

    The columns of a set are set, n, held (how many of its tokens others have), sketch and weight (how often others have those).
    """

    def __init__(self, sets: DataFrame, texts: DataFrame, shingle_words: int, percent: int):
        self.sets, self.texts, self.shingle_words, self.percent = sets, texts, shingle_words, percent

    def fit(self, other: str) -> Column:
        """Whether a set can be similar to another one, by sizes and by the tokens that no other set has."""
        return (F.least("held", f"{other}.held") * (100 + self.percent)) >= ((F.col("n") + F.col(f"{other}.n")) * self.percent)

    def verified(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) of sets that are similar; ``pairs`` is read several times: pass a written table."""
        # Only the texts of these sets are shuffled.
        side = lambda c: (self.texts.join(pairs.select(F.col(c).alias("set")).distinct(), "set", "left_semi")
                          .select(F.col("set").alias(c), F.col("text").alias(f"text_{c}")))
        both = pairs.join(side("a"), "a").join(side("b"), "b")
        return both.where(similar_texts(F.col("text_a"), F.col("text_b"), self.shingle_words, self.percent)).select("a", "b")

    def first_links(self) -> DataFrame:
        """Each set (a) with the most central one (b) that half of its sketch agrees with, if they are similar."""
        keys = self.sets.select("set", "n", "held", "weight", F.explode("sketch").alias("token"))
        centres = written(keys.groupBy("token").agg(F.max(F.struct("weight", "held", "set", "n")).alias("centre")), "centres")
        above = F.struct("centre.weight", "centre.held", "centre.set") > F.struct("weight", "held", "set")
        agree = (keys.join(centres, "token").where(above & self.fit("centre"))
                 .groupBy("set", "n", "centre").agg(F.count("*").alias("agree")).where(F.col("agree") * 2 >= F.least("n", F.lit(SKETCH))))
        nearest = agree.groupBy(F.col("set").alias("a")).agg(F.max("centre").alias("centre")).select("a", F.col("centre.set").alias("b"))
        return self.verified(written(nearest, "central-pairs"))

    def links_between(self, groups: DataFrame) -> DataFrame:
        """All links (a, b) between sets of different groups (set, group); a set not listed is a group of its own.

        The larger set looks for the smaller one.  ``most`` is the size up to which its own tokens leave room for that.
        """
        most = F.least("n", F.floor(F.col("held") * (100 + self.percent) / self.percent) - F.col("n"))
        sets = written(self.sets.join(groups, "set", "left").withColumn("group", F.coalesce("group", "set"))
                       .withColumn("most", most).withColumn("class", self.size_class(F.col("n"))), "grouped-sets")
        tokens = sets.select("set", "group", "n", "held", "most", "class", F.explode("sketch").alias("token"))
        small = F.col("most") == F.col("n")
        matrix = written(tokens.where(small).groupBy("token", F.col("group").alias("other"), "class").agg(F.min("n").alias("least")), "token-group-matrix")
        spread = written(matrix.groupBy("token").agg(F.count("*").alias("groups"), F.min("other").alias("first"), F.max("other").alias("last")), "shared-tokens")
        queries = written(tokens.join(spread, "token").where("first != group OR last != group").groupBy("set", "group", "n", "held", "most")
                          .agg(F.sort_array(F.collect_list(F.struct("groups", "token"))).alias("tokens"))
                          .withColumn("common", _common(F.col("n"), self.percent)).where(F.size("tokens") >= F.col("common")), "queries")
        # A group that holds enough of the tokens holds one of the rarest that are left when one less than enough are set aside.
        rare = queries.select("set", "group", "n", "most", F.explode(F.slice("tokens", F.lit(1), F.size("tokens") - F.col("common") + 1)).alias("t"))
        classes = F.sequence(self.size_class(F.ceil(F.col("n") * self.percent / 100)), self.size_class(F.col("most")))
        met = (rare.select("set", "group", "most", "t.token", F.explode(classes).alias("class")).join(matrix, ["token", "class"])
               .where("other != group AND least <= most").select("set", "other", "class").distinct())
        opened = (met.join(queries, "set").select("set", "n", "held", "common", "other", "class", F.explode("tokens.token").alias("token"))
                  .join(matrix, ["token", "other", "class"]).groupBy("set", "n", "held", "common", "other", "class").count().where("count >= common"))
        members = sets.where(small).select(F.struct("n", "set", "held").alias("member"), F.col("group").alias("other"), "class")
        pairs = (opened.join(members, ["other", "class"]).where(self.fit("member") & (F.struct("member.n", "member.set") < F.struct("n", "set")))
                 .select(F.col("set").alias("a"), F.col("member.set").alias("b")))
        return self.verified(written(pairs, "opened-pairs"))

    def size_class(self, n: Column) -> Column:
        """Number of the class of sizes that ``n`` is in; similar sets are at most ``SIZE_CLASSES`` classes apart."""
        return F.floor(F.log(n) * (SIZE_CLASSES / math.log(101 / self.percent))).cast("int")


def _common(n: Column, percent: int) -> Column:
    """How many tokens of the sketch of a set of size ``n`` every similar set has in its own, but for a share of ``MISSED``."""
    share, missed, agreed = percent / 100, 0.0, 0
    while (missed := missed + math.comb(SKETCH, agreed) * share**agreed * (1 - share)**(SKETCH - agreed)) <= MISSED:
        agreed += 1
    return F.least(F.lit(agreed), F.ceil(n * percent / 100)).cast("int")


def _text_key(text: str) -> list[Column]:
    return [F.xxhash64(text).alias("text_a"), F.xxhash64(F.lit(1), text).alias("text_b")]


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component) for every row of ``docs``.

    Two documents are linked when at least ``percent`` (80 or more) of the
    shingles that either has are in both.  ``component`` is the smallest id
    reachable over links, the row's own included.  Rows without words are linked
    with nothing.  Ids may repeat; a NULL id takes part, but names a component
    only if it has no other.
    """
    if not 80 <= percent <= 100:
        raise ValueError("sketches rule out too little below 80 %")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = written(docs.select("id", *_text_key("text"), shingle_sketches(F.col("text"), shingle_words).alias("s")).select("id", "text_a", "text_b", "s.*"), "sketches")
    whole = ["n_shingles", "set_a", "set_b"]
    distinct = written(rows.where("n_shingles > 0").groupBy(*whole).agg(
        F.min("id").alias("id"), F.min(F.struct(F.struct("id").alias("of"), "text_a", "text_b")).alias("text"), F.first("sketch").alias("sketch"))
        .withColumn("set", F.monotonically_increasing_id()), "distinct-sets")

    tokens = distinct.select("set", F.col("n_shingles").alias("n"), F.explode("sketch").alias("token"))
    shared = written(tokens.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1"), "repeated-tokens")
    able = (tokens.join(shared, "token").groupBy("set", "n").agg(F.collect_list("token").alias("sketch"), F.sum("sets").alias("weight"))
            .where(F.size("sketch") >= _common(F.col("n"), percent)))
    able = written(able, "able")
    wanted = written(distinct.join(able.select("set"), "set", "left_semi").select("set", "text.*"), "wanted-texts")
    key = ["of", "text_a", "text_b"]
    texts = written(docs.select(F.struct("id").alias("of"), *_text_key("text"), "text").join(wanted, key)
                    .groupBy(*key, "set").agg(F.first("text").alias("text")).select("set", "text"), "candidate-texts")
    tokens = texts.select("set", F.explode(shingle_tokens(F.col("text"), shingle_words)).alias("token"))
    shared = written(tokens.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1").select("token"), "repeated-tokens")
    held = tokens.join(shared, "token").groupBy("set").agg(F.count("*").alias("held"))
    sets = written(able.join(held, "set").where(F.col("held") * 100 >= F.col("n") * percent), "candidates")

    candidates = _Candidates(sets, texts, shingle_words, percent)
    near = written(candidates.first_links(), "first-links")
    groups = connected_components(near).select(F.col("node").alias("set"), F.col("root").alias("group"))
    links = near.unionByName(candidates.links_between(groups))
    named = distinct.join(connected_components(links).withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    smallest = written(named.groupBy("root").agg(F.min("id").alias("component")), "smallest-ids")
    component = written(named.join(smallest, "root").select(*whole, "component"), "components-of-sets")
    return (rows.select("id", *whole).join(component, whole, "left")
            .select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id")).alias("component")))
