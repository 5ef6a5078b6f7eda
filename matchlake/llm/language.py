"""Language identification with bit-sliced Bloom filters of letter n-grams.

One filter holds the typical n-grams of all languages at once: every slot is a
bitmask with one bit per language.  The slots of an n-gram, combined by AND,
give all languages that contain it in a single lookup.  Summing the masks over a
text counts the hits of each language.  A filter also answers for n-grams it
does not hold; that rate is known from how full it is, and is taken off before
the languages are compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N = 3
SLOTS_BITS = 18
# An n-gram is typical of a language if it makes up this share of its n-grams,
# and at least this part of its share in the language where it is most common.
MIN_SHARE = 2e-5
MIN_PART = 0.3
UNDETERMINED = "und"
_NO_LETTERS = re.compile(r"[\W\d_]+")
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


def ngrams(text: str | None) -> np.ndarray:
    """All runs of three letters or word boundaries, each packed into an integer; none if there is no letter."""
    spaced = _NO_LETTERS.sub(" ", f" {(text or '').lower()} ")
    if not any(map(str.isalpha, spaced)):
        return np.empty(0, np.uint64)
    codes = np.frombuffer(spaced.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    return codes[:-2] << np.uint64(42) | codes[1:-1] << np.uint64(21) | codes[2:]


def _slots(grams: np.ndarray) -> Iterator[np.ndarray]:
    for multiplier in _MULTIPLIERS:
        yield (grams * np.uint64(multiplier)) >> np.uint64(64 - SLOTS_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """The shared filter, and for each language its rate of false hits and of hits in its own texts."""

    languages: list[str]
    masks: np.ndarray
    false_rate: np.ndarray
    own_rate: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, share of its evidence among all languages)."""
        grams = ngrams(text)
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        first, *others = _slots(grams)
        found = self.masks[first]
        for slots in others:
            found &= self.masks[slots]
        hits = np.unpackbits(found, axis=1, count=len(self.languages)).sum(0, np.int64) / len(grams)
        evidence = np.maximum(hits - self.false_rate, 0) / (1 - self.false_rate) / self.own_rate
        best = int(evidence.argmax())
        return self.languages[best], float(evidence[best] / total) if (total := evidence.sum()) else 0.0


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
          max_documents: int = 5_000) -> LanguageModel:
    """Learn the typical n-grams of each language from labelled documents.

    At most about ``max_documents`` documents of a language are used, picked by
    a hash of their id.  Rows with a NULL language are left out.
    """
    labelled = docs.where(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"), F.xxhash64(id_col).alias("h"))
    sizes = labelled.groupBy("lang").count()
    picked = labelled.join(F.broadcast(sizes), "lang").where(F.pmod("h", F.lit(1_000_003)) * F.col("count") < max_documents * 1_000_003)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            for lang, texts in frame.groupby("lang")["text"]:
                grams, counts = np.unique(np.concatenate([ngrams(t) for t in texts]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(counts)],
                                                 ["lang", "gram", "n"])

    counts = picked.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counts.join(F.broadcast(totals), "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("share")) \
        .where(F.col("share") >= MIN_SHARE)
    return build(shares.toPandas(), [r.lang for r in sizes.orderBy("lang").collect()])


def build(shares: pd.DataFrame, languages: list[str]) -> LanguageModel:
    """The filter for a table (lang, gram, share) of the frequent n-grams of each language."""
    typical = shares[shares["share"] >= MIN_PART * shares.groupby("gram")["share"].transform("max")]
    bits = np.zeros((1 << SLOTS_BITS, len(languages)), np.uint8)
    own = np.full(len(languages), 1e-9)
    for i, lang in enumerate(languages):
        mine = typical[typical["lang"] == lang]
        own[i] += mine["share"].sum()
        for slots in _slots(mine["gram"].to_numpy(np.int64).astype(np.uint64)):
            bits[slots, i] = 1
    return LanguageModel(languages, np.packbits(bits, axis=1), bits.mean(0) ** len(_MULTIPLIERS), own)


def language(text: Column, model: LanguageModel) -> Column:
    """Struct (lang, score) of a text; ``und`` with score 0 for NULL and for texts without a letter."""

    @F.pandas_udf("struct<lang:string,score:double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text.cast("string"))
