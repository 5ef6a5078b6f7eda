"""Toxic documents, and the sentences that make them so.

Only whole documents carry a label, yet a few sentences cause it.  Each
sentence gets a probability of being toxic from the words in it, and a document
is toxic if any of its sentences is: the sentence scores are combined by
noisy-or, 1 - prod(1 - p).  The sentence model is trained through that formula
from the document labels alone.  Afterwards the sentences with a high score of
their own are the ones to look at.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.scratch import written

# Sentence ends and line breaks become line feeds, ASCII letters lower case, other ASCII marks spaces;
# no byte moves, so a sentence's place in the text stays known.
_SENTENCE_BYTES = bytes(10 if chr(b) in ".!?\n\r" else ord(chr(b).lower()) if chr(b).isalnum() else 32
                        for b in range(128)) + bytes(range(128, 256))
# Standard deviations by which a word's share of toxic documents must differ to become a feature.
MIN_EVIDENCE = 4.0
MIN_DOCUMENTS = 5
# Beginnings of a word, in bytes, that are features beside the word itself: insults are inflected.
STEMS = (4, 5, 6, 7)
# Words whose weight a task remembers before it starts over.
REMEMBERED = 1_000_000


def _sentences(text: bytes) -> list[set[bytes]]:
    """Distinct words of each sentence, empty sentences included."""
    return [set(s.split()) for s in text.translate(_SENTENCE_BYTES).split(b"\n")]


def _features(word: bytes) -> list[bytes]:
    """The word and its longer beginnings."""
    return [word, *(word[:n] + b"*" for n in STEMS if len(word) > n)]


class _WordWeights(dict):
    """Weight of each word met so far, the sum over its features."""

    def __init__(self, weights: dict[bytes, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = total = sum(self.weights.get(f, 0.0) for f in _features(word))
        return total


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each informative word or beginning, and the bias of a sentence without any."""

    weights: dict[bytes, float]
    bias: float

    def sentence_scores(self, text: str | None, known: _WordWeights) -> list[float]:
        """Probability of each sentence; 0 for a stretch without words."""
        logits = [self.bias + sum(map(known.__getitem__, words)) if words else -np.inf
                  for words in _sentences((text or "").encode("utf-8", "surrogatepass"))]
        return (1 / (1 + np.exp(-np.clip(logits, -700, 700)))).tolist()

    def judge(self, text: str | None, known: _WordWeights) -> tuple[float, list[dict]]:
        """Noisy-or of the sentence scores, and the sentences that are toxic by themselves."""
        raw, scores = (text or "").encode("utf-8", "surrogatepass"), self.sentence_scores(text, known)
        found, start = [], 0
        if max(scores) >= 0.5:
            for part, score in zip(raw.translate(_SENTENCE_BYTES).split(b"\n"), scores):
                if score >= 0.5:
                    found.append({"sentence": raw[start:start + len(part)].decode("utf-8", "replace").strip(), "score": score})
                start += len(part) + 1
        return float(-np.expm1(np.log1p(-np.minimum(scores, 1 - 1e-12)).sum())), found


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          max_documents: int = 12_000) -> ToxicityModel:
    """Fit the sentence model on labelled documents.

    At most about ``max_documents`` labelled documents are used, picked by a
    hash of their id, so reruns pick the same.  Rows with a NULL label or id are
    left out.  Without both kinds of label, every text scores 0.
    """
    known = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.col(label_col).cast("int")).alias("label"))
    share = min(1.0, max_documents / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < int(share * 1_000_003) + (share == 1.0))
    sample = written(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(picked, "id")
                     .select("text", "label"), "labelled-sample")
    documents, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < toxic < documents:
        return ToxicityModel({}, -np.inf)
    base = toxic / documents
    seen, bad = F.col("seen"), F.col("bad")
    informative = (sample.mapInArrow(_count_features, "feature binary, seen long, bad long").groupBy("feature")
                   .agg(F.sum("seen").alias("seen"), F.sum("bad").alias("bad"))
                   .where((seen >= MIN_DOCUMENTS) & (F.abs(bad - seen * base) > MIN_EVIDENCE * F.sqrt(seen * base * (1 - base)))))
    vocabulary = {f: i for i, f in enumerate(sorted(bytes(r.feature) for r in informative.select("feature").collect()))}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per document: its kinds of sentences, each with how often it occurs and the features in it."""
        for batch in batches:
            kinds = [Counter(frozenset(vocabulary[f] for w in words for f in _features(w) if f in vocabulary)
                             for words in _sentences((t or "").encode("utf-8", "surrogatepass")) if words)
                     for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array([[*k.values()] for k in kinds], pa.list_(pa.int32())),
                 pa.array([[len(s) for s in k] for k in kinds], pa.list_(pa.int32())),
                 pa.array([[f for s in k for f in s] for k in kinds], pa.list_(pa.int32()))], ["label", "times", "sizes", "features"])

    rows = sample.mapInArrow(encode, "label int, times array<int>, sizes array<int>, features array<int>").toArrow()
    flat = lambda name: rows[name].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    per_document = rows["times"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    theta = fit(rows["label"].to_numpy(), np.repeat(np.arange(len(rows)), per_document), flat("times"),
                np.repeat(np.arange(len(flat("sizes"))), flat("sizes")), flat("features"), len(vocabulary))
    return ToxicityModel({f: float(theta[i]) for f, i in vocabulary.items()}, float(theta[-1]))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents each feature occurs, and in how many toxic ones."""
    for batch in batches:
        seen, bad = Counter(), Counter()
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            words = set().union(*_sentences((text or "").encode("utf-8", "surrogatepass")))
            found = {f for word in words for f in _features(word)}
            seen.update(found)
            if label:
                bad.update(found)
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64()),
                                          pa.array([bad[f] for f in seen], pa.int64())], ["feature", "seen", "bad"])


def fit(toxic: np.ndarray, owner: np.ndarray, times: np.ndarray, rows: np.ndarray, cols: np.ndarray, n_features: int,
        steps: int = 400, rate: float = 0.1, decay: float = 1e-5) -> np.ndarray:
    """Weights of the features, then the bias, that make the document labels most likely under noisy-or.

    Sentence ``i`` occurs ``times[i]`` times in document ``owner[i]``; each pair
    (``rows``, ``cols``) is a feature in a sentence.  Gradient steps (Adam).
    """
    theta = np.zeros(n_features + 1)
    theta[-1] = -6.0
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        logit = theta[-1] + np.bincount(rows, theta[cols], len(owner))
        p = 1 / (1 + np.exp(-logit))
        clean = np.exp(-np.bincount(owner, times * np.logaddexp(0, logit), len(toxic)))
        pull = np.where(toxic == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0)[owner] * p * times
        grad = np.append(np.bincount(cols, pull[rows], n_features), pull.sum()) / len(toxic)
        grad[:-1] += decay * theta[:-1]
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad ** 2
        theta -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-9)
    return theta


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Struct (score, sentences) of a text.

    ``score`` is between 0 and 1; NULL texts and texts without a word score 0.
    ``sentences`` lists each sentence that is toxic by itself, with its score.
    """

    known = _WordWeights(model.weights)

    @F.pandas_udf("struct<score:double,sentences:array<struct<sentence:string,score:double>>>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        judged = [model.judge(t, known) for t in texts]
        return pd.DataFrame({"score": [s for s, _ in judged], "sentences": pd.Series([f for _, f in judged], dtype=object)})

    return judge(text.cast("string"))
