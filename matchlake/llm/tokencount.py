"""Token counts under a unigram vocabulary, with work shared between words.

A word is split into the pieces whose log-probabilities have the greatest sum.
That sum is built from left to right: the best split of a prefix does not depend
on what follows.  Words with a common beginning therefore share its scores.  The
distinct words of a batch form a trie, which is walked depth-first; each prefix
is scored once, and the number of pieces is kept where a word ends.

Documents are read once and never shuffled.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
# Words whose count a task remembers before it starts over.
REMEMBERED = 2_000_000


def unigram_scores(model_file: str) -> dict[str, float]:
    """Log-probability of every piece of a SentencePiece vocabulary.

    The file lists pieces by how early they were found, so from frequent to
    rare; by Zipf's law a piece's probability falls with its rank.
    """
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ranked = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())
              if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))]
    total = sum(1 / rank for rank in range(1, len(ranked) + 1))
    return {piece: -math.log(rank * total) for rank, piece in enumerate(ranked, 1)}


class TokenCounter:
    """Counts the pieces of words; remembers the words it has seen."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - 10
        self.counts: dict[str, int] = {}

    def learn(self, words: Iterable[str]) -> None:
        """Walk the trie of the new words and store the number of pieces at each word's end."""
        # best[i]: (score, -pieces) of the best split of the current branch's first i characters.
        branch, best = "", [(0.0, 0)]
        for word in sorted(words):
            text = SPACE + word
            shared = len(os.path.commonprefix((branch, text)))
            del best[shared + 1:]
            for end in range(shared + 1, len(text) + 1):
                best.append(self._step(text, end, best))
            branch = text
            self.counts[word] = -best[-1][1]

    def _step(self, text: str, end: int, best: list[tuple[float, int]]) -> tuple[float, int]:
        options = [(best[start][0] + score, best[start][1] - 1) for start in range(max(0, end - self.longest), end)
                   if (score := self.scores.get(text[start:end])) is not None]
        if text[end - 1] not in self.scores:  # such a character is written as its bytes
            size = len(text[end - 1].encode("utf-8", "surrogatepass"))
            options.append((best[end - 1][0] + size * self.unknown, best[end - 1][1] - size))
        return max(options)

    def count(self, texts: Iterable[str | None]) -> list[int]:
        """Number of pieces of each text."""
        split = [(t or "").split() for t in texts]
        if len(self.counts) > REMEMBERED:
            self.counts.clear()
        self.learn({w for words in split for w in words} - self.counts.keys())
        return [sum(map(self.counts.__getitem__, words)) for words in split]


def token_count(text: Column, scores: dict[str, float]) -> Column:
    """Number of tokens of a text; 0 for NULL and for texts without a word."""
    counter = TokenCounter(scores)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(counter.count(texts), dtype="int64")

    return count(text.cast("string"))
