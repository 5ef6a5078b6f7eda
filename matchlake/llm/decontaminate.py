"""Find benchmark items that leaked into documents.

For every benchmark item, windows of exactly its length slide over a document.
A window's 64-bit SimHash is compared with the item's: of twenty-one blocks of
three bits, two fingerprints at most twenty bits apart agree in one, so
twenty-one equality lookups find all items within that radius.  Short items
need it that wide: at a similarity of 0.8 about one in a hundred is more than
fifteen bits away.  What they find is then compared exactly, shingle by shingle,
each weighted by the letters in its words, so that a run of short function words
proves little.

What a window shares with all items together bounds its similarity to each of
them.  Only windows whose bound reaches the threshold are fingerprinted, which
loses nothing and leaves most text with one table lookup per word.

Documents are read once and never shuffled.  The benchmark is sent to the tasks
in parts of bounded size, however large it is.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
BLOCK_BITS = 3
RADIUS = 64 // BLOCK_BITS - 1
# Benchmark characters sent to the tasks in one part.
PART_CHARS = 16_000_000
# Shingles of a document that are searched at a time.
STRETCH = 1 << 16
# ASCII letters in lower case, digits and all bytes of other scripts stay; the rest becomes a space.
_WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of a text, without punctuation."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def shingles_of(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(hash, weight) of each run of five words; the weight is its number of letters."""
    n = max(0, len(words) - SHINGLE + 1)
    codes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    hashes, weights = np.zeros(n, np.uint64), np.zeros(n, np.int64)
    for i in range(SHINGLE if n else 0):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + n]
        hashes ^= hashes >> np.uint64(29)
        weights += sizes[i:i + n]
    return hashes * np.uint64(0xBF58476D1CE4E5B9), weights


def _bit_sums(hashes: np.ndarray) -> np.ndarray:
    """Row i: how often each of the 64 bits is set in the first i hashes."""
    sums = np.zeros((len(hashes) + 1, 64), np.int32)
    np.cumsum(np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1), axis=0, out=sums[1:], dtype=np.int32)
    return sums


def _window_prints(sums: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """SimHash of the ``n`` hashes from each start on."""
    return np.packbits(2 * (sums[starts + n] - sums[starts]) > n, axis=1).view(np.uint64)[:, 0]


class _SameLength:
    """Fingerprints of the items of one length, indexed by each block of bits."""

    def __init__(self, items: list[int], prints: np.ndarray):
        self.items, self.prints = np.array(items), prints
        self.by_block = []
        for shift in range(0, 65 - BLOCK_BITS, BLOCK_BITS):
            value = self._block(prints, shift)
            order = np.argsort(value, kind="stable")
            self.by_block.append((shift, order, value[order]))

    @staticmethod
    def _block(prints: np.ndarray, shift: int) -> np.ndarray:
        return (prints >> np.uint64(shift)) & np.uint64((1 << BLOCK_BITS) - 1)

    def within_radius(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row of ``prints``, item) pairs whose fingerprints differ in at most RADIUS bits."""
        found = []
        for shift, order, values in self.by_block:
            value = self._block(prints, shift)
            first = np.searchsorted(values, value, "left")
            count = np.searchsorted(values, value, "right") - first
            row = np.repeat(np.arange(len(prints)), count)
            at = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
            near = np.bitwise_count(prints[row] ^ self.prints[order[at]]) <= RADIUS
            found.append(row[near] * len(self.items) + order[at][near])
        pairs = np.unique(np.concatenate(found))
        return pairs // len(self.items), self.items[pairs % len(self.items)]


class LeakFinder:
    """Searches texts for a part of the benchmark."""

    def __init__(self, items: Iterable[tuple], min_similarity: float):
        self.min_similarity = min_similarity
        self.ids, self.shingles, self.weights = [], [], []
        lengths = defaultdict(list)
        for item_id, text in items:
            hashes, weights = shingles_of(words_of(text))
            if len(hashes):
                lengths[len(hashes)].append(len(self.ids))
                self.ids.append(item_id)
                self.shingles.append(hashes)
                self.weights.append(dict(zip(hashes.tolist(), weights.tolist())))
        self.known = np.unique(np.concatenate([np.empty(0, np.uint64), *self.shingles]))
        self.maybe_known = np.zeros(1 << 22, bool)
        self.maybe_known[self.known >> np.uint64(42)] = True
        self.lengths = {n: _SameLength(items, np.concatenate(
            [_window_prints(_bit_sums(self.shingles[i]), np.array([0]), n) for i in items])) for n, items in lengths.items()}
        self.counts = [Counter(h.tolist()) for h in self.shingles]

    def find(self, texts: Iterable[str | None]) -> list[list[dict]]:
        """For each text the items found, each at its best place: item_id, similarity, first_word and n_words."""
        best: list[dict[int, tuple]] = []
        waiting, size = [], 0
        for no, text in enumerate(texts):
            best.append({})
            for piece in self._pieces(text) if self.lengths else []:
                waiting.append((no, *piece))
                size += len(piece[1])
                if size >= STRETCH:
                    self._search(waiting, best)
                    waiting, size = [], 0
        if waiting:
            self._search(waiting, best)
        return [[{"item_id": self.ids[i], "similarity": s, "first_word": -at, "n_words": len(self.shingles[i]) + SHINGLE - 1}
                 for i, (s, at) in sorted(found.items())] for found in best]

    def _pieces(self, text: str | None) -> Iterator[tuple]:
        """(offset, hashes, weights, whether shared) of the stretches around shingles that some item has too."""
        hashes, weights = shingles_of(words_of(text))
        shared = np.flatnonzero(self.maybe_known[hashes >> np.uint64(42)])
        place = np.searchsorted(self.known, hashes[shared]).clip(max=len(self.known) - 1)
        shared = shared[self.known[place] == hashes[shared]]
        reach = max(self.lengths) - 1
        rest = shared
        while len(rest):
            far = np.flatnonzero((np.diff(rest) > 2 * reach) | (rest[1:] - rest[0] >= STRETCH))
            here = rest[:far[0] + 1] if len(far) else rest
            start, stop = max(0, int(here[0]) - reach), int(here[-1]) + reach + 1
            mark = np.zeros(len(hashes[start:stop]), bool)
            # Those of the neighbouring stretches too: a window may reach across the cut.
            mark[shared[slice(*np.searchsorted(shared, (start, stop)))] - start] = True
            yield start, hashes[start:stop], weights[start:stop], mark
            rest = rest[len(here):]

    def _search(self, pieces: list[tuple], best: list[dict[int, tuple]]) -> None:
        """Slide windows of every item length over the pieces and keep the best place of each item."""
        hashes, weights, marks = (np.concatenate([p[i] for p in pieces]) for i in (2, 3, 4))
        piece = np.repeat(np.arange(len(pieces)), [len(p[2]) for p in pieces])
        begins = np.searchsorted(piece, np.arange(len(pieces)))
        sums = _bit_sums(hashes)
        total, shared = (np.concatenate([[0], np.cumsum(w)]) for w in (weights, weights * marks))
        for n, same_length in self.lengths.items():
            starts = np.arange(max(0, len(hashes) - n + 1))
            bound = (shared[starts + n] - shared[starts]) / (total[starts + n] - total[starts])
            starts = starts[(piece[starts] == piece[starts + n - 1]) & (bound > 0) & (bound >= self.min_similarity)]
            for row, item in zip(*(x.tolist() for x in same_length.within_radius(_window_prints(sums, starts, n)))):
                at = int(starts[row])
                similarity = self._similarity(hashes[at:at + n].tolist(), weights[at:at + n].tolist(), item)
                if similarity >= self.min_similarity:
                    no, offset = pieces[piece[at]][:2]
                    place = (similarity, -(at - int(begins[piece[at]]) + offset))
                    best[no][item] = max(best[no].get(item, place), place)

    def _similarity(self, hashes: list[int], weights: list[int], item: int) -> float:
        """Shared weight of a window and an item over the weight of both together; repeats count."""
        weight = dict(zip(hashes, weights)) | self.weights[item]
        window, wanted = Counter(hashes), self.counts[item]
        shared = sum(weight[h] * min(c, wanted[h]) for h, c in window.items())
        return shared / (sum(weight[h] * c for h, c in (window + wanted).items()) - shared)


def leaked_items(text: Column, benchmark: DataFrame, item_col: str = "item_id", item_text_col: str = "text",
                 min_similarity: float = 0.8) -> Column:
    """Array of the benchmark items found in ``text``: (item_id, similarity, first_word, n_words).

    An item is found where a window of its length has a weighted similarity of
    ``min_similarity`` or more over five-word shingles; only its best place is
    returned.  NULL and empty texts hold no item.  Items shorter than five words
    (NULL and empty ones too) are too short to prove a leak and are never found.
    Repeated items are each found.
    """
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).cast("string").alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = chars // PART_CHARS + 1
    kind = items.schema["item_id"].dataType.simpleString()
    schema = f"array<struct<item_id:{kind},similarity:double,first_word:int,n_words:int>>"
    found = []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        finder = LeakFinder([tuple(r) for r in rows], min_similarity)
        found.append(F.pandas_udf(lambda texts, finder=finder: pd.Series(finder.find(texts), dtype=object), schema)(
            text.cast("string")))
    return F.concat(*found) if parts > 1 else found[0]
