"""Block and allow rules for URLs, by a sort-merge range join.

A host with its labels reversed (``net.example.www.``) starts with the reversed
host of each domain above it.  A rule on a domain therefore covers one interval
of the sorted hosts, and the intervals of two rules are nested or apart.  URLs
and rules are sorted together; one sweep keeps a stack of the rules whose
interval is open and needs no search.

The sorted hosts are cut into ranges at quantiles of a bounded sample.  A rule
goes to every range that its interval touches, and the URLs of a host that fills
several ranges are spread over them.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.sampling import lowest_hashes

# Hosts sampled for each range when the cuts are chosen.
SAMPLED = 50
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LAST = "\U0010ffff"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for NULL or a text without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url.cast("string"), r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def _reversed(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


class _Open:
    """The rules of one host, by path."""

    def __init__(self, key: str):
        self.key, self.rules = key, {}

    def add(self, host: str, path: str, verdict: str) -> None:
        # Of two equal rules that disagree, "block" stays.
        self.rules[path] = max((host + path, verdict), self.rules.get(path, ("", "")))
        self.lengths = sorted({len(p) for p in self.rules}, reverse=True)

    def longest(self, path: str) -> tuple[str, str] | None:
        return next((self.rules[path[:n]] for n in self.lengths if path[:n] in self.rules and n <= len(path)), None)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """(id, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` has ``verdict``, ``host`` and ``path``.  A rule fits its host and
    all subdomains if the URL's path starts with the rule's.  The longest rule
    (host and path together) wins; of equally long ones, that of the longer
    host.  ``rule`` is its host and path, or NULL where none fits; then
    ``verdict`` is ``default``.  Rules with a NULL or empty host are ignored, a
    NULL path counts as empty.
    """
    spark = pages.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path")).withColumn("key", _reversed(F.col("host")))
    sample = sorted(r.key for r in lowest_hashes(urls.select(F.xxhash64("id", "path").alias("h"), "key"), SAMPLED * ranges, pages.count()))
    cuts = [sample[i * len(sample) // ranges] for i in range(1, ranges)] if sample else []

    @F.pandas_udf("int")
    def url_range(keys: pd.Series, spread: pd.Series) -> pd.Series:
        first = [bisect_left(cuts, k) for k in keys]
        return pd.Series([a + s % (bisect_right(cuts, k, lo=a) - a + 1) for a, k, s in zip(first, keys, spread)], dtype="int32")

    @F.pandas_udf("array<int>")
    def rule_ranges(keys: pd.Series) -> pd.Series:
        return pd.Series([list(range(bisect_left(cuts, k), bisect_right(cuts, k + LAST) + 1)) for k in keys], dtype=object)

    spread = F.pmod(F.xxhash64("id", "path"), F.lit(1 << 30))
    entries = urls.select(url_range("key", spread).alias("range"), "key", F.lit(1).alias("is_url"), "id", "host", "path",
                          F.lit(None).cast("string").alias("verdict"))
    intervals = rules.where("host != ''").select(
        _reversed(F.translate("host", UPPER, LOWER)).alias("key"), F.lit(0).alias("is_url"), F.lit(None).cast(urls.schema["id"].dataType).alias("id"),
        F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    intervals = intervals.select(F.explode(rule_ranges("key")).alias("range"), "*")

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[_Open] = []
        now = None
        for batch in batches:
            judged, at = [], []
            for row, (part, key, is_url, host, path, verdict) in enumerate(zip(
                    *(batch.column(c).to_pylist() for c in ("range", "key", "is_url", "host", "path", "verdict")))):
                if part != now:
                    stack, now = [], part
                while stack and not key.startswith(stack[-1].key):
                    stack.pop()
                if is_url:
                    fits = [rule for level in stack if (rule := level.longest(path))]
                    judged.append(max(reversed(fits), key=lambda rule: len(rule[0]), default=(None, default)))
                    at.append(row)
                else:
                    if not stack or stack[-1].key != key:
                        stack.append(_Open(key))
                    stack[-1].add(host, path, verdict)
            kept = batch.take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [kept.column("id"), kept.column("host"), kept.column("path"),
                 pa.array([r for r, _ in judged], pa.string()), pa.array([v for _, v in judged], pa.string())],
                ["id", "host", "path", "rule", "verdict"])

    kind = urls.schema["id"].dataType.simpleString()
    return (entries.unionByName(intervals).repartition(ranges, "range").sortWithinPartitions("range", "key", "is_url")
            .mapInArrow(sweep, f"id {kind}, host string, path string, rule string, verdict string"))
