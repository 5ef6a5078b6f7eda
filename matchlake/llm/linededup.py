"""Near-duplicate lines across documents, by an edit join on shared segments.

One edit is allowed for every twenty characters of the shorter line.  An edit
changes at most one of several segments of a line that do not overlap, so of m
segments at least m - k appear unchanged in every line at most k edits away.
Segments start at a space, and every line probes with the text after each of its
spaces.  A line with too few such segments (a short one, or one without spaces)
is cut into segments that start anywhere; lines of that kind probe with the text
at every character too.  Pairs that share enough segments are verified with an
edit distance that stops at the allowed number.

Equal lines are one node from the start, so a line repeated in very many
documents is indexed once.  Everything is built-in column functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.components import connected_components
from matchlake.llm.expressions import let
from matchlake.llm.scratch import ROW_KEY, with_row_key, written

# One edit is allowed for so many characters of a line; shorter lines match only when equal.
CHARS_PER_EDIT = 20
# Segments from a space on, and from anywhere; two of the latter fit into the characters of one edit.
AFTER_SPACE, ANYWHERE = "(?s: .{12})", "(?s:.{10})"
# Lines are compared within classes of length, each this much (as a logarithm) longer than the one before.
LENGTH_CLASS = 0.2
# Share of all characters whose lines are compared at a time, unless that is very little.
SHARE, LEAST_SHARE = 1 / 8, 1 << 24
# Letters that are counted to rule out pairs before their texts are compared.
LETTERS = "etaoinshrdlc"


def lines_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, line_no, line) for each line with a visible character, in lower case without outer white space."""
    split = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(F.col(text_col).cast("string"), "\n")).alias("line_no", "raw"))
    return split.select("id", "line_no", F.btrim(F.lower("raw"), F.lit(" \t\x0b\f\r")).alias("line")).where("line != ''")


def allowed_edits(n: Column, max_edits: int | None = None) -> Column:
    """Edits allowed in a line of ``n`` characters, never more than ``max_edits``."""
    edits = F.floor(n / CHARS_PER_EDIT).cast("int")
    return edits if max_edits is None else F.least(edits, F.lit(max_edits))


def _without_common_start(a: Column, b: Column) -> Column:
    """Struct of two lists of words, both without the words that they have in common from the start."""
    differ = F.array_position(F.zip_with(a, b, lambda x, y: x != y), True)
    first = F.when(differ > 0, differ).otherwise(F.least(F.size(a), F.size(b)) + 1).cast("int")
    return let(first, lambda i: F.struct(F.slice(a, i, F.size(a)).alias("a"), F.slice(b, i, F.size(b)).alias("b")))


def within_edits(a: Column, b: Column, max_edits: Column | int) -> Column:
    """Whether two lines are at most ``max_edits`` edits apart.

    Only what lies between the first and the last word that differ is compared,
    since the time of an edit distance grows with the square of the length.
    """
    limit = max_edits if isinstance(max_edits, Column) else F.lit(max_edits)
    shorter = F.struct(F.split(a, " ").alias("a"), F.split(b, " ").alias("b"))
    for _ in ("end", "start"):
        shorter = let(shorter, lambda w: let(F.struct(F.reverse(w["a"]).alias("a"), F.reverse(w["b"]).alias("b")),
                                             lambda r: _without_common_start(r["a"], r["b"])))
    # Each word with the space after it, which a word that only one line has brings along.
    text = lambda words: F.array_join(F.concat(words, F.array(F.lit(""))), " ")
    return let(shorter, lambda w: F.call_function("levenshtein", text(w["a"]), text(w["b"]), limit) >= 0)


def _found(pattern: str) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(" "), "line"), F.lit(pattern), F.lit(1))


def _with_segments(lines: DataFrame, max_edits: int | None) -> DataFrame:
    """``lines`` (h, n, line) with the hashes of their ``segments``, and whether these start ``anywhere``.

    All but the allowed number of edits are among the probes of every similar line.
    """
    hashes = lambda found: F.transform(found, lambda segment: F.hash(segment))
    cut = lines.withColumn("segments", hashes(_found(f"({AFTER_SPACE})")))
    cut = cut.withColumn("anywhere", F.size("segments") <= allowed_edits(F.col("n"), max_edits))
    return cut.withColumn("segments", F.when(F.col("anywhere"), hashes(_found(f"({ANYWHERE})"))).otherwise(F.col("segments")))


def _probes() -> Column:
    """What a line looks for in the segments of others."""
    after_space, anywhere = (_found(f"(?=({p}))") for p in (AFTER_SPACE, ANYWHERE))
    return F.array_distinct(F.when(F.col("anywhere"), F.concat(after_space, anywhere)).otherwise(after_space))


def _length_class(n: Column) -> Column:
    return F.floor(F.log(n) / LENGTH_CLASS).cast("int")


def _letter_counts(line: str) -> Column:
    return F.array(*[F.octet_length(line) - F.octet_length(F.replace(F.col(line), F.lit(c), F.lit(""))) for c in LETTERS])


def _letters_differ(a: str, b: str) -> Column:
    """By how much the letter counts of two lines differ; an edit changes that by two at most."""
    return sum((F.abs(F.get(F.col(a), F.lit(i)) - F.get(F.col(b), F.lit(i))) for i in range(len(LETTERS))), F.lit(0))


def _words_differ(a: str, b: str) -> Column:
    """How many words only one of two lines has; an edit changes that by three at most."""
    one, other = F.split(F.col(a), " "), F.split(F.col(b), " ")
    return F.size(F.array_except(one, other)) + F.size(F.array_except(other, one))


def _shares(lines: DataFrame) -> list[tuple[int, int]]:
    """Ranges of length classes, each with about ``SHARE`` of all characters or one class."""
    sizes = lines.groupBy(_length_class(F.col("n")).alias("c")).agg(F.sum("n").alias("chars")).orderBy("c").collect()
    most = max(SHARE * sum(r.chars for r in sizes), LEAST_SHARE)
    shares, chars = [], most
    for r in sizes:
        if chars + r.chars > most:
            shares, chars = [*shares, (r.c, r.c)], 0
        shares[-1], chars = (shares[-1][0], r.c), chars + r.chars
    return shares


def _meeting(lines: DataFrame, max_edits: int | None, first: int, last: int) -> DataFrame:
    """(a, b): pairs of lines that share enough segments, where the shorter is in length classes ``first`` to ``last``.

    The shorter line looks for the segments of the longer.  If only the longer
    looks everywhere, it looks for those of the shorter.
    """
    # A similar line is at most a twentieth longer or shorter; the margin covers rounding.
    n, reach = F.col("n"), 1.001 + 1 / CHARS_PER_EDIT
    own, least = _length_class(n), _length_class(n / reach)
    within = lambda low: F.explode(F.sequence(F.greatest(low, F.lit(first)), F.least(own, F.lit(last))))
    some = lines.where((own >= first) & (least <= last))
    # Keys of 32 bits keep the shuffle small; the few pairs that meet by chance are sorted out by the edit distance.
    index = (some.select(F.col("h").alias("h_b"), (F.size("segments") - allowed_edits(n, max_edits)).alias("needed"), "segments", within(least).alias("class"))
             .select("h_b", "needed", "class", F.explode("segments").alias("segment"))
             .select(F.hash("segment", "class").alias("key"), "h_b", "needed"))
    probe = (some.where(F.col("anywhere") | (own <= last) & (own >= first))
             .select("h", _probes().alias("probes"), F.when(F.col("anywhere"), least).otherwise(own).alias("low"), own.alias("own"))
             .select("h", "low", "own", F.explode("probes").alias("segment"))
             .withColumn("class", F.explode(F.sequence(F.greatest("low", F.lit(first)), F.least("own", F.lit(last)))))
             .select(F.hash(F.hash("segment"), "class").alias("key"), "h"))
    met = probe.join(index, "key").where("h != h_b").groupBy("h", "h_b", "needed").count().where("count >= needed")
    return met.select(F.least("h", "h_b").alias("a"), F.greatest("h", "h_b").alias("b")).distinct()


def similar_lines(lines: DataFrame, max_edits: int | None = None) -> DataFrame:
    """(a, b): hashes of each two different lines within the edits allowed for the shorter one, once per pair."""
    distinct = lines.where(F.length("line") >= CHARS_PER_EDIT).select("line").distinct().select(
        F.xxhash64("line").alias("h"), F.length("line").alias("n"), "line")
    distinct = written(_with_segments(distinct, max_edits).withColumn("letters", _letter_counts("line")), "distinct-lines")
    # One share after the other, so that the disk holds the segments of one share only.
    met = [written(_meeting(distinct, max_edits, *share), "meeting-lines") for share in _shares(distinct)]
    if not met:
        return distinct.select(F.col("h").alias("a"), F.col("h").alias("b"))
    allowed = allowed_edits(F.least("n_a", "n_b"), max_edits)
    side = lambda c, of, column: of.select(F.col("h").alias(c), F.col("n").alias(f"n_{c}"), F.col(column).alias(f"{column}_{c}"))
    pairs = written(reduce(DataFrame.unionByName, met).distinct().join(side("a", distinct, "letters"), "a").join(side("b", distinct, "letters"), "b")
                    .where(_letters_differ("letters_a", "letters_b") <= 2 * allowed).select("a", "b"), "line-pairs")
    wanted = written(pairs.select(F.explode(F.array("a", "b")).alias("h")).distinct(), "lines-to-verify")
    texts = written(distinct.select("h", "n", "line").join(wanted, "h", "left_semi"), "line-texts")
    return written(pairs.join(side("a", texts, "line"), "a").join(side("b", texts, "line"), "b")
                   .where(_words_differ("line_a", "line_b") <= 3 * allowed)
                   .where(within_edits(F.col("line_a"), F.col("line_b"), allowed)).select("a", "b"), "similar-lines")


def line_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_edits: int | None = None) -> DataFrame:
    """Class of every line: (id, line_no, first_id, first_line_no, n_links).

    Lines that are equal, or linked by steps of few edits, form a class; it is
    named by its first line, by document id and then line number (from 0).  A
    step has at most one edit for every 20 characters of the shorter line, and
    at most ``max_edits`` if given; ``n_links`` is the number of different lines
    one step away.  Case and outer white space do not count.  Lines of fewer than
    20 characters are only compared for equality.
    Blank lines, NULL and empty texts have no class.  Rows that share an id
    count as one document, and rows with a NULL id come first.
    """
    lines = lines_of(docs, id_col, text_col)
    edges = similar_lines(lines, max_edits)
    places = lines.select("id", "line_no", F.xxhash64("line").alias("h"))
    roots = connected_components(edges).select(F.col("node").alias("h"), "root")
    links = edges.select(F.explode(F.array("a", "b")).alias("h")).groupBy("h").agg(F.count("*").alias("n_links"))
    firsts = (places.groupBy("h").agg(F.min(F.struct("id", "line_no")).alias("first"))
              .join(links, "h", "left").join(roots, "h", "left").withColumn("root", F.coalesce("root", "h")))
    linked = firsts.where("n_links IS NOT NULL").groupBy("root").agg(F.min("first").alias("class_first"))
    # Written, so that adaptive execution can split the join below at a line that very many documents share.
    named = written(firsts.join(linked, "root", "left").select(
        "h", F.coalesce("class_first", "first").alias("first"), F.coalesce("n_links", F.lit(0)).alias("n_links")), "line-classes")
    return places.join(named, "h").select("id", "line_no", F.col("first.id").alias("first_id"),
                                          F.col("first.line_no").alias("first_line_no"), "n_links")


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_edits: int | None = None) -> DataFrame:
    """``docs`` with only the first line of each class left in the texts.

    Every row stays, with all its columns; a text can become empty.  Ids decide
    which line is the first, but need not be unique: rows are told apart by a key
    of their own.
    """
    rows = with_row_key(docs)
    place = F.struct(F.col(id_col).alias("id"), F.col(ROW_KEY).alias("row"))
    classes = line_classes(rows.select(place.alias("place"), text_col), "place", text_col, max_edits)
    is_first = (F.col("id.row") == F.col("first_id.row")) & (F.col("line_no") == F.col("first_line_no"))
    removed = classes.where(~is_first).groupBy(F.col("id.row").alias(ROW_KEY)).agg(F.collect_set("line_no").alias("_removed"))
    text = F.when(F.col("_removed").isNull(), F.col(text_col)).otherwise(let(
        F.split(F.col(text_col).cast("string"), "\n"), lambda lines: F.array_join(F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_removed")), lambda i: F.get(lines, i)), "\n")))
    return rows.join(removed, ROW_KEY, "left").withColumn(text_col, text).select(*docs.columns)
