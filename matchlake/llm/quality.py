"""Quality rules: clean documents line by line, then judge what is left.

Rules for punctuation, navigation and boilerplate look at one line at a time;
lines that fail are removed.  A document is kept if at least half of it
survives and if it passes two rules on the whole text: it has enough words, and
it does not mostly repeat itself.  Everything is built-in column functions on
one row, so documents are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = "[^\\x20\\x09-\\x0D]+"
SYMBOL = "[#*$%&|<>]"
# A run of so many words that occurs again in the text counts as repeated.
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_KEPT_SHARE = 0.5

# A line of fewer words needs a mark at its end to count as a sentence; headings and menu items have none.
SENTENCE_WORDS = 6
SENTENCE_ENDS = tuple(""".!?:;…。！？"'”’»)]""")
# Several links of a menu or a breadcrumb trail in one line.
NAVIGATION = r"[|»›·•](?:[^|»›·•]{1,40}[|»›·•]){2}"
# Notices that sites and licences add to a text; only short lines are searched for them.
NOTICE_CHARS = 200
NOTICE = (r"(?i)\b(?:all rights reserved|terms of (?:use|service)|privacy policy|cookie (?:policy|settings)|accept (?:all )?cookies|"
          r"enable javascript|(?:subscribe to|sign up for) (?:our|the) newsletter|licensed under|copyright (?:\(c\)|©|\d{4}))")


def line_fails(line: Column) -> Column:
    """Whether a line is no prose.  Blank lines pass."""
    words, symbols = F.regexp_count(line, F.lit(WORD)), F.regexp_count(line, F.lit(SYMBOL))
    return ((~F.right(F.rtrim(line), F.lit(1)).isin(*SENTENCE_ENDS) & words.between(1, SENTENCE_WORDS - 1))
            | ((symbols > 0) & (2 * symbols > words))
            | line.rlike(NAVIGATION) | ((F.length(line) <= NOTICE_CHARS) & line.rlike(NOTICE)))


def with_repeated_words(docs: DataFrame, text: str, out: str) -> DataFrame:
    """Add the number of words that lie in a run of WINDOW words found at least twice in the text.

    Each run is hashed.  Only where two hashes are equal are they sorted, which
    puts equal runs side by side.  The places of these runs, in order, each
    cover the words up to the next place, at most WINDOW.
    """
    hashes, runs, places = (F.col(c) for c in ("_hashes", "_runs", "_places"))
    same = lambda x, i: F.coalesce(F.get(F.col("_sorted"), i)["run"] == x["run"], F.lit(False))
    return (docs
            .withColumn("_hashes", F.transform(F.regexp_extract_all(text, F.lit(WORD), 0), lambda w: F.xxhash64(w)))
            .withColumn("_runs", F.when(F.size(hashes) >= WINDOW, F.transform(
                F.sequence(F.lit(0), F.size(hashes) - WINDOW), lambda i: F.xxhash64(*(F.get(hashes, i + j) for j in range(WINDOW))))))
            .withColumn("_sorted", F.when(F.size(F.array_distinct(runs)) < F.size(runs), F.sort_array(
                F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("place"))))))
            .withColumn("_places", F.sort_array(F.transform(
                F.filter("_sorted", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["place"])))
            .withColumn(out, F.coalesce(F.aggregate(
                F.transform(places, lambda at, i: F.coalesce(F.least(F.get(places, i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW))),
                F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long"))
            .drop("_hashes", "_runs", "_sorted", "_places"))


def judge(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with its figures, the cleaned text and the verdict.

    Adds ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words``, ``base_failed`` (fewer than 10 words, or more than a
    fifth of them repeated), ``clean_text`` (the text without failing lines) and
    ``kept``.  Columns of these names are replaced.  NULL counts as an empty
    text, which is not kept.
    """
    text = F.col("_text")
    lines = F.split(text, "\n")
    worded = F.filter(lines, lambda line: line.rlike(WORD))
    words = F.regexp_count(text, F.lit(WORD)).cast("long")
    judged = with_repeated_words(docs.withColumn("_text", F.coalesce(F.col(text_col).cast("string"), F.lit(""))), "_text", "n_repeat_words")
    return judged.withColumns({
        "n_words": words,
        "word_chars": (F.length(text) - F.regexp_count(text, F.lit("[\\x20\\x09-\\x0D]"))).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
        "_worded": worded,
        "clean_text": F.array_join(F.filter(lines, lambda line: ~line_fails(line)), "\n"),
    }).withColumns({
        "n_dup_lines": (F.size("_worded") - F.size(F.array_distinct("_worded"))).cast("long"),
        "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    }).withColumn("kept", ~F.col("base_failed") & (F.length("clean_text") >= MIN_KEPT_SHARE * F.length(text))).drop("_text", "_worded")
