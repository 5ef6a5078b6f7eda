"""Mix sources to target weights, in blocks of equal size.

A mixing recipe says how many words each source should give.  Whole documents
are too uneven for that, so sources are taken in blocks of a fixed number of
words.  Sainte-Laguë apportionment (each next block goes to the source with the
highest quotient target / (2 * blocks so far + 1)) turns the targets into whole
blocks per source, and in the same way the blocks of a source into quotas for
its shards.  A shard then takes its quota from its documents, which a seeded
hash puts in order: as many full passes as the quota allows, and blocks spread
evenly over one more pass.

A source is cut into shards by a hash of the document id, so a source with a
third of all rows is spread over many tasks.  Everything is built-in column
functions; only sums per source and bucket are needed before the second pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.scratch import written

WORD = "[^\\x20\\x09-\\x0D]+"
BLOCK_WORDS = 32
# A source gets one shard for so many words, up to one for each bucket.
SHARD_WORDS = 250_000
BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], total: float, most_repeats: float) -> DataFrame:
    """Add ``target`` words to a table (source, source_size) of at least one row per source.

    Sources in order (NULL last) take ``weights``, repeated from the start when
    they run out.  Together the targets are ``total`` times all words.  None
    exceeds ``most_repeats`` times its source; what is cut off goes to the
    others by weight.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1))
    # From the source that is full first: the level at which all others would share the rest by weight.
    # It rises while the sources before it are full, so its greatest value is the final level.
    limit = F.col("source_size") * float(most_repeats)
    by_fill = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source"))
    full = F.coalesce(F.sum(limit).over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(0))
    return (weighted.withColumn("level", (F.sum("source_size").over(everything) * float(total) - full) / rest)
            .withColumn("target", F.least(limit, F.col("weight") * F.max("level").over(everything)))
            .drop("weight", "level"))


def apportion(parties: DataFrame, group: str, party: Sequence[str], votes: str, seats: str, out: str) -> DataFrame:
    """Divide each group's seats (a column, equal within the group) among its parties by Sainte-Laguë.

    Adds ``out``.  The highest quotients win; ties go to the first party.  The
    divisor that fits lies between V / (seats + P / 2) and V / (seats - P / 2)
    for V votes and P parties, which settles all but about one seat per party,
    so few quotients are ranked however many seats there are.
    """
    own = Window.partitionBy(group)
    share = F.when(F.col("_votes") > 0, F.col(votes) / F.col("_votes")).otherwise(0.0)
    sure = parties.withColumns({"_votes": F.sum(votes).over(own), "_half": F.count("*").over(own) / 2}).withColumns({
        "_sure": F.greatest(F.lit(0), F.round(share * (F.col(seats) - F.col("_half"))).cast("long") - 1),
        "_most": F.round(share * (F.col(seats) + F.col("_half"))).cast("long")})
    open_seats = sure.withColumn("_open", F.col(seats) - F.sum("_sure").over(own)).withColumn(
        "_seat", F.explode(F.sequence("_sure", F.greatest("_sure", "_most"))))
    ranked = Window.partitionBy(group).orderBy(F.desc(F.col(votes) / (2 * F.col("_seat") + 1)), *map(F.asc_nulls_last, party), "_seat")
    won = open_seats.withColumn("_won", (F.row_number().over(ranked) <= F.col("_open")) & (F.col(votes) > 0))
    return won.groupBy(*parties.columns).agg((F.first("_sure") + F.count_if("_won")).alias(out))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: Sequence[float] = (5, 2, 1), total: float = 1.5, most_repeats: int = 2, seed: int = 1) -> DataFrame:
    """``docs`` with the words that the mix takes from each row.

    Adds ``size`` (words of the text), ``source_size``, ``target`` (words wanted
    from the source), ``taken`` (words taken, repeats counted) and ``mix_place``,
    which ``mixed_texts`` needs.  Columns of these names are replaced.  Every row
    stays; a NULL or empty text has size 0 and gives nothing; NULL is a source
    of its own, the last.  The same rows and seed give the same mix; rows equal
    in id, source and size are interchangeable.
    """
    sized = docs.withColumns({"size": word_count(F.col(text_col)),
                              "_bucket": F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(BUCKETS)).cast("int")})
    buckets = written(sized.groupBy(F.col(source_col).alias("source"), F.col("_bucket").alias("bucket")).agg(
        F.sum("size").alias("words")), "source-buckets")
    quotas = written(_quotas(buckets, weights, total, most_repeats), "shard-quotas").select(
        F.col("source").alias("_source"), F.col("bucket").alias("_own_bucket"), "shard", "shard_size", "quota",
        F.col("source_size").alias("_source_size"), F.col("target").alias("_target"))
    row = sized.join(quotas, F.col(source_col).eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_own_bucket")))
    order = Window.partitionBy("_source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), F.col(id_col)), id_col, "size")
    blocks = F.greatest(F.lit(1), F.ceil(F.col("shard_size") / BLOCK_WORDS)).cast("long")
    passes = F.least(F.lit(most_repeats), F.floor(F.col("quota") / blocks)).cast("int")
    placed = row.withColumn("_end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "mix_place", F.struct(
            (F.col("_end") - F.col("size")).alias("start"), passes.alias("passes"), blocks.alias("blocks"),
            F.when(passes < most_repeats, F.col("quota") % blocks).otherwise(0).alias("extra"),
            F.pmod(F.xxhash64(F.lit(seed), F.col("_source"), F.col("shard")), blocks).alias("offset")))
    place = F.col("mix_place")
    taken = place["passes"] * F.col("size") + _extra_before(place, F.col("_end")) - _extra_before(place, place["start"])
    added = ["size", "source_size", "target", "taken", "mix_place"]
    return placed.withColumns({"source_size": F.col("_source_size"), "target": F.col("_target"), "taken": taken}).select(
        *(c for c in docs.columns if c not in added), *added)


def _quotas(buckets: DataFrame, weights: Sequence[float], total: float, most_repeats: float) -> DataFrame:
    """Blocks to take from each shard, for every (source, bucket)."""
    sources = source_targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")), weights, total, most_repeats)
    everything = Window.partitionBy(F.lit(0))
    sources = apportion(sources.withColumns({"all": F.lit(0), "blocks": F.round(F.sum("target").over(everything) / BLOCK_WORDS).cast("long")}),
                        "all", ["source"], "target", "blocks", "source_blocks").drop("all", "blocks")
    shards = F.least(F.lit(BUCKETS), F.floor(F.col("source_size") / SHARD_WORDS) + 1)
    sharded = buckets.withColumnRenamed("source", "_of").join(sources, F.col("_of").eqNullSafe(F.col("source"))).drop("_of") \
        .withColumn("shard", (F.col("bucket") % shards).cast("int"))
    sizes = sharded.groupBy("source", "shard", "source_blocks").agg(F.sum("words").alias("shard_size"))
    quotas = apportion(sizes, "source", ["shard"], "shard_size", "source_blocks", "quota").select(
        F.col("source").alias("_of"), F.col("shard").alias("_shard"), "shard_size", "quota")
    return sharded.join(quotas, F.col("source").eqNullSafe(F.col("_of")) & (F.col("shard") == F.col("_shard"))).select(
        "source", "bucket", "shard", "shard_size", "quota", "source_size", "target")


def _chosen_before(place: Column, block: Column) -> Column:
    """How many of a shard's first ``block`` blocks are in the extra pass: evenly spread, from a seeded offset on."""
    return F.floor((block * place["extra"] + place["offset"]) / place["blocks"])


def _extra_before(place: Column, word: Column) -> Column:
    """Words that the extra pass takes before a word's place in the shard."""
    block = F.floor(word / BLOCK_WORDS)
    chosen = _chosen_before(place, block + 1) - _chosen_before(place, block)
    return _chosen_before(place, block) * BLOCK_WORDS + chosen * (word % BLOCK_WORDS)


def mixed_texts(mixed: DataFrame, text_col: str = "text") -> DataFrame:
    """The mix itself: a row of ``mix`` once for each full pass, and once with the words of its extra blocks.

    ``taken`` becomes the number of words of the row.  Rows that give nothing are gone.
    """
    place, text = F.col("mix_place"), F.col(text_col).cast("string")
    extra = F.col("taken") - place["passes"] * F.col("size")
    copies = F.concat(F.array_repeat(F.lit(True), place["passes"]), F.array_repeat(F.lit(False), (extra > 0).cast("int")))

    def chosen(_: Column, i: Column) -> Column:
        block = F.floor((place["start"] + i) / BLOCK_WORDS)
        return _chosen_before(place, block + 1) > _chosen_before(place, block)

    words = F.array_join(F.filter(F.regexp_extract_all(text, F.lit(WORD), 0), chosen), " ")
    return (mixed.where("taken > 0").withColumn("_whole", F.explode(copies))
            .withColumns({text_col: F.when(F.col("_whole"), text).when(extra == F.col("size"), text).otherwise(words),
                          "taken": F.when(F.col("_whole"), F.col("size")).otherwise(extra)})
            .drop("_whole", "mix_place"))
