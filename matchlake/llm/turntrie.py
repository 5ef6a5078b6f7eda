"""The trie of conversations that begin with the same turns.

Conversations made by branching, retrying or sampling share their first turns.
A node of the trie is a distinct sequence of first turns; it shows how often a
model would read the same text, and so what a shared prefix cache saves.

Comparing conversations turn by turn means one grouping per depth.  Here every
conversation is first cut into blocks of ``BLOCK`` turns, and conversations are
grouped by the digest of all blocks so far.  Only where two different blocks
follow the same beginning can turns inside a block tell conversations apart, so
only there are the single turns grouped.  All other blocks become nodes as they are.

A node is identified by the exclusive or of two 64-bit hashes of (place, turn)
over all its turns.  That can be summed up in any order and in parts, so a very
long conversation is spread over many tasks, like a beginning that very many
conversations share.

Sums over subtrees need no walk through the trie.  A node belongs to its member
of the smallest id, its owner.  What a node adds to its ancestors is credited to
its owner, once for every conversation, and each node adds up its members'.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.mixing import word_count
from matchlake.llm.scratch import written

BLOCK = 4
# Places that one task adds up in order; longer conversations are cut there.
STRETCH = 1 << 16
NODE = ["key_a", "key_b"]
PARENT = ["parent_a", "parent_b"]


def numbered_turns(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """(conv, place, turn_a, turn_b, words): every turn with its place in its conversation, from 0.

    Turns are ordered by ``turn_col``, NULL first, and equal ones by their hashes.
    A NULL role or text counts as empty.  Rows without a conversation id are left
    out.  All turns are sorted together, so one long conversation is no single
    task's work; its parts are then shifted by the rows before them.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    order = ["conv", "turn", "turn_a", "turn_b"]
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
        F.xxhash64(role, text).alias("turn_a"), F.xxhash64(text, role).alias("turn_b"), word_count(text).alias("words"))
    rows = written(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("row", F.monotonically_increasing_id()), "turns")
    # A row number is its partition's number times 2^33 plus its place there.
    part = F.shiftright("row", 33)
    sizes = {r.part: r.n for r in rows.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect()}
    starts, total = [], 0
    for i in range(max(sizes, default=0) + 1):
        starts.append(total - (i << 33))
        total += sizes.get(i, 0)
    row = F.col("row") + F.element_at(F.lit(starts), part.cast("int") + 1)
    rows = rows.select("conv", row.alias("row"), "turn_a", "turn_b", "words")
    first = rows.groupBy("conv").agg(F.min("row").alias("first"))
    return rows.join(first, "conv").select("conv", (F.col("row") - F.col("first")).alias("place"), "turn_a", "turn_b", "words")


def rebranched(turns: DataFrame, family: int, longest: int) -> DataFrame:
    """Conversations as branches of the first one of their family of ``family`` successive ids.

    Conversation c begins with the first h turns of conversation c - c % family
    (as many as there are) and goes on with its own turns after its first h,
    with h = crc32(c as text) % (longest + 1).  One more row per conversation, of
    place 0, stands for the empty beginning; turns follow from place 1 on.
    """
    turn = F.struct("turn_a", "turn_b", "words")
    shared = F.crc32(F.col("conv").cast("string")) % (longest + 1)
    trunk = F.col("conv") - F.col("conv") % family
    trunks = (turns.where((F.col("conv") == trunk) & (F.col("place") < longest)).groupBy("conv")
              .agg(F.sort_array(F.collect_list(F.struct("place", turn.alias("t")))).alias("first_turns"))
              .select(F.col("conv").alias("trunk"), F.col("first_turns.t").alias("first_turns")))
    none = F.array().cast("array<struct<turn_a: bigint, turn_b: bigint, words: bigint>>")
    begun = F.slice(F.coalesce("first_turns", none), F.lit(1), shared.cast("int"))
    root = F.struct(F.lit(0).cast("long").alias("turn_a"), F.lit(0).cast("long").alias("turn_b"), F.lit(0).cast("long").alias("words"))
    begins = F.when(F.col("place") == 0, F.transform(F.concat(F.array(root), begun), lambda t, i: F.struct(i.cast("long").alias("place"), t.alias("t"))))
    goes_on = F.when(F.col("place") >= shared, F.array(F.struct(
        (F.col("place") - shared + F.size(begun) + 1).alias("place"), turn.alias("t"))))
    nothing = F.array().cast("array<struct<place: bigint, t: struct<turn_a: bigint, turn_b: bigint, words: bigint>>>")
    return (turns.withColumn("trunk", trunk).join(trunks, "trunk", "left")
            .select("conv", F.explode(F.concat(F.coalesce(begins, nothing), F.coalesce(goes_on, nothing))).alias("r"))
            .select("conv", "r.place", "r.t.*"))


def _stretches(rows: DataFrame, key: str, place: Column, values: dict[str, str], add, aggregate, name: str) -> DataFrame:
    """Add running totals of ``values`` (column: its running total) by ``place`` within ``key``, the row's own value included.

    Totals are formed within stretches of ``STRETCH`` places and then shifted by those of the stretches before.
    """
    rows = written(rows.withColumn("_stretch", F.floor(place / STRETCH)).repartition(key, "_stretch"), name)
    inside = Window.partitionBy(key, "_stretch").orderBy(place)
    before = Window.partitionBy(key).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(key, "_stretch").agg(*(aggregate(v).alias(v) for v in values))
    shifts = totals.select(key, "_stretch", *(aggregate(v).over(before).alias(f"_{v}") for v in values)).where("_stretch > 0")
    out = rows.withColumns({total: aggregate(v).over(inside) for v, total in values.items()})
    out = out.join(shifts, [key, "_stretch"], "left")
    return out.withColumns({total: add(F.col(total), F.coalesce(f"_{v}", F.lit(0))) for v, total in values.items()}).drop(
        "_stretch", *(f"_{v}" for v in values))


def _blocks(rows: DataFrame) -> DataFrame:
    """(conv, block, key before it, key at its end, turns) of conversations given as (conv, place, turn_a, turn_b, words)."""
    hashed = rows.select("conv", "place", "words", F.xxhash64("place", "turn_a", "turn_b").alias("a"), F.xxhash64("turn_b", "place", "turn_a").alias("b"))
    blocks = (hashed.groupBy("conv", F.floor(F.col("place") / BLOCK).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("place", "a", "b", "words"))).alias("turns"),
                   F.bit_xor("a").alias("own_a"), F.bit_xor("b").alias("own_b")))
    chained = _stretches(blocks, "conv", F.col("block"), {"own_a": "end_a", "own_b": "end_b"}, Column.bitwiseXOR, F.bit_xor, "blocks")
    return chained.select("conv", "block", F.col("end_a").bitwiseXOR(F.col("own_a")).alias("start_a"),
                          F.col("end_b").bitwiseXOR(F.col("own_b")).alias("start_b"), "end_a", "end_b", "turns")


def _single_turns(blocks: DataFrame, *keep: str) -> DataFrame:
    """A row for every turn of every block, with its node, the node before it, and the columns ``keep``."""
    def upto(n: Column, side: str) -> Column:
        return F.aggregate(F.slice("turns", F.lit(1), n), F.col(f"start_{side}"), lambda key, turn: key.bitwiseXOR(turn[side]))

    nodes = F.transform("turns", lambda turn, i: F.struct(
        turn["place"].alias("depth"), turn["words"].alias("words"), upto(i + 1, "a").alias("key_a"), upto(i + 1, "b").alias("key_b"),
        upto(i, "a").alias("parent_a"), upto(i, "b").alias("parent_b")))
    return blocks.select(*keep, F.explode(nodes).alias("n")).select(*keep, "n.*")


def _nodes(blocks: DataFrame) -> DataFrame:
    """(node, parent, depth, words of the last turn, owner, n_convs) of every distinct beginning."""
    block = ["block", "start_a", "start_b"]
    distinct = written(blocks.groupBy(*block, "end_a", "end_b").agg(
        F.first("turns").alias("turns"), F.count("*").alias("n_convs"), F.min("conv").alias("owner")), "distinct-blocks")
    # Written, so that adaptive execution can split the join below where very many blocks follow one beginning.
    forks = written(distinct.groupBy(*block).agg(F.count("*").alias("next")).where("next > 1").select(*block, F.lit(True).alias("fork")), "forks")
    marked = written(distinct.join(forks, block, "left"), "marked-blocks")
    alone = _single_turns(marked.where("fork is null"), "n_convs", "owner")
    split = _single_turns(marked.where("fork"), "n_convs", "owner").groupBy(*NODE, *PARENT, "depth", "words").agg(
        F.sum("n_convs").alias("n_convs"), F.min("owner").alias("owner"))
    return alone.unionByName(split)


def _id_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) from (node, conv): SHA-256 of the node's ids in ascending order, joined by commas.

    A SHA-256 can only be computed from start to end, so one task reads the ids
    of a node, sorted, as a stream; it holds none of them.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = state = None
        for batch in batches:
            done = []
            for a, b, conv in zip(*(c.to_pylist() for c in batch.columns)):
                if (a, b) != node:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (a, b), hashlib.sha256(str(conv).encode())
                else:
                    state.update(f",{conv}".encode())
            yield _digest_rows(done)
        if node:
            yield _digest_rows([(*node, state.hexdigest())])

    return (ends.select(*NODE, "conv").repartition(*NODE).sortWithinPartitions(*NODE, "conv")
            .mapInArrow(digests, "key_a long, key_b long, ends_sha256 string"))


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    a, b, digest = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digest, pa.string())], [*NODE, "ends_sha256"])


def prefix_trie(rows: DataFrame) -> DataFrame:
    """Every node of the trie of conversations given as (conv, place, turn_a, turn_b, words), place 0 being the empty beginning.

    conv_id: smallest member; depth: number of turns; parent_conv_id: that of the
    node one turn shorter, NULL for the root; n_convs: members; n_children and
    n_leaves: nodes one turn longer, and nodes without children below (or at) it;
    saved_tokens: words not read again if every distinct beginning below it is
    read once; ends_sha256: digest of the ids of the members that end here.
    No conversation gives no node.
    """
    blocks = written(_blocks(rows), "chained-blocks")
    nodes = written(_nodes(blocks), "nodes")
    children = nodes.where("depth > 0").groupBy(*PARENT).agg(F.count("*").alias("n_children")).select(
        F.col("parent_a").alias("key_a"), F.col("parent_b").alias("key_b"), "n_children")
    nodes = nodes.join(children, NODE, "left").fillna(0, ["n_children"])
    nodes = nodes.withColumns({"saved": (F.col("n_convs") - 1) * F.col("words"), "leaf": (F.col("n_children") == 0).cast("long")})
    nodes = written(_stretches(nodes, "owner", F.col("depth"), {"saved": "saved_sofar"}, Column.__add__, F.sum, "counted-nodes"), "summed-nodes")

    owned = nodes.groupBy("owner").agg(F.min("depth").alias("top"), F.sum("saved").alias("saved"), F.sum("leaf").alias("leaves"))
    owned = written(owned.withColumnRenamed("owner", "conv"), "owners")
    # Members of a node that don't own it own something below it only: all they own counts for the node.
    passed = _single_turns(blocks.join(owned, "conv").where(F.col("block") * BLOCK < F.col("top")), "conv", "top", "saved", "leaves").where("depth < top")
    below = passed.groupBy(*NODE).agg(F.sum("saved").alias("saved_below"), F.sum("leaves").alias("leaves_below"))
    own = owned.select(F.col("conv").alias("owner"), F.col("saved").alias("owner_saved"), F.col("leaves").alias("owner_leaves"))
    last = blocks.groupBy("conv").agg(F.max_by(F.struct(F.col("end_a").alias("key_a"), F.col("end_b").alias("key_b")), "block").alias("end"))
    parents = nodes.where("n_children > 0").select(F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"), F.col("owner").alias("parent_conv_id"))
    return (nodes.join(below, NODE, "left").join(_id_digests(last.select("conv", "end.*")), NODE, "left").join(own, "owner").join(parents, PARENT, "left")
            .select(F.col("owner").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children",
                    (F.col("owner_leaves") + F.coalesce("leaves_below", F.lit(0))).alias("n_leaves"),
                    (F.col("owner_saved") - F.col("saved_sofar") + F.col("saved") + F.coalesce("saved_below", F.lit(0))).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
