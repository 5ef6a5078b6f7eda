"""Jobs that reshape match-detail documents: staging rows, change capture, loadouts, audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.columns import (
    as_set, date_parts, epoch_to_timestamp, first_per_key, count_mismatched, pack_array, player_outcome)
from matchlake.operators import cdc
from matchlake.operators.changes import encode_envelopes, next_offsets, write_topic
from matchlake.operators.lookup import multi_lookup_join
from matchlake.operators.reshape import widen_by_position, zip_flatten
from matchlake.operators.tables import partitioned_layout, path_exists, staging_append
from matchlake.plans.common import hero_dimension, item_dimension, table
from matchlake.schemas import ITEM_SLOTS, PLAYER_FIELDS, STAGING_COLUMNS, STAGING_SCHEMA, TABLE_SCHEMAS, TOPIC_SCHEMA
from matchlake.session import prepare, run_dir, table_path
from matchlake.sources.changes import decoded_events
from matchlake.sources.details import (
    current_documents, first_documents, player_rows, rejected_details, slim_details, usable_details)
from matchlake.sources.tables import table_stream
from matchlake.streaming.queries import checkpointed_query


def staging_rows(details: DataFrame) -> DataFrame:
    """Every usable document's players as raw 22-column staging rows (nothing de-duplicated)."""
    return player_rows(usable_details(details)).select(*STAGING_COLUMNS)


def detail_document_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Reshape usable detail documents into staging rows and append them to the staging table.

    Error and unparsable responses are written aside with a reason.  With the
    same ``out_dir``, a later run takes only the files that landed since.
    ``max_files`` bounds the files of a micro-batch.  Returns the staging table as
    read back.
    """
    path = out_dir or run_dir(spark, "staging")

    def ingest(details: DataFrame, batch_id: int) -> None:
        staging_append(rejected_details(details), f"{path}/rejected", batch_id)
        staging_append(staging_rows(details), f"{path}/staged_players", batch_id)

    landed = table_stream(prepare(spark), table_path(base_dir, "match_details"), TABLE_SCHEMAS["match_details"], max_files)
    checkpointed_query(landed.writeStream.foreachBatch(ingest), "detail_document_ingest", f"{path}/_checkpoint", wait=True)
    if not path_exists(spark, f"{path}/staged_players"):
        return spark.createDataFrame([], STAGING_SCHEMA)
    return spark.read.schema(STAGING_SCHEMA).parquet(f"{path}/staged_players").select(*STAGING_COLUMNS)


def staging_change_capture(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           topic: str = "staging.player_rows", topic_partitions: int | None = None) -> DataFrame:
    """Insert and delete events that turn the staged snapshot into what the documents now imply.

    The events are encoded as change envelopes and written to a topic folder;
    the result is this run's part of the topic decoded again (op and the 22 columns
    of the row image: after-image for inserts, before-image for deletes).
    """
    new = staging_rows(table(spark, base_dir, "match_details"))
    old = table(spark, base_dir, "staged_players")
    diff = cdc.multiset_diff(new, old)
    path = out_dir or run_dir(spark, "change_topic")
    stored = next_offsets(spark.read.schema(TOPIC_SCHEMA).parquet(path)) if path_exists(spark, path) else None
    messages = encode_envelopes(diff, topic=topic, partitions=topic_partitions, first_offsets=stored)
    write_topic(messages, topic, path=path)
    back = decoded_events(spark.read.schema(TOPIC_SCHEMA).parquet(path))
    if stored:  # events of earlier runs in the same folder are not this run's result
        first = F.create_map(*[F.lit(x) for kv in stored.items() for x in kv])
        back = back.where(F.col("offset") >= F.coalesce(F.try_element_at(first, F.col("partition")), F.lit(0)))
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    return back.select("op", *[image[c].alias(c) for c in STAGING_COLUMNS])


def _loadout_rows(spark: SparkSession, base_dir: str, with_position: bool = False) -> DataFrame:
    docs = current_documents(slim_details(table(spark, base_dir, "match_details")))
    p = player_rows(docs, with_position=with_position)
    heroes = hero_dimension(spark, base_dir)
    items = item_dimension(spark, base_dir)
    p = multi_lookup_join(p, heroes, {"hero_id": "hero"}, name_col="hero")
    p = multi_lookup_join(p, items, {c: c for c in ITEM_SLOTS}, name_col="name")
    items_arr = pack_array(ITEM_SLOTS)
    ts = epoch_to_timestamp("start_time")
    cols: list[Column] = [
        F.col("match_id"), F.col("player_slot"), F.col("account_id"), F.col("duration"),
        *date_parts(ts), F.col("hero"), items_arr.alias("items"), as_set(items_arr).alias("item_set"),
        F.col("xp_per_min"), F.col("gold_per_min"),
        player_outcome("player_slot", "radiant_win").alias("win"),
    ]
    if with_position:
        cols.append(F.col("position"))
    return p.select(*cols)


LOADOUT_COLUMNS = ["match_id", "player_slot", "account_id", "duration", "year", "month", "day", "hero",
                   "items", "item_set", "xp_per_min", "gold_per_min", "win"]


def loadout_daily_batch(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The daily loadout table: one row per player with hero and item names, date parts and win.

    Written partitioned by year/month/day and ordered within each day by
    match_id then account_id, both descending; returns the table read back.
    """
    rows = _loadout_rows(spark, base_dir)
    path = out_dir or run_dir(spark, "loadouts")
    partitioned_layout(rows, path, ["year", "month", "day"],
                       order_by=[F.col("match_id").desc(), F.col("account_id").desc()])
    return spark.read.schema(rows.schema).parquet(path).select(*LOADOUT_COLUMNS)


def placeholder_key_collapse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loadout rows collapsed on the declared key (day, match, account): the last listed player wins.

    All players hidden behind the placeholder account in one match collapse
    into one row, as a store keyed this way would keep them.
    """
    rows = _loadout_rows(spark, base_dir, with_position=True).where(F.col("account_id").isNotNull())
    keys = ["year", "month", "day", "match_id", "account_id"]
    rest = ["duration", "hero", "items", "item_set", "xp_per_min", "gold_per_min", "win"]
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), "position").alias("r"))
    return last.select(*keys, *[F.col(f"r.{c}").alias(c) for c in rest])


def refetch_change_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches whose first and latest fetched documents differ in result or in player fields.

    Both documents of a match meet in one row (the first-fetch and current-fetch
    selections are both partitioned by match id, so the join adds no shuffle);
    slots are then compared inside the row.
    """
    details = slim_details(table(spark, base_dir, "match_details"))
    slim_type = "array<struct<" + ", ".join(
        f"{f}: {'bigint' if f == 'account_id' else 'int'}" for f in PLAYER_FIELDS) + ">>"

    def docs(df: DataFrame, tag: str) -> DataFrame:
        slim = F.transform(F.col("result.players"), lambda p: F.struct(*[p[f].alias(f) for f in PLAYER_FIELDS]))
        return df.select("match_id", F.col("file_name").alias(f"{tag}_file"),
                         F.col("result.radiant_win").alias(f"{tag}_win"),
                         first_per_key(F.coalesce(slim, F.array().cast(slim_type)), "player_slot")
                         .alias(f"{tag}_players"))

    first = docs(first_documents(details), "first")
    cur = docs(current_documents(details), "current")
    j = first.join(cur, "match_id").where(F.col("first_file") != F.col("current_file"))
    out = j.select(
        "match_id", "first_file", "current_file",
        (~F.col("first_win").eqNullSafe(F.col("current_win"))).alias("result_changed"),
        count_mismatched("first_players", "current_players", "player_slot").cast("int").alias("players_changed"),
    )
    return out.where(F.col("result_changed") | (F.col("players_changed") > 0))


def wide_match_rows(spark: SparkSession, base_dir: str, slots: int = 10) -> DataFrame:
    """One wide row per match from its current document: match fields and ``p1_``..``p10_`` player fields.

    Players are placed by their position in the document's list (not by slot
    value); a shorter roster leaves NULL columns, and players past the tenth are
    in the array ``more_players``.
    """
    docs = current_documents(slim_details(table(spark, base_dir, "match_details"), extra_match_fields=["match_seq_num"]))
    keep = {"match_id": "match_id", "match_seq_num": "result.match_seq_num", "start_time": "result.start_time", "radiant_win": "result.radiant_win",
            "duration": "result.duration", "cluster": "result.cluster", "lobby_type": "result.lobby_type"}
    return widen_by_position(docs, "result.players", PLAYER_FIELDS, n=slots, keep=keep, rest="more_players")


def zipped_player_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Player rows of current documents built by zipping the per-field player arrays.

    The same rows as the staging layout, built as parallel arrays zipped and
    exploded beside the match columns; documents without players give no rows.
    """
    docs = current_documents(slim_details(table(spark, base_dir, "match_details")))
    parents = {"match_id": "match_id", "start_time": "result.start_time", "radiant_win": "result.radiant_win",
               "duration": "result.duration", "cluster": "result.cluster", "lobby_type": "result.lobby_type"}
    arrays = {f: f"result.players.{f}" for f in PLAYER_FIELDS}
    return zip_flatten(docs, parents, arrays)
