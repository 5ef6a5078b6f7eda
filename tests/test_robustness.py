"""Lake, stream and change-feed jobs on folder tables, many partitions, restarts and odd messages."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matchlake.operators.changes import encode_envelopes, next_offsets
from matchlake.operators.reshape import widen_by_position
from matchlake.operators.tables import keyed_upsert, partitioned_layout
from matchlake.plans import details
from matchlake.schemas import STAGING_COLUMNS
from matchlake.sources.changes import decode_messages


@pytest.fixture(scope="module")
def folder_tables(spark, data_root, tmp_path_factory):
    """The smallest tables, with the topic as a folder of several part files."""
    root = str(tmp_path_factory.mktemp("tables"))
    for name in ("player_changes", "hero_catalog", "item_catalog"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def test_upsert_touches_thousands_of_partitions(spark, tmp_path):
    rows = spark.range(2000).select("id", (F.col("id") % 1000).cast("int").alias("p"), F.lit(1).alias("v"))
    path = str(tmp_path / "table")
    for v in (1, 2):
        keyed_upsert(spark, rows.withColumn("v", F.lit(v)), path, ["id"], ["v"], ["p"])
    assert spark.read.parquet(path).agg(F.count("*"), F.sum("v")).first()[:] == (2000, 4000)


def test_equal_rows_give_different_messages_with_continuing_offsets(spark, data_root):
    rows = details.staging_rows(spark.read.parquet(f"{data_root}/sf0.001/match_details.parquet")).limit(20)
    events = rows.union(rows).select(F.lit("c").alias("op"), *STAGING_COLUMNS)
    first = encode_envelopes(events, "t", partitions=3).persist()
    again = encode_envelopes(events, "t", partitions=3, first_offsets=next_offsets(first))
    both = first.union(again)
    assert both.select("partition", "offset").distinct().count() == both.select("value").distinct().count() == 4 * rows.count()
    assert both.where("key IS NULL").count() == 0


def test_captured_changes_survive_replay_removal(spark, data_root, tmp_path):
    from matchlake.operators.cdc import replay_dedupe

    events = details.staging_change_capture(spark, f"{data_root}/sf0.001", out_dir=str(tmp_path / "topic")).count()
    assert events and replay_dedupe(spark.read.parquet(str(tmp_path / "topic"))).count() == events
    assert details.staging_change_capture(spark, f"{data_root}/sf0.001", out_dir=str(tmp_path / "topic")).count() == events


def test_message_status_is_strict_about_json_only(spark):
    # Invented messages; the second half is deliberately broken.
    after = {"match_id": 5, "player_slot": 1, "hero_id": "7"}
    good = json.dumps({"payload": {"op": "c", "after": after}})
    cases = {good: "ok", good + " trailing": "malformed", good + "," + good: "malformed", good.replace('"', "'"): "malformed",
             '{"payload": "text"}': "malformed", '{"payload": [1]}': "malformed", "[]": "malformed", "": "malformed",
             '{"payload": {"op": "d", "after": null}}': "no_after"}
    df = spark.createDataFrame([(k.encode(),) for k in cases], "value binary")
    rows = decode_messages(df).select(F.col("value").cast("string").alias("v"), "status", "_env.payload.after.match_id").collect()
    assert {r.v: r.status for r in rows} == cases
    assert {r.match_id for r in rows if r.v == good} == {5}


def test_ingest_takes_only_newly_landed_files(spark, data_root, tmp_path):
    landed = f"{tmp_path}/match_details.parquet"
    documents = spark.read.parquet(f"{data_root}/sf0.001/match_details.parquet")
    documents.repartition(2).write.parquet(landed)
    ingest = lambda: details.detail_document_ingest(spark, str(tmp_path), out_dir=f"{tmp_path}/staging", max_files=1).count()
    first = ingest()
    assert first and ingest() == first
    documents.write.mode("append").parquet(landed)
    assert ingest() == 2 * first


def test_wide_row_keeps_players_past_the_tenth(spark):
    wide = widen_by_position(spark.range(1).selectExpr("transform(sequence(1, 12), i -> struct(i AS id)) AS players"),
                             "players", ["id"], rest="more").first()
    assert wide.p1_id == 1 and wide.p10_id == 10 and [p.id for p in wide.more] == [11, 12]


def test_layout_files_keep_the_requested_order(spark, tmp_path):
    rows = spark.range(500).select((F.col("id") % 3).alias("day"), F.xxhash64("id").alias("v"))
    partitioned_layout(rows, str(tmp_path / "t"), ["day"], order_by=[F.col("v").desc()])
    files = list((tmp_path / "t").rglob("*.parquet"))
    assert len(files) >= 3
    for file in files:
        values = pq.read_table(file, partitioning=None)["v"].to_pylist()
        assert values == sorted(values, reverse=True)
