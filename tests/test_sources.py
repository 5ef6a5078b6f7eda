"""Sources: raw JSON documents (batch and stream), catalog documents, keyed change capture."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from matchlake.operators.changes import change_capture
from matchlake.operators.reshape import catalog_rows
from matchlake.schemas import DETAIL_DOCUMENT_SCHEMA, STAGING_COLUMNS, STAGING_SCHEMA
from matchlake.sources.details import player_rows, resolve_details, usable_details
from matchlake.sources.documents import json_document_scan, landed_document_stream
from tests.helpers import rows


def _write_documents(spark, tables: str, folder) -> list:
    details = spark.read.parquet(f"{tables}/match_details.parquet").where("result is not null").limit(12)
    docs = [json.loads(r.doc) for r in details.select(F.to_json(F.struct("result")).alias("doc")).collect()]
    folder.mkdir()
    for i, d in enumerate(docs):
        (folder / f"details_{i:03d}.json").write_text(json.dumps(d, indent=2))
    return docs


def test_json_document_scan_reads_pretty_printed_documents(spark, data_root, tmp_path):
    docs = _write_documents(spark, f"{data_root}/sf0.001", tmp_path / "docs")
    df = json_document_scan(spark, str(tmp_path / "docs"))
    assert df.count() == len(docs)
    got = rows(player_rows(usable_details(df)).collect())
    expected = sum(len(d["result"].get("players") or []) for d in docs if d["result"].get("error") is None)
    assert len(got) == expected


def test_document_stream_equals_document_scan(spark, data_root, tmp_path):
    _write_documents(spark, f"{data_root}/sf0.001", tmp_path / "docs")
    stream = landed_document_stream(spark, str(tmp_path / "docs"), max_files_per_trigger=5)
    out = str(tmp_path / "out")
    q = (stream.writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    streamed = spark.read.schema(DETAIL_DOCUMENT_SCHEMA).parquet(out)
    scanned = json_document_scan(spark, str(tmp_path / "docs")).drop("_source_file")
    assert rows(streamed.select(F.to_json("result")).collect()) == rows(scanned.select(F.to_json("result")).collect())


def test_catalog_document_to_rows(spark):
    doc = spark.createDataFrame(
        [([(1, "npc_hero_a"), (2, "npc_hero_b")],)], "heroes array<struct<id:int,name:string>>")
    assert sorted(tuple(r) for r in catalog_rows(doc, "heroes").collect()) == [(1, "npc_hero_a"), (2, "npc_hero_b")]


def test_keyed_change_capture_forms_updates(spark):
    def row(mid, slot, hero):
        d = dict.fromkeys(STAGING_COLUMNS)
        d.update(match_id=mid, player_slot=slot, hero_id=hero)
        return tuple(d[c] for c in STAGING_COLUMNS)

    old = spark.createDataFrame([row(1, 0, 5), row(1, 1, 6), row(2, 0, 7)], STAGING_SCHEMA)
    new = spark.createDataFrame([row(1, 0, 5), row(1, 1, 9), row(3, 0, 1)], STAGING_SCHEMA)
    ev = change_capture(new, old, keys=["match_id", "player_slot"]).collect()
    got = sorted((e.op, (e.before or e.after).match_id) for e in ev)
    assert got == [("c", 3), ("d", 2), ("u", 1)]
    upd = [e for e in ev if e.op == "u"][0]
    assert (upd.before.hero_id, upd.after.hero_id) == (6, 9)


def test_resolve_details_keeps_each_document_once(spark, data_root):
    details = spark.read.parquet(f"{data_root}/sf0.001/match_details.parquet")
    some = details.where("result.match_id is not null").select(F.col("result.match_id").alias("match_id")).limit(3)
    ids = some.unionByName(some)
    got = resolve_details(ids, details)
    expected = details.join(some.distinct(), details["result.match_id"] == some["match_id"], "left_semi")
    assert got.count() == expected.count()


def test_topic_stream_from_landed_folder_equals_batch_read(spark, data_root, tmp_path):
    import pytest

    from matchlake.sources.documents import topic_stream

    topic = spark.read.parquet(f"{data_root}/sf0.001/player_changes.parquet")
    topic.repartition(3).write.parquet(str(tmp_path / "topic"))
    stream = topic_stream(spark, path=str(tmp_path / "topic"), max_files_per_trigger=1)
    q = (stream.writeStream.format("parquet").option("path", str(tmp_path / "out"))
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.read.parquet(str(tmp_path / "out"))
    assert rows(got.select("partition", "offset", "value").collect()) == rows(
        topic.select("partition", "offset", "value").collect())
    with pytest.raises(ValueError):
        topic_stream(spark)
