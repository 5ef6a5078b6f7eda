"""Overdue matches across batches and restarts, and the schema of a topic with rare fields."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from matchlake.plans import changes, listings
from matchlake.sources import topic_schema
from matchlake.sql import reference_sql
from tests.helpers import duck, rows


def test_overdue_matches_do_not_depend_on_batches_or_restarts(spark, data_root, tmp_path):
    tables = f"{data_root}/odd"
    final = rows(duck(tables).sql(reference_sql()["overdue_match_details"]).fetchall())
    assert final
    for part in (1, 0, 1):  # the last part lands twice
        for t in ("match_listings", "match_details"):
            spark.read.parquet(f"{tables}/{t}.parquet").where(F.abs(F.hash("file_name")) % 2 == part).coalesce(1).write.mode(
                "append").parquet(f"{tmp_path}/{t}.parquet")
        found = listings.overdue_match_details(spark, str(tmp_path), root=f"{tmp_path}/out")
    assert rows(found.collect()) == final
    alerts = [r.match_id for r in spark.read.parquet(f"{tmp_path}/out/alerts").collect()]
    assert len(alerts) == len(set(alerts)) and set(alerts) >= {r[0] for r in final}


def test_topic_schema_finds_a_field_that_one_message_has(spark, tmp_path):
    # Invented messages; the last four are deliberately no usable JSON.
    common = {"payload": {"op": "c", "after": {"id": 1, "score": None}}}
    rare = {"payload": {"op": "c", "after": {"id": 2.0, "score": 7, "tags": [{"name": "x"}, 3]}}, "extra key": True}
    texts = [json.dumps(common)] * 50 + [json.dumps(rare), "{", "[1]", '{"payload": 1}', '{"payload": {"a": NaN}}']
    folder = str(tmp_path)
    spark.createDataFrame([(t.encode(),) for t in texts] + [(None,), (b"\xff",)], "value binary").write.parquet(f"{folder}/player_changes.parquet")
    found = {r.path: (r.types, r.messages) for r in changes.change_topic_schema(spark, folder, out_dir=f"{folder}/out").collect()}
    assert found == {
        "payload": (["object"], 51), "payload.op": (["string"], 51), "payload.after": (["object"], 51),
        "payload.after.id": (["fraction", "integer"], 51), "payload.after.score": (["integer", "null"], 51),
        "payload.after.tags": (["array"], 1), "payload.after.tags[]": (["integer", "object"], 1),
        "payload.after.tags[].name": (["string"], 1), "extra key": (["boolean"], 1)}
    schema = topic_schema.stored_schema(spark, f"{folder}/out/schema")
    read = spark.createDataFrame([(json.dumps(rare),)], "v string").select(F.to_json(F.from_json("v", schema)).alias("v")).first().v
    assert json.loads(read) == rare
