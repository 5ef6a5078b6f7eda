"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from matchlake.operators.tables import touched_partitions
from matchlake.plans import changes, dashboard, timing
from matchlake.plans.common import current_players, table


def _formatted(df) -> str:
    """The text of ``df.explain("formatted")``."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_change_messages_are_parsed_once(spark, data_root):
    for job in (changes.change_op_daily_counts, changes.change_event_decode, changes.capture_lag_quantiles_approx):
        plan = _formatted(job(spark, f"{data_root}/sf0.001")).split("== Initial Plan ==")[-1]
        assert plan.count("from_json(") == 1 and "parse_json" not in plan


def test_player_rows_read_only_needed_player_fields(spark, data_root):
    plan = _formatted(current_players(spark, f"{data_root}/sf0.001"))
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "players" in line][0]
    assert "ability_upgrades" not in scan and "kills" not in scan and "gold_per_min" in scan


def test_current_document_limits_each_match_before_the_shuffle(spark, data_root):
    plan = _formatted(dashboard.daily_match_summary(spark, f"{data_root}/sf0.001"))
    assert plan.count("WindowGroupLimit") >= 2


def test_catalog_join_is_broadcast(spark, data_root):
    plan = _formatted(dashboard.item_summary(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_upsert_reads_only_touched_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(100).select(F.col("id").alias("k"), (F.col("id") % 10).alias("p")).write.partitionBy("p").parquet(path)
    stored = spark.read.parquet(path)
    batch = spark.createDataFrame([(1, 3), (2, 7)], "k long, p long")
    plan = _formatted(touched_partitions(stored, batch, ["p"]))
    line = [x for x in plan.splitlines() if x.startswith("PartitionFilters")][0]
    assert "3" in line and "7" in line


def test_groupings_by_match_reuse_the_current_document_partitioning(spark, data_root):
    from matchlake.plans import pairs

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _formatted(pairs.hero_matchups(spark, f"{data_root}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    shuffles = [line for line in plan.splitlines() if re.match(r"^\(\d+\) Exchange\b", line)]
    assert len(shuffles) == 2


def test_levels_are_found_without_a_group_per_player(spark, data_root):
    plan = _formatted(timing.hero_level_timing(spark, f"{data_root}/sf0.001"))
    keys = [line for line in plan.splitlines() if line.startswith("Keys")]
    assert keys and not [line for line in keys if "match_id" in line]
