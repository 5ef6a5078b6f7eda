"""Shared storage locations come from the session."""

from __future__ import annotations

from matchlake.session import checkpoint_root, prepare, run_dir, table_path


def test_checkpoint_root_uses_the_session_folder(spark):
    root = checkpoint_root(spark)
    assert root
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == configured.rstrip("/")


def test_run_folders_are_unique_and_below_the_root(spark):
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(checkpoint_root(spark) + "/job/")


def test_prepare_pins_utc_and_adaptive_execution(spark):
    prepare(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_table_path():
    assert table_path("/data/landed/", "match_details") == "/data/landed/match_details.parquet"
