"""Every job runs on landed tables that hold no rows."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pytest

import matchlake.plans
from tests.helpers import TABLES


def _jobs():
    out = {}
    for m in pkgutil.iter_modules(matchlake.plans.__path__):
        mod = importlib.import_module(f"matchlake.plans.{m.name}")
        for name, f in inspect.getmembers(mod, inspect.isfunction):
            sig = inspect.signature(f)
            params = list(sig.parameters.values())
            is_job = (
                f.__module__ == mod.__name__ and not name.startswith("_")
                and [p.name for p in params[:2]] == ["spark", "base_dir"]
                and all(p.default is not inspect.Parameter.empty for p in params[2:])
                and sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
            )
            if is_job:
                out[name] = f
    return out


JOBS = _jobs()


@pytest.fixture(scope="module")
def empty_tables(spark, data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for t in TABLES:
        spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet").limit(0).write.parquet(str(folder / f"{t}.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_runs_on_empty_tables(spark, empty_tables, name):
    df = JOBS[name](spark, empty_tables)
    assert isinstance(df.collect(), list)
