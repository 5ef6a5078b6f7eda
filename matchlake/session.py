"""Session settings and shared storage locations.

Jobs run on a session the caller supplies.  They pin the session time zone to
UTC (every date in the tables is a UTC date) and keep adaptive execution on so
that Spark can coalesce shuffle partitions, split skewed join partitions and
turn a join into a broadcast once it has measured the smaller side.

Jobs that write tables (sinks, checkpoints, streaming state) write below the
cluster's shared checkpoint folder, ``spark.checkpoint.dir``.  When the session
has none, a fresh temporary folder is made and set in local mode (a laptop or a
unit test); on a cluster that is an error, since executors could not see it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_SCRATCH: dict[int, str] = {}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin UTC and adaptive execution on the given session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # Split a hot key even where the next step needs one more shuffle for it.
    spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, set here if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        key = id(spark.sparkContext)
        if key not in _LOCAL_SCRATCH:
            _LOCAL_SCRATCH[key] = tempfile.mkdtemp(prefix="matchlake-")
        root = _LOCAL_SCRATCH[key]
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of the job ``name``."""
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"


def table_path(base_dir: str, name: str) -> str:
    """Location of a landed table inside ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"
