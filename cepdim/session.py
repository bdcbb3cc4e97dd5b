"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count of a configuration table (such as the source catalog) that
# the jobs broadcast.  Bigger tables are joined with a shuffle instead.
BROADCAST_MAX_ROWS = 100_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Staged outcomes, run logs and stream checkpoints live there, so every
    executor can read them.  When the setting is missing on a local session (as
    in tests) a fresh folder is created and registered; on a cluster the
    setting is required, because a machine-local folder would not be shared.
    """
    jsc = spark.sparkContext
    configured = jsc.getConf().get("spark.checkpoint.dir", None) or jsc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not jsc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="cepdim-")
    jsc.setCheckpointDir(folder)
    return jsc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/cepdim/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast of ``df`` only after checking that it has at most ``max_rows`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data at ``path``, or None when nothing was written there yet."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet to a fresh folder under the checkpoint root and read it back.

    Used where a job reads the same intermediate result more than once: the
    upstream plan runs a single time, and the stored copy survives the loss of
    executors, unlike a cached one.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
