"""Shared storage for intermediate tables and job state.

Jobs that write (clean trips, the warehouse, stream checkpoints) put their
state under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``,
so any executor can read it after another is lost.  A folder is only created
when the session names none, as in a local test session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set a local one only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    local = tempfile.mkdtemp(prefix="meterline-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/meterline/{name}-{uuid.uuid4().hex[:12]}"


def stored_once(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as Parquet files in a new work folder, for jobs that read them several times."""
    path = new_work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def join_path(base: str, *parts: str) -> str:
    """Join path parts with '/', keeping a URI scheme intact."""
    out = base.rstrip("/")
    for p in parts:
        out = f"{out}/{p.strip('/')}"
    return out


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for use with Python file APIs."""
    if path.startswith("file://"):
        return path[len("file://") :]
    if path.startswith("file:"):
        return path[len("file:") :]
    return path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, checked through Hadoop so any file system works."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


__all__ = ["checkpoint_root", "exists", "join_path", "local_path", "new_work_dir", "stored_once"]

