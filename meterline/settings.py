"""Session settings for running the jobs on a cluster.

Spark's defaults are tuned for neither a laptop nor a thousand executors.
These settings are the ones the jobs are designed around; pass them to
``SparkSession.builder.config`` or ``spark-submit --conf``.
"""

from __future__ import annotations

MIB = 1024 * 1024


def cluster_settings(total_input_bytes: int | None = None, cores: int | None = None) -> dict[str, str]:
    """Recommended settings; shuffle partitions sized for ~128 MiB per partition when sizes are known.

    * Adaptive execution re-plans at runtime: it coalesces small shuffle
      partitions, splits skewed ones (a hot zone or month), and turns joins
      whose measured side is small into broadcast joins.
    * Broadcasts are capped at 64 MiB of measured size; larger sides fall
      back to sort-merge joins.
    * Scan splits of 256 MiB keep the task count manageable at 100 TB while
      fitting executor memory.
    * ANSI mode stays on: the jobs use ``try_divide`` and ``try_cast`` where a
      value may not convert, and fail loudly elsewhere.
    """
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * MIB),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * MIB),
        "spark.sql.autoBroadcastJoinThreshold": str(32 * MIB),
        "spark.sql.files.maxPartitionBytes": str(256 * MIB),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    if total_input_bytes:
        partitions = max(200, total_input_bytes // (128 * MIB))
        if cores:
            partitions = max(partitions, 2 * cores)
        settings["spark.sql.shuffle.partitions"] = str(int(partitions))
    return settings


__all__ = ["cluster_settings"]
