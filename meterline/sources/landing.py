"""Landing: copy requested monthly trip files into storage, byte for byte.

The manifest is spread over tasks with ``repartition``; each task streams
its files with ``mapInPandas`` (one file at a time, fixed-size chunks, so a
task's memory does not grow with file size).  A copy first goes to a
temporary name beside the target and is renamed only when complete, so a
failed copy leaves nothing at the target.  Every row reports its own
outcome; one failure never stops the others.
"""

from __future__ import annotations

import uuid
import sys
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The copy runs in executor Python processes; shipping this module by value
# means executors need only pandas and pyarrow, not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LANDING_SCHEMA = "request_id bigint, url string, dest string, bytes bigint, size_mb bigint, error string"
CHUNK_BYTES = 8 * 1024 * 1024
MIB = 1024 * 1024


def landing_targets(manifest: DataFrame, root: str) -> DataFrame:
    """``request_id, url, dest`` with the url trimmed and a default target.

    The default target is ``<root>/<service>/<source_month>/<file name of the url path>``.
    """
    url = F.regexp_replace(F.col("url"), r"^\s+|\s+$", "")
    path = F.coalesce(F.try_parse_url(url, F.lit("PATH")), F.lit(""))
    file_name = F.substring_index(path, "/", -1)
    default = F.concat_ws("/", F.lit(root.rstrip("/")), F.col("service"), F.col("source_month"), file_name)
    return manifest.select(
        F.col("request_id").cast("long"),
        url.alias("url"),
        F.coalesce(F.col("dest_path"), default).alias("dest"),
    )


#: Settings of an object store in a session, and what the copying tasks call them.
STORE_SETTINGS = {"fs.s3a.endpoint": "endpoint_override", "fs.s3a.access.key": "access_key", "fs.s3a.secret.key": "secret_key", "fs.s3a.session.token": "session_token", "fs.s3a.endpoint.region": "region"}


def store_settings(spark: SparkSession) -> dict[str, str]:
    """The session's own endpoint and keys for the object store, as far as it names them."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = {name: conf.get(setting) for setting, name in STORE_SETTINGS.items() if conf.get(setting)}
    if found and conf.get("fs.s3a.connection.ssl.enabled") == "false":
        found["scheme"] = "http"
    return found


def _filesystem(dest: str, store: dict[str, str] | None = None):
    import pyarrow.fs as pafs

    if store and dest.startswith(("s3://", "s3a://", "s3n://")):
        return pafs.S3FileSystem(**store), dest.split("://", 1)[1]
    uri = dest
    for prefix in ("s3a://", "s3n://"):
        if uri.startswith(prefix):
            uri = "s3://" + uri[len(prefix) :]
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:") :]
    if "://" not in uri:
        uri = "file://" + uri
    return pafs.FileSystem.from_uri(uri)


def copy_one(url: str, dest: str, timeout: float = 60.0, store: dict[str, str] | None = None) -> tuple[int | None, str | None]:
    """Copy ``url`` to ``dest``; returns ``(bytes, None)`` or ``(None, error)``."""
    import urllib.request

    tmp_path = None
    fs = None
    try:
        total = 0
        # The source comes first: an unreachable one fails before anything is made at the target.
        with urllib.request.urlopen(url, timeout=timeout) as src:
            fs, path = _filesystem(dest, store)
            parent = path.rsplit("/", 1)[0]
            if parent:
                fs.create_dir(parent, recursive=True)
            tmp_path = f"{path}.landing-{uuid.uuid4().hex}"
            with fs.open_output_stream(tmp_path) as out:
                while chunk := src.read(CHUNK_BYTES):
                    out.write(chunk)
                    total += len(chunk)
            # A dropped connection ends the reads like a complete file does.
            announced = src.headers.get("Content-Length")
        if announced is not None and int(announced) != total:
            raise OSError(f"received {total} of {announced} bytes")
        fs.move(tmp_path, path)
        tmp_path = None
        return total, None
    except Exception as exc:
        return None, f"{type(exc).__name__}: {exc}"
    finally:
        if tmp_path is not None and fs is not None:
            try:
                fs.delete_file(tmp_path)
            except Exception:
                pass


def _copy_batches(batches: Iterator[pd.DataFrame], store: dict[str, str]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        results = [copy_one(u, d, store=store) for u, d in zip(batch["url"], batch["dest"])]
        sizes = [r[0] for r in results]
        yield pd.DataFrame(
            {
                "request_id": batch["request_id"],
                "url": batch["url"],
                "dest": batch["dest"],
                "bytes": pd.array(sizes, dtype="Int64"),
                "size_mb": pd.array([None if s is None else s // MIB for s in sizes], dtype="Int64"),
                "error": [r[1] for r in results],
            }
        )


def land_trip_files(manifest: DataFrame, root: str, tasks: int | None = None) -> DataFrame:
    """Copy every manifest row's file; one result row per request, repeats included.

    ``tasks`` is the number of parallel copy tasks (default: one per
    request, capped by the session's default parallelism).  The result is
    checkpointed so that the copies run exactly once, not once per action.
    An object store is reached with the session's ``fs.s3a`` endpoint and keys.
    """
    spark = manifest.sparkSession
    targets = landing_targets(manifest, root)
    n = tasks or spark.sparkContext.defaultParallelism
    copied = targets.repartition(n, "request_id", "dest").mapInPandas(partial(_copy_batches, store=store_settings(spark)), LANDING_SCHEMA)
    return copied.checkpoint(eager=True)


__all__ = ["LANDING_SCHEMA", "copy_one", "land_trip_files", "landing_targets", "store_settings"]
