"""Landing copies files byte for byte and reports failures per row."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import urllib.request

from meterline.sources.landing import copy_one, land_trip_files


def test_copy_and_failure_rows(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    src = os.path.join(folder, "yellow_tripdata_2023-01.parquet")
    payload = os.urandom(3 * 1024 * 1024 + 17)
    with open(src, "wb") as fh:
        fh.write(payload)
    now = dt.datetime(2023, 2, 1)
    manifest = spark.createDataFrame(
        [
            (1, f"  file://{src} ", None, "yellow", "2023-01", now),
            (2, f"file://{folder}/missing.parquet", f"file://{folder}/out/missing.parquet", "yellow", "2023-02", now),
            (3, f"\tfile://{src}\n", None, "yellow", "2023-01", now),
        ],
        "request_id bigint, url string, dest_path string, service string, source_month string, requested_at timestamp",
    )
    root = os.path.join(folder, "landed")
    rows = {r.request_id: r for r in land_trip_files(manifest, root).collect()}
    target = f"{root}/yellow/2023-01/yellow_tripdata_2023-01.parquet"
    assert rows[1].url == f"file://{src}" and rows[1].dest == target
    assert rows[1].bytes == len(payload) and rows[1].size_mb == 3 and rows[1].error is None
    with open(target, "rb") as fh:
        assert fh.read() == payload
    assert rows[2].bytes is None and rows[2].size_mb is None and rows[2].error
    assert not os.path.exists(os.path.join(folder, "out", "missing.parquet"))
    assert not [n for n in os.listdir(os.path.dirname(target)) if ".landing-" in n]
    assert rows[3].error is None and rows[3].url == f"file://{src}"


def test_a_copy_cut_short_is_an_error_and_leaves_nothing(monkeypatch, tmp_path):
    class Response(io.BytesIO):
        """A made-up reply that announces more bytes than it sends."""

        headers = {"Content-Length": "10"}

    monkeypatch.setattr(urllib.request, "urlopen", lambda url, timeout: Response(b"seven b"))
    size, error = copy_one("http://trips.invalid/a.parquet", str(tmp_path / "out" / "a.parquet"))
    assert size is None and "7 of 10" in error
    assert not list((tmp_path / "out").iterdir())


def test_an_object_store_is_reached_with_the_settings_of_the_session(spark):
    """Endpoint and keys are made up."""
    from meterline.sources.landing import _filesystem, store_settings

    conf = spark.sparkContext._jsc.hadoopConfiguration()
    assert store_settings(spark) == {}
    made_up = {"fs.s3a.endpoint": "localhost:1", "fs.s3a.access.key": "a", "fs.s3a.secret.key": "b", "fs.s3a.connection.ssl.enabled": "false"}
    for name, value in made_up.items():
        conf.set(name, value)
    try:
        store = store_settings(spark)
    finally:
        for name in made_up:
            conf.unset(name)
    assert store == {"endpoint_override": "localhost:1", "access_key": "a", "secret_key": "b", "scheme": "http"}
    system, path = _filesystem("s3a://bucket/yellow/file.parquet", store)
    assert (system.type_name, path) == ("s3", "bucket/yellow/file.parquet")
