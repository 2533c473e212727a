import datetime as dt
import hashlib
import json

import duckdb
import pytest
from floodlens.sinks import write_parquet
from floodlens.sources import read_manifests, read_stored_files


def _brute_entries(manifests):
    """Manifest rules checked one manifest at a time with the json module."""
    entries, rejects = [], {}
    for path, body in manifests:
        try:
            payload = json.loads(body)
        except ValueError:
            rejects[path] = "invalid_json"
            continue
        if not isinstance(payload, list):
            rejects[path] = "not_array"
            continue
        if any(not isinstance(e, dict) for e in payload):
            rejects[path] = "entry_not_object"
            continue
        if any(e.get("name") is None or e.get("url") is None for e in payload):
            rejects[path] = "missing_name_or_url"
            continue
        for i, e in enumerate(payload):
            name = e["name"] if isinstance(e["name"], str) else json.dumps(e["name"])
            url = e["url"] if isinstance(e["url"], str) else json.dumps(e["url"])
            filename = e.get("filename")
            filename = name if filename is None else filename
            checksum = e.get("checksum") or None
            algo = e.get("checksum_algorithm")
            algo = "sha256" if algo is None else algo
            entries.append((path, i, name, url, filename, checksum, algo))
    return entries, rejects


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    d = f"{data_root}/{request.param}"
    con = duckdb.connect()
    manifests = con.execute(f"SELECT path, body FROM '{d}/manifests.parquet'").fetchall()
    files = dict(con.execute(f"SELECT path, content FROM '{d}/stored_files.parquet'").fetchall())
    return (
        read_manifests(spark, f"{d}/manifests.parquet"),
        read_stored_files(spark, f"{d}/stored_files.parquet"),
        manifests,
        {k: bytes(v) for k, v in files.items()},
    )


def test_partitioned_table_keeps_blanks_apart_from_nulls(spark, tmp_path):
    rows = [("", 1), (None, 2), ("TX", 3)]
    back = write_parquet(spark.createDataFrame(rows, "state string, n int"), str(tmp_path / "t"), partition_by=["state"])
    assert back.columns == ["state", "n"] and set(map(tuple, back.collect())) == set(rows)
