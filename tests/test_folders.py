"""Jobs over folders of real files, against plain Python."""

import csv
import hashlib
import json
import os

import pyarrow.parquet as pq
from floodlens.sources.folders import list_files, stored_file_digest
from pyspark.sql import functions as F


def _write(root, files):
    for path, content in files.items():
        target = f"{root}/{path}"
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as out:
            out.write(content if isinstance(content, bytes) else content.encode())


def test_hidden_and_empty_files_are_listed(spark, tmp_path):
    _write(tmp_path, {"a/x y.txt": "1", "a/_b/.c": "", "_d": "22", "a/é%20.bin": b"\xff"})
    found = {row.path: row.length for row in list_files(spark, str(tmp_path)).collect()}
    assert found == {"/a/x y.txt": 1, "/a/_b/.c": 0, "/_d": 2, "/a/é%20.bin": 1}
    assert {row.path for row in list_files(spark, str(tmp_path), "a", recursive=False).collect()} == {"/a/x y.txt", "/a/é%20.bin"}
    assert list_files(spark, str(tmp_path), "missing").count() == 0


def test_digests_of_files_in_pieces(spark, tmp_path, monkeypatch):
    data = bytes(range(256)) * 99
    _write(tmp_path, {"big": data, "none": b""})
    monkeypatch.setattr("floodlens.sources.folders.PIECE_BYTES", 1000)
    files = spark.createDataFrame([("/big", "sha256"), ("/none", "blake2b"), ("/big", "md5")], "path string, algorithm string")
    found = files.select("path", "algorithm", stored_file_digest(str(tmp_path), F.col("path"), F.col("algorithm")).alias("d")).collect()
    assert all(row.d == hashlib.new(row.algorithm, data if row.path == "/big" else b"").hexdigest() for row in found)
