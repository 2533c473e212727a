"""Folders of real files: listing, reading and hashing them in Spark tasks.

Spark's own binary file source leaves out empty files and names that begin with ``_`` or
``.``, and holds each file as one value. Here tasks list folders level by level, so hidden
and empty files are seen, and files are hashed piece by piece, however large they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlens.config import cut_lineage

PIECE_BYTES = 8 << 20


def list_files(spark: SparkSession, folder: str, under: str = "", recursive: bool = True) -> DataFrame:
    """Every file below ``folder``/``under``: path (from ``folder``, beginning with ``/``), length and modificationTime.

    A folder that doesn't exist has no files.
    """

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, root = fs.FileSystem.from_uri(folder)
        root = root.rstrip("/")
        for batch in batches:
            for path in batch.path:
                found = storage.get_file_info(fs.FileSelector(root + path, allow_not_found=True))
                rows = [(root_path(info.path, root), info.type == fs.FileType.Directory, info.size, info.mtime) for info in found]
                yield pd.DataFrame(rows, columns=["path", "is_folder", "length", "modificationTime"]).astype({"length": "Int64"})

    def root_path(path: str, root: str) -> str:
        return "/" + path[len(root) :].lstrip("/")

    schema = "path string, is_folder boolean, length long, modificationTime timestamp"
    level = spark.createDataFrame([("/" + under.strip("/"),)], "path string")
    files = None
    while True:
        found = cut_lineage(level.select("path").mapInPandas(entries, schema))
        files = found if files is None else files.union(found)
        level = found.where("is_folder")
        if not recursive or level.isEmpty():
            return files.where("not is_folder").drop("is_folder")
        level = level.repartition(spark.sparkContext.defaultParallelism)


def file_texts(folder: str, path: Column) -> Column:
    """The UTF-8 text of each file; bytes that aren't UTF-8 become replacement characters. An unreadable file is null."""

    @F.pandas_udf("string")
    def read(paths: pd.Series) -> pd.Series:
        storage, root = fs.FileSystem.from_uri(folder)
        texts = []
        for name in paths:
            try:
                with storage.open_input_stream(root.rstrip("/") + name) as file:
                    texts.append(file.read().decode("utf-8", "replace"))
            except OSError:
                texts.append(None)
        return pd.Series(texts, dtype="object")

    return read(path)


def stored_file_digest(folder: str, path: Column, algorithm: Column) -> Column:
    """Hex digest of each file by the named algorithm, read in pieces of ``PIECE_BYTES``."""

    @F.pandas_udf("string")
    def digest(paths: pd.Series, algorithms: pd.Series) -> pd.Series:
        storage, root = fs.FileSystem.from_uri(folder)
        digests = []
        for name, kind in zip(paths, algorithms):
            total = hashlib.new(kind)
            with storage.open_input_stream(root.rstrip("/") + name) as file:
                while piece := file.read(PIECE_BYTES):
                    total.update(piece)
            digests.append(total.hexdigest())
        return pd.Series(digests, dtype="object")

    return digest(path, algorithm)
