"""One Parquet and one CSV file per page, each with its own columns.

A Spark write gives all its files one schema, so tasks write these files
themselves, a page at a time. File names depend on the page alone: a task that is
run again after a lost executor writes the same files again.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame

# Rows held at once while a page is written.
TABLE_ROWS = 1 << 16
WRITTEN_COLUMNS = "path string, stem string, status string, n_rows int, n_cols int, parquet_file string, csv_file string"


def _column(texts: list[str | None], kind: str) -> pa.Array:
    """The texts of one column as values of its type; whole numbers beyond 64 bits become floating point."""
    if kind == "integer":
        if all(t is None or len(t) <= 18 for t in texts):
            return pa.array([None if t is None else int(t) for t in texts], pa.int64())
        kind = "double"
    if kind == "double":
        return pa.array([None if t is None else float(t) for t in texts], pa.float64())
    if kind == "boolean":
        return pa.array([None if t is None else t.lower() == "true" for t in texts], pa.bool_())
    return pa.array(texts, pa.string())


def _csv_bytes(rows: Iterable[Iterable]) -> bytes:
    text = io.StringIO()
    csv.writer(text, lineterminator="\n").writerows(rows)
    return text.getvalue().encode()


def page_tables(names: Iterable[str], types: Iterable[str], rows: Iterable[tuple[list[str | None], int]]) -> Iterator[pa.Table]:
    """A page's rows, given as (texts, copies), as typed tables of bounded length; the first may be empty."""
    names, types, held, size = list(names), list(types), [], 0

    def table() -> pa.Table:
        return pa.Table.from_arrays([_column([row[i] for row in held], kind) for i, kind in enumerate(types)], names=names)

    first = True
    for texts, copies in rows:
        while copies:
            taken = min(copies, TABLE_ROWS - size)
            held += [texts] * taken
            size, copies = size + taken, copies - taken
            if size == TABLE_ROWS:
                yield table()
                held, size, first = [], 0, False
    if held or first:
        yield table()


def _one_type(rows: list[tuple[list[str | None], int]], types: Iterable[str]) -> list[str]:
    """Column types that hold for every row: a number over 64 bits makes its whole column floating point."""
    return [
        "double" if kind == "integer" and any(texts[i] is not None and len(texts[i]) > 18 for texts, _ in rows) else kind
        for i, kind in enumerate(types)
    ]


def _write_page(storage: fs.FileSystem, base: str, page) -> int:
    rows = [(list(row["cells"]), row["copies"]) for row in page.rows]
    count, types = 0, _one_type(rows, page.types)
    with storage.open_output_stream(f"{base}.parquet") as data, storage.open_output_stream(f"{base}.csv") as text:
        out = None
        for table in page_tables(page.names, types, rows):
            if out is None:
                out = pq.ParquetWriter(data, table.schema)
                text.write(_csv_bytes([table.column_names]))
            out.write_table(table)
            text.write(_csv_bytes(zip(*(column.to_pylist() for column in table.columns))))
            count += table.num_rows
        out.close()
    return count


def write_page_files(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``<folder>/<stem>.parquet`` and ``<folder>/<stem>.csv`` for each page of status ``ok``.

    ``pages`` has path, stem, status, names, types and rows (texts and copies). Returns a row
    per page with its size and files; store it, since reading it is what writes the files. A page
    that can't be written gets status ``error`` and stops no other.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, root = fs.FileSystem.from_uri(folder)
        storage.create_dir(root, recursive=True)
        for batch in batches:
            done = []
            for page in batch.itertuples(index=False):
                result = (page.status, None, None, None, None)
                if page.status == "ok":
                    try:
                        rows = _write_page(storage, f"{root}/{page.stem}", page)
                        result = ("ok", rows, len(page.names), f"{folder}/{page.stem}.parquet", f"{folder}/{page.stem}.csv")
                    except (pa.ArrowException, ValueError, MemoryError):
                        result = ("error", None, None, None, None)
                done.append((page.path, page.stem, *result))
            names = [field.split()[0] for field in WRITTEN_COLUMNS.split(", ")]
            yield pd.DataFrame(done, columns=names).astype({"n_rows": "Int32", "n_cols": "Int32"})

    return pages.select("path", "stem", "status", "names", "types", "rows").mapInPandas(write, WRITTEN_COLUMNS)


def output_sizes(written: DataFrame) -> DataFrame:
    """Rows and columns of every file that ``write_page_files`` reports, read back from the files."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for page in batch.itertuples(index=False):
                storage, path = fs.FileSystem.from_uri(page.parquet_file)
                with storage.open_input_file(path) as file:
                    footer = pq.ParquetFile(file)
                    rows.append((page.stem, "parquet", footer.metadata.num_rows, footer.schema_arrow.names))
                storage, path = fs.FileSystem.from_uri(page.csv_file)
                with storage.open_input_stream(path) as file, io.TextIOWrapper(file, "utf-8", newline="") as text:
                    lines = csv.reader(text)
                    names = next(lines)
                    rows.append((page.stem, "csv", sum(1 for _ in lines), names))
            yield pd.DataFrame(rows, columns=["stem", "format", "n_rows", "column_names"])

    schema = "stem string, format string, n_rows long, column_names array<string>"
    return written.select("stem", "parquet_file", "csv_file").mapInPandas(measure, schema)
