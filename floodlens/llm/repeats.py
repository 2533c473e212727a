"""Removing long passages that another document already has.

A passage is a window of 50 words. Recompression finds the candidates: rounds of
pair naming replace neighbouring symbols by a name that depends only on the two, so
equal passages get equal symbols away from their ends, in whichever document and on
whichever executor they are parsed. Names are hashes, which makes them global
without exchanging a dictionary; a run of equal symbols keeps one name. Each window
is represented by one high-level symbol from its inside. Only windows whose symbol
occurs in several documents are compared, by the hash of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlens.config import table
from floodlens.llm.membership import build_bitmap, may_contain
from floodlens.llm.storage import store
from floodlens.llm.words import Words, mix, range_hashes, split_words

WINDOW = 50
_ROUNDS = 3
# After three rounds a symbol spans up to 8 words, and symbols from 7 words inside a
# window on depend on nothing outside it.
_MARGIN = 2**_ROUNDS - 1
_LONGEST = 2**_ROUNDS
_INSIDE = WINDOW - 2 * _MARGIN - _LONGEST + 1
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
FILTER_BITS = 1 << 27


def name_symbols(words: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair naming over word hashes: (name, first word, number of words) of each top-level symbol."""
    names, starts = words, np.arange(len(words))
    lengths = np.ones(len(words), dtype=np.int64)
    for r in range(_ROUNDS):
        if len(names) < 2:
            break
        # Names are dealt to a left and a right side; a left one joins a right one after it.
        left = mix(names + np.uint64(r + 1)) & np.uint64(1) == 1
        joined = left[:-1] & ~left[1:] & (owners[starts[:-1]] == owners[starts[1:]])
        first = np.append(joined, False)
        kept = np.append(True, ~joined)
        following = np.append(names[1:], np.uint64(0))
        pair = mix(names * np.uint64(3) + mix(following + np.uint64(r + 11)))
        lengths = np.where(first, lengths + np.append(lengths[1:], 0), lengths)[kept]
        names, starts = np.where(first, pair, names)[kept], starts[kept]
    return names, starts, lengths


def window_symbols(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window: its text, its first word, and the symbol that represents it.

    Longer symbols go first, then smaller names.
    """
    counts = np.maximum(np.diff(words.bounds) - WINDOW + 1, 0)
    owners = np.repeat(np.arange(len(words)), counts)
    if not len(owners):
        return owners, owners, np.zeros(0, dtype=np.uint64)
    firsts = np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts) + words.bounds[:-1][owners]
    names, starts, lengths = name_symbols(words.hashes, words.owners())
    least = np.full(len(words.hashes), _NONE)
    least[starts] = ((_LONGEST - lengths).astype(np.uint64) << np.uint64(60)) | (names >> np.uint64(4))
    span = 1
    while 2 * span <= _INSIDE:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = _INSIDE - span
    least = np.minimum(least[: len(least) - rest], least[rest:])
    return owners, firsts, least[firsts + _MARGIN]


def _numbered(docs: DataFrame) -> DataFrame:
    """Texts with a checksum that tells rows with equal ids apart."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.crc32(text.cast("binary")).alias("row"), text.alias("text"))


def _symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch[0].to_numpy()
        for words in split_words(batch[1]):
            owners, _, symbols = window_symbols(words)
            fresh = np.append(True, (symbols[1:] != symbols[:-1]) | (owners[1:] != owners[:-1]))[: len(symbols)]
            pairs = np.unique(np.stack([symbols[fresh], owners[fresh].astype(np.uint64)]), axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs[0].view(np.int64)), pa.array(ids[words.first_row + pairs[1].astype(np.int64)])],
                names=["symbol", "doc_id"],
            )


def repeated_windows(docs: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """(doc_id, row, first words of windows) whose words also start in a document with a smaller id."""
    spark = docs.sparkSession
    texts = docs.where("doc_id is not null")
    symbols = texts.select("doc_id", "text").select("doc_id", "text").mapInArrow(_symbols, "symbol long, doc_id long")
    spread = symbols.groupBy("symbol").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    shared = spark.sparkContext.broadcast(build_bitmap(spread, F.col("symbol"), filter_bits))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch[0].to_numpy(), batch[1].to_numpy().astype(np.uint64)
            for words in split_words(batch[2]):
                owners, firsts, symbols = window_symbols(words)
                marked = may_contain(shared.value, symbols)
                owners, firsts = owners[marked], firsts[marked]
                texts = words.first_row + owners
                places = (rows[texts] << np.uint64(32)) | (firsts - words.bounds[owners]).astype(np.uint64)
                hashes = range_hashes(words.hashes, firsts, firsts + WINDOW)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(ids[texts]), pa.array(places.view(np.int64))],
                    names=["hash", "doc_id", "place"],
                )

    found = texts.mapInArrow(windows, "hash long, doc_id long, place long")
    owners = found.groupBy("hash").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("most")).where("owner < most")
    owners = store(owners.select("hash", "owner"), "passage-owners")
    late = found.join(owners, "hash").where("doc_id > owner")
    return late.groupBy("doc_id", F.shiftrightunsigned("place", 32).alias("row")).agg(
        F.collect_list(F.col("place").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")).alias("firsts")
    )


def _cut(text: str, firsts: list[int] | None) -> tuple[str, int, int]:
    """The text without the words of the given windows, its word count and the count removed."""
    words = text.encode("utf-8").split()
    if not firsts:
        return b" ".join(words).decode("utf-8"), len(words), 0
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.unique(np.array(firsts))
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
    return b" ".join([words[i] for i in kept]).decode("utf-8"), len(words), len(words) - len(kept)


def remove_repeated_passages(docs: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Cut every 50-word passage of ``docs`` (doc_id, text) that starts in a document with a smaller id.

    Returns one row per input row: doc_id, the kept words joined by single spaces as
    ``text``, n_words and n_removed. All windows are judged on the input. Null texts
    have no words. Copies under one doc_id don't count as each other's source; a row
    without doc_id is never cut and never a source. Other columns are ignored.
    """
    texts = _numbered(docs)
    cuts = store(repeated_windows(texts, filter_bits), "repeated-passages")
    spark = docs.sparkSession
    # Only texts that lose words are moved to where their cuts are.
    touched = spark.sparkContext.broadcast(build_bitmap(cuts, F.xxhash64("doc_id", "row"), filter_bits))
    schema = "doc_id long, row long, text string, n_words long, n_removed long"

    def finish(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[]] * 5
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "row", "text", "n_words", "n_removed"])

    def parts(batch: pa.RecordBatch) -> Iterator[list[tuple]]:
        for at in range(0, batch.num_rows, 512):
            yield list(zip(*(column.to_pylist() for column in batch.slice(at, 512))))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            free = ~may_contain(touched.value, batch[3].to_numpy().view(np.uint64))
            for rows in parts(batch.filter(pa.array(free)).select([0, 1, 2])):
                yield finish([(doc, row, *_cut(text, None)) for doc, row, text in rows])

    def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_contain(touched.value, batch[3].to_numpy().view(np.uint64)))).select([0, 1, 2])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in parts(batch):
                yield finish([(doc, row, *_cut(text, firsts)) for doc, row, text, firsts in rows])

    keyed = texts.withColumn("mark", F.xxhash64("doc_id", "row"))
    others = keyed.mapInArrow(whole, schema)
    candidates = keyed.mapInArrow(moved, "doc_id long, row long, text string")
    joined = candidates.join(cuts, ["doc_id", "row"], "left").select("doc_id", "row", "text", "firsts")
    return others.union(joined.mapInArrow(cut, schema)).drop("row")


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each of the ``documents``, as counts and a digest of the kept words."""
    left = remove_repeated_passages(spark.read.parquet(table(data_dir, "documents")))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
