"""Packing documents into fixed-size token sequences with little padding.

Whole windows are cut from the front of long documents, and half after half from their
remainders, so that there are always small pieces to fill windows with. The pieces go through
Karmarkar-Karp multiway differencing in bounded batches: partial partitions with
opposing imbalances are merged, largest difference first, until all windows hold
nearly the same number of tokens. Whenever a window exceeds its capacity, the batch
is differenced again with more windows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floodlens.config import table
from floodlens.llm.tokens import default_vocabulary, text_encoder

PACKED_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
    ]
)
# Pieces differenced together; more only make fuller windows.
BATCH_ITEMS = 512
# Remainders are halved until this part of a window is left.
LEAST_PART = 16


def difference_windows(sizes: list[int], windows: int) -> list[list[int]]:
    """Split items into ``windows`` groups of nearly equal total size; returns item indexes."""
    if windows == 1:
        return [list(range(len(sizes)))]
    # A partial partition: group totals, largest first, each with its items. Empty groups are left out.
    heap = []
    for i, size in enumerate(sizes):
        heap.append((-size, i, [(size, [i])]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        # The largest groups of one meet the smallest of the other, which are its empty ones first.
        alone, b = max(windows - len(b), 0), b[::-1]
        met = [(x + y, p + q) for (x, p), (y, q) in zip(a[alone:], b)]
        merged = a[:alone] + met + b[len(met) :]
        merged.sort(key=lambda group: -group[0])
        least = merged[-1][0] if len(merged) == windows else 0
        # Only differences steer later merges, but totals are kept for the result.
        heapq.heappush(heap, (least - merged[0][0], order, merged))
    return [items for _, items in heap[0][2]] if heap else []


def fill_windows(sizes: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Windows of whole items, none of them larger than ``capacity``, as (item, start, length) pieces."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        groups = difference_windows(sizes, windows)
        if all(sum(sizes[i] for i in items) <= capacity for items in groups):
            return [[(i, 0, sizes[i]) for i in items] for items in groups if items]
        windows += 1


def halved(length: int, least: int) -> list[tuple[int, int]]:
    """(start, length) of pieces that each take half of what is left, until ``least`` or less remains."""
    pieces, start = [], 0
    while start < length:
        taken = length - start if length - start <= least else (length - start + 1) // 2
        pieces.append((start, taken))
        start += taken
    return pieces


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024) -> DataFrame:
    """Pack every text of ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    Returns one row per piece: its document, where it starts there, its token ids
    (little-endian unsigned 32-bit), the document's token count, and its place in a
    sequence. A null or empty text is the end-of-text id alone. Repeated rows and
    null ids are packed like any other row; other columns are ignored; an empty table gives no rows. Sequences
    never span Spark partitions, so nothing is shuffled and a lost task reruns alone.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = text_encoder(vocabulary)
        next_sequence = TaskContext.get().partitionId() << 33
        held: list[tuple] = []  # pieces of remainders: (doc_id, start, ids, doc_tokens)

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*pieces)) or [[]] * 7
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, kinds)], names=PACKED_SCHEMA.names
            )

        def difference() -> list[tuple]:
            nonlocal next_sequence
            out = []
            for window in fill_windows([len(ids) // 4 for _, _, ids, _ in held], capacity):
                offset = 0
                for i, start, length in window:
                    doc, first, ids, total = held[i]
                    part = ids[4 * start : 4 * (start + length)]
                    out.append((doc, first + start, length, part, total, next_sequence, offset))
                    offset += length
                next_sequence += 1
            held.clear()
            return out

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                out = []
                for doc, ids in zip(part[0].to_pylist(), encoder.encode(part[1].to_pylist())):
                    total = len(ids) // 4
                    whole = total - total % capacity
                    for start in range(0, whole, capacity):
                        out.append((doc, start, capacity, ids[4 * start : 4 * (start + capacity)], total, next_sequence, 0))
                        next_sequence += 1
                    for start, length in halved(total - whole, max(capacity // LEAST_PART, 1)):
                        first = whole + start
                        held.append((doc, first, ids[4 * first : 4 * (first + length)], total))
                    if len(held) >= BATCH_ITEMS:
                        out += difference()
                yield rows(out)
        if held:
            yield rows(difference())

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PACKED_SCHEMA)


def run_packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of the packed ``documents`` table with a checksum of each piece's ids."""
    docs = spark.read.parquet(table(data_dir, "documents"))
    packed = pack_documents(docs, default_vocabulary())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
