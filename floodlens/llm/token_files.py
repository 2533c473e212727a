"""Token sequences as length-delimited binary files with a separate offset index.

A data file is a run of records in ascending document order. Each record is::

    length of the payload     unsigned 64-bit, little-endian
    masked CRC-32 of it       unsigned 32-bit
    payload                   document id (signed 64-bit), then one unsigned id per token
    masked CRC-32 of payload  unsigned 32-bit
    line feed                 one byte that closes the record

Token ids take two bytes when the vocabulary has at most 65,536 entries, else four;
the index tells the width. Masking (rotate by 15 bits and add a constant) keeps a
checksum useful where data that holds checksums is itself summed.

The index is a Parquet table with one row per record: document id, file name,
offset and length of the record, token count, and the tokens in all earlier
records. Readers that shuffle take records from any file by offset.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floodlens.config import table
from floodlens.llm.storage import scratch_path
from floodlens.llm.tokens import default_vocabulary, text_encoder

_MASK_DELTA = 0xA282EAD8
_HEAD = struct.Struct("<QI")
_SUM = struct.Struct("<I")
_KEY = struct.Struct("<q")
RECORD_END = b"\n"
# Documents and bytes of text per data file; a file is read as one value, so it must stay far below 2 GB.
RECORDS_PER_FILE = 8192
BYTES_PER_FILE = 32 << 20
NO_ID = -(1 << 63)  # stands for a missing document id


def masked_sum(data: bytes) -> int:
    """CRC-32 of ``data``, rotated right by 15 bits, plus a constant, modulo 2**32."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + _MASK_DELTA) & 0xFFFFFFFF


def frame(key: int, ids: bytes) -> bytes:
    """One record, without its closing line feed."""
    length = (8 + len(ids)).to_bytes(8, "little")
    payload = _KEY.pack(key) + ids
    return b"".join((length, _SUM.pack(masked_sum(length)), payload, _SUM.pack(masked_sum(payload))))


def read_frames(data: bytes, name: str = "data") -> Iterator[tuple[int, int, int, bytes]]:
    """Records of a file as (offset, record length, key, ids); a bad checksum raises ``ValueError``."""
    at = 0
    while at < len(data):
        if at + _HEAD.size > len(data):
            raise ValueError(f"{name}: cut off at byte {at}")
        length, head_sum = _HEAD.unpack_from(data, at)
        first = at + _HEAD.size
        end = first + length + _SUM.size + len(RECORD_END)
        if masked_sum(data[at : at + 8]) != head_sum or end > len(data):
            raise ValueError(f"{name}: bad record length at byte {at}")
        payload = data[first : first + length]
        if masked_sum(payload) != _SUM.unpack_from(data, first + length)[0]:
            raise ValueError(f"{name}: bad payload at byte {first}")
        yield at, end - at, _KEY.unpack_from(payload)[0], payload[8:]
        at = end


def _id_type(id_bytes: int) -> str:
    return f"<u{id_bytes}"


def write_token_files(docs: DataFrame, path: str, vocabulary: str, id_bytes: int = 2) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text) into files under ``path``; returns the index.

    Null texts count as empty and hold only the end-of-text id. Rows that repeat a
    doc_id each get a record, next to each other; rows without a doc_id come first and are
    read back without one. Other columns are ignored. An empty table leaves
    an empty index.
    """
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("string").alias("text")
    )
    size = texts.agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    files = max(1, -(-size.rows // RECORDS_PER_FILE), -(-size.bytes // BYTES_PER_FILE))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                records = []
                for key, ids in zip(part[0].to_pylist(), encoder.encode(part[1].to_pylist())):
                    wide = np.frombuffer(ids, dtype="<u4")
                    if id_bytes == 2 and wide.max() > 0xFFFF:
                        raise ValueError("a token id does not fit in two bytes; write with id_bytes=4")
                    records.append(frame(key, wide.astype(_id_type(id_bytes)).tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])

    # The text's hash spreads the rows of an id that very many share.
    order = ["doc_id", F.xxhash64("text")]
    ordered = texts.repartitionByRange(files, *order).sortWithinPartitions(*order)
    records = ordered.mapInArrow(encode, "record binary")
    # The text writer puts out the bytes as they are and closes each record with a line feed.
    records.select(F.col("record").cast("string").alias("value")).write.option("lineSep", RECORD_END.decode()).text(
        f"{path}/data"
    )
    return _write_index(docs.sparkSession, path, id_bytes)


def _stored_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{path}/data")


def _read(spark: SparkSession, path: str, id_bytes: int, with_ids: bool) -> DataFrame:
    """Every record of every file with its place; the ids as unsigned 32-bit integers if wanted."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch[0].to_pylist(), batch[1]):
                name, rows, before = name.rpartition("/")[2], [], 0
                for offset, length, key, ids in read_frames(data.as_buffer().to_pybytes(), name):
                    count = len(ids) // id_bytes
                    wide = np.frombuffer(ids, dtype=_id_type(id_bytes)).astype("<u4").tobytes() if with_ids else None
                    rows.append((None if key == NO_ID else key, name, offset, length, count, before, wide))
                    before += count
                    if len(rows) == 1024:
                        yield batch_of(rows)
                        rows = []
                yield batch_of(rows)

    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    names = ["doc_id", "file", "offset", "length", "n_tokens", "before", "ids"]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    schema = "doc_id long, file string, offset long, length long, n_tokens long, before long, ids binary"
    return _stored_files(spark, path).select("path", "content").mapInArrow(parse, schema)


def _write_index(spark: SparkSession, path: str, id_bytes: int) -> DataFrame:
    records = _read(spark, path, id_bytes, with_ids=False).drop("ids")
    records.write.parquet(f"{path}/records")
    records = spark.read.parquet(f"{path}/records")
    # One total per data file, in file order: file names carry the partition number.
    totals = {row.file: row.n for row in records.groupBy("file").agg(F.sum("n_tokens").alias("n")).collect()}
    first, starts = 0, []
    for name in sorted(totals, key=lambda name: int(name.split("-")[1])):
        starts.append((name, first))
        first += totals[name]
    # Written, it has a known small size, and records needn't move to meet it.
    spark.createDataFrame(starts, "file string, first long").coalesce(1).write.parquet(f"{path}/starts")
    index = records.join(spark.read.parquet(f"{path}/starts"), "file").select(
        "doc_id", "file", "offset", "length", "n_tokens", (F.col("first") + F.col("before")).alias("start"),
        F.lit(id_bytes).alias("id_bytes"),
    )
    index.write.parquet(f"{path}/index")
    return spark.read.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every record under ``path``: doc_id, start, n_tokens and ids (little-endian unsigned 32-bit).

    Files are checked against their checksums while they are read.
    """
    head = spark.read.parquet(f"{path}/index").select("id_bytes").first()
    records = _read(spark, path, head.id_bytes if head else 2, with_ids=True)
    return records.join(spark.read.parquet(f"{path}/starts"), "file").select(
        "doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids"
    )


def read_records(index: DataFrame, path: str) -> DataFrame:
    """The records that rows of ``index`` name, in any selection: doc_id and ids.

    This is the shuffled read: sample or shuffle index rows, then fetch just those.
    """

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found = [], []
            for places, data in zip(batch[0].to_pylist(), batch[1]):
                content = memoryview(data.as_buffer())
                for place in places:
                    record = bytes(content[place["offset"] : place["offset"] + place["length"]])
                    for _, _, key, ids in read_frames(record):
                        keys.append(None if key == NO_ID else key)
                        found.append(np.frombuffer(ids, dtype=_id_type(place["id_bytes"])).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(found, pa.binary())], names=["doc_id", "ids"])

    # A file holds a bounded number of records, so its wanted places fit in one row.
    places = index.groupBy("file").agg(F.collect_list(F.struct("offset", "length", "id_bytes")).alias("places"))
    files = _stored_files(index.sparkSession, path).select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    return files.join(places, "file").select("places", "content").mapInArrow(fetch, "doc_id long, ids binary")


def run_token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``documents`` as token files, read the files back and sum up each record."""
    path = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(table(data_dir, "documents")), path, default_vocabulary())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
