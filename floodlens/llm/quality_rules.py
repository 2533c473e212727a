"""Rule-based quality filter: word counts, repeated windows and compression bands.

Repetitive text compresses far better than prose, and encoded or random data hardly
at all. The zstandard ratio of a whole text, and of fixed chunks of it, must lie in a
band that depends on length, because short texts give the compressor little to find.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlens.config import table

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
# (bytes below which the band holds, least ratio, greatest ratio). Prose of a few
# kilobytes lies near 2, base64 text at 1.33.
RATIO_BANDS = ((256, 0.0, 3.0), (1024, 1.0, 3.5), (8192, 1.35, 4.0), (65536, 1.4, 5.0), (float("inf"), 1.4, 6.0))
CHUNK_BYTES = 4096
CHUNK_BAND = (1.4, 4.0)
# A text is rejected when more than this share of its chunks is outside the band.
MOST_BAD_CHUNKS = 0.25

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes]) -> int:
    """Words inside five-word windows that occur more than once in the text."""
    if len(words) <= REPEAT_WINDOW:
        return 0
    windows = list(zip(*(words[i:] for i in range(REPEAT_WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, end = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + REPEAT_WINDOW - max(start, end)
            end = start + REPEAT_WINDOW
    return covered


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """The five counts of a text, in the order of ``COUNTS``."""
    text = text or ""
    data = text.encode("utf-8")
    words = data.split()
    spaces = sum(data.count(space) for space in (b" ", b"\t", b"\n", b"\v", b"\f", b"\r"))
    lines = [line for line in data.split(b"\n") if line.strip()]
    symbols = sum(data.count(symbol.encode()) for symbol in SYMBOLS)
    return len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), repeated_words(words)


def in_bands(text: str | None, compressor: zstandard.ZstdCompressor) -> bool:
    """Whether the compression ratios of a text and of its chunks are those of ordinary text."""
    data = (text or "").encode("utf-8")
    if not data:
        return True
    ratio = len(data) / len(compressor.compress(data))
    least, most = next(band[1:] for band in RATIO_BANDS if len(data) < band[0])
    if not least <= ratio <= most:
        return False
    starts = [*range(0, len(data) - CHUNK_BYTES + 1, CHUNK_BYTES)]
    # The end is a full chunk too, which may overlap the one before. A text shorter than a chunk was measured as a whole.
    if starts and len(data) % CHUNK_BYTES:
        starts.append(len(data) - CHUNK_BYTES)
    ratios = [CHUNK_BYTES / len(compressor.compress(data[at : at + CHUNK_BYTES])) for at in starts]
    bad = sum(not CHUNK_BAND[0] <= ratio <= CHUNK_BAND[1] for ratio in ratios)
    return bad <= MOST_BAD_CHUNKS * len(ratios)


def judge_quality(docs: DataFrame) -> DataFrame:
    """Add ``quality`` to ``docs``: a struct of the counts, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than ten words or with over a fifth of its
    words in repeated five-word windows; it is kept if it passes them and its
    compression ratios. A null text counts as empty and fails. Rows stay as they are,
    repeated ones and all other columns included; an existing ``quality`` is replaced.
    """

    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressor = zstandard.ZstdCompressor(level=3)
        for texts in batches:
            rows = []
            for value in texts:
                text = value.as_py()
                counts = measure(text)
                failed = counts[0] < LEAST_WORDS or 100 * counts[4] > MOST_REPEATED_PERCENT * counts[0]
                rows.append((*counts, failed, not failed and in_bands(text, compressor)))
            columns = list(zip(*rows)) or [[]] * 7
            kinds = [pa.int64()] * 5 + [pa.bool_()] * 2
            arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
            yield pa.StructArray.from_arrays(arrays, names=[*COUNTS, "base_failed", "kept"])

    fields = [f"{name}: long" for name in COUNTS] + ["base_failed: boolean", "kept: boolean"]
    return docs.withColumn("quality", F.arrow_udf(judge, f"struct<{', '.join(fields)}>")(F.col("text").cast("string")))


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for each of the ``documents``."""
    docs = spark.read.parquet(table(data_dir, "documents")).select("doc_id", "text")
    return judge_quality(docs).select("doc_id", "quality.*")
