"""Fill-in-the-middle training texts: a text is cut in three and its middle moved to the end.

Cuts fall between units: a word with the white space before it, or white space at the
end of the text. Each text is divided into blocks of fixed size, and a Fenwick tree
holds how many units and code points the blocks have. Descending the tree finds the
block of a cut; only that block is then searched for the place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlens.config import table

BLOCK_BYTES = 4096
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


class Markers(NamedTuple):
    """What stands before each part of a rearranged text."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class UnitIndex:
    """Finds where the first k units of a UTF-8 text end, without keeping a list of its units."""

    def __init__(self, data: bytes, block_bytes: int = BLOCK_BYTES):
        self._data, self._block = np.frombuffer(data, dtype=np.uint8), block_bytes
        blocks = -(-len(data) // block_bytes)
        # Node i sums the blocks from i - (i & -i) to i - 1.
        self._units, self._chars = [0] * (blocks + 1), [0] * (blocks + 1)
        for i in range(1, blocks + 1):
            self._units[i] += len(self._unit_ends(i - 1))
            self._chars[i] += self._code_points((i - 1) * block_bytes, i * block_bytes)
            above = i + (i & -i)
            if above <= blocks:
                self._units[above] += self._units[i]
                self._chars[above] += self._chars[i]
        self.n_units, at = 0, blocks
        while at:
            self.n_units += self._units[at]
            at -= at & -at

    def _unit_ends(self, block: int) -> np.ndarray:
        """Positions in a block after which a unit is complete."""
        first = block * self._block
        white = _IS_SPACE[self._data[first : first + self._block + 1]]
        if first + self._block >= len(self._data):
            # The text's last byte always completes a unit, white or not.
            return np.flatnonzero(np.append(~white[:-1] & white[1:], True))
        return np.flatnonzero(~white[:-1] & white[1:])

    def _code_points(self, start: int, end: int) -> int:
        return int(np.count_nonzero(self._data[start:end] & 0xC0 != 0x80))

    def find(self, units: int) -> tuple[int, int]:
        """Bytes and code points in the first ``units`` units."""
        if not units:
            return 0, 0
        block, left, chars = 0, units, 0
        for step in (1 << k for k in reversed(range(len(self._units).bit_length()))):
            if block + step < len(self._units) and self._units[block + step] < left:
                block += step
                left -= self._units[block]
                chars += self._chars[block]
        start = block * self._block
        end = start + int(self._unit_ends(block)[left - 1]) + 1
        return end, chars + self._code_points(start, end)


def rearrange(
    key: str, text: str | None, percent: int = 50, suffix_first_percent: int = 80, markers: Markers = Markers()
) -> tuple[int, str, int | None, int | None, bytes]:
    """Number of units, form, code points of prefix and middle, and the resulting text in UTF-8.

    The SHA-256 digest of ``key`` decides the cuts and the form, so a rerun gives the same text.
    """
    data = (text or "").encode("utf-8")
    index = UnitIndex(data)
    digest = hashlib.sha256(key.encode("utf-8")).digest()
    cut_a, cut_b, moved, order = (int.from_bytes(digest[at : at + 4], "big") for at in (0, 4, 8, 12))
    prefix, suffix, middle = (marker.encode("utf-8") for marker in markers)
    if not data or moved % 100 >= percent or any(marker in data for marker in (prefix, suffix, middle)):
        return index.n_units, "plain", None, None, data
    cuts = sorted((cut_a % (index.n_units + 1), cut_b % (index.n_units + 1)))
    (first, first_chars), (last, last_chars) = map(index.find, cuts)
    head, inner, tail = data[:first], data[first:last], data[last:]
    if order % 100 < suffix_first_percent:
        form, parts = "spm", (suffix, tail, prefix, head, middle, inner)
    else:
        form, parts = "psm", (prefix, head, suffix, tail, middle, inner)
    return index.n_units, form, first_chars, last_chars - first_chars, b"".join(parts)


def fill_in_middle(
    docs: DataFrame, percent: int = 50, suffix_first_percent: int = 80, seed: int = 42, markers: Markers = Markers()
) -> DataFrame:
    """Add ``fim`` to ``docs`` (doc_id, text): a struct of n, form, prefix_chars, middle_chars and output.

    About ``percent`` of the texts are cut; of those, ``suffix_first_percent`` get the form
    ``spm`` (suffix, prefix, middle), the others ``psm``. The rest are ``plain`` and unchanged, as
    are empty texts and texts that hold a marker; their part sizes are null. A null text counts as empty.
    Texts are taken whole, however long. Equal rows give equal results; rows without a doc_id share
    one draw. All other columns stay, except that an existing ``fim`` is replaced; an empty table stays empty.
    """

    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        for keys, texts in batches:
            rows = (rearrange(key.as_py(), text.as_py(), percent, suffix_first_percent, markers) for key, text in zip(keys, texts))
            columns = list(zip(*rows)) or [[]] * len(kinds)
            arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
            arrays[-1] = arrays[-1].cast(pa.string())
            yield pa.StructArray.from_arrays(arrays, names=["n", "form", "prefix_chars", "middle_chars", "output"])

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    schema = "struct<n: long, form: string, prefix_chars: long, middle_chars: long, output: string>"
    return docs.withColumn("fim", F.arrow_udf(cut, schema)(key, F.col("text").cast("string")))


def restored_text(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text that ``fill_in_middle`` rearranged, from its output and form."""
    parts = F.split(output, "|".join(f"\\Q{marker}\\E" for marker in markers), -1)
    return (
        F.when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .otherwise(output)
    )


def run_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cuts of every document, with checksums of the new text and of the text rebuilt from it."""
    docs = spark.read.parquet(table(data_dir, "documents")).select("doc_id", "text")
    output, form = F.col("fim.output"), F.col("fim.form")
    return fill_in_middle(docs).select(
        "doc_id", "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars",
        F.sha2(output, 256).alias("output_sha256"), F.sha2(restored_text(output, form), 256).alias("restored_sha256"),
    )
