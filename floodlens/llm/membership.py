"""Fixed-size bitmaps that tell Python tasks which hashes may be in a large set.

A bitmap never misses a member. Other hashes pass by chance, more of them as the set
grows, so callers use it to skip work and settle the rest exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PIECE_BITS = 32768  # bits in one value of Spark's bitmap functions


def build_bitmap(df: DataFrame, value: Column, bits: int) -> np.ndarray:
    """Bitmap of ``bits`` bits (a power of two) over the low bits of a long column.

    Spark builds it in pieces of 4 KB; the driver receives at most ``bits / 8`` bytes.
    """
    position = value.bitwiseAND(F.lit(bits - 1))
    pieces = df.select(
        F.shiftright(position, 15).cast("int").alias("piece"), position.bitwiseAND(F.lit(_PIECE_BITS - 1)).alias("bit")
    )
    bitmap = np.zeros((max(bits // _PIECE_BITS, 1), _PIECE_BITS // 8), dtype=np.uint8)
    for row in pieces.groupBy("piece").agg(F.bitmap_construct_agg("bit").alias("map")).toLocalIterator():
        bitmap[row.piece] = np.frombuffer(row.map, dtype=np.uint8)
    return bitmap.reshape(-1)


def may_contain(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which unsigned 64-bit values may be in the set."""
    at = values & np.uint64(len(bitmap) * 8 - 1)
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
