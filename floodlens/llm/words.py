"""Word splitting and hashing of whole text columns with NumPy.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return. Texts stay in their Arrow buffers: word borders
and hashes come from whole-array operations, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_IS_MARK = _IS_SPACE.copy()  # white space and ASCII punctuation
_IS_MARK[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True

# Odd multipliers of polynomial hashes modulo 2**64, with their inverses.
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
# Texts are hashed in chunks of about this many bytes; a longer text is its own chunk.
CHUNK_BYTES = 1 << 18

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _base_powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of ``base`` and of its inverse, modulo 2**64."""
    held = _powers.get(base)
    if held is None or len(held[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        both = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, b, dtype=np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        held = (both[0], both[1])
        if size <= 4 * CHUNK_BYTES:
            _powers[base] = held
    return held[0][:n], held[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _WORD_BASE) -> np.ndarray:
    """A 64-bit hash of each ``values[start:end]``, equal for equal content."""
    powers, inverses = _base_powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values.astype(np.uint64, copy=False) * powers[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of consecutive texts, text by text."""

    first_row: int  # index of the first text in the column
    hashes: np.ndarray  # one per word
    starts: np.ndarray  # byte positions in ``data``
    ends: np.ndarray
    bounds: np.ndarray  # words of text i: bounds[i] to bounds[i + 1]
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def owners(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return offsets, np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)


def split_words(texts: pa.Array, plain: bool = False) -> Iterator[Words]:
    """Words of every text in a string column; a null text has none.

    ``plain`` folds letters to lower case and takes ASCII punctuation for white space.
    """
    offsets, data = _buffers(pc.utf8_lower(texts) if plain else texts)
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, row + 1), len(texts))
        part = data[offsets[row] : offsets[last]]
        edges = offsets[row : last + 1] - offsets[row]
        solid = ~(_IS_MARK if plain else _IS_SPACE)[part]
        # A word begins at a solid byte after white space or at the start of a text.
        before = np.zeros(len(part) + 1, dtype=bool)
        before[1:] = solid
        before[edges] = False
        starts = np.flatnonzero(solid & ~before[:-1])
        after = np.zeros(len(part) + 1, dtype=bool)
        after[:-1] = solid
        after[edges] = False
        ends = np.flatnonzero(solid & ~after[1:]) + 1
        yield Words(
            first_row=row,
            hashes=range_hashes(part.astype(np.uint64) + np.uint64(1), starts, ends, _BYTE_BASE),
            starts=starts,
            ends=ends,
            bounds=np.searchsorted(starts, edges),
            data=part,
        )
        row = last
