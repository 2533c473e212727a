"""Finding benchmark passages in training texts, with some words substituted.

Spaced seeds make the candidates: fixed masks pick some of the words in a short span
and ignore the others, so a hit survives a substitution at an ignored position. The
masks are light enough that every overlap with the required agreement leaves a hit.
Around each hit the texts are aligned word by word, and an overlap counts when most of
its words agree. Items too short for that must occur whole and unchanged. Case and
punctuation don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlens.config import table
from floodlens.llm.words import Words, mix, range_hashes, split_words

# Positions read (1) and ignored (0) by each seed. However the substitutions that
# LEAST_AGREEMENT allows are placed, one of the seeds reads only agreeing words.
SEEDS = ("1111", "11101")
# An overlap is this many words of an item, or the whole item if it is shorter.
OVERLAP_WORDS = 20
LEAST_AGREEMENT = 0.8
# Shorter items must agree in every word.
LEAST_ITEM_WORDS = 8
# Aligned words compared at once.
_ALIGNED_WORDS = 1 << 20
# Benchmark items searched for in one pass over the texts.
BLOCK_ITEMS = 50_000
_FILTER_BITS = 1 << 22


def seed_hashes(words: Words, seed: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the masked spans that lie inside one text, and the word each starts at."""
    span = len(seed)
    firsts = np.arange(max(len(words.hashes) - span + 1, 0))
    owners = words.owners()
    firsts = firsts[owners[firsts] == owners[firsts + span - 1]]
    total = np.full(len(words.hashes), len(seed), dtype=np.uint64)[: max(len(words.hashes) - span + 1, 0)]
    for at in (i for i, read in enumerate(seed) if read == "1"):
        total = (total ^ words.hashes[at : at + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return mix(total[firsts]), firsts


class BenchmarkIndex:
    """Seed hashes and words of a block of benchmark items."""

    def __init__(self, item_ids: list[int], texts: list[str | None]):
        self.item_ids = item_ids
        self.words: list[np.ndarray] = []
        hashes, items, firsts = [[] for _ in SEEDS], [[] for _ in SEEDS], [[] for _ in SEEDS]
        for words in split_words(pa.array(texts, pa.string()), plain=True):
            owners = words.owners()
            for i in range(len(words)):
                self.words.append(words.hashes[words.bounds[i] : words.bounds[i + 1]])
            for k, seed in enumerate(SEEDS):
                found, at = seed_hashes(words, seed)
                hashes[k].append(found)
                items[k].append(words.first_row + owners[at])
                firsts[k].append(at - words.bounds[owners[at]])
        self.seeds = []
        for k in range(len(SEEDS)):
            keys = np.concatenate([*hashes[k], np.zeros(0, dtype=np.uint64)])
            order = np.argsort(keys, kind="stable")
            maybe = np.zeros(_FILTER_BITS, dtype=bool)
            maybe[keys & np.uint64(_FILTER_BITS - 1)] = True
            entries = [np.concatenate([*x[k], np.zeros(0, dtype=np.int64)])[order].astype(np.int64) for x in (items, firsts)]
            self.seeds.append((keys[order], *entries, np.packbits(maybe, bitorder="little")))
        self.flat = np.concatenate([*self.words, np.zeros(0, dtype=np.uint64)])
        self.bounds = np.concatenate(([0], np.cumsum([len(words) for words in self.words]))).astype(np.int64)
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}  # by length: sorted hashes and their items
        sizes = np.diff(self.bounds)
        for size in range(1, LEAST_ITEM_WORDS):
            items = np.flatnonzero(sizes == size)
            if len(items):
                keys = range_hashes(self.flat, self.bounds[items], self.bounds[items] + size)
                order = np.argsort(keys, kind="stable")
                self.short[size] = keys[order], items[order]

    def short_items(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, first word, words) of the first place of each short item in each text."""
        for size, (keys, items) in self.short.items():
            at = np.arange(max(len(words.hashes) - size + 1, 0))
            owners = words.owners()
            at = at[owners[at] == owners[at + size - 1]]
            hashes = range_hashes(words.hashes, at, at + size)
            known = keys[np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)] == hashes
            # The first place only: a phrase may fill a text.
            _, first = np.unique(np.stack([owners[at[known]].astype(np.uint64), hashes[known]]), axis=1, return_index=True)
            for place, key in zip(at[known][first].tolist(), hashes[known][first]):
                for item in items[np.searchsorted(keys, key, "left") : np.searchsorted(keys, key, "right")].tolist():
                    yield int(owners[place]), item, place - int(words.bounds[owners[place]]), size

    def candidates(self, words: Words) -> np.ndarray:
        """Distinct (text, item, shift) alignments that a seed hit suggests; shift is the text's word at item word 0."""
        found = [np.zeros(0, dtype=np.int64)]
        owners = words.owners()
        for seed, (keys, items, firsts, maybe) in zip(SEEDS, self.seeds):
            hashes, at = seed_hashes(words, seed)
            low = hashes & np.uint64(_FILTER_BITS - 1)
            passed = (maybe[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8)) & 1 == 1
            hashes, at = hashes[passed], at[passed]
            left, right = np.searchsorted(keys, hashes, "left"), np.searchsorted(keys, hashes, "right")
            counts = right - left
            entries = np.repeat(left - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
            at = np.repeat(at, counts)
            shifts = at - words.bounds[owners[at]] - firsts[entries]
            # As one number each, alignments are sorted much faster.
            found.append((owners[at] * len(self.words) + items[entries] << 32) + shifts + (1 << 31))
        both, shifts = np.divmod(np.unique(np.concatenate(found)), 1 << 32)
        return np.stack([*np.divmod(both, max(len(self.words), 1)), shifts - (1 << 31)], axis=1)

    def _agreeing(self, words: Words, found: np.ndarray) -> np.ndarray:
        """Of the candidate alignments ``found``, each with enough agreeing words in one window, all compared together."""
        texts, items, shifts = found.T
        sizes = np.diff(self.bounds)[items]
        first = np.maximum(0, -shifts)
        length = np.minimum(sizes, np.diff(words.bounds)[texts] - shifts) - first
        span = np.minimum(OVERLAP_WORDS, sizes)
        fits = (length >= span) & (sizes >= LEAST_ITEM_WORDS)
        found, first, length, span = found[fits], first[fits], length[fits], span[fits]
        good = np.zeros(len(found), dtype=bool)
        ends = np.cumsum(length)
        at = 0
        while at < len(found):
            last = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _ALIGNED_WORDS, "right")))
            texts, items, shifts = found[at:last].T
            sizes, own = length[at:last], np.repeat(np.arange(last - at), length[at:last])
            begins = np.cumsum(sizes) - sizes
            inside = np.arange(len(own)) - begins[own] + first[at:last][own]
            same = self.flat[self.bounds[items][own] + inside] == words.hashes[words.bounds[texts][own] + shifts[own] + inside]
            sums = np.append(0, np.cumsum(same))
            # Windows that begin at each aligned word and end within the alignment.
            starts = np.flatnonzero(np.arange(len(own)) + span[at:last][own] <= (begins + sizes)[own])
            spans = span[at:last][own[starts]]
            good[at + own[starts[sums[starts + spans] - sums[starts] >= LEAST_AGREEMENT * spans]]] = True
            at = last
        return found[good]

    def overlaps(self, words: Words) -> dict[int, dict[int, tuple[int, int, int]]]:
        """For each text with overlaps: item -> (first word in the text, words, agreeing words) of the best one."""
        result: dict[int, dict[int, tuple[int, int, int]]] = {}
        for text, item, shift in self._agreeing(words, self.candidates(words)).tolist():
            passage = self.words[item]
            own = words.hashes[words.bounds[text] : words.bounds[text + 1]]
            span = min(OVERLAP_WORDS, len(passage))
            first, last = max(0, -shift), min(len(passage), len(own) - shift)
            sums = np.append(0, np.cumsum(passage[first:last] == own[first + shift : last + shift]))
            good = np.flatnonzero(sums[span:] - sums[:-span] >= LEAST_AGREEMENT * span)
            a, b = good[0], good[-1] + span
            best = (int(first + shift + a), int(b - a), int(sums[b] - sums[a]))
            held = result.setdefault(text, {})
            if item not in held or held[item][2] < best[2]:
                held[item] = best
        for text, item, first, size in self.short_items(words):
            result.setdefault(text, {})[item] = (first, size, size)
        return result


_OVERLAP = pa.struct([("item_id", pa.int64()), ("start_word", pa.int64()), ("n_words", pa.int64()), ("n_matched", pa.int64())])


def benchmark_overlaps(text: Column, benchmark: DataFrame) -> Column:
    """An array of the ``benchmark`` items (item_id, text) that each text holds a passage of.

    Each entry has the item_id, the first word of the overlap in the text, its length
    and how many words agree. Null and empty texts, on either side, overlap nothing.
    Items of under eight words are found where all their words agree. Repeated items are
    each reported. Every task holds the whole benchmark, some 100 bytes a word, so this is
    for benchmarks of up to a few million words; texts may be of any length and number.
    """
    rows = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator()
    context, found = benchmark.sparkSession.sparkContext, []
    while block := list(islice(rows, BLOCK_ITEMS)):
        index = context.broadcast(BenchmarkIndex([row[0] for row in block], [row[1] for row in block]))
        found.append(_search(index)(text))
    kind = "array<struct<item_id: long, start_word: long, n_words: long, n_matched: long>>"
    return F.concat(*found) if found else F.array().cast(kind)


def _search(index):  # index: broadcast BenchmarkIndex
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows: list[list[dict]] = [[] for _ in range(len(texts))]
            for words in split_words(texts, plain=True):
                for text, items in index.value.overlaps(words).items():
                    rows[words.first_row + text] = [
                        {"item_id": index.value.item_ids[item], "start_word": a, "n_words": n, "n_matched": same}
                        for item, (a, n, same) in sorted(items.items())
                    ]
            yield pa.array(rows, pa.list_(_OVERLAP))

    return F.arrow_udf(search, "array<struct<item_id: long, start_word: long, n_words: long, n_matched: long>>")


def run_benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the items and places."""
    docs = spark.read.parquet(table(data_dir, "documents"))
    benchmark = spark.read.parquet(table(data_dir, "benchmark"))
    found = docs.select("doc_id", F.explode(benchmark_overlaps(F.col("text"), benchmark)).alias("overlap"))
    return found.select("doc_id", "overlap.*")
