"""Near-duplicate groups by SimHash fingerprints within a few differing bits.

Every text gets a 64-bit fingerprint of its word shingles. Fingerprints that differ
in at most ``max_bits`` bits are linked, and linked texts form groups. The search
follows the generalised pigeonhole principle: bits that tend to agree are put in the
same partition, each partition gets its own threshold, and thresholds that sum to
``max_bits - partitions + 1`` cannot miss a link. Dynamic programming picks them
from the candidate counts that the whole table's partition values predict.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floodlens.config import table
from floodlens.llm.components import connected_components
from floodlens.llm.storage import store

BITS = 64
# Buckets up to this size are compared pair by pair; larger ones through shared neighbours.
PAIRED_BUCKET = 64


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text: a bit is set if over half the shingles' XXH64 values have it.

    A-Z are folded to lower case. A text with fewer words than a shingle is one
    shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends)], dtype="<u8")
    set_bits = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and fingerprint (as a signed 64-bit integer) of every text.

    A ``doc_id`` that is a struct stays one; any other becomes a long integer.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                values = np.array([fingerprint(text, shingle_words) for text in part[1].to_pylist()], dtype=np.uint64)
                yield pa.RecordBatch.from_arrays([part[0], pa.array(values.view(np.int64))], names=["doc_id", "print"])

    kind = docs.schema["doc_id"].dataType
    kind = kind if isinstance(kind, T.StructType) else T.LongType()
    texts = docs.select(F.col("doc_id").cast(kind), F.col("text").cast("string"))
    return texts.mapInArrow(compute, T.StructType().add("doc_id", kind).add("print", T.LongType()))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >= 1 << (BITS - 1) else mask


def bit_agreement(prints: DataFrame) -> np.ndarray:
    """Absolute correlation of every two fingerprint bits over the whole table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch[0].to_numpy().view(np.uint8).reshape(-1, 8)
            for at in range(0, len(values), 1 << 16):
                bits = np.unpackbits(values[at : at + (1 << 16)], axis=1, bitorder="little").astype(np.float32)
                both += bits.T @ bits
        i, j = np.triu_indices(BITS)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(both[i, j])], names=["i", "j", "n"])

    total = prints.count()
    both = np.zeros((BITS, BITS))
    for i, j, n in prints.select("print").mapInArrow(count, "i long, j long, n double").groupBy("i", "j").sum("n").collect():
        both[i, j] = both[j, i] = n
    share = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    return np.abs((both / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread))


def group_bits(agreement: np.ndarray, partitions: int) -> list[int]:
    """Masks of equally large bit groups, each grown from its most correlated bits."""
    free, masks = set(range(BITS)), []
    for k in range(partitions):
        size = (BITS - k) // partitions + (1 if (BITS - k) % partitions else 0)
        size = min(size, len(free)) if k < partitions - 1 else len(free)
        group: list[int] = []
        while len(group) < size:
            best = max(sorted(free), key=lambda bit: agreement[bit, group].sum() if group else agreement[bit, sorted(free)].sum())
            group.append(best)
            free.remove(best)
        masks.append(sum(1 << bit for bit in group))
    return masks


def allocate_thresholds(costs: list[list[float]], max_bits: int) -> tuple[float, list[int]]:
    """Cheapest thresholds (-1 skips a partition) that sum to ``max_bits - len(costs) + 1``.

    ``costs[i][t]`` is the estimated work of partition i at threshold t.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (total, chosen) in best.items():
            for t in range(-1, max_bits - used + 1):
                option = (total + (cost[t] if t >= 0 else 0.0), [*chosen, t])
                if used + t + 1 not in step or option < step[used + t + 1]:
                    step[used + t + 1] = option
        best = step
    return best[max_bits + 1]


def plan_partitions(prints: DataFrame, max_bits: int) -> list[tuple[int, int]]:
    """The (bit mask, threshold) pairs that find every link at the least estimated work."""
    agreement, total = bit_agreement(prints), prints.count()
    layouts = [group_bits(agreement, parts) for parts in range(1, max_bits + 2)]
    masks = sorted({mask for layout in layouts for mask in layout})
    values = prints.select(
        F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("v")) for k, m in enumerate(masks)])).alias("x")
    )
    sizes = values.groupBy("x.k", "x.v").count()
    pairs = {masks[row.k]: row.n for row in sizes.groupBy("k").agg(F.sum(F.expr("double(count) * count")).alias("n")).collect()}
    plans = []
    for layout in layouts:
        costs = []
        for mask in layout:
            ball = [sum(comb(mask.bit_count(), k) for k in range(t + 1)) for t in range(max_bits + 1)]
            costs.append([size * (total + pairs.get(mask, 0.0)) for size in ball])
        work, thresholds = allocate_thresholds(costs, max_bits)
        plans.append((work, [(mask, t) for mask, t in zip(layout, thresholds) if t >= 0]))
    return min(plans)[1]


def _flips(mask: int, most: int) -> list[int]:
    """Every choice of up to ``most`` bits of ``mask``, as masks."""
    bits = [1 << i for i in range(BITS) if mask >> i & 1]
    return [sum(chosen) for k in range(most + 1) for chosen in combinations(bits, k)]


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``max_bits`` apart.

    Buckets of a partition value hold the candidates. Small buckets give verified
    pairs. In a large one, each fingerprint names the values within ``max_bits / 2``
    flips: two fingerprints share such a neighbour exactly if they are close enough,
    and a neighbour has few members by geometry, so no bucket is compared all to all.
    """
    keys = []
    for mask, threshold in plan_partitions(prints, max_bits):
        for flip in _flips(mask, threshold):
            key = F.col("print").bitwiseAND(F.lit(_signed(mask))).bitwiseXOR(F.lit(_signed(flip)))
            keys.append(F.struct(F.lit(_signed(mask)).alias("part"), key.alias("key"), F.lit(flip == 0).alias("home")))
    probes = prints.select("print", F.explode(F.array(*keys)).alias("x")).select("x.*", "print")
    sizes = probes.groupBy("part", "key").agg(F.count("*").alias("size")).where("size > 1")
    shared = store(probes.join(sizes, ["part", "key"]), "probes")
    small = shared.where(F.col("size") <= PAIRED_BUCKET)
    a, b = small.where("home").alias("a"), small.alias("b")
    near = F.bit_count(F.col("a.print").bitwiseXOR(F.col("b.print"))) <= max_bits
    pairs = a.join(b, (F.col("a.part") == F.col("b.part")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.print") != F.col("b.print")) & near)
    neighbours = F.array(*[F.col("print").bitwiseXOR(F.lit(_signed(flip))) for flip in _flips((1 << BITS) - 1, max_bits // 2)])
    crowded = shared.where(F.col("size") > PAIRED_BUCKET).select("print").distinct()
    around = crowded.select("print", F.explode(neighbours).alias("near")).groupBy("near").agg(F.collect_set("print").alias("members"))
    stars = around.where(F.size("members") > 1).select(F.explode("members").alias("a"), F.array_min("members").alias("b"))
    return pairs.select(F.col("a.print").alias("a"), F.col("b.print").alias("b")).union(stars.where("a <> b"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group every text of ``docs`` (doc_id, text) with all texts reachable over close fingerprints.

    Returns one row per input row: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id in the group. ``max_bits`` must be even. Null
    and empty texts have fingerprint 0 and are linked like any other. Repeated rows
    stay repeated. A null doc_id stays null and never names a group that has ids. A
    doc_id may also be a struct, which is ordered field by field. An empty table gives no
    rows; other columns are ignored.
    """
    if max_bits % 2 or not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be 0, 2 or 4")
    prints = store(fingerprints(docs, shingle_words), "fingerprints")
    distinct = store(prints.groupBy("print").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "print")
    rooted = distinct.join(roots, "print", "left").select("print", "first_doc", F.coalesce("root", "print").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    groups = store(rooted.join(named, "root").select("print", "component_id"), "groups")
    return prints.join(groups, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def run_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(table(data_dir, "documents")))
