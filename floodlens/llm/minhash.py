"""Near-duplicate documents by the similarity of their word-shingle sets.

Every distinct shingle set gets a MinHash signature. Sets that agree on a whole band of
it share a bucket and are candidates. Candidates are verified in two steps: signatures
are compared batch by batch, and a pair is dropped as soon as the posterior probability
that it is similar enough falls below a chosen miss probability; the survivors' full
shingle sets are then compared exactly.

Only groups are wanted, so a bucket need not be compared all to all:

1. Each member is compared with the bucket's leader, the member with most company.
2. In small buckets, members that are still in different groups are compared.
3. In large ones, two similar sets that the leader did not bring together either share a
   rare shingle that the leader lacks, or are so much smaller than it that their sizes tell.
   Only such pairs are compared, so none is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlens.config import table
from floodlens.llm.components import connected_components
from floodlens.llm.storage import store
from floodlens.llm.words import mix, range_hashes, split_words

# 32 bands of 5 values: two sets of similarity 0.8 share no band with a probability of 3 in a million.
BANDS, BAND_ROWS = 32, 5
# Signature values compared before the next look at the posterior.
BATCH_VALUES = 16
# Buckets up to this size are compared pair by pair.
PAIRED_BUCKET = 64


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text, with A-Z folded to lower case.

    A text with fewer words than a shingle is one shingle; a text without words has none.
    """
    for part in split_words(pc.ascii_lower(texts)):
        bounds = part.bounds
        counts = np.diff(bounds)
        windows = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
        firsts = np.concatenate(([0], np.cumsum(windows)))
        starts = np.arange(firsts[-1]) - np.repeat(firsts[:-1] - bounds[:-1], windows)
        hashes = range_hashes(part.hashes, starts, np.minimum(starts + words, np.repeat(bounds[1:], windows)))
        for first, last in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
            found = hashes[first:last]
            found.sort()
            yield found[np.append(True, found[1:] != found[:-1])] if len(found) else found


def set_key(shingles: np.ndarray) -> bytes:
    """A 128-bit name of a set."""
    sums = [int(mix(shingles ^ np.uint64(salt)).sum(dtype=np.uint64)) for salt in (0x5BD1E995, 0x1B873593)]
    return b"".join(total.to_bytes(8, "little") for total in sums)


def _multipliers(n: int) -> tuple[np.ndarray, np.ndarray]:
    values = mix(np.arange(1, 2 * n + 1, dtype=np.uint64)).astype(np.uint32)
    return values[:n] | np.uint32(1), values[n:]


def signature(shingles: np.ndarray, values: int = BANDS * BAND_ROWS) -> np.ndarray:
    """MinHash values of a set that isn't empty."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    factors, offsets = _multipliers(values)
    least = np.full(values, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(short), 1 << 14):
        hashed = short[at : at + (1 << 14), None] * factors + offsets
        least = np.minimum(least, hashed.min(axis=0))
    return least


def least_matches(percent: int, miss: float, values: int = BANDS * BAND_ROWS) -> list[tuple[int, int]]:
    """After how many values, how many must agree for a pair to stay a candidate.

    With a uniform prior the similarity's posterior is a beta distribution; below the given
    number, its mass from ``percent`` on is less than ``miss``.
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    rules = []
    for seen in range(BATCH_VALUES, values + 1, BATCH_VALUES):
        for matches in range(seen + 1):
            log_density = matches * np.log(s) + (seen - matches) * np.log1p(-s)
            density = np.exp(log_density - log_density.max())
            if density[s >= percent / 100].sum() >= miss * density.sum():
                break
        rules.append((seen, matches))
    return rules


def _similar(common: Column | int, a: Column | int, b: Column | int, percent: int):
    """Whether sets of sizes a and b with so many common members reach the similarity."""
    return (100 + percent) * common >= percent * (a + b)


def _size_class(n: Column) -> Column:
    """Sizes that differ by about two percent share a class."""
    return F.floor(F.log(n.cast("double")) * 50)


def describe_sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, the set's key, and its signature (null for an empty set)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                rows = [
                    (len(found), set_key(found), signature(found).tobytes() if len(found) else None)
                    for found in shingle_sets(part[1], words)
                ]
                sizes, keys, prints = zip(*rows)
                arrays = [part[0], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(prints, pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_shingles", "key", "signature"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(describe, "doc_id long, n_shingles long, key binary, signature binary")


class _Search:
    """Links between the distinct shingle sets of ``docs``, and what finding them needs."""

    def __init__(self, docs: DataFrame, sets: DataFrame, words: int, percent: int, miss: float):
        self.words, self.percent, self.miss = words, percent, miss
        self.docs, self.sets = docs, sets
        self.members = sets

    def first_buckets(self) -> DataFrame:
        """Bucket of each band of each set."""

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                prints = np.frombuffer(b"".join(batch[1].to_pylist()), dtype=np.uint32).reshape(-1, BANDS, BAND_ROWS)
                keys = np.full(prints.shape[:2], 1, dtype=np.uint64) * np.arange(1, BANDS + 1, dtype=np.uint64)
                for row in range(BAND_ROWS):
                    keys = mix(keys ^ prints[:, :, row]) + np.uint64(row)
                nodes = np.repeat(batch[0].to_numpy(), BANDS)
                yield pa.RecordBatch.from_arrays([pa.array(keys.reshape(-1).view(np.int64)), pa.array(nodes)], names=["bucket", "node"])

        return self.sets.select("node", "signature").mapInArrow(cut, "bucket long, node long")

    def keep_texts(self, nodes: DataFrame) -> None:
        """Store size, signature and one text of each of ``nodes``; later steps read only these."""
        words = self.words

        def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Rows may share a doc_id, so a text must have the set that it stands for.
            for batch in batches:
                keys = (set_key(found) for found in shingle_sets(batch["text"], words))
                same = [key == wanted for key, wanted in zip(keys, batch["key"].to_pylist())]
                yield batch.select(["node", "text"]).filter(pa.array(same, pa.bool_()))

        wanted = self.sets.join(nodes, "node", "left_semi").select("node", "key", "first_doc")
        texts = self.docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        found = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("first_doc"))).select("node", "key", "text")
        one_each = found.mapInArrow(check, "node long, text string").groupBy("node").agg(F.first("text").alias("text"))
        self.members = store(self.sets.select("node", "n", "signature").join(one_each, "node"), "set-texts")

    def _with_both(self, pairs: DataFrame, column: str) -> DataFrame:
        a = self.members.select(F.col("node").alias("a"), F.col(column).alias(f"{column}_a"))
        b = self.members.select(F.col("node").alias("b"), F.col(column).alias(f"{column}_b"))
        return pairs.select("a", "b").join(a, "a").join(b, "b")

    def _compared(self, pairs: DataFrame, outside: bool) -> DataFrame:
        """Sizes and number of common shingles of each pair; with ``outside``, also those of a that b lacks."""
        words = self.words

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                # Sets of a large group meet in many pairs, but are made once a batch.
                sides = []
                for name in ("text_a", "text_b"):
                    texts = batch[name].dictionary_encode()
                    sets = list(shingle_sets(texts.dictionary, words))
                    sides.append([sets[k] for k in texts.indices.to_pylist()])
                rows = []
                for a, b in zip(*sides):
                    shared = b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a
                    rows.append((len(a), len(b), int(shared.sum()), a[~shared].view(np.int64) if outside else None))
                sizes_a, sizes_b, common, rest = zip(*rows) if rows else [[]] * 4
                columns = [pa.array(column, pa.int64()) for column in (sizes_a, sizes_b, common)]
                columns.append(pa.array(rest, pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], *columns], names=["a", "b", "n_a", "n_b", "common", "rest"])

        schema = "a long, b long, n_a long, n_b long, common long, rest array<long>"
        return self._with_both(pairs, "text").mapInArrow(compare, schema)

    def verified(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that are similar enough."""
        rules = least_matches(self.percent, self.miss)

        def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                a, b = (np.frombuffer(b"".join(batch[name].to_pylist()), dtype=np.uint32) for name in ("signature_a", "signature_b"))
                a, b = a.reshape(batch.num_rows, -1), b.reshape(batch.num_rows, -1)
                left, matches, seen = np.arange(batch.num_rows), np.zeros(batch.num_rows, dtype=np.int64), 0
                for values, least in rules:
                    matches[left] += (a[left, seen:values] == b[left, seen:values]).sum(axis=1)
                    left, seen = left[matches[left] >= least], values
                yield batch.select(["a", "b"]).take(pa.array(left))

        likely = self._with_both(pairs, "signature").mapInArrow(prune, "a long, b long")
        exact = self._compared(likely, outside=False)
        return exact.where(_similar(F.col("common"), F.col("n_a"), F.col("n_b"), self.percent)).select("a", "b")

    def large_bucket_pairs(self, mixed: DataFrame) -> DataFrame:
        """Candidates of large buckets that their leaders did not bring together.

        Buckets with the same leader are taken together. The leader's shingles and those that over
        half of its followers hold make the core. Let c be the number of core shingles in a
        set. Two similar sets without a common shingle outside the core have at least as many in
        common as their sizes ask for, so c reaches that number for both; such pairs are found by
        size. All others share a shingle outside the core. Each set knows how many it must share
        there with a partner of a given size, so it can leave out all but one of that many, and
        leaves out its most frequent ones.
        """
        percent = self.percent
        held = mixed.select(F.col("node").alias("a"), F.col("leader").alias("b"), "root").distinct()
        compared = self._compared(held.where("a <> b"), outside=True).join(held, ["a", "b"])
        compared = store(compared.withColumnsRenamed({"a": "node", "b": "leader", "n_a": "n"}), "beside-leaders")
        followers = compared.groupBy("leader").agg(F.count("*").alias("followers"))
        holders = compared.select("leader", F.explode("rest").alias("shingle")).groupBy("leader", "shingle").agg(F.count("*").alias("holders"))
        holders = holders.where("holders > 1").join(followers, "leader").withColumn("core", F.col("holders") * 2 > F.col("followers"))
        shingles = compared.select("leader", "node", F.explode("rest").alias("shingle")).join(holders, ["leader", "shingle"])
        ranked = shingles.groupBy("leader", "node").agg(
            F.count_if("core").alias("in_core"),
            F.sort_array(F.collect_list(F.when(~F.col("core"), F.struct("holders", "shingle")))).alias("rarest"),
        )
        c = F.col("common") + F.coalesce("in_core", F.lit(0))
        sets = compared.join(ranked, ["leader", "node"], "left").select(
            "node", "leader", "root", "n", "rarest", c.alias("common"),
            _similar(F.col("common"), F.col("n"), F.col("n_b"), percent).alias("linked"),
            F.ceil(F.col("n") * percent / 100).alias("least"), F.floor((100 + percent) * c / percent - F.col("n")).alias("most"),
        )
        sets = store(sets, "core-shares", compact=True)

        inside = sets.drop("rarest", "common").where("most >= least")
        x = inside.where("not linked").withColumn("class", F.explode(F.sequence(_size_class(F.col("least")), _size_class(F.col("most"))))).alias("x")
        y = inside.withColumn("class", _size_class(F.col("n"))).alias("y")
        fits = (F.col("x.leader") == F.col("y.leader")) & (F.col("x.class") == F.col("y.class")) & (F.col("x.root") != F.col("y.root"))
        fits &= (F.col("y.n") <= F.col("x.most")) & (F.col("x.n") <= F.col("y.most"))
        by_size = x.join(y, fits).select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))

        own, other = _size_class(F.col("n")), F.col("other")
        smallest = F.greatest(F.col("least"), F.floor(F.exp(other / 50.0)))
        needed = F.greatest(F.lit(1), F.ceil(percent * (F.col("n") + smallest) / (100 + percent)) - F.col("common"))
        # Shingles that nobody else holds are the rarest, so they come off first.
        chosen = F.greatest(F.lit(0), F.size("rarest") - needed + 1).cast("int")
        partners = sets.select("leader", _size_class(F.col("n")).alias("other")).distinct()
        near = other.between(_size_class(F.col("least")), _size_class(F.floor(F.col("n") * 100 / percent)))
        keyed = sets.where(F.size("rarest") > 0).join(partners, "leader").where(near).select(
            "node", "root", "leader", F.least(own, other).alias("low"), F.greatest(own, other).alias("high"),
            F.explode(F.slice("rarest", F.lit(1), chosen)).alias("s"),
        )
        by_shingle = keyed.select(F.xxhash64("leader", "low", "high", "s.shingle").alias("bucket"), "node", "root").distinct()
        return by_size.union(pairs_apart(store(by_shingle, "shingle-buckets", compact=True))).distinct()


def pairs_apart(members: DataFrame) -> DataFrame:
    """Pairs of nodes that share a bucket but not a root."""
    several = members.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    rest = members.join(several, "bucket", "left_semi").select("bucket", "node", "root")
    a, b = rest.alias("a"), rest.alias("b")
    apart = (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.node") < F.col("b.node")) & (F.col("a.root") != F.col("b.root"))
    return a.join(b, apart).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def similar_set_groups(docs: DataFrame, sets: DataFrame, words: int, percent: int, miss: float) -> DataFrame:
    """Map each of ``sets`` that has similar ones to its group: (node, root); the others may be left out."""
    search = _Search(docs, sets, words, percent, miss)
    members = store(search.first_buckets(), "buckets")
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = store(members.join(sizes, "bucket"), "shared-buckets", compact=True)
    search.keep_texts(shared.select("node").distinct())
    company = shared.groupBy("node").agg(F.sum("size").alias("company"))
    leaders = shared.join(company, "node").groupBy("bucket").agg(F.max(F.struct("company", "node")).alias("top"))
    led = store(shared.join(leaders.select("bucket", F.col("top.node").alias("leader")), "bucket"), "led-buckets", compact=True)
    stars = led.where("node <> leader").select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()
    links = store(search.verified(stars), "similar-sets")
    # Sets linked to one leader are in one group. Leaders have more company than what they lead, so steps go upwards.
    to = links.join(company, links.b == company.node).groupBy("a").agg(F.max(F.struct("company", "b")).alias("top"))
    to = store(to.select("a", F.col("top.b").alias("b")), "leaders-of-sets", compact=True)
    above = to.select(F.col("a").alias("b"), F.col("b").alias("over"))
    roots = to.join(above, "b", "left").select(F.col("a").alias("node"), F.coalesce("over", "b").alias("root"))
    rooted = led.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    several = rooted.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    mixed = store(rooted.join(several, "bucket", "left_semi"), "mixed-buckets", compact=True)
    small = pairs_apart(mixed.where(f"size <= {PAIRED_BUCKET} and node <> leader"))
    large = search.large_bucket_pairs(mixed.where(f"size > {PAIRED_BUCKET}"))
    more = store(search.verified(small.union(large).distinct()), "similar-sets")
    return connected_components(links.union(more))


def similar_documents(
    docs: DataFrame, shingle_words: int = 2, percent: int = 80, miss_probability: float = 1e-5
) -> DataFrame:
    """Group every document of ``docs`` (doc_id, text) with all it reaches over similar shingle sets.

    Sets are similar if the common shingles are at least ``percent`` of all theirs. Returns one
    row per input row: doc_id, n_shingles, component_id (the smallest doc_id in the group) and
    kept (whether this is that document). Documents without words, null texts included, are
    alone. Repeated rows stay repeated and fall into one group. A null doc_id never names a group
    that has ids; where a group has none, all its rows are kept. Texts are taken whole, however
    long. Other columns are ignored; an empty table gives no rows.
    """
    described = store(describe_sets(docs, shingle_words), "described-documents")
    firsts = described.where("n_shingles > 0").groupBy("key").agg(
        F.min("doc_id").alias("first_doc"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature")
    )
    sets = store(firsts.withColumn("node", F.monotonically_increasing_id()), "distinct-sets", compact=True)
    roots = similar_set_groups(docs, sets, shingle_words, percent, miss_probability)
    rooted = sets.join(roots, "node", "left").select("key", "first_doc", F.coalesce("root", "node").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    groups = store(rooted.join(named, "root").select("key", "component_id"), "document-groups", compact=True)
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return described.join(groups, "key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def run_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of similar documents over the whole ``documents`` table."""
    return similar_documents(spark.read.parquet(table(data_dir, "documents")))
