"""From raw documents to packed training sequences.

Stages, in order: quality rules drop bad texts, near-duplicate groups keep one text
each, texts with benchmark passages go, personal data is redacted, and what remains is
tokenised and packed. Every stage's result is written as Parquet in the shared
checkpoint folder before the next one reads it, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlens.config import table
from floodlens.llm.decontamination import benchmark_overlaps
from floodlens.llm.packing import pack_documents
from floodlens.llm.personal_data import fit_candidates, redacted
from floodlens.llm.quality_rules import judge_quality
from floodlens.llm.simhash import near_duplicate_groups
from floodlens.llm.storage import store
from floodlens.llm.tokens import default_vocabulary


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; a null or empty text is one of them."""
    judged = judge_quality(docs.select(F.struct("*").alias("doc"), "text"))
    return judged.where("quality.kept").select("doc.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Documents without an id come last, and a hash of the text decides between equal ids,
    so every group keeps a document whatever the ids are.
    """
    no_id, doc_id = F.col("doc_id").isNull(), F.coalesce(F.col("doc_id").cast("long"), F.lit(0))
    key = F.struct(no_id.alias("no_id"), doc_id.alias("doc_id"), F.xxhash64("text").alias("text_hash"))
    keyed = docs.select(F.struct("*").alias("doc"), key.alias("doc_id"), "text")
    groups = near_duplicate_groups(keyed, shingle_words=3, max_bits=2)
    kept = store(groups.where("doc_id = component_id").select("doc_id").distinct(), "kept-documents")
    return keyed.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("doc.*")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the ``benchmark`` table."""
    benchmark = spark.read.parquet(table(sf_dir, "benchmark"))
    return docs.where(F.size(benchmark_overlaps(F.col("text"), benchmark)) == 0)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind and update the character count."""
    changed = docs.withColumn("text", redacted(F.col("text"), fit_candidates(docs.select("text"))))
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed


def pack_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and pack them into sequences of 1,024 tokens."""
    return pack_documents(docs, default_vocabulary(), capacity=1024)


STAGES = [
    ("quality_rules", keep_good_texts),
    ("near_duplicates", keep_one_per_group),
    ("benchmark_decontamination", drop_benchmark_texts),
    ("personal_data", redact_personal_data),
    ("packing", pack_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces."""
    docs = spark.read.parquet(table(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
