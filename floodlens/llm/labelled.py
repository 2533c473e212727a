"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold number from the document id."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, usable: Column, most: int) -> DataFrame:
    """Up to ``most`` rows (doc_id, text, label) of ``docs`` whose ``labels`` row is ``usable``.

    The rows are those with the smallest hash of their id, so the sample neither
    depends on partitions nor follows the table's order.
    """
    rows = labels.where(usable & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    rows = rows.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
    chosen = rows.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # At most ``most`` pairs of numbers.
    return texts.join(F.broadcast(chosen), "doc_id")
