"""Labelled documents for the classifiers and the calibrated rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, expr, md5, xxhash64

from barcast.llm.tables import checkpoint_table


@dataclass(frozen=True)
class Holdout:
    """Deterministic holdout split of the documents where ``crc32(str(doc_id)) % folds == remainder``."""

    folds: int
    remainder: int

    def contains(self) -> Column:
        return (
            crc32(col("doc_id").cast("string").cast("binary")) % self.folds
            == self.remainder
        )


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``. Nulls and other values are dropped; conflicts resolve to 1."""
    valid_labels = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .dropna()
        .filter("label IN (0, 1)")
    )
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` distinct labelled texts, with columns ``draw``, ``label`` and ``text``.

    ``draw`` is a hash of the id. Taking the lowest hashes makes the sample independent of row order
    and cluster configuration. Only the sampled ids are broadcast, so unsampled texts are never shuffled.
    """
    doc_labels = binary_labels(labels, label_col).join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    hashed = checkpoint_table(
        doc_labels.withColumn("draw", xxhash64("doc_id")), "labels"
    )
    # Pre-filter to limit the input of the task that merges every partition's lowest hashes.
    oversample_fraction = (2 * max_examples + 100) / max(hashed.count(), 1)
    sampled = (
        hashed.filter(col("draw") / 2.0**64 + 0.5 <= oversample_fraction)
        .orderBy("draw")
        .limit(max_examples)
    )
    texts = docs.selectExpr("doc_id", "coalesce(text, '') AS text").join(
        broadcast(sampled), "doc_id"
    )
    deduplicated = texts.groupBy(md5("text")).agg(
        expr("min_by(struct(draw, label, text), draw) AS example")
    )
    return checkpoint_table(deduplicated.select("example.*"), "examples")
