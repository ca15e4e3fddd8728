"""Permutation feature importance: the increase in loss when one feature is permuted across rows."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, expr, lit, pmod, xxhash64

from barcast.models.ensemble import Ensemble
from barcast.models.scoring import to_feature_matrix
from barcast.models.stopping import log_losses
from barcast.schemas import BAR_KEY, FEATURES

ROWS_PER_BUCKET = 2048


def loss_when_shuffled(
    df: DataFrame, model: Ensemble, repeats: int = 2, seed: int = 42
) -> DataFrame:
    """Return each feature's split count, row count, baseline mean log loss and expected increase when permuted.

    A hash of the bar key assigns rows to small, randomly ordered buckets, and each row takes the value
    of a neighbouring row. The source row is thus a uniform draw from all other rows, as in a full-table
    permutation, without a global sort and regardless of input order or partitioning.
    """
    row_count = df.count()

    def compute_bucket_losses(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("draw")
        features = to_feature_matrix(bucket)
        labels = bucket["label"].to_numpy()
        base_loss = log_losses(model.scores(features), labels).sum()
        shifts = range(1, min(repeats + 1, len(bucket)))
        loss_increases = np.zeros(len(FEATURES))
        for slot in np.unique(model.slot[model.slot >= 0]):
            permuted = features.copy(order="K")
            for shift in shifts:
                permuted[:, slot] = np.roll(features[:, slot], shift)
                loss_increases[slot] += (
                    log_losses(model.scores(permuted), labels).sum() - base_loss
                ) / len(shifts)
        return pa.table(
            {
                "feature": list(FEATURES),
                "loss": np.full(len(FEATURES), base_loss),
                "rise": loss_increases,
            }
        )

    hashed_df = df.select(
        *FEATURES, "label", xxhash64(lit(seed), *BAR_KEY).alias("draw")
    )
    buckets = hashed_df.withColumn(
        "deck", pmod("draw", max(1, ceil(row_count / ROWS_PER_BUCKET)))
    ).groupBy("deck")
    split_counts = create_map(
        *(lit(item) for entry in model.split_counts().items() for item in entry)
    )
    # In a true permutation, a row keeps its own value with probability 1 / row_count.
    moved_fraction = 1 - 1 / max(row_count, 1)
    return (
        buckets.applyInArrow(
            compute_bucket_losses, "feature string, loss double, rise double"
        )
        .groupBy("feature")
        .agg(
            split_counts[col("feature")].cast("long").alias("splits"),
            lit(row_count).cast("long").alias("test_rows"),
            (_stable_sum("loss") / row_count).alias("base_loss"),
            (_stable_sum("rise") * moved_fraction / row_count).alias("loss_increase"),
        )
    )


def _stable_sum(col_name: str) -> Column:
    """Sum a column as decimals so the result does not depend on task completion order."""
    return expr(f"double(sum(cast({col_name} AS decimal(38, 18))))")
