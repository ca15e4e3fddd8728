"""Executor-side Arrow batch helpers for computations that are a poor fit for SQL expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_matrix(columns: Iterable[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Convert double columns to an array of shape (rows, columns), with nulls as NaN."""
    return np.stack([column.to_numpy(zero_copy_only=False) for column in columns]).T


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Sum the fixed-shape arrays that ``batch_fn`` returns per batch into one ``total`` per flat ``position``."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = sum(batch_fn(batch).astype(np.float64).ravel() for batch in batches)
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"position": np.arange(len(total)), "total": total})

    partial_sums = df.mapInArrow(compute_partial_sums, "position long, total double")
    return partial_sums.groupBy("position").agg(F.sum("total").alias("total"))


def sum_to_array(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Collect the result of ``sum_over_batches`` into a local array. Return zeros for empty input."""
    totals = np.zeros(shape)
    for position, total in (
        sum_over_batches(df, batch_fn).filter("total != 0").collect()
    ):
        totals.flat[position] = total
    return totals
