"""Pairwise Pearson correlations across many columns with missing values.

MLlib's correlation matrix does not support pairwise deletion of nulls, and over a hundred SQL aggregates
generate code too large for the JIT compiler. Each task therefore reduces its rows to centred moments,
which can be merged without the catastrophic cancellation that affects raw sums of squares.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barcast.operators.batches import as_matrix
from barcast.runtime.literals import create_local_df

# The row count, both means, and the centred sums of squares and cross-products.
MOMENTS = ("n", "mean_a", "mean_b", "aa", "bb", "ab")


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column pair's correlation over rows where both are present; null if either is constant."""
    partial_moments = df.select(*columns).mapInArrow(
        _task_moments, f"pair long, {' double, '.join(MOMENTS)} double"
    )
    pair_window = "OVER (PARTITION BY pair)"
    mean_offsets = (f"mean_{x} - first(mean_{x}) {pair_window} AS {x}" for x in "ab")
    merged_moments = (
        partial_moments.filter("n > 0")
        .selectExpr("*", *mean_offsets)
        .groupBy("pair")
        .agg(
            expr("bigint(sum(n)) AS pair_rows"),
            *(
                expr(
                    f"sum({x}{y} + n * {x} * {y}) - sum(n * {x}) * sum(n * {y}) / sum(n) AS {x}{y}"
                )
                for x, y in ("aa", "bb", "ab")
            ),
        )
        .selectExpr("*", "try_divide(ab, sqrt(aa) * sqrt(bb)) AS ratio")
    )
    pairs = [
        (pair_idx, *names) for pair_idx, names in enumerate(combinations(columns, 2))
    ]
    pair_lookup = create_local_df(
        df.sparkSession, pairs, "pair long, name_a string, name_b string"
    )
    return pair_lookup.join(merged_moments, "pair", "left").selectExpr(
        "name_a",
        "name_b",
        "zeroifnull(pair_rows) AS pair_rows",
        "if(abs(ratio) > 1, signum(ratio), ratio) AS correlation",
    )


def _task_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batch_moments = [
        [_compute_moments(a, b) for a, b in combinations(as_matrix(batch.columns).T, 2)]
        for batch in batches
    ]
    if batch_moments:
        moments_by_pair = np.array(batch_moments).transpose(1, 2, 0)
        pooled = np.array(
            [_compute_moments(a, b, n) for n, a, b, *_ in moments_by_pair]
        )
        pooled[:, 3:] += moments_by_pair[:, 3:].sum(axis=2)
        yield pa.record_batch([np.arange(len(pooled)), *pooled.T], ["pair", *MOMENTS])


def _compute_moments(
    a: np.ndarray, b: np.ndarray, weights: np.ndarray | None = None
) -> list[float]:
    """Compute ``MOMENTS`` over points where neither value is NaN. Constant input has exactly zero variance."""
    valid_mask = ~(np.isnan(a) | np.isnan(b))
    if not valid_mask.any():
        return [0.0, np.nan, np.nan, 0.0, 0.0, 0.0]
    a, b = a[valid_mask], b[valid_mask]
    weights = np.ones(len(a)) if weights is None else weights[valid_mask]
    count = weights.sum()
    mean_a, mean_b = (x[0] + weights @ (x - x[0]) / count for x in (a, b))
    a, b = a - mean_a, b - mean_b
    return [
        count,
        mean_a,
        mean_b,
        weights @ (a * a),
        weights @ (b * b),
        weights @ (a * b),
    ]
