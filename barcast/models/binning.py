"""Feature binning: encode training rows as blocks with one byte per feature for fast repeated scans."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import chain
from math import ceil
from operator import or_
from sys import float_info
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from barcast.operators.batches import as_matrix
from barcast.runtime.concurrency import run_concurrently
from barcast.schemas import BAR_KEY

MAX_BINS = 256
MIN_EDGE_ROWS = 10_000

# Each tree level is a Spark job, so the task count is a multiple of the core count unless tasks would be too small.
MIN_ROWS_PER_TASK = 100_000
MAX_ROWS_PER_TASK = 4_000_000
ROWS_PER_BLOCK = 60_000

# A block of rows: bin indices as a (feature, row) array, targets, and margins from the trees fitted so far.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]


class RowSubset(NamedTuple):
    """A filter condition and the number of rows that match it."""

    condition: Column
    rows: int


def to_finite_features(features: Sequence[str]) -> list[Column]:
    """Clamp features to finite values. greatest() skips nulls, so a null becomes the lowest finite double."""
    return [
        expr(
            f"least(greatest({name}, {-float_info.max}d), {float_info.max}d) AS {name}"
        )
        for name in features
    ]


def compute_bin_edges(
    rows: DataFrame,
    subsets: Sequence[RowSubset],
    features: Sequence[str],
    bins: int,
    seed: int,
) -> list[list[np.ndarray]]:
    """Compute candidate split thresholds for each subset and feature in a single scan.

    As in MLlib, the thresholds are quantiles of a sample of about ``bins`` squared rows per subset.
    Rows are sampled by key hash, so the edges do not depend on partitioning.
    """
    key_hash = xxhash64(*BAR_KEY, lit(seed))
    sample_size = max(bins**2, MIN_EDGE_ROWS)
    in_sample = [
        subset.condition & (pmod(key_hash, lit(subset.rows)) < sample_size)
        for subset in subsets
    ]
    sample = (
        rows.filter(reduce(or_, in_sample))
        .select(*_subset_flags(in_sample), *to_finite_features(features))
        .toArrow()
    )
    subset_samples = (
        sample.select(features).filter(sample[i]) for i in range(len(subsets))
    )
    return [
        [
            _equal_frequency_edges(column.to_numpy(), min(bins, subset.rows))
            for column in subset_sample.columns
        ]
        for subset, subset_sample in zip(subsets, subset_samples, strict=True)
    ]


def to_bins(columns: Iterable[pa.Array], edges: Sequence[np.ndarray]) -> np.ndarray:
    """Return a (feature, row) array of bin indices. Bin b holds values above edge b - 1 and at most edge b."""
    pairs = zip(edges, as_matrix(columns).T, strict=True)
    return np.array(
        [_count_edges_below(feature_edges, values) for feature_edges, values in pairs]
    )


def binned_blocks(
    rows: DataFrame,
    count: int,
    features: Sequence[str],
    edges: Sequence[np.ndarray],
    target: Column,
) -> RDD[Block]:
    """Bin all ``count`` rows, then repartition them evenly across the cluster."""
    return _dealt(_bin_and_pack(rows, [lit(True)], features, [edges], target), count)


def bin_subsets(
    rows: DataFrame,
    subsets: Sequence[RowSubset],
    features: Sequence[str],
    edges: Sequence[list[np.ndarray]],
    target: Column,
) -> list[RDD[Block]]:
    """Bin and repartition possibly overlapping subsets in a single scan, each with its own edges.

    The subsets are meant to be fitted concurrently, so each gets a share of the cores proportional to its size.
    """
    packed_df = _bin_and_pack(
        rows, [subset.condition for subset in subsets], features, edges, target
    ).persist()
    max_rows = max(subset.rows for subset in subsets)

    def repartition_subset(index: int, subset: RowSubset) -> RDD[Block]:
        blocks = _dealt(
            packed_df.filter(col("part") == index), subset.rows, subset.rows / max_rows
        )
        # Force the shuffle while the packed rows are still cached.
        blocks.count()
        return blocks

    try:
        packed_df.count()
        return run_concurrently(
            rows.sparkSession,
            *(partial(repartition_subset, *entry) for entry in enumerate(subsets)),
        )
    finally:
        packed_df.unpersist()


def _subset_flags(conditions: Sequence[Column]) -> list[Column]:
    return [
        condition.eqNullSafe(True).alias(f"_in_{i}")
        for i, condition in enumerate(conditions)
    ]


def _bin_and_pack(
    rows: DataFrame,
    conditions: Sequence[Column],
    features: Sequence[str],
    edges: Sequence[Sequence[np.ndarray]],
    target: Column,
) -> DataFrame:
    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, subset_edges in enumerate(edges):
                if match_count := batch[i].true_count:
                    *columns, target_col = (
                        batch.filter(batch[i]) if match_count < len(batch) else batch
                    ).columns[len(edges) :]
                    bins = to_bins(columns, subset_edges).tobytes()
                    targets = target_col.to_numpy()
                    record = {
                        "part": i,
                        "bins": bins,
                        "targets": targets.tobytes(),
                        "dtype": targets.dtype.str,
                    }
                    yield pa.RecordBatch.from_pylist([record])

    filtered_df = rows.filter(reduce(or_, conditions)).select(
        *_subset_flags(conditions), *to_finite_features(features), target
    )
    return filtered_df.mapInArrow(
        pack_batches, "part long, bins binary, targets binary, dtype string"
    )


def _dealt(packed_df: DataFrame, count: int, core_fraction: float = 1) -> RDD[Block]:
    cores = ceil(core_fraction * packed_df.sparkSession.sparkContext.defaultParallelism)
    num_partitions = min(
        ceil(count / MIN_ROWS_PER_TASK),
        cores * ceil(count / (cores * MAX_ROWS_PER_TASK)),
    )
    return packed_df.repartition(num_partitions).rdd.mapPartitions(_unpack_blocks)


def _count_edges_below(edges: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Count the edges below each value with a branchless binary search, avoiding searchsorted()'s mispredictions."""
    padded = np.concatenate([edges, np.full(MAX_BINS - len(edges), np.inf)])
    counts = np.zeros(len(values), np.uint8)
    width = MAX_BINS
    while width := width // 2:
        counts += (padded[width - 1 :].take(counts, mode="wrap") < values).view(
            np.uint8
        ) * np.uint8(width)
    return counts


def _unpack_blocks(records: Iterable[Row]) -> Iterator[Block]:
    records = iter(records)
    for first in records:
        bins, targets, row_count = [], [], 0
        for record in chain([first], records):
            targets.append(np.frombuffer(record.targets, record.dtype))
            bins.append(
                np.frombuffer(record.bins, np.uint8).reshape(-1, len(targets[-1]))
            )
            if (row_count := row_count + len(targets[-1])) >= ROWS_PER_BLOCK:
                break
        yield np.hstack(bins), np.hstack(targets), np.zeros(row_count)


def _equal_frequency_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return midpoints between adjacent distinct values that give approximately equal-frequency bins."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= bins:
        return midpoints
    stride = target_rank = len(values) / bins
    edge_indices = []
    for i, mid_rank in enumerate((counts.cumsum() - counts / 2)[1:].tolist()):
        if mid_rank > target_rank:
            edge_indices.append(i)
            target_rank += stride
    return midpoints[edge_indices]
