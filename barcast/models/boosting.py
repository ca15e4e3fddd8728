"""Histogram-based gradient boosting, implemented as Spark aggregations over binned rows.

Each tree level is one job that sums the residuals by node, feature and bin. Only these histograms
are collected to the driver, which selects the splits. The first two levels share a job whenever the
root split is correctly predicted from the previous tree.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache, partial
from itertools import count
from math import ceil, frexp, ldexp, log
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import SparkSession

from barcast.models.binning import MAX_BINS, Block

# Cached margins are updated every few trees and periodically recomputed from scratch to keep the lineage short.
TREES_PER_CACHE = 3
TREES_PER_LINEAGE = 60
TREES_PER_DRAW = 10

# Decrease in residual per unit of margin: exact for squared error, approximate near even odds for log loss.
RESIDUAL_SLOPE = 2

ResidualFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Tree(NamedTuple):
    """Splits and leaf values keyed by node number. Splits are (feature, last left bin) pairs, parents first."""

    splits: dict[int, tuple[int, int]]
    leaves: dict[int, float]

    def ends(self, bins: np.ndarray, node_codes: Mapping[int, int]) -> np.ndarray:
        """Return the code (below 256) of each row's terminal node, or 0 if that node has no code."""
        row_codes = {node: np.uint8(code) for node, code in node_codes.items()}
        for node, (feature, split_bin) in reversed(self.splits.items()):
            left = row_codes.pop(2 * node, None)
            right = row_codes.pop(2 * node + 1, None)
            # Branchless selection between the children avoids the branch mispredictions of where().
            if left is not None and right is not None:
                row_codes[node] = left ^ (
                    (left ^ right) * (bins[feature] > split_bin).view(np.uint8)
                )
            elif left is not None:
                row_codes[node] = left * (bins[feature] <= split_bin).view(np.uint8)
            elif right is not None:
                row_codes[node] = right * (bins[feature] > split_bin).view(np.uint8)
        return np.broadcast_to(row_codes[1], bins.shape[1])

    def values(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        leaf_indices = {node: i for i, node in enumerate(self.leaves)}
        return np.array(list(self.leaves.values())).take(
            self.ends(bins, leaf_indices), mode="wrap"
        )


def logistic_residuals(signs: np.ndarray, margins: np.ndarray) -> np.ndarray:
    """Return the negative gradient of twice the log loss, for labels -1 and 1 and margins of half the log-odds."""
    odds = 2 * signs * margins
    np.exp(odds, out=odds)
    odds += 1
    return np.divide(4 * signs, odds, out=odds)


def squared_residuals(targets: np.ndarray, margins: np.ndarray) -> np.ndarray:
    """Return the negative gradient of the squared error."""
    return 2 * (targets - margins)


def sample_feature_subsets(
    spark: SparkSession, features: int, fraction: float, depth: int, seed: int
) -> Iterator[np.ndarray]:
    """Yield each tree's candidate split features per node, matching MLlib's sampling for this seed."""
    subset_size = ceil(fraction * features)
    num_nodes = 2**depth
    for batch_seed in count(seed, TREES_PER_DRAW):
        reservoirs = np.tile(np.arange(features), (TREES_PER_DRAW * num_nodes, 1))
        if subset_size < features:
            generators = map(
                spark._jvm.java.util.Random,
                range(batch_seed, batch_seed + TREES_PER_DRAW),
            )
            rand_exprs = ", ".join(
                f"rand({rng.nextLong()}L)"
                for rng in generators
                for _ in range(num_nodes)
            )
            # On an inline table, Spark evaluates these hundreds of expressions without a job or code generation.
            inline_table = f"VALUES {', '.join(map(str, range(subset_size, features)))} AS others(id)"
            for feature, draws in spark.sql(
                f"SELECT id, array({rand_exprs}) AS drawn FROM {inline_table}"
            ).collect():
                reservoirs[
                    np.arange(len(reservoirs)),
                    (np.array(draws) * (feature + 1)).astype(int),
                ] = feature
        yield from np.split(reservoirs[:, :subset_size], TREES_PER_DRAW)


def boost(
    blocks: RDD[Block],
    residuals: ResidualFn,
    feature_subsets: Iterable[np.ndarray],
    learning_rate: float,
    depth: int,
    min_leaf_rows: int,
) -> Iterator[Tree]:
    """Yield boosted trees one at a time. Closing the iterator unpersists the cached RDDs.

    The first tree fits the targets with weight 1; later trees fit the residuals and are scaled by the learning rate.
    """
    cached, trees, num_applied = (
        [
            blocks.map(partial(_update_margins, [])).persist(
                StorageLevel.MEMORY_AND_DISK_DESER
            )
        ],
        [],
        0,
    )
    try:
        block_stats = cached[0].map(
            lambda block: (len(block[1]), float(np.abs(block[1]).max(initial=0)))
        )
        row_count, error_bound = block_stats.reduce(
            lambda acc, x: (acc[0] + x[0], max(acc[1], x[1]))
        )
        reduce_depth = max(1, ceil(log(blocks.getNumPartitions(), 64)))

        def aggregate_histograms(tree: Tree, nodes: list[int]) -> np.ndarray:
            # Multiples of this quantization step sum exactly, so splits do not depend on row order.
            step = ldexp(1, frexp(4 * error_bound * row_count)[1] - 53)
            histogram_fn = partial(
                _build_histograms,
                trees[num_applied:],
                residuals if trees else None,
                step,
                tree,
                nodes,
            )
            return cached[-1].mapPartitions(histogram_fn).treeReduce(add, reduce_depth)

        root_estimate = None
        for subsets in feature_subsets:
            guess = (
                _find_best_split(root_estimate, subsets[0], min_leaf_rows)
                if len(trees) > 1 and depth > 1
                else None
            )
            tree, root_estimate = _grow(
                aggregate_histograms,
                iter(subsets),
                guess,
                learning_rate if trees else 1.0,
                depth,
                min_leaf_rows,
            )
            trees.append(tree)
            error_bound += max(map(abs, trees[-1].leaves.values()))
            while len(cached) > 1:
                cached.pop(0).unpersist()
            yield trees[-1]
            if len(trees) % TREES_PER_CACHE == 0:
                base_rdd, pending = (
                    (cached[-1], trees[num_applied:])
                    if len(trees) % TREES_PER_LINEAGE
                    else (blocks, trees[:])
                )
                cached.append(
                    base_rdd.map(partial(_update_margins, pending)).persist(
                        StorageLevel.MEMORY_AND_DISK_DESER
                    )
                )
                num_applied = len(trees)
    finally:
        for rdd in cached:
            rdd.unpersist()


def _update_margins(trees: Sequence[Tree], block: Block) -> Block:
    bins, targets, margins = block
    return bins, targets, sum((tree.values(bins) for tree in trees), margins)


def _build_histograms(
    pending: Sequence[Tree],
    residuals: ResidualFn | None,
    step: float,
    tree: Tree,
    nodes: Sequence[int],
    blocks: Iterable[Block],
) -> Iterator[np.ndarray]:
    """Yield a partition's (node, feature, bin) histograms: residual sums (real) and row counts (imaginary).

    Rows in any of ``nodes`` are selected in one pass, and margins and residuals are computed only for them.
    """
    _freeze_worker_gc()
    histograms = None
    node_codes = {node: i for i, node in enumerate(nodes, start=1)}
    for block in blocks:
        if histograms is None:
            histograms = np.zeros((len(block[0]), len(nodes) * MAX_BINS), complex)
        row_codes = tree.ends(block[0], node_codes)
        if len(nodes) <= len(tree.splits):
            row_indices = np.flatnonzero(row_codes > 0)
            row_codes, *block = (
                values.take(row_indices, axis=-1, mode="clip")
                for values in (row_codes, *block)
            )
        bins, targets, margins = _update_margins(pending, block)
        scaled = (residuals(targets, margins) if residuals else targets) / step
        terms = np.full(len(scaled), 1j)
        flat_indices = ((row_codes - 1) * np.uint16(MAX_BINS)).astype("<i8")
        np.multiply(np.rint(scaled, out=scaled), step, out=terms.real)
        # The low byte of each index is the bin, so the node in the higher bytes is written once for all features.
        low_bytes = flat_indices.view(np.uint8)[:: flat_indices.itemsize]
        for feature_histogram, feature_bins in zip(histograms, bins, strict=True):
            low_bytes[:] = feature_bins
            np.add.at(feature_histogram, flat_indices, terms)
    if histograms is not None:
        yield histograms.reshape(len(histograms), len(nodes), MAX_BINS).swapaxes(0, 1)


@cache
def _freeze_worker_gc() -> None:
    """Exclude loaded modules from the garbage collection that runs after each task and delays the next."""
    gc.collect()
    gc.freeze()


def _grow(
    measure: Callable[[Tree, list[int]], np.ndarray],
    subsets: Iterator[np.ndarray],
    guess: tuple[int, int] | None,
    weight: float,
    depth: int,
    min_leaf_rows: int,
) -> tuple[Tree, np.ndarray]:
    """Grow a tree level by level and estimate the next tree's root histogram.

    Only the smaller sibling is aggregated; the other is derived by histogram subtraction. The root is aggregated as
    the children of the speculative split ``guess``, which saves a pass if correct and has no effect otherwise.
    """
    tree = Tree({}, {})
    initial_histograms = (
        measure(Tree({1: guess}, {}), [2, 3]) if guess else measure(tree, [1])
    )
    histograms = {1: initial_histograms.sum(axis=0)}
    totals = {1: histograms[1][0].sum()}
    level_nodes = [1]
    for remaining_levels in reversed(range(depth)):
        children, smaller_children = [], []
        for node in level_nodes:
            if _is_uniform(histograms[node]) or not (
                split := _find_best_split(
                    histograms[node], next(subsets), min_leaf_rows
                )
            ):
                continue
            feature, split_bin = tree.splits[node] = split
            totals[2 * node] = histograms[node][feature, : split_bin + 1].sum()
            totals[2 * node + 1] = totals[node] - totals[2 * node]
            children += [2 * node, 2 * node + 1]
            smaller_children.append(
                min(children[-2:], key=lambda child: totals[child].imag)
            )
        if smaller_children and tree.splits == {1: guess}:
            histograms[2], histograms[3] = initial_histograms
        elif smaller_children and remaining_levels:
            for node, histogram in zip(
                smaller_children, measure(tree, smaller_children), strict=True
            ):
                histograms[node], histograms[node ^ 1] = (
                    histogram,
                    histograms[node // 2] - histogram,
                )
        level_nodes = children[::-1]
    values = {
        node: weight * float(total.real / total.imag) for node, total in totals.items()
    }
    tree.leaves.update(
        {node: value for node, value in values.items() if node not in tree.splits}
    )
    return tree, histograms[1] - RESIDUAL_SLOPE * _estimate_margin_updates(
        tree, histograms, values
    )


def _estimate_margin_updates(
    tree: Tree, histograms: Mapping[int, np.ndarray], values: Mapping[int, float]
) -> np.ndarray:
    """Estimate a tree's total margin update per feature and bin from the row counts in its deepest histograms."""
    updates = np.zeros(histograms[1].shape)
    for node in (node for node in histograms if 2 * node not in histograms):
        per_row = np.full(updates.shape, values[node])
        if node in tree.splits:
            feature, split_bin = tree.splits[node]
            per_row[feature] = np.where(
                np.arange(MAX_BINS) <= split_bin, values[2 * node], values[2 * node + 1]
            )
        updates += per_row * histograms[node].imag
    return updates


def _is_uniform(histogram: np.ndarray) -> bool:
    nonempty_bins = histogram[histogram.imag > 0]
    return np.ptp(nonempty_bins.real / nonempty_bins.imag) == 0


def _find_best_split(
    histogram: np.ndarray, features: np.ndarray, min_leaf_rows: int
) -> tuple[int, int] | None:
    """Return the (feature, bin) that most reduces residual variance (first on ties), or None if no split does."""
    left = histogram[features].cumsum(axis=1)
    right = left[:, -1:] - left
    mean_diff = left.real / np.maximum(left.imag, 1) - right.real / np.maximum(
        right.imag, 1
    )
    gain = np.where(
        np.minimum(left.imag, right.imag) >= min_leaf_rows,
        left.imag * right.imag * mean_diff**2,
        0,
    )
    feature_idx, split_bin = np.unravel_index(gain.argmax(), gain.shape)
    return (
        (int(features[feature_idx]), int(split_bin))
        if gain[feature_idx, split_bin] > 0
        else None
    )
