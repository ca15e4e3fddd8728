"""Exact Shapley values for predictions, with absent features marginalized over the training rows.

The value of a feature subset is a sum over the model's leaves, and each leaf's term depends only on
the features on its path (at most five). Each leaf's Shapley values can therefore be tabulated by which
of those features' conditions a row meets (Yang, "Fast TreeSHAP", 2021), so each row needs only lookups.
"""

from __future__ import annotations

from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode, lit, map_from_arrays

from barcast.models.ensemble import LEAF, MAX_DEPTH, MAX_LEAVES, NODE_NUMBERS, Ensemble
from barcast.models.scoring import to_feature_matrix
from barcast.operators.batches import as_matrix, sum_to_array
from barcast.schemas import FEATURES


def compute_node_covers(df: DataFrame, model: Ensemble) -> np.ndarray:
    """Return the number of rows that reach each node as a (tree, node number) array."""

    def count_leaf_rows(batch: pa.RecordBatch) -> np.ndarray:
        flat_indices = np.arange(len(model)) * NODE_NUMBERS + model.leaves(
            to_feature_matrix(batch)
        )
        return np.bincount(flat_indices.ravel(), minlength=model.slot.size)

    covers = sum_to_array(df.selectExpr(*FEATURES), count_leaf_rows, model.slot.shape)
    for parent in reversed(range(1, MAX_LEAVES)):
        covers[:, parent] += covers[:, 2 * parent] + covers[:, 2 * parent + 1]
    return covers


def compute_shap_values(
    df: DataFrame, model: Ensemble, covers: np.ndarray
) -> DataFrame:
    """Return one SHAP value per asset and feature. An asset's contributions and ``base_score`` sum to its score."""
    paths = [
        _LeafPath(model, covers, tree, leaf)
        for tree, leaf in np.argwhere(model.slot == LEAF).tolist()
    ]
    weights = [_shapley_weights(size) for size in range(MAX_DEPTH + 1)]

    @arrow_udf("array<double>")
    def explain(*columns: pa.Array) -> pa.Array:
        features = as_matrix(columns).T
        missing = np.isnan(features)
        shap_values = np.zeros(features.shape)
        for path in paths:
            table = path.shapley_table(weights[len(path.slots)])
            failed_mask = path.failures(features, missing)
            for bit, slot in enumerate(path.slots):
                shap_values[slot] += table[:, bit].take(failed_mask)
        return pa.FixedSizeListArray.from_arrays(
            shap_values.T.ravel(), len(FEATURES)
        ).cast(pa.list_(pa.float64()))

    shap_map = map_from_arrays(lit(list(FEATURES)), explain(*FEATURES))
    base_score = lit(float(sum(path.value * path.shares.prod() for path in paths)))
    return df.select(
        "asset_id",
        explode(shap_map).alias("feature", "contribution"),
        base_score.alias("base_score"),
    )


class _LeafPath:
    """The split conditions on a root-to-leaf path. Subsets of its ``slots`` are encoded as bitmasks."""

    def __init__(self, model: Ensemble, covers: np.ndarray, tree: int, leaf: int):
        self.value = float(model.leaf_value[tree, leaf])
        self.tests = []
        cover_ratios: dict[int, float] = {}
        for node in (leaf >> shift for shift in range(leaf.bit_length() - 1)):
            split = tree, node // 2
            slot = int(model.slot[split])
            cover_ratios[slot] = cover_ratios.get(slot, 1.0) * (
                covers[tree, node] / covers[split] if covers[split] else 0.5
            )
            self.tests.append(
                (
                    slot,
                    float(model.threshold[split]),
                    bool(model.missing_left[split]),
                    node % 2 == 0,
                )
            )
        self.slots = list(cover_ratios)
        self.shares = np.array(list(cover_ratios.values()))

    def failures(self, features: np.ndarray, missing: np.ndarray) -> np.ndarray:
        """Return a bitmask per row of the slots that fail a split condition on this path."""
        failed_mask = np.zeros(features.shape[1], np.uint8)
        for slot, threshold, missing_left, path_goes_left in self.tests:
            row_goes_left = (features[slot] <= threshold) | (
                missing[slot] & missing_left
            )
            failed_mask |= (row_goes_left != path_goes_left).view(
                np.uint8
            ) << self.slots.index(slot)
        return failed_mask.astype(np.intp)

    def shapley_table(self, weights: np.ndarray) -> np.ndarray:
        """Return this leaf's contribution to each slot's Shapley value for every subset of failed slots."""
        subsets = np.arange(2 ** len(self.slots))
        in_subset = (subsets[:, None] >> np.arange(len(self.slots))) & 1
        reach_prob = np.where(in_subset, 1.0, self.shares).prod(axis=1)
        return self.value * (((subsets[:, None] & subsets) == 0) * reach_prob) @ weights


def _shapley_weights(num_features: int) -> np.ndarray:
    """Return the (subset, feature) weight matrix that maps subset values to Shapley values."""
    weights = np.zeros((2**num_features, num_features))
    for subset, feature in np.ndindex(weights.shape):
        num_others = (subset & ~(1 << feature)).bit_count()
        weight = (
            factorial(num_others)
            * factorial(num_features - num_others - 1)
            / factorial(num_features)
        )
        weights[subset, feature] = weight if subset >> feature & 1 else -weight
    return weights
