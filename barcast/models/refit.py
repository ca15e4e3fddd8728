"""Refit an existing model's leaf values by boosting, keeping its tree structure."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barcast.models.ensemble import LEAF, NODE_NUMBERS, Ensemble
from barcast.models.scoring import to_feature_matrix
from barcast.models.stopping import loss_by_round
from barcast.operators.batches import sum_to_array
from barcast.runtime.workspace import materialize
from barcast.schemas import FEATURES


class RefittedLeaf(NamedTuple):
    tree_no: int
    node_no: int
    leaf_rows: int
    old_value: float
    new_value: float
    train_loss: float | None


def refit_leaves(
    df: DataFrame, model: Ensemble, version: str, learning_rate: float = 0.03
) -> tuple[Ensemble, list[RefittedLeaf]]:
    """Refit the trees in order with one Newton step per leaf, starting every row at score 0.

    Each tree depends on the scores of the earlier trees, so it requires its own pass. Leaf assignments
    are computed once and packed, so a pass reads one byte per row and tree.
    """
    assignments_df = df.selectExpr(*FEATURES, "label").mapInArrow(
        partial(_pack_leaf_assignments, model), "labels binary, leaves binary"
    )
    assignments_df = materialize(assignments_df, "routes")

    values = np.zeros(model.slot.shape)
    counts = np.zeros(model.slot.shape, int)
    for tree in range(len(model)):
        counts[tree], gradient, hessian = sum_to_array(
            assignments_df, partial(_leaf_sums, values[:tree]), (3, NODE_NUMBERS)
        )
        np.divide(
            learning_rate * gradient, hessian, out=values[tree], where=hessian > 0
        )

    node_indices = {
        node: (model.tree_numbers.index(node.tree_no), node.node_no)
        for node in model.nodes()
    }
    refitted = Ensemble(
        version,
        (
            node._replace(leaf_value=values[index])
            for node, index in node_indices.items()
        ),
    )
    losses = {
        row.round_no - 1: row.log_loss
        for row in loss_by_round(df, [refitted]).collect()
    }
    return refitted, [
        RefittedLeaf(
            *node[:2],
            int(counts[index]),
            node.leaf_value,
            float(values[index]),
            losses.get(index[0]),
        )
        for node, index in node_indices.items()
        if node.slot == LEAF
    ]


def _pack_leaf_assignments(
    model: Ensemble, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each non-empty batch into one row holding its labels and its leaf assignments in tree-major order."""
    for batch in filter(len, batches):
        labels = batch["label"].to_numpy().astype(np.int8)
        leaves = model.leaves(to_feature_matrix(batch)).T
        yield pa.record_batch(
            {"labels": [labels.tobytes()], "leaves": [leaves.tobytes()]}
        )


def _leaf_sums(earlier_values: np.ndarray, packed: pa.RecordBatch) -> np.ndarray:
    """Return the row count, negative gradient sum and Hessian sum per leaf of the next tree to refit."""
    sums = np.zeros((3, NODE_NUMBERS))
    for block in packed.to_pylist():
        labels = np.frombuffer(block["labels"], np.int8)
        leaves = np.frombuffer(block["leaves"], np.int8).reshape(-1, len(labels))
        scores = sum(map(np.take, earlier_values, leaves), np.zeros(len(labels)))
        prob_up = 1 / (1 + np.exp(-scores))
        weights = None, labels - prob_up, prob_up * (1 - prob_up)
        sums += [
            np.bincount(leaves[len(earlier_values)], weight, NODE_NUMBERS)
            for weight in weights
        ]
    return sums
