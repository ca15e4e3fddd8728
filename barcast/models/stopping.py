"""Early stopping for boosted trees, based on the holdout loss curve."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct

from barcast.models.binning import Block
from barcast.models.boosting import Tree
from barcast.models.ensemble import LEAF, Ensemble
from barcast.models.scoring import to_feature_matrix
from barcast.operators.batches import sum_over_batches
from barcast.runtime.literals import create_local_df
from barcast.schemas import FEATURES

PATIENCE = 30


def log_losses(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute the element-wise log loss of log-odds scores against 0/1 labels."""
    neg_margins = scores * (1 - 2 * labels)
    return np.maximum(neg_margins, 0) + np.log1p(np.exp(-np.abs(neg_margins)))


@dataclass(frozen=True)
class BinnedRows:
    """Rows with 0/1 labels as targets, binned with the same ``edges`` as the training data."""

    spark: SparkSession
    edges: dict[str, np.ndarray]
    blocks: RDD[Block]

    def losses(self, model: Ensemble, skip: int) -> list[float]:
        """Return the mean log loss per round after the first ``skip``, for a model trained on these edges."""
        trees = self._on_bins(model)

        def sum_block_losses(block: Block) -> np.ndarray:
            bins, labels, _ = block
            scores = np.zeros(len(labels))
            totals = [len(labels)]
            for tree_idx, tree in enumerate(trees):
                scores += tree.values(bins)
                if tree_idx >= skip:
                    totals.append(log_losses(scores, labels).sum())
            return np.array(totals)

        totals = self.blocks.map(sum_block_losses).reduce(add)
        return (totals[1:] / totals[0]).tolist()

    def _on_bins(self, model: Ensemble) -> list[Tree]:
        trees = {tree_no: Tree({}, {}) for tree_no in model.tree_numbers}
        features = list(self.edges)
        for node in model.nodes():
            if node.slot == LEAF:
                trees[node.tree_no].leaves[node.node_no] = node.leaf_value
            else:
                name = FEATURES[node.slot]
                split_bin = int(self.edges[name].searchsorted(node.threshold))
                trees[node.tree_no].splits[node.node_no] = (
                    features.index(name),
                    split_bin,
                )
        return list(trees.values())


def loss_by_round(
    rows: DataFrame | BinnedRows, models: Sequence[Ensemble], skip: int = 0
) -> DataFrame:
    """Compute each model's mean log loss per round after the first ``skip``. A DataFrame is scored in one pass."""
    if isinstance(rows, BinnedRows):
        points = [
            (model.version, *point)
            for model in models
            for point in enumerate(rows.losses(model, skip), skip + 1)
        ]
        return create_local_df(
            rows.spark, points, "model_version string, round_no long, log_loss double"
        )

    def sum_batch_losses(batch: pa.RecordBatch) -> np.ndarray:
        features = to_feature_matrix(batch)
        labels = batch["label"].to_numpy()
        staged_scores = (
            model.tree_scores(features).cumsum(axis=1)[:, skip:] for model in models
        )
        return np.concatenate(
            [
                [],
                *(
                    log_losses(scores, labels[:, None]).sum(axis=0)
                    for scores in staged_scores
                ),
            ]
        )

    rounds = [
        (model.version, round_no + 1)
        for model in models
        for round_no in range(skip, len(model))
    ]
    round_lookup = create_local_df(
        rows.sparkSession,
        [(position, *entry) for position, entry in enumerate(rounds)],
        "position long, model_version string, round_no long",
    )
    mean_loss = col("total") / rows.selectExpr("count(*)").scalar()
    totals = sum_over_batches(
        rows.selectExpr(*FEATURES, "label"), sum_batch_losses
    ).join(round_lookup, "position")
    return totals.select("model_version", "round_no", mean_loss.alias("log_loss"))


def apply_early_stopping(loss_curves: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """Truncate each loss curve once the loss has not improved for ``patience`` rounds.

    ``best_round`` is the earliest round with the lowest loss so far; ``is_kept`` flags the final best round.
    """
    running_window = Window.partitionBy("model_version").orderBy("round_no")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    should_stop = col("round_no") - col("best_round") >= patience
    return (
        loss_curves.withColumn(
            "best_round",
            F.min(struct("log_loss", "round_no")).over(running_window)["round_no"],
        )
        .withColumn("stops_before", count_if(should_stop).over(preceding_window))
        .filter("stops_before = 0")
        .drop("stops_before")
        .selectExpr(
            "*",
            "round_no = max(best_round) OVER (PARTITION BY model_version) AS is_kept",
        )
    )
