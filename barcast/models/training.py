"""Train gradient-boosted trees and convert them to the storage format.

The algorithm follows MLlib's gradient-boosted trees. Null features are imputed with the lowest double,
so they go left at every split; the storage format records this as ``missing_left``. There is no base
score: the first tree has full weight instead, and the learning rate applies from the second tree onward.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count_if, expr, lit

from barcast.errors import ModelError, TrainingError
from barcast.models.binning import (
    MAX_BINS,
    Block,
    RowSubset,
    compute_bin_edges,
    binned_blocks,
    bin_subsets,
    to_finite_features,
    to_bins,
)
from barcast.models.boosting import (
    ResidualFn,
    Tree,
    boost,
    sample_feature_subsets,
    logistic_residuals,
    squared_residuals,
)
from barcast.models.ensemble import MAX_DEPTH, Ensemble, Node
from barcast.models.scoring import raw_score
from barcast.models.stopping import (
    PATIENCE,
    BinnedRows,
    loss_by_round,
    apply_early_stopping,
)
from barcast.runtime.concurrency import run_concurrently
from barcast.runtime.literals import create_local_df
from barcast.schemas import FEATURES

# During training, a classifier's margin (the sum of its tree outputs) is half the log-odds.
LOG_ODDS_PER_MARGIN = 2.0

LABEL_SIGN = "CASE label WHEN 1 THEN 1Y WHEN 0 THEN -1Y ELSE raise_error('a label must be 0 or 1') END"


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for a training run."""

    trees: int = 300
    learning_rate: float = 0.03
    max_depth: int = 5
    feature_fraction: float = 0.8
    min_leaf_rows: int = 20
    max_bins: int = 255
    seed: int = 42
    features: tuple[str, ...] = FEATURES

    def __post_init__(self) -> None:
        if self.max_depth > MAX_DEPTH or self.trees < 1:
            raise ValueError(
                f"a model holds one or more trees of depth {MAX_DEPTH} at most"
            )
        if not (0 < self.learning_rate <= 1 and 0 < self.feature_fraction <= 1):
            raise ValueError(
                "the learning rate and the feature fraction must be above 0 and at most 1"
            )
        if (
            self.max_depth < 0
            or self.min_leaf_rows < 1
            or not 2 <= self.max_bins <= MAX_BINS
        ):
            raise ValueError(
                f"a fit needs a depth of 0 or more, rows in every leaf and 2 to {MAX_BINS} bins"
            )


FULL_SIZE = Boosting()

# Studies compare many models with a fixed number of trees instead of using early stopping.
STUDY_SIZE = Boosting(trees=20)

# With fewer trees, tuning would favour the higher learning rate just because it converges faster.
TUNING_SIZE = Boosting(trees=100)


@dataclass(frozen=True)
class EarlyStoppingResult:
    """A classifier truncated to its best round, with the holdout loss of every round until training stopped."""

    model: Ensemble
    losses: list[float]
    fitted: list[Tree]
    edges: list[np.ndarray]
    features: tuple[str, ...]

    def verify(self, copy: Ensemble, rows: DataFrame, tolerance: float = 1e-9) -> None:
        """Raise unless ``copy`` matches the fitted trees' scores on the binned rows to within ``tolerance``."""
        fitted_trees, edges = self.fitted, self.edges

        @arrow_udf("double")
        def score_binned(*features: pa.Array) -> pa.Array:
            bins = to_bins(features, edges)
            return pa.array(
                LOG_ODDS_PER_MARGIN * sum(tree.values(bins) for tree in fitted_trees)
            )

        max_diff = rows.select(
            F.max(
                F.abs(
                    raw_score(copy) - score_binned(*to_finite_features(self.features))
                )
            )
        ).collect()[0][0]
        if max_diff is not None and not max_diff <= tolerance:
            raise ModelError(
                f"model {copy.version} scores up to {max_diff} away from the model as fitted"
            )


def fit_classifier(rows: DataFrame, settings: Boosting, version: str) -> Ensemble:
    """Fit exactly ``settings.trees`` trees to the 0/1 ``label`` of a model matrix."""
    return fit_classifiers(rows, {version: settings})[0]


def fit_classifiers(rows: DataFrame, configs: Mapping[str, Boosting]) -> list[Ensemble]:
    """Fit one classifier per version concurrently. The input is read, binned and shuffled only once."""
    examples = _bin_examples(rows, LABEL_SIGN, *configs.values())
    return run_concurrently(
        rows.sparkSession,
        *(partial(examples.classifier, *entry) for entry in configs.items()),
    )


def fit_on_parts(
    rows: DataFrame, conditions: Mapping[str, Column], settings: Boosting
) -> list[Ensemble]:
    """Fit one classifier per version on the rows matching its condition. All fits share the input scans."""
    counts = rows.agg(*map(count_if, conditions.values())).collect()[0]
    if not all(counts):
        raise TrainingError("there are no rows to train on")
    spark = rows.sparkSession
    features = settings.features
    subsets = list(map(RowSubset, conditions.values(), counts))
    edges = compute_bin_edges(rows, subsets, features, settings.max_bins, settings.seed)
    blocks = bin_subsets(
        rows, subsets, features, edges, expr(f"{LABEL_SIGN} AS _target")
    )

    def fit_subset(idx: int, version: str) -> Ensemble:
        return _BinnedExamples(
            spark, dict(zip(features, edges[idx], strict=True)), blocks[idx]
        ).classifier(version, settings)

    return run_concurrently(
        spark, *(partial(fit_subset, *entry) for entry in enumerate(conditions))
    )


def fit_regressor(
    rows: DataFrame, target_col: str, settings: Boosting, version: str
) -> Ensemble:
    """Fit exactly ``settings.trees`` trees to a numeric column of a model matrix, using squared error loss."""
    target_expr = f"if(abs({target_col}) < double('infinity'), double({target_col}), raise_error('a target must be finite'))"
    edges, trees = _bin_examples(rows, target_expr, settings).start_fit(
        squared_residuals, settings
    )
    return _to_ensemble(list(trees), edges, 1.0, version, settings.features)


def fit_until_no_gain(
    train: DataFrame,
    holdout: DataFrame,
    settings: Boosting,
    version: str,
    patience: int = PATIENCE,
) -> EarlyStoppingResult:
    """Fit a classifier until the ``holdout`` loss has not improved for ``patience`` rounds; keep the best round.

    New rounds are evaluated in batches, each time training reaches the earliest round at which it could stop.
    The holdout set is read and binned only once.
    """
    edges, trees = _bin_examples(train, LABEL_SIGN, settings).start_fit(
        logistic_residuals, settings
    )
    binned_holdout = _bin_holdout(
        holdout, dict(zip(settings.features, edges, strict=True))
    )
    fitted_trees, loss_rows, best_round = [], [], 1
    with closing(trees):
        while len(fitted_trees) < min(settings.trees, best_round + patience):
            fitted_trees += islice(trees, best_round + patience - len(fitted_trees))
            model = _to_ensemble(
                fitted_trees, edges, LOG_ODDS_PER_MARGIN, version, settings.features
            )
            new_losses = loss_by_round(binned_holdout, [model], skip=len(loss_rows))
            loss_rows += new_losses.collect()
            curve = sorted(
                apply_early_stopping(
                    create_local_df(train.sparkSession, loss_rows, new_losses.schema),
                    patience,
                ).collect()
            )
            best_round = curve[-1].best_round
    losses = [point.log_loss for point in curve]
    return EarlyStoppingResult(
        model.trees(0, best_round),
        losses,
        fitted_trees[:best_round],
        edges,
        settings.features,
    )


@dataclass(frozen=True)
class _BinnedExamples:
    """Binned training rows and their bin edges. ``edges`` has the same feature order as the blocks."""

    spark: SparkSession
    edges: dict[str, np.ndarray]
    blocks: RDD[Block]

    def start_fit(
        self, residual_fn: ResidualFn, settings: Boosting
    ) -> tuple[list[np.ndarray], Iterator[Tree]]:
        """Return the selected features' bin edges and an iterator that lazily fits trees on all rows."""
        feature_indices = [list(self.edges).index(name) for name in settings.features]
        max_depth = settings.max_depth
        blocks = self.blocks.map(lambda block: (block[0][feature_indices], *block[1:]))
        feature_subsets = sample_feature_subsets(
            self.spark,
            len(feature_indices),
            settings.feature_fraction,
            max_depth,
            settings.seed,
        )
        feature_subsets = islice(feature_subsets, settings.trees)
        trees = boost(
            blocks,
            residual_fn,
            feature_subsets,
            settings.learning_rate,
            max_depth,
            settings.min_leaf_rows,
        )
        return [self.edges[name] for name in settings.features], trees

    def classifier(self, version: str, settings: Boosting) -> Ensemble:
        edges, trees = self.start_fit(logistic_residuals, settings)
        return _to_ensemble(
            list(trees), edges, LOG_ODDS_PER_MARGIN, version, settings.features
        )


def _bin_examples(
    rows: DataFrame, target_expr: str, *configs: Boosting
) -> _BinnedExamples:
    if len({(config.max_bins, config.seed) for config in configs}) != 1:
        raise ValueError("fits that share their rows must share max_bins and seed")
    row_count = rows.count()
    features = list(
        dict.fromkeys(name for config in configs for name in config.features)
    )
    if row_count == 0:
        raise TrainingError("there are no rows to train on")
    [edges] = compute_bin_edges(
        rows,
        [RowSubset(lit(True), row_count)],
        features,
        configs[0].max_bins,
        configs[0].seed,
    )
    blocks = binned_blocks(
        rows, row_count, features, edges, expr(f"{target_expr} AS _target")
    )
    return _BinnedExamples(
        rows.sparkSession, dict(zip(features, edges, strict=True)), blocks
    )


def _bin_holdout(rows: DataFrame, edges: dict[str, np.ndarray]) -> BinnedRows:
    if not (row_count := rows.count()):
        raise TrainingError("there are no held-out rows to stop on")
    # Convert NaN to null, because saved models treat NaN as missing when scoring.
    cleaned = rows.selectExpr(
        *(f"nanvl({name}, null) AS {name}" for name in edges), "label"
    )
    label = expr(f"tinyint({LABEL_SIGN} > 0) AS _target")
    return BinnedRows(
        rows.sparkSession,
        edges,
        binned_blocks(cleaned, row_count, [*edges], [*edges.values()], label),
    )


def _to_ensemble(
    trees: Sequence[Tree],
    edges: Sequence[np.ndarray],
    scale: float,
    version: str,
    features: Sequence[str],
) -> Ensemble:
    nodes = []
    for tree_no, tree in enumerate(trees, start=1):
        for node_no, (feature_idx, split_bin) in tree.splits.items():
            nodes.append(
                Node(
                    tree_no,
                    node_no,
                    FEATURES.index(features[feature_idx]),
                    float(edges[feature_idx][split_bin]),
                    True,
                )
            )
        nodes += [
            Node(tree_no, node_no, leaf_value=scale * value)
            for node_no, value in tree.leaves.items()
        ]
    return Ensemble(version, nodes)
