"""Train the next-day direction classifier on a stored dataset, evaluate it and save it."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql.functions import expr

from barcast.errors import TrainingError
from barcast.models.experiments import evaluate
from barcast.models.stopping import PATIENCE
from barcast.models.store import save_models, save_settings
from barcast.models.training import FULL_SIZE, Boosting, fit_until_no_gain
from barcast.operators.matrix import (
    TEST_FRACTION,
    held_out,
    build_model_matrix,
    filter_train_split,
    with_train_test_split,
)
from barcast.runtime.concurrency import run_concurrently
from barcast.schemas import DATASET
from barcast.sources.locations import Folder, Source

log = logging.getLogger(__name__)

LOSS_REPORT_INTERVAL = 50


@dataclass(frozen=True)
class TrainingReport:
    split_date: date
    train_rows: int
    test_rows: int
    trees: int
    accuracy: float
    auc: float | None
    naive_accuracy: float
    lift: float


def train(
    source: Source,
    output: Folder,
    version: str,
    config: Boosting = FULL_SIZE,
    patience: int = PATIENCE,
    test_fraction: float = TEST_FRACTION,
) -> TrainingReport:
    """Train on the earlier dates, evaluate on the latest ones, and save the model, overwriting ``version``.

    The test split is also used for early stopping, so the metrics are slightly optimistic. Raises
    ModelError without saving if the model's test scores do not match those of the fitted trees.
    """
    matrix = build_model_matrix(
        with_train_test_split(source.read(DATASET), test_fraction)
    )
    split_stats_df = matrix.groupBy("side").agg(
        expr("count(*) AS rows"),
        expr("min(trading_date) AS first"),
        expr("max(trading_date) AS last"),
    )
    split_stats = {row.side: row for row in split_stats_df.collect()}
    for split in ("train", "test"):
        if split not in split_stats:
            raise TrainingError(f"the dataset has no {split} rows")
        log.info("%s side: %d rows from %s to %s", *split_stats[split])

    fit = fit_until_no_gain(
        filter_train_split(matrix), held_out(matrix), config, version, patience
    )
    for round_no, loss in enumerate(fit.losses, start=1):
        if round_no % LOSS_REPORT_INTERVAL == 0 or round_no in (
            len(fit.model),
            len(fit.losses),
        ):
            log.info("round %d: test log loss %.6f", round_no, loss)
    for rank, (feature, split_count) in enumerate(
        fit.model.split_counts().items(), start=1
    ):
        log.info("feature %2d: %s, %d splits", rank, feature, split_count)

    metrics_df = evaluate(held_out(matrix), [fit.model]).select(
        "accuracy", "auc", "naive_accuracy", "lift"
    )
    [metrics], _ = run_concurrently(
        output.spark,
        metrics_df.collect,
        lambda: fit.verify(fit.model, held_out(matrix)),
    )
    save_settings(output, version, config)
    save_models(output, fit.model)
    report = TrainingReport(
        split_date=split_stats["test"].first,
        train_rows=split_stats["train"].rows,
        test_rows=split_stats["test"].rows,
        trees=len(fit.model),
        **metrics.asDict(),
    )
    log.info("saved model %s to %s: %s", version, output.path, report)
    return report
