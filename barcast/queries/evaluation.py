"""Model evaluation queries. Queries for a specific version load the model first to fail fast if it is missing."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from barcast.functions.dates import month_start
from barcast.functions.numeric import sigmoid
from barcast.models.ensemble import Ensemble
from barcast.models.experiments import evaluate
from barcast.models.permutation import loss_when_shuffled
from barcast.models.scoring import raw_score, scores_by_model, with_scores
from barcast.models.stopping import loss_by_round, apply_early_stopping
from barcast.models.store import (
    evaluate_saved_models,
    load_model,
    load_models,
    split_importance,
)
from barcast.operators import metrics
from barcast.operators.backtest import backtest_long_short
from barcast.operators.matrix import held_out
from barcast.queries.common import CURRENT_MODEL, PREVIOUS_MODEL, read_matrix
from barcast.schemas import (
    ASSET_PRICES,
    BAR_KEY,
    FEATURES,
    MODEL_NODES,
    VOLUME_FEATURES,
)
from barcast.sources.locations import open_source


def score_history(
    spark: SparkSession, data_dir: str, version: str = CURRENT_MODEL
) -> DataFrame:
    """Return the model's raw score, probability and predicted class for every dataset row."""
    predicted = metrics.predicted_label(col("prob_up")).alias("predicted")
    return _score_matrix(spark, data_dir, version).select(
        *BAR_KEY, "side", "label", "raw_score", "prob_up", predicted
    )


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved model on the holdout set against a majority-class baseline."""
    source = open_source(spark, data_dir)
    return evaluate_saved_models(
        source, partial(evaluate, held_out(read_matrix(source)))
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each saved model's features by split count and flag the top three, used as insight factors."""
    return split_importance(open_source(spark, data_dir).read(MODEL_NODES))


def metrics_by_sector(
    spark: SparkSession, data_dir: str, version: str = CURRENT_MODEL
) -> DataFrame:
    """Compute holdout metrics per sector, including lift over the majority-class baseline."""
    scored_df = held_out(_score_matrix(spark, data_dir, version, "sector"))
    return metrics.classification_metrics(scored_df, ["sector"]).drop("log_loss")


def daily_accuracy(
    spark: SparkSession, data_dir: str, version: str = CURRENT_MODEL
) -> DataFrame:
    """Compute the model's daily accuracy and its rolling accuracy over 20 trading dates."""
    return metrics.compute_accuracy_by_date(_score_matrix(spark, data_dir, version))


def confidence_calibration(
    spark: SparkSession, data_dir: str, version: str = CURRENT_MODEL
) -> DataFrame:
    """Compare prediction confidence with the observed hit rate on the holdout set."""
    return metrics.compute_calibration_curve(
        held_out(_score_matrix(spark, data_dir, version))
    )


def call_backtest(
    spark: SparkSession, data_dir: str, version: str = CURRENT_MODEL
) -> DataFrame:
    """Backtest a long-short strategy that follows every holdout prediction against a long-only benchmark."""
    return backtest_long_short(
        held_out(_score_matrix(spark, data_dir, version)),
        open_source(spark, data_dir).read(ASSET_PRICES),
    )


def compare_models(
    spark: SparkSession,
    data_dir: str,
    old: str = PREVIOUS_MODEL,
    new: str = CURRENT_MODEL,
) -> DataFrame:
    """Compare two model versions on the same holdout rows, grouped by month."""
    source = open_source(spark, data_dir)
    old_prob, new_prob = (
        sigmoid(raw_score(model)) for model in load_models(source, old, new)
    )
    scored_df = held_out(read_matrix(source)).withColumns(
        {"old": old_prob, "new": new_prob}
    )
    return metrics.compare_predictions(
        scored_df, month_start("trading_date"), "old", "new"
    )


def volume_fill_impact(
    spark: SparkSession, data_dir: str, version: str = CURRENT_MODEL
) -> DataFrame:
    """Measure the per-country impact on predictions of imputing both volume features with 0, as for a live bar."""
    source = open_source(spark, data_dir)
    model = load_model(source, version)
    complete_df = held_out(read_matrix(source, "country")).dropna(subset=list(FEATURES))
    imputed_prob = sigmoid(raw_score(model, **dict.fromkeys(VOLUME_FEATURES, lit(0.0))))
    scored_df = complete_df.withColumns(
        {"actual": sigmoid(raw_score(model)), "filled": imputed_prob}
    )
    return metrics.compute_imputation_impact(scored_df, "country", "actual", "filled")


def approx_monthly_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each saved model's monthly AUC over the full history, with an absolute error of at most 0.005."""
    source = open_source(spark, data_dir)
    matrix_df = read_matrix(source)

    def compute_monthly_auc(models: list[Ensemble]) -> DataFrame:
        scored_df = scores_by_model(
            matrix_df, models, month_start("trading_date"), "label"
        )
        return metrics.bounded_auc(scored_df, ["model_version", "month_start"])

    return evaluate_saved_models(source, compute_monthly_auc)


def permutation_importance(
    spark: SparkSession, data_dir: str, version: str = CURRENT_MODEL
) -> DataFrame:
    """Return the increase in holdout loss when each feature is permuted, along with its split count."""
    source = open_source(spark, data_dir)
    model = load_model(source, version)
    return loss_when_shuffled(held_out(read_matrix(source)), model)


def early_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's holdout loss per boosting round, up to the early stopping point."""
    source = open_source(spark, data_dir)
    return apply_early_stopping(
        evaluate_saved_models(
            source, partial(loss_by_round, held_out(read_matrix(source)))
        )
    )


def _score_matrix(
    spark: SparkSession, data_dir: str, version: str, *extra_columns: str
) -> DataFrame:
    source = open_source(spark, data_dir)
    model = load_model(source, version)
    return with_scores(read_matrix(source, *extra_columns), model)
