"""Queries that train the classifier, run experiments, and refit or calibrate saved models."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barcast.models import experiments
from barcast.models.calibration import calibrate
from barcast.models.ensemble import Ensemble
from barcast.models.refit import refit_leaves
from barcast.models.scoring import scores_by_model, with_scores
from barcast.models.store import (
    evaluate_saved_models,
    load_model,
    save_models,
    save_settings,
)
from barcast.models.training import (
    FULL_SIZE,
    STUDY_SIZE,
    TUNING_SIZE,
    Boosting,
    fit_until_no_gain,
)
from barcast.operators.matrix import held_out, filter_train_split
from barcast.operators.metrics import predicted_label
from barcast.plans.dataset import build_dataset
from barcast.plans.train import train
from barcast.queries.common import (
    PREVIOUS_MODEL,
    RETRAINED_MODEL,
    output_folder,
    read_matrix,
)
from barcast.runtime.literals import create_local_df
from barcast.schemas import BAR_KEY, MODEL_NODES
from barcast.sources.locations import open_source


def train_and_evaluate(
    spark: SparkSession, data_dir: str, settings: Boosting = FULL_SIZE
) -> DataFrame:
    """Write the dataset, train and save the direction classifier, and return its holdout metrics."""
    output = output_folder(spark, "training")
    build_dataset(open_source(spark, data_dir), output)
    return create_local_df(
        spark,
        [astuple(train(output, output, RETRAINED_MODEL, settings))],
        "split_date date, train_rows long, test_rows long, trees long, "
        "accuracy double, auc double, naive_accuracy double, lift double",
    )


def holdout_predictions(
    spark: SparkSession, data_dir: str, settings: Boosting = FULL_SIZE
) -> DataFrame:
    """Train the classifier and return its predicted probability per holdout row, so its metrics can be audited."""
    matrix_df = read_matrix(open_source(spark, data_dir))
    fit_result = fit_until_no_gain(
        filter_train_split(matrix_df), held_out(matrix_df), settings, RETRAINED_MODEL
    )
    prediction_col = predicted_label(col("prob_up")).alias("predicted")
    return with_scores(held_out(matrix_df), fit_result.model).select(
        *BAR_KEY, "label", "prob_up", prediction_col
    )


def export_trained_model(
    spark: SparkSession, data_dir: str, settings: Boosting = FULL_SIZE
) -> DataFrame:
    """Train and save the classifier, verify that the reloaded model's scores match, and return its nodes."""
    matrix_df = read_matrix(open_source(spark, data_dir))
    output = output_folder(spark, "models")
    fit_result = fit_until_no_gain(
        filter_train_split(matrix_df), held_out(matrix_df), settings, RETRAINED_MODEL
    )
    save_models(output, fit_result.model)
    fit_result.verify(load_model(output, RETRAINED_MODEL), held_out(matrix_df))
    return output.read(MODEL_NODES)


def walk_forward_predictions(
    spark: SparkSession, data_dir: str, settings: Boosting = STUDY_SIZE
) -> DataFrame:
    """Run a walk-forward backtest, retraining on an expanding window and predicting each subsequent period."""
    return experiments.walk_forward(read_matrix(open_source(spark, data_dir)), settings)


def tune_classifier(
    spark: SparkSession, data_dir: str, settings: Boosting = TUNING_SIZE
) -> DataFrame:
    """Tune tree depth and learning rate on a validation period, save the best model, and return all trials."""
    output = output_folder(spark, "models")
    model, best_settings, trials_df = experiments.tune(
        read_matrix(open_source(spark, data_dir)), "tuned", settings
    )
    save_settings(output, model.version, best_settings)
    save_models(output, model)
    return trials_df


def feature_ablation(
    spark: SparkSession, data_dir: str, settings: Boosting = STUDY_SIZE
) -> DataFrame:
    """Measure the contribution of the market, sector and volume features by training without them."""
    return experiments.ablate(read_matrix(open_source(spark, data_dir)), settings)


def sector_models(
    spark: SparkSession, data_dir: str, settings: Boosting = STUDY_SIZE
) -> DataFrame:
    """Train and save one classifier per large sector plus a pooled model, and return the holdout predictions."""
    models, predictions_df = experiments.fit_by_sector(
        read_matrix(open_source(spark, data_dir), "sector"), settings
    )
    save_models(output_folder(spark, "models"), *models)
    return predictions_df


def next_return_regression(
    spark: SparkSession, data_dir: str, settings: Boosting = STUDY_SIZE
) -> DataFrame:
    """Train a regression model for next-day returns and return its holdout predictions."""
    return experiments.regress_next_return(
        read_matrix(open_source(spark, data_dir), "target_next_return"), settings
    )


def refit_leaf_values(
    spark: SparkSession, data_dir: str, version: str = PREVIOUS_MODEL
) -> DataFrame:
    """Refit a saved model's leaf values by boosting, save it as a new version, and return the old and new values."""
    source = open_source(spark, data_dir)
    model = load_model(source, version)
    refitted_model, leaf_stats = refit_leaves(
        filter_train_split(read_matrix(source)), model, f"{version}_refit"
    )
    save_models(output_folder(spark, "models"), refitted_model)
    return create_local_df(
        spark,
        leaf_stats,
        "tree_no long, node_no long, leaf_rows long, old_value double, new_value double, train_loss double",
    )


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic calibration for each saved model on the training split and evaluate it on the holdout split."""
    source = open_source(spark, data_dir)
    matrix_df = read_matrix(source)

    def calibrate_models(models: list[Ensemble]) -> DataFrame:
        return calibrate(
            scores_by_model(matrix_df, models, "side", "label"),
            [model.version for model in models],
        )

    return evaluate_saved_models(source, calibrate_models)
