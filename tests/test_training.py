"""Tests for model training, evaluated on held-out rows of synthetic market data with momentum."""

import json
import logging
from dataclasses import replace
from random import Random

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import col, expr, isnull, pmod, when, xxhash64
from pytest import approx

from barcast.errors import ModelError, TrainingError
from barcast.models import experiments
from barcast.models.ensemble import Ensemble, Node
from barcast.models.store import MODEL_SETTINGS, load_models
from barcast.models.training import Boosting, fit_classifier, fit_until_no_gain
from barcast.operators.matrix import held_out, filter_train_split
from barcast.plans.dataset import build_dataset
from barcast.plans.retrain import retrain
from barcast.plans.train import train
from barcast.queries import training
from barcast.queries.dataset import feature_matrix
from barcast.queries.publishing import retrain_and_publish
from barcast.schemas import BAR_KEY, DATASET, FEATURES, INSIGHTS, MODEL_NODES
from barcast.sources.locations import Folder
from tests.building import asset, bars, day, make_insight, random_walk, write_source

# A few trees are enough to learn this simple signal, and each tree costs several Spark jobs.
SMALL_BOOSTING_CONFIG = Boosting(trees=3, max_depth=3)
SECTORS = ["Tech"] * 14 + ["tech"] * 8 + ["Tiny", None]


def auc(labels, scores):
    positive_scores, negative_scores = (
        np.asarray(scores)[np.asarray(labels) == label] for label in (1, 0)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    rng = Random(12)
    prices = bars(98, [5] * 60) + bars(99, [*random_walk(rng, 60), None, 0, 1])
    for asset_id in range(len(SECTORS)):
        volumes = [rng.choice([None, 0.0, *range(900, 1000)]) for _ in range(200)]
        prices += bars(asset_id, random_walk(rng, 200, momentum=0.6), volumes)
    tables = {
        "assets": [asset(asset_id, sector) for asset_id, sector in enumerate(SECTORS)],
        "asset_prices": prices + prices[::9],
        "insights": [make_insight("kept id", 0)],
    }
    return write_source(Folder(spark, str(tmp_path_factory.mktemp("source"))), **tables)


@pytest.fixture(scope="module")
def matrix(spark, source):
    return feature_matrix(spark, source.path)


@pytest.fixture(scope="module")
def rows(matrix):
    return matrix.toPandas().sort_values(list(BAR_KEY))


@pytest.fixture
def saved(monkeypatch, output):
    """Patch the training queries to save their models to `output`, and return that folder."""
    monkeypatch.setattr(training, "output_folder", lambda *_: output)
    return output


def test_reported_metrics_match_saved_model(spark, source, rows, saved, caplog):
    with caplog.at_level(logging.INFO, "barcast"):
        [report] = training.train_and_evaluate(
            spark, source.path, SMALL_BOOSTING_CONFIG
        ).collect()

    test_pdf, [model] = rows[rows.side == "test"], load_models(saved)
    scores = model.scores(test_pdf[list(FEATURES)].to_numpy())
    assert report[:4] == (
        test_pdf.trading_date.min(),
        len(rows) - len(test_pdf),
        len(test_pdf),
        len(model),
    )
    assert report.auc == approx(auc(test_pdf.label, scores)) and report.auc > 0.7
    assert report.accuracy == approx(((scores > 0) == test_pdf.label).mean())
    assert report.lift == approx(
        report.accuracy - max(test_pdf.label.mean(), 1 - test_pdf.label.mean())
    )
    assert all(
        text in caplog.text
        for text in (
            "train side",
            "test side",
            "test log loss",
            "feature  1: return_1d",
        )
    )


def test_exported_nodes_reproduce_holdout_probabilities(spark, source, rows):
    nodes = training.export_trained_model(
        spark, source.path, SMALL_BOOSTING_CONFIG
    ).collect()
    predictions_pdf = (
        training.holdout_predictions(spark, source.path, SMALL_BOOSTING_CONFIG)
        .toPandas()
        .sort_values(list(BAR_KEY))
    )

    test_pdf = rows[rows.side == "test"]
    model = Ensemble("m", (Node(*row[1:]) for row in nodes))
    assert model.tree_numbers == list(range(1, len(model) + 1))
    assert test_pdf[list(FEATURES)].isna().any(axis=None)
    assert predictions_pdf.prob_up.to_numpy() == approx(
        1 / (1 + np.exp(-model.scores(test_pdf[list(FEATURES)].to_numpy())))
    )
    assert list(predictions_pdf.label) == list(test_pdf.label) and list(
        predictions_pdf.predicted
    ) == list(predictions_pdf.prob_up > 0.5)


def test_early_stopping_trains_while_loss_improves_and_keeps_best_round(matrix):
    settings = Boosting(trees=40, max_depth=1, learning_rate=0.2)
    fit_result = fit_until_no_gain(
        filter_train_split(matrix), held_out(matrix), settings, "m", patience=2
    )

    assert 4 < len(fit_result.losses) < 40
    assert (
        len(fit_result.model)
        == np.argmin(fit_result.losses) + 1
        == len(fit_result.losses) - 2
    )
    fit_result.verify(fit_result.model, held_out(matrix))
    with pytest.raises(ModelError, match="away from the model as fitted"):
        fit_result.verify(fit_result.model.trees(0, 1), held_out(matrix))


def test_model_learns_from_missingness(matrix, rows):
    missingness_df = matrix.withColumn("label", isnull("volume_change_1d").cast("long"))
    model = fit_classifier(
        missingness_df, replace(SMALL_BOOSTING_CONFIG, feature_fraction=1), "m"
    )
    assert (
        (model.scores(rows[list(FEATURES)].to_numpy()) > 0)
        == rows.volume_change_1d.isna()
    ).all()


def test_fit_uses_only_configured_features_and_ignores_row_order(matrix):
    settings = replace(SMALL_BOOSTING_CONFIG, features=("rsi_14", "sector_return_1d"))
    model, reordered_model = (
        fit_classifier(df, settings, "m")
        for df in (matrix, matrix.orderBy("rsi_14").repartition(5))
    )
    assert {name for name, splits in model.split_counts().items() if splits} == set(
        settings.features
    )
    assert list(model.nodes()) == list(reordered_model.nodes())


def test_fit_is_deterministic_across_cluster_sizes(spark, monkeypatch):
    noise_exprs = (
        f"xxhash64(id, {slot}) / 1e19 AS {name}" for slot, name in enumerate(FEATURES)
    )
    train_df = spark.range(50_000).selectExpr(
        "id AS asset_id", "DATE '2024-12-31' AS trading_date", *noise_exprs
    )
    train_df = train_df.withColumn(
        "label", expr("bigint(return_1d + xxhash64(asset_id) / 1e19 > 0)")
    )
    fitted_nodes = []
    for cores in (2, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        fitted_nodes.append(
            np.array(list(fit_classifier(train_df, SMALL_BOOSTING_CONFIG, "m").nodes()))
        )
    assert fitted_nodes[0] == approx(fitted_nodes[1], abs=1e-12)


def test_incorrectly_converted_model_is_not_saved(source, output, monkeypatch):
    build_dataset(source, output)
    monkeypatch.setattr("barcast.models.training.FEATURES", FEATURES[::-1])
    with pytest.raises(ModelError, match="away from the model as fitted"):
        train(output, output, "m", SMALL_BOOSTING_CONFIG)
    assert not output.table(MODEL_NODES).exists()


def test_random_labels_give_chance_level_auc(matrix):
    random_labels_df = matrix.withColumn(
        "label", pmod(xxhash64("asset_id", "trading_date"), 2)
    )
    [metrics] = experiments.evaluate(
        held_out(random_labels_df),
        [
            fit_classifier(
                filter_train_split(random_labels_df), SMALL_BOOSTING_CONFIG, "m"
            )
        ],
    ).collect()
    assert metrics.auc == approx(0.5, abs=0.08)


def test_walk_forward_folds_train_only_on_earlier_dates(spark, source, matrix, rows):
    result_pdf = (
        training.walk_forward_predictions(spark, source.path, SMALL_BOOSTING_CONFIG)
        .toPandas()
        .sort_values(list(BAR_KEY))
    )
    dates = sorted(set(rows.trading_date))
    fold_ids = rows.trading_date.map(
        {date: 5 * i // len(dates) for i, date in enumerate(dates)}
    )
    assert list(result_pdf.fold) == list(fold_ids[fold_ids >= 2])
    assert list(result_pdf.train_rows) == [
        (fold_ids < fold).sum() for fold in result_pdf.fold
    ]
    assert auc(result_pdf.label, result_pdf.prob_up) > 0.7

    first_fold_pdf = result_pdf[result_pdf.fold == 2]
    flipped_label = when(
        col("trading_date") >= first_fold_pdf.trading_date.min(), 1 - col("label")
    ).otherwise(col("label"))
    rerun_df = experiments.walk_forward(
        matrix.withColumn("label", flipped_label), SMALL_BOOSTING_CONFIG
    ).where("fold = 2")
    assert [row.prob_up for row in sorted(rerun_df.collect())] == approx(
        list(first_fold_pdf.prob_up)
    )


def test_tuning_saves_the_model_with_the_lowest_validation_loss(
    spark, source, rows, saved
):
    trials = training.tune_classifier(
        spark, source.path, SMALL_BOOSTING_CONFIG
    ).collect()

    [best_trial], [model] = [trial for trial in trials if trial.is_best], load_models(
        saved
    )
    settings = json.loads(saved.read(MODEL_SETTINGS).first().settings)
    train_pdf = rows[rows.side == "train"]
    test_pdf = rows[rows.side == "test"]
    dates = sorted(set(train_pdf.trading_date))
    fit_row_count = (train_pdf.trading_date < dates[len(dates) * 85 // 100]).sum()
    assert sorted(trial[:5] for trial in trials) == [
        (depth, rate, fit_row_count, len(train_pdf) - fit_row_count, 3)
        for depth in (3, 5)
        for rate in (0.03, 0.1)
    ]
    assert best_trial.validation_loss == min(trial.validation_loss for trial in trials)
    assert (settings["max_depth"], settings["learning_rate"]) == best_trial[:2]
    assert best_trial.test_auc == approx(
        auc(test_pdf.label, model.scores(test_pdf[list(FEATURES)].to_numpy()))
    )
    assert [trial.test_auc for trial in trials].count(None) == 3


def test_ablation_uses_same_train_test_split_for_each_feature_set(spark, source, rows):
    result = sorted(
        training.feature_ablation(spark, source.path, SMALL_BOOSTING_CONFIG).collect()
    )
    sizes = (rows.side == "train").sum(), (rows.side == "test").sum(), 3
    assert [row[:5] for row in result] == [
        ("all", 15, *sizes),
        ("no_volume", 13, *sizes),
        ("single_asset", 11, *sizes),
    ]
    assert all(row.auc > 0.7 and row.log_loss < 0.65 for row in result)


def test_large_sectors_use_dedicated_models(spark, source, rows, saved):
    result_pdf = (
        training.sector_models(spark, source.path, SMALL_BOOSTING_CONFIG)
        .toPandas()
        .sort_values(list(BAR_KEY))
    )

    models = {model.version: model for model in load_models(saved)}
    test_pdf = rows[rows.side == "test"]
    train_sectors = rows[rows.side == "train"].asset_id.map(dict(enumerate(SECTORS)))
    assert set(models) == {"pooled", "sector:Tech", "sector:tech"}
    for row, features in zip(
        result_pdf.itertuples(), test_pdf[list(FEATURES)].to_numpy(), strict=True
    ):
        sector_model = models.get(f"sector:{row.sector}")
        expected = (
            ("sector", (train_sectors == row.sector).sum())
            if sector_model
            else ("pooled", len(train_sectors))
        )
        assert (row.model_scope, row.train_rows) == expected
        assert row.prob_up == approx(
            1
            / (
                1
                + np.exp(-(sector_model or models["pooled"]).scores(features[None])[0])
            )
        )
    assert auc(result_pdf.label, result_pdf.prob_up) > 0.7


def test_regression_beats_zero_return_baseline(spark, source, rows):
    result_pdf = training.next_return_regression(
        spark, source.path, SMALL_BOOSTING_CONFIG
    ).toPandas()
    assert len(result_pdf) == (rows.side == "test").sum()
    assert result_pdf.predicted_return.corr(result_pdf.clipped_return) > 0.4
    assert ((result_pdf.predicted_return - result_pdf.clipped_return) ** 2).mean() < (
        result_pdf.clipped_return**2
    ).mean()


def test_retraining_publishes_from_the_new_model(spark, source):
    result = sorted(
        retrain_and_publish(
            spark, source.path, settings=SMALL_BOOSTING_CONFIG
        ).collect()
    )
    assert [row[:5] for row in result] == [
        (asset_id, day(0), "inserted" if asset_id else "updated", "retrained", 3)
        for asset_id in range(len(SECTORS) - 1)
    ]
    assert {tuple(row.factor_names) for row in result} == {
        tuple(result[0].factor_names)
    }
    assert result[0].factor_names[0] == "return_1d"
    for row in result:
        confidence, direction = max((row.prob_up, "up"), (1 - row.prob_up, "down"))
        assert row.confidence == round(confidence, 4)
        assert (
            row.title
            == f"A{row.asset_id}: model leans {direction} for tomorrow ({confidence:.0%})"
        )


def test_failed_stage_blocks_downstream_and_restart_skips_upstream(
    source, make_source, output
):
    one_date_source = make_source(asset_prices=bars(1, range(100, 151)))
    with pytest.raises(TrainingError, match="no train rows"):
        retrain(one_date_source, output, "m", day(0), SMALL_BOOSTING_CONFIG)
    assert not output.table(INSIGHTS).exists()

    build_dataset(source, output)
    dataset_files = output.read(DATASET).inputFiles()
    assert (
        retrain(
            source, output, "m", day(0), SMALL_BOOSTING_CONFIG, start_at="train"
        ).succeeded
        == len(SECTORS) - 1
    )
    assert sorted(output.read(DATASET).inputFiles()) == sorted(dataset_files)


def test_insufficient_data_raises_training_error(spark, make_source, output):
    build_dataset(make_source(), output)
    with pytest.raises(TrainingError):
        train(output, output, "m", SMALL_BOOSTING_CONFIG)
    two_date_source = make_source(asset_prices=bars(1, range(100, 152)))
    for query in (training.walk_forward_predictions, training.tune_classifier):
        with pytest.raises(TrainingError):
            query(spark, two_date_source.path, SMALL_BOOSTING_CONFIG)
