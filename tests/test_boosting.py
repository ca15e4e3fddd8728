"""Tests for gradient boosting on synthetic data: parity with MLlib and training cost."""

import re
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import array, col, expr, lit, sha2
from pytest import approx

from barcast.models import binning, boosting, experiments, training
from barcast.models.stopping import loss_by_round
from barcast.models.training import (
    Boosting,
    fit_classifier,
    fit_regressor,
    fit_until_no_gain,
)
from barcast.runtime.workspace import materialize
from barcast.schemas import FEATURES

ROWS = 6000


@pytest.fixture(scope="module")
def matrix(spark):
    feature_exprs = (
        f"nullif(xxhash64(id, {i}) % {9 ** (i % 4 + 1)} / 9, 0) AS {name}"
        for i, name in enumerate(FEATURES)
    )
    key_exprs = (
        "id AS asset_id",
        "DATE '2024-01-01' + int(id % 40) AS trading_date",
        "string(id % 3) AS sector",
    )
    df = spark.range(ROWS, numPartitions=3).selectExpr(
        *key_exprs, "if(id % 40 < 34, 'train', 'test') AS side", *feature_exprs
    )
    df = df.selectExpr(
        "*", "coalesce(return_1d, 1) + xxhash64(asset_id) / 5e18 AS move"
    )
    return materialize(df.selectExpr("*", "bigint(move > 0) AS label"), "matrix")


@pytest.mark.parametrize("learner", [GBTClassifier, GBTRegressor])
def test_trees_match_mllib(matrix, learner):
    config = Boosting(trees=5, max_depth=4)
    if learner is GBTClassifier:
        model, target, scale = fit_classifier(matrix, config, "m"), "label", 2
    else:
        model, target, scale = fit_regressor(matrix, "move", config, "m"), "move", 1
    train_df = matrix.withColumn(
        "features", array_to_vector(array(binning.to_finite_features(FEATURES)))
    )
    tree_params = {
        "maxIter": 5,
        "maxDepth": 4,
        "minInstancesPerNode": 20,
        "maxBins": 255,
    }
    expected = learner(
        labelCol=target,
        stepSize=0.03,
        featureSubsetStrategy="0.8",
        seed=42,
        **tree_params,
    ).fit(train_df)

    for i, (tree, weight) in enumerate(
        zip(expected.trees, expected.treeWeights, strict=True)
    ):
        preorder = sorted(
            model.trees(i, i + 1).nodes(), key=lambda node: bin(node.node_no)
        )
        splits = [
            (int(feature_idx), float(threshold))
            for feature_idx, threshold in re.findall(
                r"feature (\d+) <= (\S+)\)", tree.toDebugString
            )
        ]
        leaves = [
            scale * weight * float(mean)
            for mean in re.findall(r"Predict: (\S+)", tree.toDebugString)
        ]
        assert [
            (node.slot, node.threshold) for node in preorder if node.slot >= 0
        ] == splits
        assert [node.leaf_value for node in preorder if node.slot < 0] == approx(
            leaves, abs=1e-10
        )


def test_shuffle_size_is_independent_of_tree_count(matrix, cost):
    one_tree, three_trees = (
        cost(fit_classifier, matrix, Boosting(trees=trees, max_depth=2), "m")
        for trees in (1, 3)
    )
    assert three_trees.rows_shuffled == one_tree.rows_shuffled


def test_early_stopping_evaluates_each_round_once(matrix, monkeypatch):
    evaluated_rounds = []

    def spy_loss_by_round(*args, **kwargs):
        curve = loss_by_round(*args, **kwargs)
        evaluated_rounds.extend(point.round_no for point in curve.collect())
        return curve

    monkeypatch.setattr(training, "loss_by_round", spy_loss_by_round)
    fit = fit_until_no_gain(
        matrix, matrix, Boosting(trees=12, max_depth=1), "m", patience=3
    )
    assert sorted(evaluated_rounds) == list(range(1, 13))
    assert fit.losses == approx(
        [
            point.log_loss
            for point in sorted(loss_by_round(matrix, [fit.model]).collect())
        ]
    )


def test_task_size_block_size_and_caching_do_not_change_trees(
    spark, matrix, monkeypatch
):
    config = Boosting(trees=8, max_depth=2)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    expected = fit_classifier(matrix, config, "m")
    monkeypatch.setattr(binning, "MIN_ROWS_PER_TASK", 1000)
    monkeypatch.setattr(binning, "ROWS_PER_BLOCK", 100)
    monkeypatch.setattr(boosting, "TREES_PER_LINEAGE", 6)
    assert list(fit_classifier(matrix, config, "m").nodes()) == list(expected.nodes())
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_continued_training_grows_each_tree_once(matrix):
    with patch.object(boosting, "_grow", wraps=boosting._grow) as grow_spy:
        fit = fit_until_no_gain(
            matrix, matrix, Boosting(trees=14, max_depth=1), "m", patience=4
        )
    assert grow_spy.call_count == len(fit.model) == 14


def test_fit_does_not_checkpoint_training_data(spark, matrix):
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    paths_before = set(checkpoint_dir.rglob("*"))
    fit_classifier(matrix, Boosting(trees=2, max_depth=1), "m")
    assert checkpoint_dir.is_dir() and set(checkpoint_dir.rglob("*")) <= paths_before


def test_long_string_ids_do_not_increase_shuffle_size(matrix, cost):
    string_id_df = matrix.withColumn(
        "asset_id", sha2(col("asset_id").cast("string"), 256)
    )
    assert (
        cost(
            fit_classifier, string_id_df, Boosting(trees=1, max_depth=1), "m"
        ).bytes_shuffled
        < 20 * ROWS
    )


def test_ablation_bins_once_and_matches_separate_fits(matrix):
    with patch.object(
        training, "binned_blocks", wraps=binning.binned_blocks
    ) as binning_spy:
        experiments.ablate(matrix, Boosting(trees=1, max_depth=1))
    assert binning_spy.call_count == 1
    configs = {
        name: Boosting(trees=2, max_depth=2, features=FEATURES[i::2])
        for i, name in enumerate("ab")
    }
    for model in training.fit_classifiers(matrix, configs):
        assert list(model.nodes()) == list(
            fit_classifier(matrix, configs[model.version], "m").nodes()
        )


def test_sector_fit_shuffle_size_is_independent_of_tree_count(matrix, cost):
    one_tree, three_trees = (
        cost(experiments.fit_by_sector, matrix, Boosting(trees=trees, max_depth=1))
        for trees in (1, 3)
    )
    assert three_trees.rows_shuffled == one_tree.rows_shuffled


def test_walk_forward_shuffles_blocks_instead_of_fold_rows(matrix, cost):
    assert (
        cost(
            experiments.walk_forward, matrix, Boosting(trees=2, max_depth=1)
        ).rows_shuffled
        < ROWS / 10
    )


def test_tuning_bins_once_for_all_trials(matrix):
    with patch.object(
        training, "binned_blocks", wraps=binning.binned_blocks
    ) as binning_spy:
        experiments.tune(matrix, "m", Boosting(trees=1), depths=(1, 2))
    assert binning_spy.call_count == 1


def test_additional_rounds_do_not_rescan_holdout(matrix, cost):
    three_rounds, seven_rounds = (
        cost(fit_until_no_gain, matrix, matrix, Boosting(trees=n, max_depth=1), "m", 2)
        for n in (3, 7)
    )
    assert seven_rounds.rows_read - three_rounds.rows_read < ROWS


def test_holdout_losses_match_saved_model_on_null_and_non_finite_values(matrix):
    edge_case_expr = "array(double('nan'), double('inf'), double('-inf'), null, return_1d)[int(asset_id % 5)]"
    holdout_df = matrix.withColumn("return_1d", expr(edge_case_expr))
    fit = fit_until_no_gain(
        matrix, holdout_df, Boosting(trees=3, features=FEATURES[::-2]), "m"
    )
    expected = [
        point.log_loss
        for point in sorted(loss_by_round(holdout_df, [fit.model]).collect())
    ]
    assert fit.losses[: len(fit.model)] == approx(expected, abs=1e-12)


@pytest.mark.parametrize("count", [0, 1, 2, 127, 128, 255])
def test_bin_index_equals_number_of_edges_below_value(count):
    edges = np.arange(float(count))
    values = np.arange(-1, 257, 0.5)
    assert binning.to_bins([pa.array(values)], [edges]).tolist() == [
        edges.searchsorted(values).tolist()
    ]


def test_additional_sector_models_do_not_rescan_input(matrix, cost):
    pooled_only, four_models = (
        cost(
            experiments.fit_by_sector, matrix, Boosting(trees=1, max_depth=1), threshold
        )
        for threshold in (90, 5)
    )
    assert four_models.rows_read - pooled_only.rows_read < ROWS


def test_shared_scan_fits_match_separate_fits(spark, matrix):
    conditions = {
        "all": lit(True),
        "few": expr("asset_id < 200"),
        "nullable": expr("return_1d > 0"),
    }
    config = Boosting(trees=2, max_depth=2)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    for model in training.fit_on_parts(matrix, conditions, config):
        expected = fit_classifier(matrix.filter(conditions[model.version]), config, "m")
        assert list(model.nodes()) == list(expected.nodes())
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_additional_folds_do_not_rescan_input(matrix, cost):
    one_fold, three_folds = (
        cost(
            experiments.walk_forward,
            matrix,
            Boosting(trees=1, max_depth=1),
            5,
            first_fold,
        )
        for first_fold in (4, 2)
    )
    assert three_folds.rows_read - one_fold.rows_read < ROWS


def test_most_trees_grow_first_two_levels_in_one_pass(matrix):
    with patch.object(
        RDD, "treeReduce", autospec=True, side_effect=RDD.treeReduce
    ) as tree_reduce_spy:
        model = fit_classifier(matrix, Boosting(trees=12, max_depth=2), "m")
    assert len(list(model.nodes())) == 12 * 7
    assert 12 <= tree_reduce_spy.call_count < 18


@pytest.mark.parametrize("guess", [None, (3, 40), (0, 255)])
def test_speculative_root_split_does_not_change_trees(matrix, monkeypatch, guess):
    config = Boosting(trees=5, max_depth=3)
    original_grow = boosting._grow
    expected = fit_classifier(matrix, config, "m")
    monkeypatch.setattr(
        boosting,
        "_grow",
        lambda compute_stats, subsets, _, *args: original_grow(
            compute_stats, subsets, guess, *args
        ),
    )
    assert list(fit_classifier(matrix, config, "m").nodes()) == list(expected.nodes())
