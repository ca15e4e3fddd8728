"""Tests for scoring, explaining, refitting and calibrating saved models against brute-force references."""

from itertools import combinations
from math import comb, inf, isnan, nan
from random import Random

import numpy as np
import pytest
from pytest import approx

from barcast.errors import ModelError
from barcast.models.calibration import calibrate
from barcast.models.ensemble import LEAF, Ensemble, Node
from barcast.models.refit import refit_leaves
from barcast.models.stopping import apply_early_stopping
from barcast.models.store import load_model, load_models, save_models
from barcast.operators.matrix import filter_train_split
from barcast.queries.dataset import feature_matrix
from barcast.queries.dataset_sql import FEATURE_MATRIX
from barcast.queries.evaluation import (
    early_stopping_curve,
    evaluate_models,
    permutation_importance,
    score_history,
)
from barcast.queries.features_sql import LATEST_FEATURES
from barcast.queries.predictions import prediction_contributions, score_latest
from barcast.queries.streams import stream_live_predictions
from barcast.queries.training import calibrate_probabilities, refit_leaf_values
from barcast.runtime.literals import create_local_df
from barcast.schemas import ASSET_PRICES, ASSETS, FEATURES
from barcast.sources.locations import Folder
from tests.building import (
    asset,
    bars,
    make_node_rows,
    make_random_tree,
    random_walk,
    make_stump,
    write_source,
)
from tests.comparing import assert_same_rows, run_sql

SLOTS = (0, 1, 7, 11, 12, 13)
TREES = (1, 2, 5, 6)
THRESHOLDS = (-0.0071, -0.0013, 0.0022, 0.0093, 9.0)
NODES = [
    node
    for tree_no in TREES
    for node in make_random_tree(Random(tree_no + 20), tree_no, SLOTS, THRESHOLDS)
]


def get_decision_path(tree, features):
    """Return the node numbers on a row's root-to-leaf path. `tree` is a dict keyed by node number."""
    path = [1]
    while (node := tree[path[-1]]).slot != LEAF:
        value = features[node.slot]
        path.append(
            2 * node.node_no
            + (not node.missing_left if isnan(value) else value > node.threshold)
        )
    return path


def group_nodes_by_tree(nodes):
    tree_numbers = sorted({node.tree_no for node in nodes})
    return {
        tree_no: {node.node_no: node for node in nodes if node.tree_no == tree_no}
        for tree_no in tree_numbers
    }


def compute_reference_scores(nodes, matrix):
    trees = group_nodes_by_tree(nodes).values()
    return np.array(
        [
            sum(tree[get_decision_path(tree, row)[-1]].leaf_value for tree in trees)
            for row in matrix
        ]
    )


def mean_log_loss(scores, labels):
    return np.logaddexp(0, np.where(labels == 1, -scores, scores)).mean()


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    rng = Random(11)
    prices = []
    for asset_id in range(8):
        volumes = [
            None if rng.random() < 0.1 else float(rng.randint(990, 1010))
            for _ in range(110)
        ]
        prices += bars(asset_id, random_walk(rng, 110, momentum=0.3), volumes)
    assets = [
        asset(asset_id, sector)
        for asset_id, sector in enumerate(["Tech"] * 4 + ["", "", None])
    ]
    folder = Folder(spark, str(tmp_path_factory.mktemp("source")))
    nodes = make_node_rows("made up", NODES)
    return write_source(
        folder, assets=assets, asset_prices=prices + prices[:99], model_nodes=nodes
    )


@pytest.fixture(scope="module")
def sides(source):
    """Return (features, labels) arrays keyed by train/test split."""
    matrix = run_sql(FEATURE_MATRIX, source).to_pandas()
    return {
        split: (rows[list(FEATURES)].to_numpy(), rows.label.to_numpy())
        for split, rows in matrix.groupby("side")
    }


def test_batch_scoring_matches_per_row_tree_traversal():
    rng = Random(0)
    thresholds = (-inf, -1.0, 0.0, 0.5, inf)
    nodes = [
        node
        for tree_no in range(1, 40)
        for node in make_random_tree(rng, tree_no, range(15), thresholds)
    ]
    matrix = np.array(
        [rng.choices((*thresholds, nan, -0.0, 0.2, 7.0), k=15) for _ in range(1200)]
    )
    model = Ensemble("m", nodes)
    trees = group_nodes_by_tree(nodes).values()
    assert model.leaves(matrix).tolist() == [
        [get_decision_path(tree, row)[-1] for tree in trees] for row in matrix
    ]
    assert (
        model.scores(matrix).tolist()
        == compute_reference_scores(nodes, matrix).tolist()
    )
    assert model.scores(matrix[:0]).shape == (0,)


@pytest.mark.parametrize(
    "nodes",
    [
        pytest.param([], id="no trees"),
        pytest.param(make_stump(1, 0, 0, 1, 2)[:2], id="no right child"),
        pytest.param(make_stump(1, 0, 0, 1, 2)[1:], id="no root"),
        pytest.param([Node(1, 1), Node(1, 2)], id="child of a leaf"),
        pytest.param(make_stump(1, 15, 0, 1, 2), id="unknown slot"),
        pytest.param([Node(1, 64)], id="too deep"),
    ],
)
def test_malformed_model_is_rejected(nodes):
    with pytest.raises(ModelError):
        Ensemble("m", nodes)


def test_top_weights_break_ties_by_slot_and_normalize_by_total_splits():
    nodes = [
        node
        for tree_no, slot in enumerate((9, 14, 3, 14, 0), start=1)
        for node in make_stump(tree_no, slot, 0, 1, 2)
    ]
    expected = [
        ("relative_return_vs_sector", 0.4),
        ("return_1d", 0.2),
        ("return_20d", 0.2),
    ]
    assert list(Ensemble("m", nodes).top_weights().items()) == expected
    assert Ensemble("m", [Node(1, 1)]).top_weights() == dict.fromkeys(FEATURES[:3])


def test_save_models_overwrites_only_the_matching_version(output):
    stump = make_stump(1, 3, 0.25, -1.0, 1.0, missing_left=True)
    save_models(output, Ensemble("a", NODES), Ensemble("b", NODES))
    save_models(output, Ensemble("a", stump))
    assert [list(model.nodes()) for model in load_models(output)] == [
        stump,
        sorted(NODES),
    ]


@pytest.mark.parametrize(
    "query", [score_history, score_latest, stream_live_predictions]
)
def test_missing_model_raises_before_reading_prices(spark, output, query):
    save_models(output, Ensemble("other", NODES))
    with pytest.raises(ModelError, match="no saved model"):
        query(spark, output.path)


@pytest.mark.parametrize("query", [evaluate_models, early_stopping_curve])
def test_batched_evaluation_matches_single_pass_for_any_model_size(
    spark, source, make_source, monkeypatch, query
):
    large_model_nodes = [
        node
        for tree_no in range(1, 1002)
        for node in make_stump(tree_no, tree_no % 15, 0.0, -0.001, 0.001)
    ]
    tables = {
        table.name: source.read(table).toArrow().to_pylist()
        for table in (ASSETS, ASSET_PRICES)
    }
    nodes = (
        make_node_rows("long", large_model_nodes)
        + make_node_rows("short", NODES)
        + make_node_rows("tiny", make_stump(1, 0, 0.0, -1, 1))
    )
    multi_model_source = make_source(**tables, model_nodes=nodes)
    single_pass_result = query(spark, multi_model_source.path).toArrow()
    assert set(single_pass_result["model_version"].to_pylist()) == {
        "long",
        "short",
        "tiny",
    }
    monkeypatch.setattr("barcast.models.store.NODES_PER_PASS", 2000)
    assert_same_rows(query(spark, multi_model_source.path), single_pass_result)


def test_early_stopping_truncates_curve_when_patience_is_exhausted(spark):
    losses = [
        ("m", round_no, loss)
        for round_no, loss in enumerate([5.0, 6.0, 4.0, 4.0, 7.0, 1.0], start=1)
    ]
    curve_df = apply_early_stopping(
        create_local_df(
            spark, losses, "model_version string, round_no long, log_loss double"
        ),
        patience=2,
    )
    expected = [
        (1, 1, False),
        (2, 1, False),
        (3, 3, True),
        (4, 3, False),
        (5, 3, False),
    ]
    assert (
        sorted(curve_df.select("round_no", "best_round", "is_kept").collect())
        == expected
    )


def test_contributions_match_shapley_values(spark, source, sides):
    trees, (train_features, _) = group_nodes_by_tree(NODES), sides["train"]
    cover = {
        tree_no: np.bincount(
            [n for row in train_features for n in get_decision_path(tree, row)],
            minlength=64,
        )
        for tree_no, tree in trees.items()
    }
    assert any(
        cover[node.tree_no][node.node_no] == 0 for node in NODES if node.slot != LEAF
    )

    def compute_expectation(tree_no, node_no, features, coalition):
        node = trees[tree_no][node_no]
        if node.slot == LEAF:
            return node.leaf_value
        left, right = (
            compute_expectation(tree_no, 2 * node_no + branch, features, coalition)
            for branch in (0, 1)
        )
        if node.slot in coalition:
            return left if features[node.slot] <= node.threshold else right
        left_fraction = (
            cover[tree_no][2 * node_no] / cover[tree_no][node_no]
            if cover[tree_no][node_no]
            else 0.5
        )
        return left_fraction * left + (1 - left_fraction) * right

    expected = {}
    coalitions = [
        frozenset(members)
        for size in range(len(SLOTS) + 1)
        for members in combinations(SLOTS, size)
    ]
    for row in run_sql(LATEST_FEATURES, source).to_pylist():
        coalition_values = {
            s: sum(
                compute_expectation(tree_no, 1, [row[name] for name in FEATURES], s)
                for tree_no in trees
            )
            for s in coalitions
        }
        for slot, name in enumerate(FEATURES):
            weighted_marginals = (
                (coalition_values[s] - coalition_values[s - {slot}])
                / comb(len(SLOTS) - 1, len(s) - 1)
                for s in coalitions
                if slot in s
            )
            expected[row["asset_id"], name] = sum(weighted_marginals) / len(SLOTS)

    rows = prediction_contributions(spark, source.path, version="made up").collect()
    assert {(row.asset_id, row.feature): row.contribution for row in rows} == approx(
        expected, abs=1e-12
    )
    assert [row.base_score for row in rows] == approx(
        [coalition_values[frozenset()]] * 6 * 15, abs=1e-12
    )


def test_permutation_importance_approximates_mean_over_all_substitutions(
    spark, source, sides, configure
):
    (features, labels), model = sides["test"], Ensemble("m", NODES)
    base_loss = mean_log_loss(compute_reference_scores(NODES, features), labels)
    result = permutation_importance(spark, source.path, "made up").toArrow()

    assert sorted(result["feature"].to_pylist()) == sorted(FEATURES)
    for row in result.to_pylist():
        slot = FEATURES.index(row["feature"])
        perturbed_matrices = (
            np.where(np.arange(15) == slot, value, features)
            for value in features[:, slot]
        )
        loss_increase = (
            np.mean(
                [
                    mean_log_loss(model.scores(matrix), labels)
                    for matrix in perturbed_matrices
                ]
            )
            - base_loss
        )
        assert (row["splits"], row["test_rows"]) == (
            sum(node.slot == slot for node in NODES),
            len(labels),
        )
        assert row["base_loss"] == approx(base_loss, abs=1e-12)
        assert row["loss_increase"] == (
            approx(loss_increase, abs=0.5 / len(labels) ** 0.5) if row["splits"] else 0
        )

    configure({"spark.sql.shuffle.partitions": "3"})
    assert_same_rows(
        permutation_importance(spark, source.path, "made up"), result, tolerance=0
    )


def test_refitted_leaves_are_newton_steps(spark, source, sides):
    features, labels = sides["train"]
    scores, expected = np.zeros(len(labels)), []
    for tree_no, tree in group_nodes_by_tree(NODES).items():
        leaf_ids, prob_up, leaves = (
            np.array([get_decision_path(tree, row)[-1] for row in features]),
            1 / (1 + np.exp(-scores)),
            [],
        )
        for node in sorted(node for node in tree.values() if node.slot == LEAF):
            leaf_mask = leaf_ids == node.node_no
            step = (
                0.03
                * (labels - prob_up)[leaf_mask].sum()
                / (prob_up * (1 - prob_up))[leaf_mask].sum()
                if leaf_mask.any()
                else 0
            )
            scores[leaf_mask] += step
            leaves.append(
                (tree_no, node.node_no, leaf_mask.sum(), node.leaf_value, step)
            )
        expected += [(*leaf, mean_log_loss(scores, labels)) for leaf in leaves]

    result = refit_leaf_values(spark, source.path, "made up").collect()
    assert np.array(sorted(result)) == approx(np.array(expected), abs=1e-12)


def test_refit_on_empty_input_sets_leaf_values_to_zero(spark, source):
    empty_df = filter_train_split(feature_matrix(spark, source.path)).where("label = 2")
    model, leaves = refit_leaves(empty_df, load_model(source, "made up"), "new")
    assert {(leaf.leaf_rows, leaf.new_value, leaf.train_loss) for leaf in leaves} == {
        (0, 0, None)
    }
    assert (model.version, list(model.nodes())) == (
        "new",
        [node._replace(leaf_value=0) for node in sorted(NODES)],
    )


def test_calibration_minimizes_train_loss(spark, source, sides):
    [row] = calibrate_probabilities(spark, source.path).collect()
    train_scores, test_scores = (
        compute_reference_scores(NODES, sides[split][0]) for split in ("train", "test")
    )
    train_labels = sides["train"][1]
    test_labels = sides["test"][1]
    residuals = train_labels - 1 / (
        1 + np.exp(-(row.slope * train_scores + row.intercept))
    )
    assert row.train_rows == len(train_scores)
    assert (residuals.mean(), (residuals * train_scores).mean()) == approx(
        (0, 0), abs=1e-7
    )
    assert row.test_loss_before == approx(mean_log_loss(test_scores, test_labels))
    assert row.test_loss_after == approx(
        mean_log_loss(row.slope * test_scores + row.intercept, test_labels)
    )


def test_calibration_returns_null_without_unique_minimum(spark):
    train_cases = {
        "separable": [(0, 1.0), (1, 2.0)],
        "touching": [(1, 1.0), (1, 2.0), (0, 2.0), (0, 3.0)],
        "constant": [(0, 1.0), (1, 1.0)],
        "one class": [(1, 1.0), (1, 2.0)],
        "no rows": [],
    }
    rows = [
        (name, "train", *row) for name in train_cases for row in train_cases[name]
    ] + [(name, "test", 1, 0.0) for name in train_cases]
    scored_df = create_local_df(
        spark, rows, "model_version string, side string, label long, raw_score double"
    )
    result_df = calibrate(scored_df, list(train_cases))
    expected = [
        (name, len(train_cases[name]), None, None, approx(np.log(2)), None)
        for name in sorted(train_cases)
    ]
    assert sorted(result_df.collect()) == expected
