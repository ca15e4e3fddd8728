"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

from barcast.operators import cross_section
from barcast.operators.dataset import labelled_bars
from barcast.plans.dataset import build_dataset
from barcast.queries import dataset, dataset_sql, features, predictions, prices
from barcast.schemas import ASSET_PRICES, ASSETS, DATASET
from tests.comparing import assert_same_rows, get_executed_plan, run_sql


def find_shuffles(plan):
    return re.findall(r"\bExchange (\w+(?:\(\w+)?)", plan)


def test_indicators_use_one_shuffle_one_sort_and_no_python_udfs(spark, small):
    plan = get_executed_plan(features.technical_features(spark, small.path))
    assert find_shuffles(plan) == ["hashpartitioning(asset_id"]
    assert (plan.count(" Sort ["), plan.count("Window [")) == (1, 2)
    assert "Python" not in plan


def test_duplicates_are_dropped_before_shuffle(spark, small):
    plan = get_executed_plan(features.technical_features(spark, small.path))
    assert "partial_collect_set" in plan.partition("Exchange")[2]


def test_wide_dataset_rows_are_not_shuffled(small):
    plan = get_executed_plan(
        labelled_bars(small.read(ASSET_PRICES), small.read(ASSETS))
    )
    assert find_shuffles(plan) == ["hashpartitioning(asset_id"]


def test_unbounded_tables_are_not_broadcast_without_size_check(
    spark, awkward, as_if_large
):
    labelled_df = labelled_bars(awkward.read(ASSET_PRICES), awkward.read(ASSETS))
    assert "Broadcast" not in get_executed_plan(labelled_df)
    assert_same_rows(
        dataset.feature_matrix(spark, awkward.path),
        run_sql(dataset_sql.FEATURE_MATRIX, awkward),
    )


def test_recent_bars_pushes_down_date_filter_and_prunes_columns(
    spark, small, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(prices.recent_bars(spark, small.path))
    assert (
        "GreaterThanOrEqual(trading_date,2024-07-04), LessThanOrEqual(trading_date,2024-12-31)"
        in plan
    )
    assert "adjusted_close" not in plan and "industry" not in plan


def test_top_predictions_applies_limit_before_shuffle(spark, small):
    plan = get_executed_plan(predictions.top_predictions(spark, small.path))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_build_does_not_shuffle_dataset_rows_with_auto_broadcast_disabled(
    medium, output, as_if_large, cost
):
    prices_df = medium.read(ASSET_PRICES)
    assets_df = medium.read(ASSETS)
    totals_df = cross_section.daily_totals(
        cross_section.daily_returns(prices_df, assets_df)
    )
    extra_rows_shuffled = cost(build_dataset, medium, output).rows_shuffled
    extra_rows_shuffled -= cost(cross_section.benchmark_table, totals_df).rows_shuffled
    assert extra_rows_shuffled < output.read(DATASET).count() / 10


def test_benchmark_means_over_size_limit_are_not_broadcast(
    small, as_if_large, monkeypatch
):
    monkeypatch.setattr(cross_section, "MAX_BROADCAST_BYTES", 1000)
    labelled_df = labelled_bars(
        small.read(ASSET_PRICES), small.read(ASSETS), measure_means=True
    )
    assert "Broadcast" not in get_executed_plan(labelled_df)


def test_feature_matrix_scan_has_no_shuffle_with_auto_broadcast_disabled(
    spark, small, as_if_large
):
    assert (
        find_shuffles(get_executed_plan(dataset.feature_matrix(spark, small.path)))
        == []
    )
