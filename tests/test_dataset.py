"""Tests for building, splitting and refreshing the training dataset, and for scoring eligibility."""

import logging
from random import Random

import pytest
from pytest import approx

from barcast.errors import SourceError
from barcast.operators.bars import filter_to_lookback
from barcast.operators.cross_section import (
    benchmark_table,
    daily_totals,
    with_benchmarks,
)
from barcast.operators.dataset import dataset_changes
from barcast.operators.latest import (
    compute_latest_features,
    find_unscorable_assets,
    filter_scorable,
)
from barcast.operators.matrix import split_date
from barcast.plans.dataset import BuildReport, build_dataset, refresh
from barcast.plans.feed import merge_feed
from barcast.queries.dataset_sql import REFRESH_DATASET
from barcast.runtime.literals import create_local_df
from barcast.schemas import ASSET_PRICES, ASSETS, DATASET
from tests.building import asset, bars, day, make_dataframe, random_walk, update
from tests.comparing import assert_same_rows, run_sql


def ramp(asset_id, length):
    return bars(asset_id, range(100, 100 + length))


def test_null_sector_bar_counts_only_in_market_benchmark(spark):
    returns = [
        ("Tech", 0.02),
        ("Tech", 0.04),
        ("Tech", None),
        ("Energy", -0.03),
        (None, 0.05),
    ]
    returns_df = create_local_df(
        spark,
        [(asset_id, day(0), *entry) for asset_id, entry in enumerate(returns)],
        "asset_id long, trading_date date, sector string, return_1d double",
    )
    result = sorted(
        with_benchmarks(returns_df, benchmark_table(daily_totals(returns_df))).collect()
    )
    assert [row.market_return_1d for row in result] == approx([0.02] * 5)
    assert [row.sector_return_1d for row in result] == approx(
        [0.03, 0.03, 0.03, -0.03, None]
    )


@pytest.mark.parametrize(
    ("dates", "train_dates"), [(1, 0), (2, 1), (7, 5), (20, 17), (100, 85), (467, 396)]
)
def test_train_test_split_uses_date_count(dates, train_dates):
    assert split_date([day(offset**2) for offset in range(dates)]) == day(
        train_dates**2
    )


def test_lookback_bounds_are_inclusive(spark):
    prices_df = make_dataframe(
        spark,
        ASSET_PRICES,
        [bar for end in (-181, -180, 0, 1) for bar in bars(1, [5], end=end)],
    )
    assert [
        row.trading_date for row in filter_to_lookback(prices_df, day(0)).collect()
    ] == [day(-180), day(0)]


def test_scoring_requires_21_bars_sector_and_price_movement_but_not_volume(spark):
    null_volume_bars = bars(3, range(100, 130), [1000.0] * 29 + [None])
    prices_df = make_dataframe(
        spark,
        ASSET_PRICES,
        ramp(1, 20)
        + ramp(2, 21)
        + null_volume_bars
        + bars(4, [100] * 30)
        + ramp(5, 30),
    )
    features_df = compute_latest_features(
        prices_df, make_dataframe(spark, ASSETS, map(asset, (1, 2, 3, 4)))
    )

    scorable_df = filter_scorable(features_df).select(
        "asset_id", "volume_filled", "volume_change_1d", "volume_vs_avg"
    )
    assert sorted(scorable_df.collect()) == [(2, False, 0, 0), (3, True, 0, 0)]
    assert {
        row.asset_id: row.missing_features
        for row in find_unscorable_assets(features_df).collect()
    } == {
        1: ["return_20d", "volatility_20d"],
        4: ["rsi_14"],
        5: ["sector_return_1d", "relative_return_vs_sector"],
    }


def test_build_reports_row_counts_and_rerun_overwrites_dataset(make_source, output):
    prices = ramp(1, 50) + ramp(2, 51) + ramp(3, 60) * 2
    report = build_dataset(
        make_source(assets=[asset(1), asset(2)], asset_prices=prices), output
    )
    assert report == BuildReport(2, 161, 60, 150, 11, day(-10), day(-1), 2)
    assert output.read(DATASET).schema == DATASET.schema

    assert build_dataset(make_source(), output) == BuildReport(
        0, 0, 0, 0, 0, None, None, 0
    )
    assert output.read(DATASET).isEmpty()


@pytest.fixture
def market():
    rng = Random(3)
    prices = [
        bar
        for asset_id in (1, 2, 3)
        for bar in bars(asset_id, random_walk(rng, 200), step=2)
    ]
    return {"assets": [asset(1), asset(2), asset(3, "Energy")], "asset_prices": prices}


def test_refresh_changes_only_rows_affected_by_revision(
    spark, make_source, output, market
):
    source = make_source(**market)
    build_dataset(source, output)
    revised_keys_df = create_local_df(
        spark, [(1, day(-200))], "asset_id long, trading_date date"
    )

    changes_df = dataset_changes(
        output.table(DATASET).read,
        source.table(ASSET_PRICES).read,
        source.read(ASSETS),
        revised_keys_df,
    )

    assert dict(changes_df.groupBy("asset_id").count().collect()) == {
        1: 1 + 50,
        2: 2,
        3: 2,
    }


def test_refresh_interrupted_after_merge_can_be_retried(make_source, output, market):
    correction = update(1, 1, -200, 90)
    null_update = update(2, 2, -260, None)
    backfill = update(3, 3, -101, 95)
    new_bar = update(4, 3, 2, 99)
    source = make_source(
        **market, price_feed=[correction, null_update, backfill, new_bar]
    )
    expected = run_sql(REFRESH_DATASET, source).drop_columns("is_new")
    build_dataset(source, output)
    merge_feed(source, output)

    for _ in range(2):
        refresh(source, output)
        assert_same_rows(output.read(DATASET), expected)


def test_refresh_spans_long_trading_gaps_and_inserts_new_rows(
    make_source, output, market
):
    gapped_history = bars(4, range(100, 160), end=-330) + bars(4, [170, 171], end=-199)
    short_history = bars(5, range(100, 150), end=-50, step=2)
    market["asset_prices"] += gapped_history + short_history
    source = make_source(
        **market, price_feed=[update(1, 1, -200, 90), update(2, 5, -141, 104)]
    )
    build_dataset(source, output)
    refresh(source, output)
    assert output.read(DATASET).filter("asset_id = 5").count() == 1
    assert_same_rows(
        output.read(DATASET), run_sql(REFRESH_DATASET, source).drop_columns("is_new")
    )


def test_refresh_applies_each_merged_update_once_per_build(
    make_source, output, market, caplog
):
    source = make_source(**market, price_feed=[update(1, 1, -200, 90)])
    source_without_feed = make_source(**market)
    expected = run_sql(REFRESH_DATASET, source).drop_columns("is_new")
    merge_feed(source, output)

    for _ in range(2):
        build_dataset(source, output)
        refresh(source_without_feed, output)
        assert_same_rows(output.read(DATASET), expected)
    with caplog.at_level(logging.INFO, "barcast"):
        refresh(source, output)
    assert "after 0 revised bars" in caplog.text


def test_refresh_requires_existing_dataset(make_source, output):
    with pytest.raises(SourceError, match="build one first"):
        refresh(make_source(), output)
