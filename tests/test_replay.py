"""Tests for point-in-time replay on a synthetic feed with many late, early and corrected bars."""

from random import Random

import pytest

from barcast.operators.latest import compute_latest_features, filter_scorable
from barcast.operators.replay import compute_point_in_time_features
from barcast.runtime.literals import create_local_df
from barcast.schemas import ASSETS, BAR_KEY, FEATURE_INPUTS, FEATURES
from tests.building import asset, day, make_dataframe
from tests.comparing import assert_same_rows

BAR_SCHEMA = ", ".join(
    ["asset_id long, trading_date date", *(f"{name} double" for name in FEATURE_INPUTS)]
)
BAR_VERSION_SCHEMA = f"known_from date, {BAR_SCHEMA}"


def bar(rng, asset_id, offset):
    return asset_id, day(offset), *(rng.uniform(90, 110) for _ in FEATURE_INPUTS)


@pytest.fixture
def assets(spark):
    return make_dataframe(
        spark,
        ASSETS,
        [asset(asset_id, f"sector {asset_id % 2}") for asset_id in range(6)],
    )


def test_replay_is_point_in_time_correct_with_out_of_order_late_bars(spark, assets):
    rng = Random(8)
    run_days = [1, 4, 5, 9]
    lookback_days = 40
    stored_bars = [
        bar(rng, asset_id, offset)
        for asset_id in range(6)
        for offset in range(-50, 0)
        if rng.random() < 0.45
    ]
    arrivals = {
        (rng.choice(run_days), rng.randrange(6), rng.randrange(-45, 11))
        for _ in range(300)
    }
    versions = [
        (day(arrival_day), *bar(rng, asset_id, offset))
        for arrival_day, asset_id, offset in sorted(arrivals)
    ]
    input_dfs = (
        create_local_df(spark, stored_bars, BAR_SCHEMA),
        create_local_df(spark, versions, BAR_VERSION_SCHEMA),
        assets,
    )
    replayed_df = spark.createDataFrame(
        compute_point_in_time_features(
            *input_dfs, [day(run_day) for run_day in run_days], lookback_days
        ).toArrow()
    )

    for run_day, hindsight in [*((run_day, False) for run_day in run_days), (4, True)]:
        known_bars = {
            row[:2]: row
            for row in stored_bars
            + [row[1:] for row in versions if hindsight or row[0] <= day(run_day)]
        }
        prices_df = create_local_df(
            spark,
            [
                row
                for row in known_bars.values()
                if day(run_day - lookback_days) <= row[1] <= day(run_day)
            ],
            BAR_SCHEMA,
        )
        expected = (
            filter_scorable(compute_latest_features(prices_df, assets))
            .select(*BAR_KEY, *FEATURES)
            .toArrow()
        )
        actual_df = replayed_df.filter(
            (replayed_df.as_of == day(run_day)) & (replayed_df.hindsight == hindsight)
        )
        assert len(expected)
        assert_same_rows(actual_df.select(*BAR_KEY, *FEATURES), expected)


def test_additional_runs_over_same_bars_shuffle_no_extra_rows(spark, assets, cost):
    rng = Random(9)
    stored_df = create_local_df(
        spark,
        [
            bar(rng, asset_id, offset)
            for asset_id in range(6)
            for offset in range(-30, 0)
        ],
        BAR_SCHEMA,
    )
    input_dfs = stored_df, create_local_df(spark, [], BAR_VERSION_SCHEMA), assets
    few_runs_metrics, many_runs_metrics = (
        cost(
            compute_point_in_time_features(
                *input_dfs, [day(run_day) for run_day in range(num_runs)]
            ).collect
        )
        for num_runs in (2, 40)
    )
    assert many_runs_metrics.rows_shuffled == few_runs_metrics.rows_shuffled
