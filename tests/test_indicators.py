"""Test indicators against hand-calculated values and reference implementations."""

from statistics import fmean, stdev

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from barcast.operators.bars import deduplicate_bars
from barcast.operators.indicators import with_indicators
from barcast.schemas import ASSET_PRICES, INDICATORS, TARGETS
from tests.building import bars, make_dataframe

RAMP = list(range(100, 160))
CASES = {
    "ramp": {"closes": RAMP},
    "fall": {"closes": RAMP[::-1]},
    "flat": {"closes": [100.1] * 60},
    "zigzag": {"closes": [100 + step // 2 + 2 * (step % 2) for step in range(15)]},
    "swings": {"closes": [100, 110, 99, 108.9, 98.01, 107.811]},
    "monthly ramp": {"closes": RAMP, "step": 30},
    "hole": {"closes": [*RAMP[:29], None, *RAMP[30:]]},
    "idle day": {"closes": [1, 2, 3], "volumes": [1000.0, 0.0, 500.0]},
    "other ending": {"closes": [*RAMP[:-1], 1]},
    "early spike": {"closes": [1e300, *RAMP[1:]]},
}


def compute(spark, rows):
    return (
        with_indicators(deduplicate_bars(make_dataframe(spark, ASSET_PRICES, rows)))
        .orderBy("trading_date")
        .collect()
    )


@pytest.fixture(scope="module")
def case(spark):
    rows = compute(
        spark,
        [
            bar
            for asset_id, kwargs in enumerate(CASES.values())
            for bar in bars(asset_id, **kwargs)
        ],
    )
    return {
        name: [row for row in rows if row.asset_id == asset_id]
        for asset_id, name in enumerate(CASES)
    }


def values(rows, columns=INDICATORS + TARGETS):
    return [[row[column] for column in columns] for row in rows]


def find_null_bar_numbers(rows, column):
    return [
        bar_number
        for bar_number, row in enumerate(rows, start=1)
        if row[column] is None
    ]


def test_indicators_for_linear_uptrend(case):
    row = case["ramp"][49]
    assert (row.return_1d, row.return_20d, row.target_next_return) == approx(
        (1 / 148, 20 / 129, 1 / 149)
    )
    assert (row.ma_5, row.ma_20, row.ma_50, row.rsi_14, row.high_low_range) == approx(
        (147, 139.5, 124.5, 100, 2 / 149)
    )
    assert [row.target_next_direction for row in case["ramp"]] == [1] * 59 + [0]


@pytest.mark.parametrize(
    ("name", "first_bar"),
    [
        ("return_20d", 21),
        ("ma_50", 50),
        ("volatility_5d", 6),
        ("volatility_20d", 21),
        ("volume_vs_avg", 20),
        ("rsi_14", 15),
    ],
)
def test_indicator_is_null_until_window_is_full(case, name, first_bar):
    assert find_null_bar_numbers(case["ramp"], name) == list(range(1, first_bar))


def test_rsi_uses_simple_moving_averages(case):
    assert [case[name][-1].rsi_14 for name in ("fall", "flat", "zigzag")] == [
        0,
        None,
        approx(200 / 3),
    ]


def test_volatility_is_sample_standard_deviation(case):
    assert case["swings"][-1].volatility_5d == approx(0.109545, abs=1e-6)
    assert case["flat"][-1].volatility_20d == 0


def test_windows_count_bars_and_not_days(case):
    assert values(case["monthly ramp"]) == values(case["ramp"])


def test_null_close_propagates_to_every_window_containing_it(case):
    assert find_null_bar_numbers(case["hole"], "return_1d") == [1, 30, 31]
    assert find_null_bar_numbers(case["hole"], "ma_5")[4:] == list(range(30, 35))
    assert find_null_bar_numbers(case["hole"], "rsi_14")[14:] == list(range(30, 45))


def test_division_by_zero_returns_null(case):
    assert [row.volume_change_1d for row in case["idle day"]] == [None, -1, None]


def test_only_targets_look_ahead(case):
    assert values(case["other ending"][:-1], INDICATORS) == values(
        case["ramp"][:-1], INDICATORS
    )
    assert case["other ending"][-2].target_next_direction == 0


def test_price_outlier_only_affects_windows_containing_it(case):
    assert values(case["early spike"][50:]) == values(case["ramp"][50:])


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(1, 50_000), min_size=70, max_size=70),
    st.sampled_from([None, 0]),
    st.integers(0, 69),
)
def test_block_aggregates_match_reference_implementations(
    spark, prices_in_cents, bad_close, bad_index
):
    closes = [
        bad_close if i == bad_index else cents / 100
        for i, cents in enumerate(prices_in_cents)
    ]
    close_pairs = [
        (a, b) if None not in (a, b) else None
        for a, b in zip([None, *closes], closes, strict=False)
    ]
    returns = [
        pair[1] / pair[0] - 1 if pair and pair[0] else None for pair in close_pairs
    ]

    def expected_rolling(series, window_size, agg_func):
        windows = (
            series[max(0, end - window_size) : end] for end in range(1, len(series) + 1)
        )
        return approx(
            [
                (
                    agg_func(window)
                    if len(window) == window_size and None not in window
                    else None
                )
                for window in windows
            ]
        )

    def compute_rsi(window):
        total_abs_change = sum(abs(b - a) for a, b in window)
        return (
            100 * sum(max(b - a, 0) for a, b in window) / total_abs_change
            if total_abs_change
            else None
        )

    rows = compute(spark, bars(1, closes))
    assert [row.ma_50 for row in rows] == expected_rolling(closes, 50, fmean)
    assert [row.volatility_20d for row in rows] == expected_rolling(returns, 20, stdev)
    assert [row.rsi_14 for row in rows] == expected_rolling(
        close_pairs, 14, compute_rsi
    )
