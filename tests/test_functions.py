"""Tests for parsing, text formatting and date expressions."""

from datetime import UTC, date, datetime
from math import inf, log, nan
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from barcast.functions.dates import utc_date, utc_hour
from barcast.functions.numeric import finite, log_loss
from barcast.functions.text import (
    TITLE_TEMPLATE,
    format_prediction,
    describe_feature,
    parse_direction,
)
from barcast.operators.feed import parse_updates, rejected_updates
from barcast.runtime.literals import create_local_df
from barcast.schemas import PRICE_FEED
from tests.building import make_dataframe, update


def evaluate_expression(spark, schema, values, expression):
    return (
        create_local_df(spark, [(value,) for value in values], schema)
        .select(expression)
        .toArrow()[0]
        .to_pylist()
    )


def test_non_finite_numbers_become_null(spark):
    assert evaluate_expression(
        spark, "x double", [-1.5, nan, inf, -inf, None], finite("x")
    ) == [-1.5, None, None, None, None]


def test_log_loss_stays_finite_for_extreme_scores(spark):
    losses = evaluate_expression(
        spark, "score double", [0.0, 5000.0, -5000.0], log_loss(col("score"), lit(1))
    )
    assert losses == pytest.approx([log(2), 0, 5000])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_feed_numbers_are_parsed_strictly(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = {
        "+07.5": 7.5,
        ".5": 0.5,
        "5.": 5.0,
        "3E4": 3e4,
        " -2e-1  ": -0.2,
        "": None,
        " nAN ": None,
        None: None,
    }
    # Synthetic test data, intentionally malformed.
    malformed = [
        "1,200",
        "$9",
        "9f",
        "9d",
        "Infinity",
        "1e999",
        "0x10",
        "１２",
        "1\n",
        "\t1",
        "-",
        ".",
        "1e",
        "+NaN",
    ]
    malformed.append("9" * 50_000 + "x")
    feed_df = make_dataframe(
        spark,
        PRICE_FEED,
        [update(1, 1, 2, 10, volume=text) for text in [*valid, *malformed]],
    )

    rows = parse_updates(feed_df).select("volume", "reason", "close_price").collect()

    expected = [(number, None, 10) for number in valid.values()] + [
        (None, "bad_number", 10)
    ] * len(malformed)
    assert rows == expected


def test_feed_dates_must_be_valid_iso_dates(spark):
    raw_dates = [
        " 2024-02-29 ",
        "2025-02-29",
        "2025-1-7",
        "2025",
        "2025-01-07x",
        "2025-01-07 00:00",
        "",
        None,
    ]
    parsed_df = parse_updates(
        make_dataframe(
            spark,
            PRICE_FEED,
            [update(1, 1, 0, 10, trading_date=text) for text in raw_dates],
        )
    )
    assert (
        parsed_df.select("trading_date", "reason").collect()
        == [(date(2024, 2, 29), None)] + [(None, "bad_date")] * 7
    )


def test_rejected_update_keeps_raw_values_and_first_rejection_reason(spark):
    feed_df = make_dataframe(
        spark, PRICE_FEED, [update(1, None, 0, " $9", trading_date="soon")] * 2
    )
    [row] = rejected_updates(parse_updates(feed_df)).collect()
    assert (row.reason, row.trading_date, row.close_price) == (
        "no_asset",
        "soon",
        " $9",
    )


@pytest.mark.parametrize(
    ("feature", "value", "sentence"),
    [
        ("rsi_14", 62.5, "RSI(14) is at 62."),
        ("rsi_14", 63.5, "RSI(14) is at 64."),
        ("return_5d", -0.03, "Up -3.00% over the last 5 days."),
        ("return_1d", -0.00001, "Closed -0.00% today."),
        ("market_return_1d", 0.0, "Overall market moved +0.00% today."),
        (
            "relative_return_vs_sector",
            0.0,
            "Stock underperformed its sector by 0.00% today.",
        ),
        (
            "relative_return_vs_market",
            0.005,
            "Stock outperformed the market by 0.50% today.",
        ),
        ("volume_vs_avg", 12.5, "Volume is +1250.0% vs its 20-day average."),
        ("volatility_20d", 0.03125, "20-day volatility is at 0.0312."),
        ("return_10d", 12345.6, "return_10d = 12345.6000"),
        ("return_10d", None, None),
        ("relative_return_vs_market", None, None),
    ],
)
def test_feature_descriptions(spark, feature, value, sentence):
    assert evaluate_expression(
        spark, f"{feature} double", [value], describe_feature(feature)
    ) == [sentence]


def test_rounding_near_ties_matches_python_formatting(spark):
    rng = Random(1)
    values = [rng.randint(-200_000, 200_000) / 20_000 for _ in range(3000)]
    percents = evaluate_expression(
        spark, "return_1d double", values, describe_feature("return_1d")
    )
    decimals = evaluate_expression(
        spark, "return_10d double", values, describe_feature("return_10d")
    )
    assert percents == [f"Closed {value:+.2%} today." for value in values]
    assert decimals == [f"return_10d = {value:.4f}" for value in values]


def test_title_preserves_symbol_and_round_trips_direction(spark):
    prediction_df = create_local_df(
        spark,
        [("%s 5%", "down", 0.625)],
        "symbol string, direction string, confidence double",
    )
    title = format_prediction(TITLE_TEMPLATE)
    assert prediction_df.select(title, parse_direction(title)).first() == (
        "%s 5%: model leans down for tomorrow (62%)",
        "down",
    )


def test_timestamps_are_truncated_to_date_and_hour_in_utc(spark):
    timestamps = [
        datetime(2025, 1, 2, 23, 59, 59, 999999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500000, UTC),
    ]
    expected_hours = [
        datetime(2025, 1, 2, 23, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    assert evaluate_expression(spark, "at timestamp", timestamps, utc_date("at")) == [
        ts.date() for ts in timestamps
    ]
    assert (
        evaluate_expression(spark, "at timestamp", timestamps, utc_hour("at"))
        == expected_hours
    )
