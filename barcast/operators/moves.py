"""Detect unusually large daily moves and decompose them into market, sector and idiosyncratic returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat,
    expr,
    format_string,
    lag,
    lit,
    struct,
    try_divide,
)

from barcast.functions.text import FOUR_PLACES, format_decimal
from barcast.operators.bars import asset_window, deduplicate_bars, with_asset_columns
from barcast.operators.cross_section import (
    benchmark_table,
    daily_returns,
    daily_totals,
    with_benchmarks,
)
from barcast.operators.indicators import with_price_indicators
from barcast.operators.price_checks import (
    has_return_mismatch,
    with_raw_and_adjusted_returns,
)
from barcast.schemas import HISTORICAL, INSIGHT_KEY

VOLATILITY_MULTIPLE = 3.0

# Volatility below this indicates a halted asset, for which any move would be flagged as unusual.
MIN_VOLATILITY = 1e-6

# Used as the model_version of the generated historical insights and the factor_type of their factors.
ATTRIBUTION_MODEL_VERSION = "move_parts"

RETURN_COMPONENTS = {
    "market_part": "the market",
    "sector_part": "its sector",
    "own_part": "the asset itself",
}


def detect_unusual_moves(
    prices: DataFrame, assets: DataFrame, multiple: float = VOLATILITY_MULTIPLE
) -> DataFrame:
    """Return bars that moved more than ``multiple`` times the prior 20-bar volatility, excluding splits.

    The three ``RETURN_COMPONENTS`` sum to ``return_1d``. The sector component is 0 for assets without a sector.
    """
    bars = with_price_indicators(
        with_raw_and_adjusted_returns(
            deduplicate_bars(prices, ["close_price", "adjusted_close"])
        )
    )
    prior_volatility = col("usual_move")
    moves = bars.withColumn(
        "usual_move", lag("volatility_20d").over(asset_window())
    ).filter(
        (col("close_price") > 0)
        & (prior_volatility > MIN_VOLATILITY)
        & (F.abs("return_1d") > multiple * prior_volatility)
    )
    enriched = with_asset_columns(
        moves.filter(~has_return_mismatch()), assets, "symbol", "sector"
    )
    return with_benchmarks(
        enriched, benchmark_table(daily_totals(daily_returns(prices, assets)))
    ).selectExpr(
        "asset_id",
        "trading_date AS event_date",
        "symbol",
        "return_1d",
        "market_return_1d AS market_part",
        "coalesce(sector_return_1d - market_return_1d, 0) AS sector_part",
        "return_1d - coalesce(sector_return_1d, market_return_1d) AS own_part",
    )


def build_historical_drafts(moves: DataFrame) -> DataFrame:
    """Draft a historical insight describing each move and its largest component, with one factor per component."""
    components = [
        struct(
            F.abs(name).alias("size"),
            col(name).alias("part"),
            lit(RETURN_COMPONENTS[name]),
        )
        for name in RETURN_COMPONENTS
    ]
    largest = array_max(array(*components)).cast(
        "struct<size:double,part:double,cause:string>"
    )
    total_magnitude = sum(map(F.abs, RETURN_COMPONENTS))
    factors = [
        struct(
            lit(ATTRIBUTION_MODEL_VERSION).alias("factor_type"),
            lit(name).alias("factor_name"),
            format_decimal(col(name), FOUR_PLACES).alias("factor_value"),
            try_divide(F.abs(name), total_magnitude).alias("weight"),
            concat(_format_percent(col(name)), lit(f" came from {cause}.")).alias(
                "explanation"
            ),
        )
        for name, cause in RETURN_COMPONENTS.items()
    ]
    format_args = (
        expr("coalesce(symbol, 'Asset ' || asset_id)"),
        _format_percent(col("return_1d")),
        expr("string(event_date)"),
    )
    summary_template = (
        "%s moved %s on %s, far more than usual. The largest part, %s, came from %s."
    )
    return moves.select(
        *INSIGHT_KEY,
        lit(HISTORICAL).alias("insight_type"),
        format_string(
            "%s moved %s on %s, mostly through %s", *format_args, largest.cause
        ).alias("title"),
        format_string(
            summary_template, *format_args, _format_percent(largest.part), largest.cause
        ).alias("summary"),
        lit(None).cast("double").alias("confidence"),
        lit(ATTRIBUTION_MODEL_VERSION).alias("model_version"),
        array(*factors).alias("factors"),
    )


def notes(insights: DataFrame) -> DataFrame:
    """Filter to historical insights, which are not unique by asset and date."""
    return insights.filter(col("insight_type") == HISTORICAL)


def _format_percent(value: Column) -> Column:
    return format_string("%+.2f%%", 100 * value)
