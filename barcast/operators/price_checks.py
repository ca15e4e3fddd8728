"""Data quality checks for the assumptions that feature jobs make about stored prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    first,
    lag,
    lower,
    regexp_replace,
    struct,
    when,
)

from barcast.functions.numeric import relative_change
from barcast.operators.bars import (
    asset_window,
    deduplicate_bars_with_counts,
    deduplicate_bars,
)
from barcast.operators.indicators import with_daily_return
from barcast.schemas import BAR_KEY, FEATURE_INPUTS

SPLIT_TOLERANCE = 0.1

BAR_QUALITY_CHECKS = {
    "missing_close": "close_price IS NULL",
    "nonpositive_close": "close_price <= 0",
    "missing_range": "high_price IS NULL OR low_price IS NULL",
    "high_below_low": "high_price < low_price",
    "missing_volume": "volume IS NULL",
    "zero_volume": "volume = 0",
}


def audit_quality_by_asset(prices: DataFrame, assets: DataFrame) -> DataFrame:
    """Report bar count, duplicate count, date range and failures per check for each asset in either table."""
    counts = (
        deduplicate_bars_with_counts(prices, FEATURE_INPUTS)
        .groupBy("asset_id")
        .agg(
            expr("count(*) AS bars"),
            expr("sum(source_rows - 1) AS repeated_rows"),
            expr("min(trading_date) AS first_date"),
            expr("max(trading_date) AS last_date"),
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in BAR_QUALITY_CHECKS.items()
            ),
        )
    )
    joined = counts.join(
        assets.selectExpr("id AS asset_id", "true AS listed"), "asset_id", "full"
    )
    return joined.selectExpr(
        "asset_id", "listed IS TRUE AS known_asset", *counts.columns[1:]
    ).fillna(0)


def find_misspelled_sectors(assets: DataFrame) -> DataFrame:
    """Find case or whitespace variants of a more common sector name, which get a separate sector mean."""
    counts = (
        assets.filter("sector IS NOT NULL")
        .groupBy("sector")
        .agg(expr("count(*) AS assets"))
    )
    normalized_window = Window.partitionBy(lower(regexp_replace("sector", r"\s", "")))
    canonical = first(struct("sector", "assets")).over(
        normalized_window.orderBy(desc("assets"), "sector")
    )
    variants = counts.withColumn("usual", canonical).filter("sector != usual.sector")
    return variants.selectExpr(
        "sector",
        "assets",
        "usual.sector AS usual_sector",
        "usual.assets AS usual_assets",
    )


def with_later_date_count(df: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``later_dates``, the number of distinct trading dates in ``prices`` after each row's date."""
    dates = (
        prices.select("trading_date")
        .distinct()
        .selectExpr("sort_array(collect_list(trading_date), false) AS days")
    )
    calendar = dates.selectExpr("posexplode(days)").selectExpr(
        "col AS trading_date", "bigint(pos) AS later_dates"
    )
    # One row per calendar day at most, so always small enough to broadcast.
    return df.join(broadcast(calendar), "trading_date")


def find_trading_gaps(prices: DataFrame) -> DataFrame:
    """Find consecutive bars of an asset that skip dates on which other assets traded."""
    bars = with_daily_return(
        with_later_date_count(deduplicate_bars(prices, ["close_price"]), prices)
    )
    missed_dates = lag("later_dates").over(asset_window()) - col("later_dates") - 1
    gaps = bars.withColumn("missed_dates", missed_dates).filter("missed_dates > 0")
    return gaps.select(
        "asset_id", "previous_date", "trading_date", "missed_dates", "return_1d"
    )


def with_raw_and_adjusted_returns(bars: DataFrame) -> DataFrame:
    """Add ``raw_return`` and ``adjusted_return``, each null unless both of its prices are positive."""

    def compute_return(price_col: str) -> Column:
        positive_price = when(col(price_col) > 0, col(price_col))
        return relative_change(positive_price, lag(positive_price).over(asset_window()))

    return bars.withColumns(
        {
            "raw_return": compute_return("close_price"),
            "adjusted_return": compute_return("adjusted_close"),
        }
    )


def has_return_mismatch(tolerance: float = SPLIT_TOLERANCE) -> Column:
    """Return whether both returns are non-null and differ by more than ``tolerance``, e.g. at a stock split."""
    return (F.abs(col("raw_return") - col("adjusted_return")) > tolerance).eqNullSafe(
        True
    )


def find_return_mismatches(
    prices: DataFrame, tolerance: float = SPLIT_TOLERANCE
) -> DataFrame:
    """Return the bars flagged by ``has_return_mismatch``, with the implied split ratio."""
    returns = with_raw_and_adjusted_returns(
        deduplicate_bars(prices, ["close_price", "adjusted_close"])
    )
    return returns.filter(has_return_mismatch(tolerance)).selectExpr(
        *BAR_KEY,
        "raw_return",
        "adjusted_return",
        "try_divide(1 + adjusted_return, 1 + raw_return) AS implied_ratio",
    )
