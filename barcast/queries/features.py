"""Queries for technical indicators, market and sector returns, and each asset's latest features."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barcast.operators.bars import deduplicate_bars, get_latest_bars, with_asset_columns
from barcast.operators.cross_section import (
    benchmark_table,
    daily_returns,
    daily_totals,
    market_returns,
    monthly_rotation,
    sector_returns,
    with_benchmarks,
)
from barcast.operators.feature_stats import compare_features
from barcast.operators.indicators import (
    PRICE_INDICATORS,
    RSI_COMPONENT_COLUMNS,
    with_daily_return,
    with_indicators,
    with_next_return,
    with_price_indicators,
)
from barcast.operators.latest import (
    fill_missing_volume_features,
    compute_latest_features,
    find_unscorable_assets,
    filter_scorable,
)
from barcast.queries.common import AS_OF, read_latest_features
from barcast.runtime.concurrency import run_concurrently
from barcast.runtime.workspace import materialize
from barcast.schemas import (
    ASSET_PRICES,
    ASSETS,
    BAR_KEY,
    FEATURE_INPUTS,
    INDICATORS,
    TARGETS,
)
from barcast.sources.locations import Source, open_source


def technical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 16 technical indicators and two next-day targets for every bar."""
    bars_df = deduplicate_bars(
        open_source(spark, data_dir).read(ASSET_PRICES), FEATURE_INPUTS
    )
    return with_indicators(bars_df).selectExpr(
        *BAR_KEY, "close_price", "volume", *INDICATORS, *TARGETS
    )


def rsi_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's relative strength index and its components: price change, average gain and average loss."""
    bars_df = deduplicate_bars(
        open_source(spark, data_dir).read(ASSET_PRICES), ["close_price"]
    )
    return with_price_indicators(bars_df).selectExpr(
        *BAR_KEY, *RSI_COMPONENT_COLUMNS, "rsi_14"
    )


def adjusted_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price indicators and targets from adjusted closes, so stock splits do not appear as price drops.

    Labels that differ from those based on raw closes are flagged in ``label_changed``.
    """
    bars_df = deduplicate_bars(
        open_source(spark, data_dir).read(ASSET_PRICES),
        ["close_price", "adjusted_close"],
    )
    return with_price_indicators(
        with_next_return(bars_df), "adjusted_close"
    ).selectExpr(
        *BAR_KEY,
        *(name for name in PRICE_INDICATORS if name not in ("ma_5", "ma_10")),
        *TARGETS,
        "(target_next_return > 0) != (next_return > 0) AS label_changed",
    )


def cross_sectional_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar with that day's mean market and sector returns and its excess return over each."""
    returns_df = materialize(
        _read_daily_returns(open_source(spark, data_dir)).select(
            *BAR_KEY, "sector", "return_1d"
        ),
        "returns",
    )
    return with_benchmarks(returns_df, benchmark_table(daily_totals(returns_df)))


def latest_relative_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each asset's return with its sector and the market on that asset's latest trading date."""
    source = open_source(spark, data_dir)
    assets_df = source.read(ASSETS)
    returns_df = daily_returns(source.read(ASSET_PRICES), assets_df)
    latest_df = with_asset_columns(
        get_latest_bars(returns_df), assets_df, "symbol"
    ).select(*BAR_KEY, "symbol", "sector", "return_1d")
    return with_benchmarks(latest_df, benchmark_table(daily_totals(returns_df)))


def market_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the equal-weighted market return per trading date."""
    bars_df = deduplicate_bars(
        open_source(spark, data_dir).read(ASSET_PRICES), ["close_price"]
    )
    return market_returns(daily_totals(with_daily_return(bars_df), by=()))


def sector_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the equal-weighted return per sector and trading date."""
    return sector_returns(
        daily_totals(_read_daily_returns(open_source(spark, data_dir)))
    )


def sector_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound sector returns by month, rank the sectors and compare them with the market."""
    return monthly_rotation(
        materialize(
            daily_totals(_read_daily_returns(open_source(spark, data_dir))),
            "daily-totals",
        )
    )


def latest_features(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the latest feature vector for each scorable asset."""
    return filter_scorable(
        read_latest_features(open_source(spark, data_dir), as_of)
    ).drop("bars")


def rejected_assets(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return assets that have recent bars but cannot be scored, along with their missing features."""
    return find_unscorable_assets(
        read_latest_features(open_source(spark, data_dir), as_of)
    )


def train_serve_skew(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare each feature's serving values (lookback window) with its training values (full history)."""
    source = open_source(spark, data_dir)
    history_df = source.read(ASSET_PRICES).filter(col("trading_date") <= as_of)
    serving_df, training_df = run_concurrently(
        spark,
        lambda: fill_missing_volume_features(read_latest_features(source, as_of)),
        lambda: compute_latest_features(history_df, source.read(ASSETS)),
    )
    return compare_features(serving_df, training_df)


def _read_daily_returns(source: Source) -> DataFrame:
    return daily_returns(source.read(ASSET_PRICES), source.read(ASSETS))
