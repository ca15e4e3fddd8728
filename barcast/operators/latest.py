"""Compute each asset's latest feature vector using the same definitions as training."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from barcast.operators.bars import (
    LOOKBACK_DAYS,
    asset_window,
    deduplicate_bars,
    get_latest_bars,
    with_asset_columns,
    filter_to_lookback,
)
from barcast.operators.cross_section import (
    benchmark_table,
    daily_returns,
    daily_totals,
    with_benchmarks,
)
from barcast.operators.indicators import FEATURE_LOOKBACK_BARS, with_indicators
from barcast.runtime.concurrency import run_concurrently
from barcast.runtime.workspace import materialize
from barcast.schemas import (
    BAR_KEY,
    FEATURE_INPUTS,
    FEATURES,
    ASSET_FEATURES,
    REQUIRED_FEATURES,
    VOLUME_FEATURES,
)


def compute_latest_features(prices: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute model features for each asset's latest bar, even if stale, with symbol, sector and ``bars``.

    Windows and benchmarks use exactly the given prices, so filter them to the lookback first. The
    computation is eager, so the result is cheap to reuse.
    """

    def compute_asset_features() -> DataFrame:
        return materialize(
            compute_latest_asset_features(
                deduplicate_bars(prices, FEATURE_INPUTS), assets
            ),
            "newest",
        )

    def compute_benchmarks() -> DataFrame:
        return benchmark_table(daily_totals(daily_returns(prices, assets)))

    return with_benchmarks(
        *run_concurrently(
            prices.sparkSession, compute_asset_features, compute_benchmarks
        )
    )


def compute_latest_asset_features(bars: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute the part of ``compute_latest_features`` that depends only on an asset's own bars."""
    bars_with_count = bars.withColumn(
        "bars", count("*").over(Window.partitionBy("asset_id"))
    )
    latest_bars = get_latest_bars(
        with_indicators(get_latest_bars(bars_with_count, FEATURE_LOOKBACK_BARS))
    )
    return with_asset_columns(latest_bars, assets, "symbol", "sector").select(
        *BAR_KEY, "symbol", "sector", "bars", *ASSET_FEATURES
    )


def fill_missing_volume_features(features: DataFrame) -> DataFrame:
    """Fill missing volume features with 0 and flag those rows in ``volume_filled``.

    Live quotes have no volume, and imputing a neutral value is better than dropping the asset.
    """
    any_missing_sql = " OR ".join(f"{name} IS NULL" for name in VOLUME_FEATURES)
    return features.selectExpr("*", f"{any_missing_sql} AS volume_filled").fillna(
        0.0, list(VOLUME_FEATURES)
    )


def filter_scorable(features: DataFrame) -> DataFrame:
    """Keep the rows that have every required feature, and fill missing volume features."""
    return fill_missing_volume_features(features.dropna(subset=list(REQUIRED_FEATURES)))


def find_unscorable_assets(features: DataFrame) -> DataFrame:
    """Return the assets that ``filter_scorable`` drops, with their missing features in slot order."""
    missing_names_sql = ", ".join(
        f"if(nanvl({name}, null) IS NULL, '{name}', null)" for name in REQUIRED_FEATURES
    )
    missing_features_sql = (
        f"array_compact(array({missing_names_sql})) AS missing_features"
    )
    checked_df = features.selectExpr(
        "asset_id", "symbol", "trading_date", "bars", missing_features_sql
    )
    return checked_df.filter("size(missing_features) > 0")


def compute_features_by_run(
    prices: DataFrame,
    assets: DataFrame,
    start_date: date,
    end_date: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute the scorable rows for each daily run date (``as_of``) from ``start_date`` through ``end_date``.

    The windows are computed once for all runs. A run scores a bar if it is the asset's latest and
    the history its features need is within the run's lookback. A return contributes to the benchmarks
    only if its previous bar is also within that lookback.
    """
    if end_date < start_date:
        raise ValueError(
            f"the last run date, {end_date}, lies before the first, {start_date}"
        )
    prices = filter_to_lookback(
        prices, end_date, (end_date - start_date).days + lookback_days
    )

    def get_last_run_covering(oldest_date: Column) -> Column:
        return when(
            oldest_date.isNotNull(),
            least(date_add(oldest_date, lookback_days), lit(end_date)),
        )

    def explode_run_dates(df: DataFrame) -> DataFrame:
        first_run = greatest("trading_date", lit(start_date))
        run_dates = when(first_run <= col("last_run"), sequence(first_run, "last_run"))
        return df.withColumn("as_of", explode(run_dates))

    returns = daily_returns(prices, assets).withColumn(
        "last_run", get_last_run_covering(col("previous_date"))
    )
    totals = (
        explode_run_dates(daily_totals(returns, by=("sector", "last_run")))
        .groupBy("as_of", "trading_date", "sector")
        .agg(
            *(F.sum(name).alias(name) for name in ("bars", "with_return", "return_sum"))
        )
    )

    bars_with_bounds = with_indicators(deduplicate_bars(prices, FEATURE_INPUTS)).select(
        "*",
        lag("trading_date", FEATURE_LOOKBACK_BARS - 1)
        .over(asset_window())
        .alias("oldest_date"),
        lead("trading_date").over(asset_window()).alias("next_date"),
    )
    last_run = least(
        get_last_run_covering(col("oldest_date")), date_sub("next_date", 1)
    )
    latest_bars = explode_run_dates(
        bars_with_bounds.filter("oldest_date IS NOT NULL").withColumn(
            "last_run", last_run
        )
    )
    join_key = ("as_of", "trading_date")
    features = with_benchmarks(
        with_asset_columns(latest_bars, assets, "symbol", "sector"),
        benchmark_table(totals, join_key),
        join_key,
    )
    return filter_scorable(
        features.selectExpr("as_of", *BAR_KEY, "symbol", "sector", *FEATURES)
    )
