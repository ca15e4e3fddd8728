"""Convert price rows to bars: one row per asset and date, with non-finite values set to null.

After deduplication an asset has at most one bar per calendar day, regardless of table size. This
bound makes it safe to hold an asset's history in a single window partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lead, struct

from barcast.functions.numeric import finite
from barcast.schemas import BAR_KEY, BAR_VALUE_COLUMNS

LOOKBACK_DAYS = 180


def asset_window() -> WindowSpec:
    """Return a window partitioned by asset and ordered by trading date."""
    return Window.partitionBy("asset_id").orderBy("trading_date")


def deduplicate_bars(
    prices: DataFrame, value_cols: Sequence[str] = BAR_VALUE_COLUMNS
) -> DataFrame:
    """Return one row per bar with ``value_cols``, partitioned by asset. Non-finite values become null.

    Rows with the same asset and date must be exact duplicates. Using ``collect_set`` per asset
    deduplicates on the map side, so each task emits even a heavily duplicated bar only once. Per-asset
    windows then reuse the same shuffle, whereas ``dropDuplicates`` would need a second one.
    """
    bar = struct("trading_date", *map(finite, value_cols))
    bars_by_asset = prices.groupBy("asset_id").agg(collect_set(bar).alias("bars"))
    return bars_by_asset.selectExpr("asset_id", "inline(bars)")


def deduplicate_bars_with_counts(
    prices: DataFrame, value_cols: Sequence[str] = BAR_VALUE_COLUMNS
) -> DataFrame:
    """Return one row per bar, with its number of input rows in ``source_rows``."""
    cleaned = prices.select(*BAR_KEY, *map(finite, value_cols))
    return cleaned.groupBy(*BAR_KEY, *value_cols).agg(F.count("*").alias("source_rows"))


def filter_to_lookback(
    prices: DataFrame, as_of: date, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Keep rows dated from ``days`` calendar days before ``as_of`` through ``as_of``, inclusive."""
    return prices.filter(col("trading_date").between(as_of - timedelta(days), as_of))


def trading_dates(df: DataFrame, date_col: str = "trading_date") -> list[date]:
    """Collect the sorted distinct dates. The result has at most one per calendar day, regardless of row count."""
    return sorted(day for (day,) in df.select(date_col).distinct().collect())


def get_latest_bars(bars: DataFrame, count: int = 1) -> DataFrame:
    """Return the latest ``count`` bars for each asset."""
    with_lead_date = bars.withColumn(
        "_later", lead("trading_date", count).over(asset_window())
    )
    return with_lead_date.filter("_later IS NULL").drop("_later")


def with_asset_columns(df: DataFrame, assets: DataFrame, *columns: str) -> DataFrame:
    """Left join ``columns`` from the assets table; they are null for unknown assets.

    The assets table grows with the market, so there is no broadcast hint. Spark broadcasts it while it is
    small, and otherwise shuffles only that side when ``df`` is already partitioned by asset.
    """
    return df.join(assets.selectExpr("id AS asset_id", *columns), "asset_id", "left")
