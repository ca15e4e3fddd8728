"""Queries that extract, filter and validate the stored price history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barcast.operators.bars import (
    LOOKBACK_DAYS,
    deduplicate_bars,
    with_asset_columns,
    filter_to_lookback,
)
from barcast.operators.price_checks import (
    audit_quality_by_asset,
    find_return_mismatches,
    find_misspelled_sectors,
    find_trading_gaps,
)
from barcast.plans.extract import EXTRACTED_PRICES, extract
from barcast.queries.common import AS_OF, output_folder
from barcast.schemas import ASSET_PRICES, ASSETS, FEATURE_INPUTS
from barcast.sources.locations import open_source


def extract_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract assets and prices to a folder; return the written bars with sequence numbers and source row counts."""
    output = output_folder(spark, "extract")
    extract(open_source(spark, data_dir), output)
    bars_df = with_asset_columns(
        output.read(EXTRACTED_PRICES), output.read(ASSETS), "id"
    )
    return bars_df.selectExpr(
        *EXTRACTED_PRICES.columns, "id IS NOT NULL AS known_asset"
    )


def recent_bars(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return bars in the lookback window with symbol and sector, reading only the required dates and columns."""
    source = open_source(spark, data_dir)
    recent_df = filter_to_lookback(source.read(ASSET_PRICES), as_of, lookback_days)
    bars_df = deduplicate_bars(recent_df, ("open_price", *FEATURE_INPUTS))
    return with_asset_columns(bars_df, source.read(ASSETS), "symbol", "sector")


def price_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each asset's duplicate rows and invalid bars, and flag whether it exists in the assets table."""
    source = open_source(spark, data_dir)
    return audit_quality_by_asset(source.read(ASSET_PRICES), source.read(ASSETS))


def misspelled_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map sector misspellings, which exclude assets from their sector's mean, to the most common spelling."""
    return find_misspelled_sectors(open_source(spark, data_dir).read(ASSETS))


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-day returns that span trading dates on which the asset has no bar."""
    return find_trading_gaps(open_source(spark, data_dir).read(ASSET_PRICES))


def split_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars whose raw and adjusted returns diverge because of a stock split or an incorrect close."""
    return find_return_mismatches(open_source(spark, data_dir).read(ASSET_PRICES))
