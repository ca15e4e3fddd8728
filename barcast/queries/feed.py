"""Queries that parse, merge, replay and profile the full price feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barcast.operators.bars import deduplicate_bars
from barcast.operators.feed import REJECTED_UPDATES, parse_updates, get_valid_updates
from barcast.operators.feed_history import (
    bar_revisions,
    find_skewed_assets,
    quote_returns,
    build_version_panel,
)
from barcast.operators.feed_load import count_active_assets, find_busiest_assets
from barcast.plans.feed import MERGED_PRICES, PRICE_UPDATES, merge_feed, parse_feed
from barcast.queries.common import output_folder
from barcast.schemas import ASSET_PRICES, PRICE_FEED
from barcast.sources.locations import open_source


def parse_price_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed and quarantine malformed records; return all updates, including partially parsed ones."""
    output = output_folder(spark, "feed")
    parse_feed(open_source(spark, data_dir), output)
    invalid_df = parse_updates(output.read(REJECTED_UPDATES)).drop("original")
    return output.read(PRICE_UPDATES).unionByName(invalid_df, allowMissingColumns=True)


def merge_price_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new, late and corrected bars into the price history; return every bar with its merge action."""
    source = open_source(spark, data_dir)
    output = output_folder(spark, "prices")
    merge_feed(source, output)
    return (
        output.table(MERGED_PRICES)
        .read()
        .select(*ASSET_PRICES.columns, "update_id", "action")
    )


def union_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored bars and feed updates into one ordered panel that retains every version of each bar."""
    source = open_source(spark, data_dir)
    updates_df = get_valid_updates(parse_updates(source.read(PRICE_FEED)))
    return build_version_panel(
        deduplicate_bars(source.read(ASSET_PRICES)),
        updates_df,
        find_skewed_assets(source.read(PRICE_FEED)),
    )


def live_quote_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each live quote's return against the previous close known at the time of the quote."""
    source = open_source(spark, data_dir)
    updates_df = get_valid_updates(
        parse_updates(source.read(PRICE_FEED)), ["close_price"]
    )
    return quote_returns(
        deduplicate_bars(source.read(ASSET_PRICES), ["close_price"]), updates_df
    )


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how each bar was revised after the scoring cutoff for its trading date."""
    feed_df = open_source(spark, data_dir).read(PRICE_FEED)
    return bar_revisions(get_valid_updates(parse_updates(feed_df), ["close_price"]))


def approx_active_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct assets in the feed per day and over the trailing week."""
    return count_active_assets(open_source(spark, data_dir).read(PRICE_FEED))


def approx_busiest_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent assets in the feed (heavy hitters) with estimated row counts."""
    return find_busiest_assets(open_source(spark, data_dir).read(PRICE_FEED))
