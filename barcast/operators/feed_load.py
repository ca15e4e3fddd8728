"""Estimate the feed's distinct asset counts and heavy hitters in one pass using mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, hll_sketch_agg

from barcast.functions.dates import utc_date
from barcast.operators.sketches import limit_sketch_partitions, find_frequent_items

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
HLL_PRECISION = 14


def count_active_assets(feed: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct assets per UTC send date and over the trailing ``window_days`` days, inclusive."""
    daily_sketches = (
        limit_sketch_partitions(feed.filter("asset_id IS NOT NULL"))
        .groupBy(utc_date("sent_at").alias("day"))
        .agg(hll_sketch_agg("asset_id", HLL_PRECISION).alias("sketch"))
    )
    exploded_df = daily_sketches.selectExpr(
        "*", f"explode(sequence(day, day + {window_days - 1})) AS sent_date"
    )
    estimates = exploded_df.groupBy("sent_date").agg(
        expr(
            "max(if(day = sent_date, hll_sketch_estimate(sketch), null)) AS assets_day"
        ),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS assets_week"),
    )
    return estimates.filter("assets_day IS NOT NULL")


def find_busiest_assets(feed: DataFrame, min_share: float = 0.0025) -> DataFrame:
    """Return assets with an estimated share of feed rows of at least ``min_share``; duplicates count as load."""
    frequent_items = find_frequent_items(
        feed.filter("asset_id IS NOT NULL"), "asset_id", min_share
    )
    return frequent_items.withColumnRenamed("item", "asset_id")
