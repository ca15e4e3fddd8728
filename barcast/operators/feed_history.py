"""Queries over the version history of bars, in the order the vendor sent the updates.

The feed can be heavily skewed towards one asset or even one bar, so ordered operations over versions
run on slices. Plain per-asset windows are used only for tables with one row per asset and date, and
for assets whose row count is known to be small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    isnull,
    lag,
    lead,
    lit,
    reverse,
    row_number,
    timestamp_micros,
)

from barcast.functions.dates import utc_date
from barcast.functions.numeric import relative_change
from barcast.operators.bars import asset_window
from barcast.operators.feed import UPDATE_ORDER
from barcast.operators.feed_load import find_busiest_assets
from barcast.operators.hot_keys import MIN_HOT_ROWS, join_with_skew_handling
from barcast.operators.slices import (
    SLICE_ID_COLUMN,
    across_slices_window,
    preceding_slices_window,
    running_max,
    with_slice_id,
    join_carry_values,
    within_slice_window,
)
from barcast.runtime.workspace import materialize
from barcast.schemas import BAR_KEY, BAR_VALUE_COLUMNS

# Send time in microseconds assigned to stored bars so that they sort before any update.
MIN_VERSION_SENTINEL = -(2**63)

PANEL_ORDER = ("trading_date", *UPDATE_ORDER)

# Lower bound on the share threshold, since the sketch grows as the threshold shrinks.
MIN_SKETCHED_SHARE = 0.0001

# Quotes sort before versions on equal timestamps, so a quote matches only strictly earlier versions.
ASOF_JOIN_KEY = ("asset_id", "previous_date")
ASOF_ORDER = ("sent", "is_version", "update_id")

# An as-of join task sorts its rows this many times, so the partition count is scaled up by this factor.
SORTS_PER_TASK = 3
MIN_TASK_ROWS = 50_000


def find_skewed_assets(feed: DataFrame) -> list[int | str]:
    """Return the IDs of assets with too many raw feed rows for one task, estimated from a sketch."""
    busiest_assets = find_busiest_assets(
        feed, max(_hot_asset_min_share(feed.sparkSession), MIN_SKETCHED_SHARE)
    )
    return [
        row.asset_id
        for row in busiest_assets.collect()
        if row.estimated_rows >= MIN_HOT_ROWS
    ]


def build_version_panel(
    stored_bars: DataFrame,
    updates: DataFrame,
    skewed_asset_ids: Sequence[int | str] | None = None,
) -> DataFrame:
    """Union stored bars and valid updates into one panel, numbered per asset by date and then by version.

    ``row_no`` counts versions, ``bar_no`` counts dates, and ``is_current`` marks a bar's latest version.
    Only ``skewed_asset_ids`` are sliced, or all assets if it is None; this does not affect the result.
    """
    is_skewed = (
        lit(True)
        if skewed_asset_ids is None
        else col("asset_id").isin(list(skewed_asset_ids))
    )
    is_unskewed = ~is_skewed | isnull("asset_id")

    def union_versions(bars: DataFrame, bar_updates: DataFrame) -> DataFrame:
        return bars.unionByName(bar_updates.drop("feed_kind"), allowMissingColumns=True)

    # Deduplicated bars are already partitioned by asset, and a union of co-partitioned inputs needs no extra shuffle.
    unskewed_df = _number_versions_by_asset(
        union_versions(
            stored_bars.filter(is_unskewed),
            updates.filter(is_unskewed).repartition("asset_id"),
        )
    )
    skewed_df = _number_versions_in_slices(
        union_versions(stored_bars, updates).filter(~is_unskewed)
    )
    return unskewed_df.unionByName(skewed_df).selectExpr(
        *BAR_KEY,
        "if(update_id IS NULL, 'stored', 'feed') AS origin",
        "update_id",
        *BAR_VALUE_COLUMNS,
        "row_no",
        "bar_no",
        "is_current",
    )


def _number_versions_by_asset(versions: DataFrame) -> DataFrame:
    version_window = Window.partitionBy("asset_id").orderBy(*PANEL_ORDER)
    lagged_df = versions.withColumn(
        "previous_date", lag("trading_date").over(version_window)
    )
    return lagged_df.select(
        *BAR_KEY,
        "update_id",
        *BAR_VALUE_COLUMNS,
        row_number().over(version_window).cast("long").alias("row_no"),
        expr("count_if(trading_date IS DISTINCT FROM previous_date)")
        .over(version_window)
        .alias("bar_no"),
        (
            ~col("trading_date").eqNullSafe(lead("trading_date").over(version_window))
        ).alias("is_current"),
    )


def _number_versions_in_slices(versions: DataFrame) -> DataFrame:
    partition_cols = ["asset_id"]
    order_cols = PANEL_ORDER
    slice_window = within_slice_window(partition_cols, order_cols)
    numbered_df = (
        with_slice_id(versions, partition_cols, order_cols)
        .select(
            "*",
            row_number().over(slice_window).alias("row_no"),
            lag("trading_date").over(slice_window).alias("previous_date"),
            lead("trading_date").over(slice_window).alias("next_date"),
        )
        .withColumn(
            "bar_no",
            expr("count_if(trading_date IS DISTINCT FROM previous_date)").over(
                slice_window
            ),
        )
    )
    sliced_df = materialize(
        numbered_df.drop("sent_at", "previous_date"), "panel-slices"
    )

    slice_stats = sliced_df.groupBy(*partition_cols, SLICE_ID_COLUMN).agg(
        expr("max(row_no) AS row_count"),
        expr("max(bar_no) AS bar_count"),
        expr("min(trading_date) AS first_date"),
        expr("max(trading_date) AS last_date"),
    )
    stats_with_next_date = slice_stats.withColumn(
        "date_after", lead("first_date").over(across_slices_window(partition_cols))
    )
    completed_bar_count = expr("bar_count - int(last_date <=> date_after)")
    carry_values = stats_with_next_date.select(
        *partition_cols,
        SLICE_ID_COLUMN,
        "date_after",
        F.sum("row_count")
        .over(preceding_slices_window(partition_cols))
        .alias("rows_before"),
        F.sum(completed_bar_count)
        .over(preceding_slices_window(partition_cols))
        .alias("bars_before"),
    ).filter("rows_before IS NOT NULL OR date_after IS NOT NULL")
    return join_carry_values(sliced_df, carry_values, partition_cols).selectExpr(
        *BAR_KEY,
        "update_id",
        *BAR_VALUE_COLUMNS,
        "row_no + zeroifnull(rows_before) AS row_no",
        "bar_no + zeroifnull(bars_before) AS bar_no",
        "trading_date IS DISTINCT FROM coalesce(next_date, date_after) AS is_current",
    )


def bar_revisions(updates: DataFrame) -> DataFrame:
    """Count each bar's close changes and measure the revision made after its trading date ended in UTC."""
    flagged_df = updates.withColumn("late", utc_date("sent_at") > col("trading_date"))
    slice_window = within_slice_window(BAR_KEY, UPDATE_ORDER)
    numbered_df = with_slice_id(flagged_df, BAR_KEY, UPDATE_ORDER).select(
        "*",
        row_number().over(slice_window).alias("place"),
        lag("close_price").over(slice_window).alias("previous_close"),
    )
    slice_stats = numbered_df.groupBy(*BAR_KEY, SLICE_ID_COLUMN).agg(
        expr("count(*) AS updates"),
        expr("count_if(late) AS late_updates"),
        expr(
            "count_if(place > 1 AND close_price IS DISTINCT FROM previous_close) AS changes"
        ),
        expr("min_by(close_price, place) AS first_close"),
        expr("max_by(close_price, place) AS last_close"),
        expr("max_by(close_price, if(late, null, place)) AS seen_close"),
    )
    numbered_slices = slice_stats.select(
        "*",
        row_number().over(across_slices_window(BAR_KEY)).alias("place"),
        lag("last_close").over(across_slices_window(BAR_KEY)).alias("previous_close"),
    )
    boundary_changes_sql = (
        "count_if(place > 1 AND first_close IS DISTINCT FROM previous_close)"
    )
    bar_stats = numbered_slices.groupBy(*BAR_KEY).agg(
        expr("sum(updates) AS updates"),
        expr("sum(late_updates) AS late_updates"),
        expr(f"sum(changes) + {boundary_changes_sql} AS close_changes"),
        expr(
            "max_by(seen_close, if(updates = late_updates, null, place)) AS seen_close"
        ),
        expr("max_by(last_close, place) AS final_close"),
    )
    return bar_stats.withColumn(
        "revision", relative_change("final_close", "seen_close")
    )


def quote_returns(stored_bars: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute each live quote's return against the point-in-time previous close.

    First resolve the quote's previous trading date, then as-of join to the latest version of that
    date's bar sent strictly before the quote. Both steps share one shuffle by asset, except for
    skewed assets.
    """
    spark = updates.sparkSession
    close_updates = updates.selectExpr(
        *BAR_KEY,
        "close_price",
        "unix_micros(sent_at) AS sent",
        "update_id",
        "feed_kind <=> 'live' AS live",
    )
    # Sort by asset so that a scan for the skewed assets can skip the other assets' pages.
    feed_versions, feed_count = _materialize_and_count(
        close_updates.sortWithinPartitions("asset_id"), "updates"
    )
    asset_aggs = expr("count(*) AS updates"), expr(
        "min(if(live, trading_date, null)) AS first_quoted"
    )
    asset_stats = materialize(
        feed_versions.groupBy("asset_id").agg(*asset_aggs), "updated-assets"
    )
    stored_versions, stored_count = _materialize_and_count(
        _filter_to_quote_lookback(stored_bars, asset_stats), "stored-closes"
    )
    versions = feed_versions.unionByName(stored_versions, allowMissingColumns=True)
    versions = versions.selectExpr("*", "if(live, sent, null) AS quoted")

    total_rows = feed_count + stored_count
    skewed_assets = asset_stats.filter(
        col("updates") >= max(MIN_HOT_ROWS, total_rows * _hot_asset_min_share(spark))
    )
    is_skewed = col("asset_id").isin([row.asset_id for row in skewed_assets.collect()])
    num_partitions = min(
        SORTS_PER_TASK * _get_shuffle_partitions(spark), 1 + total_rows // MIN_TASK_ROWS
    )
    asof_df = _asof_join_by_asset(
        versions.filter(~is_skewed), num_partitions
    ).unionByName(_asof_join_in_slices(versions.filter(is_skewed)))
    return asof_df.filter("NOT is_version").select(
        "update_id",
        timestamp_micros("sent").alias("sent_at"),
        *BAR_KEY,
        "close_price",
        "previous_date",
        col("known.close_price").alias("previous_close"),
        relative_change("close_price", "known.close_price").alias("return_1d"),
    )


def _asof_join_by_asset(versions: DataFrame, num_partitions: int) -> DataFrame:
    """Union quotes and versions and add the latest version ``known`` at each row, for assets that fit in one task."""
    candidates_df = _with_earlier_dates(
        versions.repartition(num_partitions, "asset_id")
    )
    # A version superseded before any later date is quoted can never match a quote.
    superseded_sql = "(next.trading_date = trading_date AND sent < next.sent AND next.sent < next_quote) IS TRUE"
    asof_window = (
        Window.partitionBy(*ASOF_JOIN_KEY)
        .orderBy(*ASOF_ORDER)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return _union_quotes_and_versions(candidates_df, superseded_sql).withColumn(
        "known", F.max("version").over(asof_window)
    )


def _asof_join_in_slices(versions: DataFrame) -> DataFrame:
    """Skew-tolerant variant of ``_asof_join_by_asset`` for assets and bars with any number of versions."""
    candidates_df = join_with_skew_handling(
        versions, _earlier_dates(versions), BAR_KEY, "left"
    )
    return running_max(
        _union_quotes_and_versions(candidates_df),
        by=ASOF_JOIN_KEY,
        order=ASOF_ORDER,
        of="version",
        name="known",
    )


def _union_quotes_and_versions(
    candidates_df: DataFrame, superseded_sql: str = "false"
) -> DataFrame:
    """Stack both sides of the as-of join: live quotes keyed by previous date, unsuperseded versions by their own."""
    exploded_df = candidates_df.selectExpr(
        "*",
        "if(live, get(filter(earlier, day -> day.sent < quoted), 0).trading_date, null) AS asked_date",
        "explode(array(false, true)) AS is_version",
    )
    return exploded_df.filter(
        f"if(is_version, NOT ({superseded_sql}), live)"
    ).selectExpr(
        "asset_id",
        "if(is_version, trading_date, asked_date) AS previous_date",
        *ASOF_ORDER,
        "if(is_version, null, trading_date) AS trading_date",
        "if(is_version, null, close_price) AS close_price",
        "if(is_version, struct(sent, update_id, close_price), null) AS version",
    )


def _filter_to_quote_lookback(
    stored_bars: DataFrame, asset_stats: DataFrame
) -> DataFrame:
    """Keep the stored bars a quote can match: each asset's last bar before ``first_quoted`` and all later ones."""
    quoted_assets = asset_stats.filter("first_quoted IS NOT NULL").select(
        "asset_id", "first_quoted"
    )
    bars_with_next_date = stored_bars.withColumn(
        "next_date", lead("trading_date").over(asset_window())
    )
    lookback_bars = bars_with_next_date.join(quoted_assets, "asset_id").filter(
        "next_date IS NULL OR next_date >= first_quoted"
    )
    return lookback_bars.select(
        *BAR_KEY, "close_price", lit(MIN_VERSION_SENTINEL).alias("sent")
    )


def _earlier_dates(versions: DataFrame) -> DataFrame:
    """Compute the ``earlier`` dates of each quoted bar after aggregating to one row per bar."""
    bar_times = versions.groupBy(*BAR_KEY).agg(
        expr("min(sent) AS sent"), expr("min(quoted) AS quoted")
    )
    return (
        _with_earlier_dates(bar_times)
        .filter("quoted IS NOT NULL")
        .select(*BAR_KEY, "earlier")
    )


def _with_earlier_dates(versions: DataFrame) -> DataFrame:
    """Add ``earlier``: a quote's candidate previous dates, latest first, each with its first send time.

    A date sent before ``next_quote``, the first quote for any later date, rules out all older dates, so
    the list ends there. It nearly always has one entry, and never more than the asset has dates. ``next``
    is the bar's next version or, for its last version, the first version of the preceding date. Dates
    after an asset's last quote are dropped.
    """
    date_desc_sql = "PARTITION BY asset_id ORDER BY trading_date DESC"
    versions_with_next = versions.selectExpr(
        "*", f"lead(struct(trading_date, sent)) OVER ({date_desc_sql}, sent) AS next"
    )
    quote_stats = versions_with_next.selectExpr(
        "*",
        f"min(quoted) OVER ({date_desc_sql} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS next_quote",
        f"count(quoted) OVER ({date_desc_sql}) AS quotes_left",
    )
    segmented_df = quote_stats.filter("quotes_left > 0").selectExpr(
        "*",
        f"count_if(sent < next_quote) OVER ({date_desc_sql}) AS stretch",
        "if(next.trading_date <=> trading_date, null, next) AS day_before",
    )
    segment_window = Window.partitionBy("asset_id", "stretch").orderBy("trading_date")
    return segmented_df.withColumn(
        "earlier", reverse(collect_list("day_before").over(segment_window))
    )


def _materialize_and_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    observation = Observation()
    return (
        materialize(df.observe(observation, expr("count(*) AS rows")), label),
        observation.get["rows"],
    )


def _hot_asset_min_share(spark: SparkSession) -> float:
    """Return the share of rows at which an asset counts as skewed: a quarter of an average shuffle partition."""
    return 1 / (4 * _get_shuffle_partitions(spark))


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
