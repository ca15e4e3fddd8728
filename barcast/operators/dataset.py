"""Build the labelled training dataset and compute incremental updates for revised bars."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, col, collect_set, count_if, expr, lead, lit

from barcast.operators.bar_sets import with_membership
from barcast.operators.bars import (
    asset_window,
    deduplicate_bars,
    trading_dates,
    with_asset_columns,
)
from barcast.operators.cross_section import (
    benchmark_table,
    broadcast_if_small,
    daily_returns,
    daily_totals,
    extract_benchmarks,
    with_benchmarks,
)
from barcast.operators.indicators import (
    INDICATOR_LOOKBACK_BARS,
    with_daily_return,
    with_indicators,
    with_price_indicators,
)
from barcast.operators.versions import get_latest_by_key
from barcast.runtime.concurrency import run_concurrently
from barcast.runtime.literals import create_local_df
from barcast.runtime.workspace import materialize
from barcast.schemas import ASSETS, BAR_KEY, BAR_VALUE_COLUMNS, BENCHMARKS, DATASET

# A bar is dropped if any of these columns is null; the first null column determines the reason.
DROP_REASONS = {
    "no_ma_50": "ma_50",
    "no_volatility": "volatility_20d",
    "no_target": "target_next_return",
}

# A table reader like ``KeyedTable.read``, which can filter by keys (``among``) or by ``months``.
Reader = Callable[..., DataFrame]


def is_trainable() -> Column:
    """Return a predicate for bars with enough history and a known next return."""
    return expr(
        " AND ".join(f"{column} IS NOT NULL" for column in DROP_REASONS.values())
    )


def labelled_bars(
    prices: DataFrame, assets: DataFrame, measure_means: bool = False
) -> DataFrame:
    """Compute all dataset columns for every bar. Filter with ``is_trainable`` to get the dataset.

    Benchmarks come from a separate pass over close prices, so the wide rows are not shuffled if the benchmarks
    are broadcast. That depends on the session's threshold, or on their estimated size if ``measure_means`` is set.
    """
    enriched_bars = with_asset_columns(
        with_indicators(deduplicate_bars(prices)), assets, *ASSETS.columns
    )
    benchmarks = benchmark_table(daily_totals(daily_returns(prices, assets)))
    return with_benchmarks(
        enriched_bars, broadcast_if_small(benchmarks) if measure_means else benchmarks
    )


def dataset_changes(
    read_dataset: Reader,
    read_prices: Reader,
    assets: DataFrame,
    revised_keys: DataFrame,
) -> DataFrame:
    """Return the rows to upsert into the stored dataset after the bars in ``revised_keys`` changed.

    ``read_prices`` must return the updated prices. A revision affects the previous bar through its target,
    and later bars up to the longest indicator window; only those rows get new indicators. It also changes
    the mean returns on its own date and its next bar's date, so every stored row on those dates gets new
    benchmarks. Result rows that fail ``is_trainable`` must be deleted from the dataset.

    The revised assets' history is resolved once and materialized as narrow bars. These determine which dates
    need new benchmarks, so the wide rows are computed once, with no intermediate shuffle or materialization.
    """
    spark = revised_keys.sparkSession
    base_cols = [name for name in DATASET.columns if name not in BENCHMARKS]
    revisions = materialize(
        revised_keys.groupBy("asset_id").agg(
            collect_set("trading_date").alias("_revised")
        ),
        "revised",
    )
    bars = _flag_affected_bars(
        deduplicate_bars(read_prices(revisions.select("asset_id"))), revisions
    )
    flagged_bars = with_price_indicators(bars).select(
        *bars.columns, "return_1d", is_trainable().alias("_trainable")
    )
    observation = Observation()
    stale_dates_agg = expr("collect_set(if(_moves_means, trading_date, null)) AS moved")
    revised_history = materialize(
        flagged_bars.observe(observation, stale_dates_agg), "affected"
    )
    affected_bars = revised_history.filter("_reached")

    def read_unrevised_prices(*args: object, **kwargs: object) -> DataFrame:
        # Unlike a join, this filter is pushed down below the reader's version resolution.
        is_revised = revisions.filter(
            col("asset_id") == col("price.asset_id").outer()
        ).exists()
        return read_prices(*args, **kwargs).alias("price").filter(~is_revised)

    def compute_benchmarks(dates: list[date]) -> DataFrame:
        revised_returns = revised_history.filter(
            col("trading_date").isin(dates)
        ).select(*BAR_KEY, "return_1d")
        returns = revised_returns.union(
            _read_returns_for_dates(dates, read_unrevised_prices).select(
                revised_returns.columns
            )
        )
        return benchmark_table(
            daily_totals(with_asset_columns(returns, assets, "sector"))
        )

    # Benchmarks on non-stale dates are unchanged, and are recomputed only when a new row enters the dataset.
    stale_dates = sorted(observation.get["moved"])
    is_stale_date = col("trading_date").isin(stale_dates)
    stable_date_bars = materialize(
        affected_bars.filter(~is_stale_date).select(*BAR_KEY, "_trainable"), "steady"
    )
    existing_rows = read_dataset(stable_date_bars.select(*BAR_KEY)).filter(
        ~is_stale_date
    )
    refresh_dates = [
        *stale_dates,
        *trading_dates(
            stable_date_bars.filter("_trainable").join(
                existing_rows, list(BAR_KEY), "left_anti"
            )
        ),
    ]
    valid_benchmark_rows = with_asset_columns(
        existing_rows.filter(~col("trading_date").isin(refresh_dates)).drop("sector"),
        assets,
        "sector",
    )
    new_benchmarks, existing_benchmarks, stale_rows = run_concurrently(
        spark,
        lambda: compute_benchmarks(refresh_dates),
        lambda: extract_benchmarks(valid_benchmark_rows),
        lambda: read_dataset(
            create_local_df(spark, [(day,) for day in stale_dates], "trading_date date")
        ),
    )

    recomputed = with_indicators(
        revised_history.filter("_needed").select(
            *BAR_KEY, *BAR_VALUE_COLUMNS, "_reached"
        )
    ).filter("_reached")
    benchmark_only_updates = with_membership(
        stale_rows, affected_bars, "_reached"
    ).filter("NOT _reached")
    updates = (
        with_asset_columns(recomputed, assets, *ASSETS.columns)
        .select(base_cols)
        .union(benchmark_only_updates.select(base_cols))
    )
    return with_benchmarks(updates, new_benchmarks.union(existing_benchmarks))


def _flag_affected_bars(bars: DataFrame, revisions: DataFrame) -> DataFrame:
    """Select and flag the bars of the assets in ``revisions``, which lists each asset's ``_revised`` dates.

    ``_reached`` marks bars whose indicators are affected by a revision, ``_needed`` marks bars required to
    recompute those indicators, and ``_moves_means`` marks bars that invalidate their date's benchmarks.
    """
    window = asset_window()
    # Joining on asset reuses the existing partitioning; joining on the bar key would add two shuffles.
    joined = bars.join(revisions, "asset_id").selectExpr(
        *bars.columns,
        "array_contains(_revised, trading_date) AS _revised",
        "size(_revised) AS _in_all",
    )

    def revision_count_at(offset: int, fallback_col: str = "_revisions") -> Column:
        default = col(fallback_col) if offset > 0 else lit(0)
        return coalesce(lead("_revisions", offset).over(window), default)

    return joined.withColumn("_revisions", count_if("_revised").over(window)).select(
        *bars.columns,
        (revision_count_at(1) > revision_count_at(-INDICATOR_LOOKBACK_BARS)).alias(
            "_reached"
        ),
        (
            revision_count_at(INDICATOR_LOOKBACK_BARS, "_in_all")
            > revision_count_at(-INDICATOR_LOOKBACK_BARS - 1)
        ).alias("_needed"),
        (col("_revisions") > revision_count_at(-2)).alias("_moves_means"),
    )


def _read_returns_for_dates(dates: list[date], read_prices: Reader) -> DataFrame:
    """Compute the daily return of every bar on the given dates.

    The previous bar is almost always in the same or the preceding month, so only those months are read.
    Assets that are new or resume trading after a gap are also looked up in the older history.
    """
    months = {day.replace(day=1) for day in dates}
    months |= set(map(_previous_month_start, months)) - {None}
    cutoff_date = max(
        (month for month in months if _previous_month_start(month) not in months),
        default=date.min,
    )

    def compute_returns(prices: DataFrame) -> DataFrame:
        return with_daily_return(deduplicate_bars(prices, ["close_price"])).filter(
            col("trading_date").isin(dates)
        )

    has_recent_previous = expr(
        "(previous_date >= add_months(trunc(trading_date, 'month'), -1)) IS TRUE"
    )
    recent_returns = materialize(compute_returns(read_prices(months=months)), "returns")
    unresolved = recent_returns.filter(~has_recent_previous)
    older_prices = read_prices(unresolved.select("asset_id")).filter(
        f"trading_date IS NULL OR trading_date < DATE '{cutoff_date}'"
    )
    fallback_returns = compute_returns(
        older_prices.select(*BAR_KEY, "close_price").union(
            unresolved.select(*BAR_KEY, "close_price")
        )
    )
    # The two lookups may find different previous bars; the later one is correct.
    resolved = get_latest_by_key(
        unresolved.union(fallback_returns.filter(~has_recent_previous)),
        BAR_KEY,
        ["previous_date", "return_1d"],
    )
    return recent_returns.filter(has_recent_previous).union(resolved)


def _previous_month_start(month: date) -> date | None:
    return (month - timedelta(1)).replace(day=1) if month > date.min else None


def build_profile(prices: DataFrame, assets: DataFrame) -> DataFrame:
    """Build a one-row summary that counts every price row as a duplicate, dropped (by reason) or kept."""
    bars = with_price_indicators(deduplicate_bars(prices, ["close_price"])).withColumn(
        "kept", is_trainable()
    )
    counts = bars.agg(
        expr("count(*) AS bars"),
        *_drop_counts(),
        expr("count_if(kept) AS rows_kept"),
        expr("min(if(kept, trading_date, null)) AS first_date"),
        expr("max(if(kept, trading_date, null)) AS last_date"),
        expr("count(DISTINCT if(kept, asset_id, null)) AS distinct_assets"),
    )
    price_row_count = prices.selectExpr("count(*)").scalar()
    return counts.select(
        assets.selectExpr("count(*)").scalar().alias("assets_loaded"),
        price_row_count.alias("price_rows"),
        (price_row_count - col("bars")).alias("repeated_rows"),
        *counts.columns[1:],
    )


def _drop_counts() -> list[Column]:
    """Build one count aggregate per drop reason. Each bar is counted only under its first matching reason."""
    counts, prior_checks = [], "true"
    for reason, column in DROP_REASONS.items():
        counts.append(
            expr(f"count_if({prior_checks} AND {column} IS NULL) AS {reason}")
        )
        prior_checks += f" AND {column} IS NOT NULL"
    return counts
