"""Replay historical scoring runs using point-in-time prices as of each run date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    date_from_unix_date,
    date_sub,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    rank,
    sort_array,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from barcast.functions.dates import utc_date
from barcast.operators.bars import LOOKBACK_DAYS, asset_window, with_asset_columns
from barcast.operators.cross_section import (
    benchmark_table,
    daily_totals,
    with_benchmarks,
)
from barcast.operators.feed import UPDATE_ORDER
from barcast.operators.indicators import FEATURE_LOOKBACK_BARS, with_indicators
from barcast.operators.latest import filter_scorable
from barcast.operators.versions import get_latest_by_key
from barcast.runtime.concurrency import ensure_parallelism
from barcast.runtime.workspace import materialize
from barcast.schemas import BAR_KEY, FEATURE_INPUTS, ASSET_FEATURES


def get_daily_versions(parsed_updates: DataFrame) -> DataFrame:
    """Return the latest valid update per bar and UTC send date (``known_from``), as an end-of-day run would see it."""
    valid_updates = parsed_updates.filter("reason IS NULL").select(
        *BAR_KEY, *FEATURE_INPUTS, *UPDATE_ORDER
    )
    dated_updates = valid_updates.withColumn("known_from", utc_date("sent_at"))
    return get_latest_by_key(
        dated_updates, (*BAR_KEY, "known_from"), UPDATE_ORDER
    ).drop(*UPDATE_ORDER)


def compute_point_in_time_features(
    stored_bars: DataFrame,
    versions: DataFrame,
    assets: DataFrame,
    run_dates: Sequence[date],
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute each run's (``as_of``) scorable rows twice: point-in-time, and with all revisions (``hindsight``).

    An asset has at most one version per bar and day regardless of its update volume, so its versions
    fit in one row. Returns and features are computed once per range of runs with identical inputs.
    """
    histories = with_asset_columns(
        _build_version_histories(stored_bars, versions, run_dates, lookback_days),
        assets,
        "sector",
    )
    histories = ensure_parallelism(materialize(histories, "version-histories"))

    day_key = ("as_of", "hindsight", "trading_date")
    interval_totals = daily_totals(
        _compute_versioned_returns(histories, lookback_days),
        by=("hindsight", "sector", "first_run", "last_run"),
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in ("bars", "with_return", "return_sum")
    )
    benchmarks = benchmark_table(
        _expand_by_run(interval_totals, run_dates)
        .groupBy(*day_key, "sector")
        .agg(*sum_exprs),
        day_key,
    )
    return filter_scorable(
        with_benchmarks(
            _expand_by_run(_newest(histories, lookback_days), run_dates),
            benchmarks,
            day_key,
        )
    )


def _build_version_histories(
    stored_bars: DataFrame,
    versions: DataFrame,
    run_dates: Sequence[date],
    lookback_days: int,
) -> DataFrame:
    """Collect sorted ``versions`` per asset and ``hindsight`` flag, each valid from ``seen_from`` to ``seen_to``.

    A version that arrived by its trading date is treated as visible from the first run, since runs never
    look ahead. ``place`` is its bar's start index; ``anchor`` is that of the last earlier bar that was never late.
    """
    first_run, last_run = (
        lit(bound_fn(run_dates, default=None)).cast("date") for bound_fn in (min, max)
    )
    all_versions = versions.unionByName(stored_bars, allowMissingColumns=True)
    all_versions = all_versions.filter(
        col("trading_date").between(date_sub(first_run, lookback_days), last_run)
    )
    bar_window = (
        "OVER (PARTITION BY asset_id, trading_date ORDER BY known_from NULLS FIRST)"
    )
    intervals = all_versions.repartition("asset_id").selectExpr(
        "*", f"lead(known_from) {bar_window} AS replaced_on"
    )
    visible_versions = (
        intervals.selectExpr("*", "explode(array(false, true)) AS hindsight")
        .filter("replaced_on IS NULL OR (NOT hindsight AND replaced_on > trading_date)")
        .withColumn(
            "late_on",
            expr("if(NOT hindsight AND known_from > trading_date, known_from, null)"),
        )
        .withColumns(
            {
                "seen_from": greatest("late_on", first_run),
                "seen_to": least(expr("replaced_on - 1"), last_run),
            }
        )
    )
    history_window = Window.partitionBy("asset_id", "hindsight").orderBy(
        unix_date("trading_date")
    )
    on_time_index = when(col("seen_from") == first_run, col("place"))
    anchor_index = zeroifnull(
        F.max(on_time_index).over(
            history_window.rangeBetween(Window.unboundedPreceding, -1)
        )
    )
    indexed = visible_versions.withColumn(
        "place", rank().over(history_window) - 1
    ).withColumn("anchor", anchor_index)
    version = struct(
        "trading_date", "seen_from", "seen_to", "place", "anchor", *FEATURE_INPUTS
    )
    histories = indexed.groupBy("asset_id", "hindsight").agg(
        sort_array(collect_list(version)).alias("versions")
    )
    period_starts = sort_array(array_union(array(first_run), "versions.seen_from"))
    return histories.withColumns({"starts": period_starts, "final_run": last_run})


def _compute_versioned_returns(histories: DataFrame, lookback_days: int) -> DataFrame:
    """Compute each version's return against each of its predecessors, with the range of runs it applies to.

    A version of an earlier bar is the predecessor until a version between the two becomes known.
    """
    predecessor_args = """
        sequence(bar.place - 1, bar.anchor), array(bar.place - 1),
        (found, at) -> if(
            versions[at].seen_from < versions[element_at(found, -1)].seen_from, concat(found, array(at)), found)"""
    bar_returns_expr = f"""transform(found, (at, no) -> struct(
        bar.trading_date,
        try_divide(bar.close_price, versions[at].close_price) - 1 AS return_1d,
        greatest(bar.trading_date, bar.seen_from, versions[at].seen_from) AS first_run,
        least(bar.seen_to, versions[at].trading_date + {lookback_days}, versions[get(found, no - 1)].seen_from - 1)
            AS last_run))"""
    all_returns_expr = f"transform(filter(versions, bar -> bar.place > 0), bar -> aggregate({predecessor_args}, found -> {bar_returns_expr}))"
    return histories.selectExpr(
        "hindsight", "sector", f"inline(flatten({all_returns_expr}))"
    )


def _newest(histories: DataFrame, lookback_days: int) -> DataFrame:
    """Compute each bar's asset-level features, with the runs in which it is the latest bar and has that history.

    An asset's history is append-only between late-arriving versions, so one pass covers all runs in that period.
    """
    periods_expr = "transform(starts, (since, at) -> struct(since, least(get(starts, at + 1) - 1, final_run) AS through))"
    is_visible = f"""bar.trading_date BETWEEN since - {lookback_days} AND through
        AND since BETWEEN bar.seen_from AND bar.seen_to"""
    # Indicators are partitioned by asset_id, so use a composite id to compute each period separately.
    snapshots = histories.selectExpr("*", f"inline({periods_expr})").selectExpr(
        "struct(asset_id, sector, hindsight, since, through) AS asset_id",
        # Wrap the filter in a generator so it is evaluated once instead of in every downstream expression.
        f"explode(array(filter(versions, bar -> {is_visible}))) AS bars",
    )
    start_index_expr = f"greatest(1, size(filter(bars, bar -> bar.trading_date <= asset_id.since)) - {FEATURE_LOOKBACK_BARS - 1})"
    period_bars = snapshots.selectExpr(
        "asset_id", f"inline(slice(bars, {start_index_expr}, size(bars)))"
    )
    features = with_indicators(period_bars).select(
        "asset_id.*",
        "trading_date",
        *ASSET_FEATURES,
        lag("trading_date", FEATURE_LOOKBACK_BARS - 1)
        .over(asset_window())
        .alias("oldest_date"),
        lead("trading_date").over(asset_window()).alias("next_date"),
    )
    return features.filter("oldest_date IS NOT NULL").selectExpr(
        *BAR_KEY,
        "sector",
        "hindsight",
        *ASSET_FEATURES,
        "greatest(since, trading_date) AS first_run",
        f"least(through, next_date - 1, oldest_date + {lookback_days}) AS last_run",
    )


def _expand_by_run(df: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Explode each row into one row per run date (``as_of``) from ``first_run`` to ``last_run``, inclusive."""
    explode_expr = "explode(if(first_run <= last_run, sequence(unix_date(first_run), unix_date(last_run)), null)) AS as_of"
    exploded = df.selectExpr("*", explode_expr).withColumn(
        "as_of", date_from_unix_date("as_of")
    )
    return exploded.filter(col("as_of").isin(list(run_dates))).drop(
        "first_run", "last_run"
    )


def compare_with_hindsight(predictions_df: DataFrame) -> DataFrame:
    """Pair each point-in-time prediction with its hindsight counterpart and flag whether the direction ``flipped``."""
    prediction_expr = "struct(trading_date, prob_up, direction)"
    paired = predictions_df.groupBy("as_of", "asset_id").agg(
        expr(f"max(if(hindsight, null, {prediction_expr})) AS made"),
        expr(f"max(if(hindsight, {prediction_expr}, null)) AS wiser"),
    )
    return paired.filter("made IS NOT NULL").selectExpr(
        "as_of",
        "asset_id",
        "made.*",
        "wiser.trading_date AS hindsight_date",
        "wiser.prob_up AS hindsight_prob_up",
        "wiser.direction != made.direction AS flipped",
    )
