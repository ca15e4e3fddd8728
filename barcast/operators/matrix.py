"""Build the model matrix: features and label with a chronological train/test split."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from barcast.operators.bars import deduplicate_bars, trading_dates, with_asset_columns
from barcast.operators.cross_section import (
    benchmark_table,
    broadcast_if_small,
    daily_totals,
    with_benchmarks,
)
from barcast.operators.dataset import is_trainable
from barcast.operators.indicators import with_indicators
from barcast.runtime.concurrency import run_concurrently
from barcast.runtime.workspace import materialize
from barcast.schemas import ASSETS, BAR_KEY, FEATURE_INPUTS, FEATURES, ASSET_FEATURES

TEST_FRACTION = 0.15

# Clip the next return to this limit wherever its magnitude matters, since a stock split looks like a crash.
RETURN_LIMIT = 0.1


def split_date(dates: list[date], test_fraction: float = TEST_FRACTION) -> date | None:
    """Return the first date in the final ``test_fraction`` of ``dates``, or None if there are no dates."""
    if not 0 < test_fraction < 1:
        raise ValueError("test_fraction must lie between 0 and 1")
    return (
        dates[int(len(dates) * (1 - Fraction(str(test_fraction))))] if dates else None
    )


def with_train_test_split(
    df: DataFrame, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Set ``side`` to 'train' before the split date computed from ``df``, and to 'test' otherwise."""
    cutoff_date = lit(split_date(trading_dates(df), test_fraction))
    return df.withColumn(
        "side", when(col("trading_date") < cutoff_date, "train").otherwise("test")
    )


def filter_train_split(matrix: DataFrame) -> DataFrame:
    return matrix.filter("side = 'train'")


def held_out(matrix: DataFrame) -> DataFrame:
    return matrix.filter("side = 'test'")


def build_model_matrix(dataset: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the bar key, ``side``, the features in slot order, ``label`` and ``extra_cols`` from a split dataset."""
    return dataset.selectExpr(
        *BAR_KEY, "side", *FEATURES, "target_next_direction AS label", *extra_cols
    )


def build_matrix_from_prices(
    prices: DataFrame, assets: DataFrame, *extra_cols: str
) -> DataFrame:
    """Build the model matrix directly from the source tables. The result is cheap to scan repeatedly.

    The windows run once and only the required columns are materialized; the benchmarks and the
    train/test split are derived from that panel.
    """
    required_cols = dict.fromkeys(
        [*BAR_KEY, "sector", *ASSET_FEATURES, "target_next_direction", *extra_cols]
    )
    bars = with_asset_columns(
        with_indicators(deduplicate_bars(prices, FEATURE_INPUTS)),
        assets,
        *ASSETS.columns,
    )
    panel = materialize(
        bars.withColumn("trainable", is_trainable()).selectExpr(
            *required_cols, "trainable"
        ),
        "panel",
    )
    split_df, benchmarks = run_concurrently(
        panel.sparkSession,
        lambda: with_train_test_split(panel.filter("trainable")),
        lambda: broadcast_if_small(benchmark_table(daily_totals(panel))),
    )
    return build_model_matrix(with_benchmarks(split_df, benchmarks), *extra_cols)


def profile_splits(matrix: DataFrame) -> DataFrame:
    """Return the size, date range and class balance of each split of a model matrix, with the split date."""
    any_missing_sql = " OR ".join(f"{name} IS NULL" for name in FEATURES)
    split_stats = matrix.groupBy("side").agg(
        expr("count(*) AS row_count"),
        expr("count(DISTINCT trading_date) AS dates"),
        expr("count(DISTINCT asset_id) AS assets"),
        expr("min(trading_date) AS first_date"),
        expr("max(trading_date) AS last_date"),
        expr("avg(label) AS up_share"),
        expr(f"count_if({any_missing_sql}) AS incomplete_rows"),
    )
    return split_stats.selectExpr(
        "side", "max(first_date) OVER () AS split_date", *split_stats.columns[1:]
    )
