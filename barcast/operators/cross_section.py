"""Equal-weighted market and sector returns, and each asset's excess return over them.

A window partitioned by date would pull the whole market into a single task. Instead, the means are
computed with map-side aggregation and joined back. Sectors are matched exactly; a bar with a null
sector counts towards the market mean and has no sector mean.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnotnull, product, rank

from barcast.functions.dates import month_start
from barcast.operators.bars import deduplicate_bars, with_asset_columns
from barcast.operators.indicators import with_daily_return
from barcast.runtime.workspace import materialize

DAY = ("trading_date",)

MAX_BROADCAST_BYTES = 32 * 2**20
BYTES_PER_MEAN = 128


def daily_returns(prices: DataFrame, assets: DataFrame) -> DataFrame:
    """Return one row per bar with its close, daily return and sector. Only close prices are read and shuffled."""
    return with_asset_columns(
        with_daily_return(deduplicate_bars(prices, ["close_price"])), assets, "sector"
    )


def daily_totals(returns: DataFrame, by: Sequence[str] = ("sector",)) -> DataFrame:
    """Aggregate counts and the sum of ``return_1d`` per date and ``by`` group, including the null group."""
    return returns.groupBy("trading_date", *by).agg(
        expr("count(*) AS bars"),
        expr("count(return_1d) AS with_return"),
        expr("sum(return_1d) AS return_sum"),
    )


def market_returns(totals: DataFrame) -> DataFrame:
    """Compute the mean return across all bars for each date."""
    return totals.groupBy("trading_date").agg(
        expr("sum(bars) AS bars"),
        expr("sum(with_return) AS with_return"),
        expr("try_divide(sum(return_sum), sum(with_return)) AS market_return_1d"),
    )


def sector_returns(totals: DataFrame) -> DataFrame:
    """Compute the mean return for each sector and date."""
    return totals.filter("sector IS NOT NULL").selectExpr(
        "trading_date",
        "sector",
        "bars",
        "with_return",
        "try_divide(return_sum, with_return) AS sector_return_1d",
    )


def daily_means(totals: DataFrame, day: Sequence[str] = DAY) -> DataFrame:
    """Compute daily sector and market mean returns from ``totals``. The sector mean is null for a null sector."""
    day_window = f"OVER (PARTITION BY {', '.join(day)})"
    return totals.selectExpr(
        *day,
        "sector",
        "bars",
        "with_return",
        "if(sector IS NULL, null, try_divide(return_sum, with_return)) AS sector_return_1d",
        f"try_divide(sum(return_sum) {day_window}, sum(with_return) {day_window}) AS market_return_1d",
    )


def benchmark_table(totals: DataFrame, day: Sequence[str] = DAY) -> DataFrame:
    """Eagerly materialize the daily means for ``with_benchmarks``.

    The number of sectors is unbounded, so there is no broadcast hint. Materializing gives the table a known
    size, so Spark broadcasts it if it is small, and otherwise shuffles and splits skewed partitions.
    """
    select_exprs = (
        *day,
        "struct(sector) AS _sector",
        "market_return_1d",
        "sector_return_1d",
    )
    return materialize(
        daily_means(totals, day).selectExpr(*select_exprs), "daily-means"
    )


def broadcast_if_small(benchmarks: DataFrame) -> DataFrame:
    """Add a broadcast hint to a ``benchmark_table`` if its estimated size is within ``MAX_BROADCAST_BYTES``.

    This avoids shuffling wide rows, regardless of session settings. Larger tables use a regular join.
    """
    row_size_expr = f"{BYTES_PER_MEAN} + 2L * zeroifnull(octet_length(_sector.sector))"
    is_small = (
        benchmarks.selectExpr(f"zeroifnull(sum({row_size_expr}))").collect()[0][0]
        <= MAX_BROADCAST_BYTES
    )
    return broadcast(benchmarks) if is_small else benchmarks


def extract_benchmarks(df: DataFrame) -> DataFrame:
    """Rebuild a ``benchmark_table`` from the market and sector means already present in ``df``."""
    grouped = df.groupBy(*DAY, expr("struct(sector) AS _sector"))
    benchmarks = grouped.agg(
        *(F.max(name).alias(name) for name in ("market_return_1d", "sector_return_1d"))
    )
    return materialize(benchmarks, "daily-means")


def with_benchmarks(
    df: DataFrame, benchmarks: DataFrame, day: Sequence[str] = DAY
) -> DataFrame:
    """Add the market and sector mean returns for each row's date, and the excess of ``return_1d`` over each.

    The ``benchmark_table`` must cover every bar on those dates, including bars filtered out of ``df``.
    """
    # Wrapping the sector in a struct makes the join key null-safe, so bars with no sector still get the market mean.
    joined = df.selectExpr("*", "struct(sector) AS _sector").join(
        benchmarks, [*day, "_sector"], "left"
    )
    return joined.selectExpr(
        *df.columns,
        "market_return_1d",
        "sector_return_1d",
        "return_1d - market_return_1d AS relative_return_vs_market",
        "return_1d - sector_return_1d AS relative_return_vs_sector",
    )


def monthly_rotation(totals: DataFrame) -> DataFrame:
    """Compute each sector's compounded monthly return, its excess over the market and its rank among sectors."""
    sectors = _compound_monthly(
        sector_returns(totals), "sector_return_1d", "growth", "sector"
    )
    market = _compound_monthly(
        market_returns(totals), "market_return_1d", "market_growth"
    )
    running_window = Window.partitionBy("sector").orderBy("month_start")
    rank_window = Window.partitionBy("month_start").orderBy(
        F.round(col("growth") - 1, 9).desc()
    )
    return sectors.join(broadcast(market), "month_start").select(
        "month_start",
        "sector",
        expr("growth - 1 AS sector_month_return"),
        expr("market_growth - 1 AS market_month_return"),
        expr("growth - market_growth AS excess_return"),
        (100 * product("growth").over(running_window)).alias("index_level"),
        rank().over(rank_window).cast("long").alias("sector_rank"),
    )


def _compound_monthly(
    returns: DataFrame, return_col: str, name: str, *by: str
) -> DataFrame:
    by_month = returns.filter(isnotnull(return_col)).groupBy(
        month_start("trading_date"), *by
    )
    return by_month.agg(product(1 + col(return_col)).alias(name))
