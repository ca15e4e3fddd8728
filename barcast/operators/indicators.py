"""Per-asset technical indicators and next-day targets.

Offsets and windows count an asset's own bars, not calendar days. A null operand, a zero divisor or an
incomplete window yields null; nothing is imputed.

Spark re-aggregates a sliding frame for every row, so a 50-bar mean costs 50 steps. Instead, each bar
pre-aggregates the short block ending at that bar, and a long window sums a few non-overlapping blocks.
Plain addition also propagates nulls, which enforces the full-window requirement, and there is no running
total whose precision one extreme price could degrade for the rest of the series.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from barcast.schemas import INDICATORS, TARGETS

RETURN_PERIODS = (1, 5, 10, 20)
MOVING_AVERAGE_PERIODS = (5, 10, 20, 50)
VOLATILITY_PERIODS = (5, 20)
VOLUME_PERIOD = 20
RSI_PERIOD = 14

# Each block size must evenly divide the lengths of the windows built from it.
BLOCK_SIZE = 5
RSI_BLOCK_SIZE = 7

# Number of trailing bars needed to compute an asset's latest indicators and model features.
INDICATOR_LOOKBACK_BARS = max(MOVING_AVERAGE_PERIODS)
FEATURE_LOOKBACK_BARS = max(RETURN_PERIODS) + 1

PRICE_INDICATORS = tuple(
    name for name in INDICATORS if "volume" not in name and name != "high_low_range"
)
RSI_COMPONENT_COLUMNS = ("price_delta", "avg_gain", "avg_loss")

# Each step maps column names to SQL expressions and may reference columns from earlier steps.
ProjectionSteps = list[dict[str, str]]


def with_indicators(bars: DataFrame) -> DataFrame:
    """Add the 16 indicators and the two targets to bars with a high, low, close and volume."""
    steps = zip(
        _build_price_steps("close_price"), _build_volume_and_range_steps(), strict=True
    )
    return _apply_steps(
        bars,
        [price_step | volume_step for price_step, volume_step in steps],
        (*INDICATORS, *TARGETS),
    )


def with_price_indicators(bars: DataFrame, price_col: str = "close_price") -> DataFrame:
    """Add the indicators, RSI components and targets derived from a single price column."""
    return _apply_steps(
        bars,
        _build_price_steps(price_col),
        (*PRICE_INDICATORS, *RSI_COMPONENT_COLUMNS, *TARGETS),
    )


def with_daily_return(bars: DataFrame) -> DataFrame:
    """Add ``return_1d`` and the ``previous_date`` it is measured from."""
    return bars.selectExpr(
        "*",
        f"{_lag_sql('trading_date', 1)} AS previous_date",
        f"{_pct_change_sql('close_price', _lag_sql('close_price', 1))} AS return_1d",
    )


def with_next_return(bars: DataFrame) -> DataFrame:
    """Add ``next_date`` and ``next_return``, the date and return of the asset's next bar."""
    return bars.selectExpr(
        "*",
        f"{_lag_sql('trading_date', -1)} AS next_date",
        f"{_pct_change_sql(_lag_sql('close_price', -1), 'close_price')} AS next_return",
    )


def _build_price_steps(price_col: str) -> ProjectionSteps:
    return_cols = [f"_return{n}" for n in range(BLOCK_SIZE)]
    delta_cols = [f"_delta{n}" for n in range(RSI_BLOCK_SIZE)]
    lagged_prices = {
        f"_price{n}": _lag_sql(price_col, n)
        for n in (*range(RSI_BLOCK_SIZE + 1), *RETURN_PERIODS)
    }
    return [
        {
            **lagged_prices,
            "target_next_return": _pct_change_sql(_lag_sql(price_col, -1), price_col),
        },
        {
            **{
                name: _pct_change_sql(f"_price{n}", f"_price{n + 1}")
                for n, name in enumerate(return_cols)
            },
            **{name: f"_price{n} - _price{n + 1}" for n, name in enumerate(delta_cols)},
        },
        {
            **{
                f"return_{n}d": _pct_change_sql(price_col, f"_price{n}")
                for n in RETURN_PERIODS
            },
            "price_delta": delta_cols[0],
            "_prices": _sum_sql(f"_price{n}" for n in range(BLOCK_SIZE)),
            "_mean": _mean(return_cols),
            "_spread": _sum_squared_deviations_sql(return_cols),
            "_gains": _sum_sql(f"if({delta} < 0, 0, {delta})" for delta in delta_cols),
            "_losses": _sum_sql(
                f"if({delta} > 0, 0, abs({delta}))" for delta in delta_cols
            ),
        },
        {
            **_block_aggregates_sql("_prices", max(MOVING_AVERAGE_PERIODS)),
            **_block_aggregates_sql("_mean", max(VOLATILITY_PERIODS)),
            **_block_aggregates_sql("_spread", max(VOLATILITY_PERIODS)),
            "avg_gain": f"{_sum_sql(_block_aggregates_sql('_gains', RSI_PERIOD, RSI_BLOCK_SIZE).values())} / {RSI_PERIOD}",
            "avg_loss": f"{_sum_sql(_block_aggregates_sql('_losses', RSI_PERIOD, RSI_BLOCK_SIZE).values())} / {RSI_PERIOD}",
        },
        {
            **{
                f"ma_{n}": _rolling_mean_sql("_prices", n)
                for n in MOVING_AVERAGE_PERIODS
            },
            **{f"volatility_{n}d": _rolling_stddev_sql(n) for n in VOLATILITY_PERIODS},
            "price_vs_ma20": _pct_change_sql(
                price_col, _rolling_mean_sql("_prices", 20)
            ),
            "rsi_14": "100 * try_divide(avg_gain, avg_gain + avg_loss)",
            "target_next_direction": "if(target_next_return > 0, 1L, 0L)",
        },
    ]


def _build_volume_and_range_steps() -> ProjectionSteps:
    """Build the volume and range steps, aligned so their lags share window passes with the price steps."""
    lagged_volumes = {f"_volume{n}": _lag_sql("volume", n) for n in range(BLOCK_SIZE)}
    avg_volume_sql = _rolling_mean_sql("_volumes", VOLUME_PERIOD)
    return [
        lagged_volumes,
        {"high_low_range": "try_divide(high_price - low_price, close_price)"},
        {
            "volume_change_1d": _pct_change_sql("volume", "_volume1"),
            "_volumes": _sum_sql(lagged_volumes),
        },
        _block_aggregates_sql("_volumes", VOLUME_PERIOD),
        {
            "volume_ma_20": avg_volume_sql,
            "volume_vs_avg": _pct_change_sql("volume", avg_volume_sql),
        },
    ]


def _apply_steps(
    bars: DataFrame, steps: ProjectionSteps, output_cols: Iterable[str]
) -> DataFrame:
    df = bars
    for step in steps:
        df = df.selectExpr("*", *(f"{sql} AS {name}" for name, sql in step.items()))
    return df.selectExpr(*bars.columns, *output_cols)


def _lag_sql(column: str, offset: int) -> str:
    return (
        f"lag({column}, {offset}) OVER (PARTITION BY asset_id ORDER BY trading_date)"
        if offset
        else column
    )


def _block_aggregates_sql(
    agg_col: str, period: int, block_size: int = BLOCK_SIZE
) -> dict[str, str]:
    """Map column names to the lagged aggregate of each block in the trailing ``period`` bars."""
    return {f"{agg_col}{n}": _lag_sql(agg_col, n) for n in range(0, period, block_size)}


def _rolling_mean_sql(block_sum_col: str, period: int) -> str:
    return f"{_sum_sql(_block_aggregates_sql(block_sum_col, period))} / {period}"


def _rolling_stddev_sql(period: int) -> str:
    """Build the sample standard deviation of daily returns from within- and between-block sums of squares."""
    ss_within = _sum_sql(_block_aggregates_sql("_spread", period))
    ss_between = _sum_squared_deviations_sql(
        list(_block_aggregates_sql("_mean", period))
    )
    return f"sqrt(({ss_within} + {BLOCK_SIZE} * {ss_between}) / {period - 1})"


def _pct_change_sql(new: str, old: str) -> str:
    return f"try_divide({new}, {old}) - 1"


def _sum_sql(terms: Iterable[str]) -> str:
    return f"({' + '.join(terms)})"


def _mean(terms: list[str]) -> str:
    return f"{_sum_sql(terms)} / {len(terms)}"


def _sum_squared_deviations_sql(terms: list[str]) -> str:
    return _sum_sql(f"pow({term} - {_mean(terms)}, 2)" for term in terms)
