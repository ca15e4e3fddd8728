"""Backtest a trading strategy that follows a model's predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lag,
    lead,
    lit,
    product,
    when,
    zeroifnull,
)

from barcast.functions.numeric import relative_change, fraction_where
from barcast.operators.bars import asset_window, deduplicate_bars
from barcast.operators.metrics import is_up_prediction
from barcast.schemas import BAR_KEY


def backtest_long_short(predictions: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute daily results of an equal-weighted portfolio, long on up predictions and short on down predictions.

    Each position is held until the asset's next bar, with no transaction costs. Returns are the full change in
    adjusted close, so stock splits have no effect. Predictions without two positive adjusted closes count as
    ``unpriced_calls`` and take no position. ``turnover`` is the fraction of predictions that reverse the asset's
    previous one. ``growth`` and ``hold_growth`` compound the strategy and long-only returns, and ``drawdown``
    is the relative decline of ``growth`` from its running peak.
    """
    backtest_prices = prices.filter(
        col("trading_date") >= predictions.selectExpr("min(trading_date)").first()[0]
    )
    close = when(col("adjusted_close") > 0, col("adjusted_close"))
    forward_return = relative_change(lead(close).over(asset_window()), close).alias(
        "move"
    )
    forward_returns = deduplicate_bars(backtest_prices, ["adjusted_close"]).select(
        *BAR_KEY, forward_return
    )

    side = when(is_up_prediction(col("prob_up")), 1).otherwise(-1)
    positions = predictions.select(
        *BAR_KEY,
        side.alias("stake"),
        (side != lag(side).over(asset_window())).alias("reversed"),
    )
    daily_results = (
        positions.join(forward_returns, list(BAR_KEY), "left")
        .groupBy("trading_date")
        .agg(
            expr("count_if(stake > 0) AS up_calls"),
            expr("count_if(stake < 0) AS down_calls"),
            expr("count_if(move IS NULL) AS unpriced_calls"),
            fraction_where(col("reversed")).alias("turnover"),
            expr("avg(move) AS hold_return"),
            expr("avg(stake * move) AS call_return"),
        )
    )
    # An unpartitioned window is safe here: there is at most one row per calendar day.
    running_window = Window.orderBy("trading_date")
    compounded = daily_results.select(
        "*",
        product(1 + zeroifnull("hold_return"))
        .over(running_window)
        .alias("hold_growth"),
        product(1 + zeroifnull("call_return")).over(running_window).alias("growth"),
    )
    peak = greatest(lit(1.0), F.max("growth").over(running_window))
    return compounded.withColumn("drawdown", 1 - col("growth") / peak)
