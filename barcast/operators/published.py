"""Reporting on published insights: hit rates, coverage, factor integrity and display cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, expr, lit

from barcast.functions.dates import month_start
from barcast.functions.text import parse_direction
from barcast.operators.hot_keys import join_with_skew_handling
from barcast.operators.indicators import with_next_return
from barcast.operators.requests import predictions
from barcast.operators.versions import get_latest_by_key
from barcast.schemas import BAR_KEY, INSIGHT_KEY, PREDICTIVE

CARD_FACTOR_COLUMNS = ("factor_name", "factor_value", "weight", "explanation")


def with_direction(insights: DataFrame) -> DataFrame:
    """Add the ``direction`` parsed from each title."""
    return insights.withColumn("direction", parse_direction(col("title")))


def with_outcome(predictions_df: DataFrame, bars: DataFrame) -> DataFrame:
    """Add the next date and return after each ``event_date``, and whether ``direction`` was ``correct``.

    A flat day counts as down. ``correct`` is null if the direction or next return is missing.
    """
    next_returns = with_next_return(bars).selectExpr(
        "asset_id", "trading_date AS event_date", "next_date", "next_return"
    )
    joined = predictions_df.join(next_returns, list(INSIGHT_KEY), "left")
    return joined.selectExpr("*", "(direction = 'up') = (next_return > 0) AS correct")


def compute_hit_rates(insights: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute published, evaluated and correct prediction counts and the hit rate per model version and month."""
    outcomes = with_outcome(with_direction(predictions(insights)), bars)
    is_valid = "correct IS NOT NULL AND confidence BETWEEN 0 AND 1"
    return outcomes.groupBy("model_version", month_start("event_date")).agg(
        expr("count(*) AS published"),
        expr("count(correct) AS judged"),
        expr("count_if(correct) AS correct"),
        expr("avg(double(correct)) AS hit_rate"),
        expr(f"avg(if({is_valid}, confidence, null)) AS mean_confidence"),
    )


def compute_coverage_by_date(insights: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the daily fraction of priced assets with a prediction, starting at the first prediction date."""
    predicted_keys = (
        predictions(insights)
        .selectExpr("asset_id", "event_date AS trading_date")
        .dropna()
        .distinct()
    )
    start_date = predicted_keys.selectExpr("min(trading_date)").scalar()
    priced_keys = (
        prices.filter(col("trading_date") >= start_date).select(*BAR_KEY).distinct()
    )
    daily_counts = (
        priced_keys.join(
            predicted_keys.withColumn("predicted", lit(True)), list(BAR_KEY), "left"
        )
        .groupBy("trading_date")
        .agg(
            expr("count(*) AS priced_assets"),
            expr("count(predicted) AS predicted_assets"),
        )
    )
    # Unpartitioned windows are safe here: there is one row per calendar day.
    cumulative_window = Window.orderBy("trading_date")
    numbered = daily_counts.withColumn("date_no", count("*").over(cumulative_window))
    last_covered_date_no = expr("max(if(predicted_assets > 0, date_no, 0))").over(
        cumulative_window
    )
    return numbered.select(
        *daily_counts.columns,
        expr("predicted_assets / priced_assets AS coverage"),
        (col("date_no") - last_covered_date_no).alias("silent_dates"),
    )


def join_parent_insights(
    factors: DataFrame, insights: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each factor to its parent insight."""
    return join_with_skew_handling(
        factors, insights.withColumnRenamed("id", "insight_id"), ["insight_id"], how
    )


def with_factor_count(insights: DataFrame, factors: DataFrame) -> DataFrame:
    """Add the number of factor rows that reference each insight's ``id``, including duplicates."""
    counts = factors.groupBy(col("insight_id").alias("id")).agg(
        expr("count(*) AS factor_rows")
    )
    return insights.join(counts, "id", "left").fillna(0, ["factor_rows"])


def counted_factors(factors: DataFrame, insights: DataFrame) -> DataFrame:
    """Deduplicate factors, adding an occurrence count (``copies``) and a missing-parent flag (``orphan``)."""
    joined = join_parent_insights(
        factors, insights.selectExpr("id", "true AS has_parent")
    )
    return joined.groupBy(*factors.columns, expr("has_parent IS NULL AS orphan")).agg(
        expr("count(*) AS copies")
    )


def check_factor_integrity(factor_counts: DataFrame, insights: DataFrame) -> DataFrame:
    """Report factor integrity status and how many rows a repair would keep, per insight id in either table."""
    counts = factor_counts.groupBy("insight_id").agg(
        expr("sum(copies) AS factor_rows"),
        expr("count(*) AS distinct_factors"),
        expr("count_if(NOT orphan) AS kept_rows"),
    )
    joined = counts.join(
        insights.selectExpr("id AS insight_id", "insight_type"), "insight_id", "full"
    )
    return joined.fillna(0).selectExpr(
        "insight_id",
        f"""CASE WHEN kept_rows < distinct_factors THEN 'orphan'
                 WHEN insight_type = '{PREDICTIVE}' AND factor_rows = 0 THEN 'no_factors'
                 WHEN factor_rows > distinct_factors THEN 'copies'
                 ELSE 'ok' END AS status""",
        *counts.columns[1:],
    )


def build_insight_cards(
    assets: DataFrame, insights: DataFrame, factors: DataFrame
) -> DataFrame:
    """Return each listed asset's latest prediction with its distinct factors, sorted by descending weight."""
    dated_predictions = predictions(insights).filter("event_date IS NOT NULL")
    candidates = dated_predictions.selectExpr(
        "asset_id", "id AS insight_id", "event_date", "title", "confidence"
    )
    latest = get_latest_by_key(candidates, ["asset_id"], ["event_date", "insight_id"])
    cards = assets.selectExpr("id AS asset_id", "symbol").join(
        latest, "asset_id", "left"
    )

    card_factors = (
        factors.select("insight_id", *CARD_FACTOR_COLUMNS)
        .distinct()
        .join(cards, "insight_id")
    )
    tiebreakers = (
        f"{name} IS NULL, {name}" for name in CARD_FACTOR_COLUMNS if name != "weight"
    )
    sort_keys = f"weight IS NULL, NOT isnan(weight), -weight, {', '.join(tiebreakers)}"
    entry_expr = (
        f"struct({sort_keys}, struct({', '.join(CARD_FACTOR_COLUMNS)}) AS factor)"
    )
    factor_arrays = card_factors.groupBy("asset_id").agg(
        expr(f"sort_array(collect_list({entry_expr})).factor AS factors")
    )
    joined = cards.join(factor_arrays, "asset_id", "left")
    return joined.selectExpr(*cards.columns, "coalesce(factors, array()) AS factors")
