"""Build human-readable insights from scored feature rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    col,
    greatest,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from barcast.functions.text import (
    FOUR_PLACES,
    SUMMARY_TEMPLATE,
    TITLE_TEMPLATE,
    format_prediction,
    describe_feature,
    format_decimal,
)
from barcast.operators.metrics import is_up_prediction
from barcast.schemas import FEATURES, PREDICTIVE

FACTOR_TYPE = "model_feature"


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Add the predicted ``direction`` and its probability as ``confidence``."""
    prob_up = col("prob_up")
    direction = when(is_up_prediction(prob_up), "up").otherwise("down")
    return scored_df.withColumns(
        {"direction": direction, "confidence": greatest(prob_up, 1 - prob_up)}
    )


def build_insight_drafts(
    predictions: DataFrame,
    model_version: str,
    weights: Mapping[str, float | None],
    *extra_cols: str,
) -> DataFrame:
    """Build one insight per prediction, with a factor for each feature in ``weights``.

    Factors show the asset's values for globally important features; they are not per-prediction
    attributions. ``event_date`` is the scored bar's date.
    """
    factors = [
        struct(
            lit(FACTOR_TYPE).alias("factor_type"),
            lit(feature).alias("factor_name"),
            format_decimal(col(feature), FOUR_PLACES).alias("factor_value"),
            lit(weight).cast("double").alias("weight"),
            describe_feature(feature).alias("explanation"),
        )
        for feature, weight in weights.items()
    ]
    return predictions.select(
        "asset_id",
        lit(PREDICTIVE).alias("insight_type"),
        col("trading_date").alias("event_date"),
        format_prediction(TITLE_TEMPLATE).alias("title"),
        format_prediction(SUMMARY_TEMPLATE).alias("summary"),
        bround("confidence", 4).alias("confidence"),
        lit(model_version).alias("model_version"),
        array(*factors).alias("factors"),
        *extra_cols,
    )


def build_feature_explanations(features: DataFrame) -> DataFrame:
    """Return one row per asset and feature, with the feature's value and explanation."""
    entries = [
        struct(lit(name), col(name).alias("value"), describe_feature(name))
        for name in FEATURES
    ]
    exploded_entries = inline(array(*entries)).alias(
        "feature", "feature_value", "explanation"
    )
    return features.select("asset_id", exploded_entries)


def get_top_predictions(predictions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` predictions per sector and direction, ranked by confidence rounded to 12 decimals.

    Spark applies the limit in every task before the shuffle, so a large sector adds no extra cost.
    """
    rank_window = Window.partitionBy("sector", "direction").orderBy(
        F.round("confidence", 12).desc(), "asset_id"
    )
    top_df = predictions.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    return top_df.selectExpr(
        "sector",
        "direction",
        "bigint(place) AS place",
        "asset_id",
        "symbol",
        "confidence",
    )
