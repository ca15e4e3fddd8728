"""Queries that compute next-day predictions and their explanations without publishing them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barcast.models.contributions import compute_shap_values, compute_node_covers
from barcast.models.ensemble import Ensemble
from barcast.models.scoring import with_scores
from barcast.models.store import load_model
from barcast.operators.bars import deduplicate_bars, trading_dates, filter_to_lookback
from barcast.operators.feed import parse_updates
from barcast.operators.insights import (
    build_insight_drafts,
    build_feature_explanations,
    get_top_predictions,
    with_prediction,
)
from barcast.operators.latest import filter_scorable
from barcast.operators.matrix import filter_train_split
from barcast.operators.price_checks import with_later_date_count
from barcast.operators.replay import (
    compare_with_hindsight,
    get_daily_versions,
    compute_point_in_time_features,
)
from barcast.queries.common import (
    AS_OF,
    CURRENT_MODEL,
    read_matrix,
    read_latest_features,
)
from barcast.runtime.concurrency import run_concurrently
from barcast.runtime.workspace import materialize
from barcast.schemas import (
    ASSET_PRICES,
    ASSETS,
    FEATURE_INPUTS,
    INSIGHT_KEY,
    PRICE_FEED,
)
from barcast.sources.locations import Source, open_source


def score_latest(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    version: str = CURRENT_MODEL,
) -> DataFrame:
    """Return the predicted next-day direction and confidence for each scorable asset."""
    source = open_source(spark, data_dir)
    predictions_df = _predict_latest(source, load_model(source, version), as_of)
    return predictions_df.select(
        "asset_id", "symbol", "trading_date", "prob_up", "direction", "confidence"
    )


def top_predictions(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    version: str = CURRENT_MODEL,
) -> DataFrame:
    """Return the ten highest-confidence predictions per sector and direction for the ``as_of`` date."""
    source = open_source(spark, data_dir)
    predictions_df = _predict_latest(source, load_model(source, version), as_of)
    return get_top_predictions(predictions_df.filter(col("trading_date") == as_of))


def stale_predictions(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    version: str = CURRENT_MODEL,
) -> DataFrame:
    """Return next-day predictions based on a bar older than the market's latest trading date."""
    source = open_source(spark, data_dir)
    predictions_df = _predict_latest(source, load_model(source, version), as_of)
    stale_df = with_later_date_count(
        predictions_df, filter_to_lookback(source.read(ASSET_PRICES), as_of)
    ).filter("later_dates > 0")
    return stale_df.select(
        "asset_id", "symbol", "trading_date", "later_dates", "direction", "confidence"
    )


def point_in_time_replay(
    spark: SparkSession, data_dir: str, version: str = CURRENT_MODEL
) -> DataFrame:
    """Replay each feed day's predictions on point-in-time prices; flag those that later updates would change."""
    source = open_source(spark, data_dir)
    model = load_model(source, version)
    versions_df = materialize(
        get_daily_versions(parse_updates(source.read(PRICE_FEED))), "versions"
    )
    stored_df = deduplicate_bars(source.read(ASSET_PRICES), FEATURE_INPUTS)
    features_df = compute_point_in_time_features(
        stored_df,
        versions_df,
        source.read(ASSETS),
        trading_dates(versions_df, "known_from"),
    )
    return compare_with_hindsight(with_prediction(with_scores(features_df, model)))


def describe_features(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each scorable asset's latest feature values with plain-language explanations."""
    return build_feature_explanations(
        filter_scorable(read_latest_features(open_source(spark, data_dir), as_of))
    )


def insight_records(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    version: str = CURRENT_MODEL,
) -> DataFrame:
    """Return the title, summary and confidence of each asset's predictive insight."""
    return _build_drafts(open_source(spark, data_dir), version, as_of).drop("factors")


def factor_records(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    version: str = CURRENT_MODEL,
) -> DataFrame:
    """Return each insight's factors: the asset's values for the model's three most important features."""
    return _build_drafts(open_source(spark, data_dir), version, as_of).selectExpr(
        *INSIGHT_KEY, "inline(factors)"
    )


def prediction_contributions(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    version: str = CURRENT_MODEL,
) -> DataFrame:
    """Compute per-feature contributions to each asset's prediction as exact Shapley values."""
    source = open_source(spark, data_dir)
    model = load_model(source, version)
    features_df, node_covers = run_concurrently(
        spark,
        lambda: filter_scorable(read_latest_features(source, as_of)),
        lambda: compute_node_covers(filter_train_split(read_matrix(source)), model),
    )
    return compute_shap_values(features_df, model, node_covers)


def _predict_latest(source: Source, model: Ensemble, as_of: date) -> DataFrame:
    return with_prediction(
        with_scores(filter_scorable(read_latest_features(source, as_of)), model)
    )


def _build_drafts(source: Source, version: str, as_of: date) -> DataFrame:
    model = load_model(source, version)
    return build_insight_drafts(
        _predict_latest(source, model, as_of), version, model.top_weights()
    )
