"""Queries that run the streaming jobs to completion on a replay of the stored feed or requests."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barcast.models.store import load_model
from barcast.queries.common import (
    CURRENT_MODEL,
    FEED_AS_OF,
    create_seeded_store,
    output_folder,
    list_store_insights,
)
from barcast.runtime.concurrency import run_concurrently
from barcast.schemas import ASSET_PRICES, INSIGHT_REQUESTS, PRICE_FEED
from barcast.sources.locations import Source, open_source
from barcast.streaming.features import (
    NEWEST_INDICATORS,
    SECTOR_RETURNS,
    IndicatorStream,
    SectorReturnStream,
)
from barcast.streaming.feed import FEED_HEALTH, BarStream, HealthStream
from barcast.streaming.inputs import replay_as_stream
from barcast.streaming.job import StreamJob
from barcast.streaming.predictions import (
    LIVE_PREDICTIONS,
    OUTCOMES,
    OutcomeStream,
    PredictionStream,
    RequestStream,
)


def stream_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bars, incrementally updated from live quotes, closes and corrections."""
    output = output_folder(spark, "stream")
    BarStream(output).run(replay_as_stream(open_source(spark, data_dir), PRICE_FEED))
    return (
        output.table(ASSET_PRICES)
        .read()
        .select(*ASSET_PRICES.columns, "update_id", "sent_at")
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of total, invalid, missing-volume and backdated feed updates."""
    output = output_folder(spark, "stream")
    HealthStream(output).run(replay_as_stream(open_source(spark, data_dir), PRICE_FEED))
    return output.table(FEED_HEALTH).read()


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's latest indicators, updated as quotes and corrections arrive."""
    source = open_source(spark, data_dir)
    output = output_folder(spark, "stream")
    _run_feed_stream(source, lambda: IndicatorStream(output, source))
    return output.read(NEWEST_INDICATORS)


def stream_sector_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sector and market returns, updated as bars arrive or are revised."""
    source = open_source(spark, data_dir)
    output = output_folder(spark, "stream")
    _run_feed_stream(source, lambda: SectorReturnStream(output, source))
    return output.read(SECTOR_RETURNS)


def stream_live_predictions(
    spark: SparkSession,
    data_dir: str,
    as_of: date = FEED_AS_OF,
    version: str = CURRENT_MODEL,
) -> DataFrame:
    """Return each asset's prediction, updated as live quotes arrive."""
    source = open_source(spark, data_dir)
    output = output_folder(spark, "stream")
    model = load_model(source, version)
    _run_feed_stream(source, lambda: PredictionStream(output, source, model, as_of))
    return output.read(LIVE_PREDICTIONS)


def stream_publish_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of requests and return every insight with its factor count."""
    source = open_source(spark, data_dir)
    store = create_seeded_store(source)
    RequestStream(store.folder).run(replay_as_stream(source, INSIGHT_REQUESTS))
    return list_store_insights(store, source)


def stream_prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match streamed predictions to subsequent prices and return whether each was correct."""
    source = open_source(spark, data_dir)
    output = output_folder(spark, "stream")
    job, requests_df, feed_df = run_concurrently(
        spark,
        lambda: OutcomeStream(output, source),
        lambda: replay_as_stream(source, INSIGHT_REQUESTS),
        lambda: replay_as_stream(source, PRICE_FEED),
    )
    job.run(job.combine(requests_df, feed_df))
    return output.table(OUTCOMES).read()


def _run_feed_stream(source: Source, job_factory: Callable[[], StreamJob]) -> None:
    job, feed_df = run_concurrently(
        source.spark, job_factory, lambda: replay_as_stream(source, PRICE_FEED)
    )
    job.run(feed_df)
