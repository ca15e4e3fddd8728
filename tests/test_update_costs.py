"""Tests that incremental update cost scales with the size of the change, using Spark event log metrics."""

from random import Random

import pytest

from barcast.plans.dataset import build_dataset, refresh
from barcast.plans.requests import apply_requests
from barcast.schemas import INSIGHT_REQUESTS, PRICE_FEED
from barcast.sources.insight_store import InsightStore
from barcast.streaming.features import SectorReturnStream
from barcast.streaming.feed import HealthStream
from barcast.streaming.predictions import OutcomeStream
from tests.building import (
    asset,
    bars,
    make_dataframe,
    make_insight,
    random_walk,
    request,
    update,
)

ASSET_COUNT, DAYS = 30, 700


@pytest.fixture(scope="module")
def market():
    rng = Random(6)
    prices = [
        bar
        for asset_id in range(ASSET_COUNT)
        for bar in bars(asset_id, random_walk(rng, DAYS))
    ]
    return {
        "assets": [asset(asset_id) for asset_id in range(ASSET_COUNT)],
        "asset_prices": prices,
    }


def test_refresh_shuffles_less_than_full_build_and_rerun_shuffle_is_minimal(
    make_source, output, market, cost
):
    source = make_source(**market, price_feed=[update(1, 1, -200, 90)])
    build_metrics = cost(build_dataset, source, output)
    assert (
        cost(refresh, source, output).bytes_shuffled < build_metrics.bytes_shuffled / 5
    )
    assert cost(refresh, source, output).rows_shuffled < 20


def test_single_request_does_not_shuffle_stored_insights(
    spark, make_source, output, cost, as_if_large
):
    store = InsightStore(output)
    store.seed(
        make_source(insights=[make_insight(f"stored {i}", i) for i in range(5000)])
    )
    apply_requests(
        make_dataframe(spark, INSIGHT_REQUESTS, [request(i, i) for i in range(1000)]),
        store,
    )
    assert (
        cost(
            apply_requests,
            make_dataframe(spark, INSIGHT_REQUESTS, [request(9999, 1)]),
            store,
        ).rows_shuffled
        < 50
    )


def test_single_update_batch_reads_only_nearby_months(
    spark, make_source, output, market, cost
):
    source = make_source(**market)
    batch_df = make_dataframe(spark, PRICE_FEED, [update(1, 1, -200, 90)])
    combined_df = OutcomeStream.combine(
        make_dataframe(spark, INSIGHT_REQUESTS, [request(1, 1, -201)]), batch_df
    )
    assert (
        cost(SectorReturnStream(output, source).apply, batch_df).rows_read
        < ASSET_COUNT * DAYS / 4
    )
    assert (
        cost(OutcomeStream(output, source).apply, combined_df).rows_read
        < ASSET_COUNT * DAYS / 4
    )


def test_feed_health_recomputes_only_affected_hours(spark, output, cost):
    job = HealthStream(output)
    hourly_updates = [update(hour, 1, 0, 5, hours=hour) for hour in range(8000)]
    job.apply(make_dataframe(spark, PRICE_FEED, hourly_updates))
    metrics = cost(job.apply, make_dataframe(spark, PRICE_FEED, [hourly_updates[4000]]))
    assert metrics.rows_read < 2000 and metrics.rows_shuffled < 20
