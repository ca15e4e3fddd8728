"""Tests that streaming jobs converge to the batch result despite out-of-order data and mid-batch failures."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barcast.models.ensemble import Ensemble
from barcast.models.store import load_model
from barcast.operators.feed import REJECTED_UPDATES
from barcast.queries import feed_sql, streams_sql
from barcast.queries.common import CURRENT_MODEL, FEED_AS_OF, list_store_insights
from barcast.runtime import filesystem
from barcast.schemas import ASSET_PRICES, INSIGHT_REQUESTS, PRICE_FEED
from barcast.sources.insight_store import InsightStore
from barcast.streaming.features import (
    NEWEST_INDICATORS,
    SECTOR_RETURNS,
    IndicatorStream,
    SectorReturnStream,
)
from barcast.streaming.feed import FEED_HEALTH, BarStream, HealthStream
from barcast.streaming.inputs import read_file_stream, replay_as_stream
from barcast.streaming.job import StreamJob
from barcast.streaming.predictions import (
    LIVE_PREDICTIONS,
    LOOKBACK_BARS,
    OUTCOMES,
    OutcomeStream,
    PredictionStream,
    RequestStream,
)
from tests.building import asset, bars, day, make_dataframe, request, make_stump, update
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture
def backwards(spark, awkward, tmp_path):
    """Return a factory that streams a table as two overlapping micro-batches, the later one by `sent_at` first."""

    def make_out_of_order_stream(table):
        rows = pq.read_table(awkward.delivered(table)).sort_by("sent_at")
        folder = tmp_path / table.name
        folder.mkdir()
        for i, batch in enumerate((rows[len(rows) // 5 :], rows[: len(rows) // 4])):
            pq.write_table(batch, folder / f"{i}.parquet")
            os.utime(folder / f"{i}.parquet", (1000 + i, 1000 + i))
        return read_file_stream(spark, str(folder), table, files_per_batch=1)

    return make_out_of_order_stream


@pytest.fixture
def run_with_a_crash(monkeypatch):
    """Return a runner that fails a job right after its first commit to a table, then runs a new one to completion."""

    def run(make_job, stream_df, table_name):
        job, original_touch = make_job(), filesystem.touch

        def commit_then_fail(spark, path):
            original_touch(spark, path)
            if f"/{table_name}/" in path:
                raise OSError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(filesystem, "touch", commit_then_fail)
            job.run(stream_df)
        make_job().run(stream_df)

    return run


def assert_final_state_matches_sql(actual_df, sql, source):
    expected = run_sql(sql, source)
    assert_same_rows(actual_df.select(*expected.column_names), expected)


def test_bars(awkward, output, backwards, run_with_a_crash):
    run_with_a_crash(lambda: BarStream(output), backwards(PRICE_FEED), "asset_prices")
    assert_final_state_matches_sql(
        output.table(ASSET_PRICES).read(), streams_sql.STREAM_PRICE_BARS, awkward
    )
    rejected_sql = f"SELECT update_id, reason FROM ({feed_sql.PARSE_PRICE_FEED}) WHERE reason IS NOT NULL"
    assert_final_state_matches_sql(output.read(REJECTED_UPDATES), rejected_sql, awkward)


def test_feed_health(awkward, output, backwards, run_with_a_crash):
    run_with_a_crash(lambda: HealthStream(output), backwards(PRICE_FEED), "feed_health")
    assert_final_state_matches_sql(
        output.read(FEED_HEALTH), streams_sql.STREAM_FEED_HEALTH, awkward
    )


def test_indicators(awkward, output, backwards, run_with_a_crash):
    run_with_a_crash(
        lambda: IndicatorStream(output, awkward),
        backwards(PRICE_FEED),
        "indicator_bars",
    )
    assert_final_state_matches_sql(
        output.read(NEWEST_INDICATORS), streams_sql.STREAM_INDICATORS, awkward
    )


def test_sector_returns(awkward, output, backwards, run_with_a_crash):
    run_with_a_crash(
        lambda: SectorReturnStream(output, awkward),
        backwards(PRICE_FEED),
        "bar_returns",
    )
    assert_final_state_matches_sql(
        output.read(SECTOR_RETURNS), streams_sql.STREAM_SECTOR_RETURNS, awkward
    )


def test_live_predictions(awkward, output, backwards, run_with_a_crash):
    model = load_model(awkward, CURRENT_MODEL)
    feed_df = backwards(PRICE_FEED)
    run_with_a_crash(
        lambda: PredictionStream(output, awkward, model, FEED_AS_OF),
        feed_df,
        "lookback_bars",
    )
    assert_final_state_matches_sql(
        output.read(LIVE_PREDICTIONS), streams_sql.STREAM_LIVE_PREDICTIONS, awkward
    )


def test_requests(awkward, output, backwards, run_with_a_crash):
    store = InsightStore(output)
    store.seed(awkward)
    run_with_a_crash(
        lambda: RequestStream(output), backwards(INSIGHT_REQUESTS), "insights"
    )
    assert_final_state_matches_sql(
        list_store_insights(store, awkward),
        streams_sql.STREAM_PUBLISH_INSIGHTS,
        awkward,
    )


def test_outcomes(awkward, output, backwards, run_with_a_crash):
    combined_df = OutcomeStream.combine(
        backwards(INSIGHT_REQUESTS), backwards(PRICE_FEED)
    )
    run_with_a_crash(lambda: OutcomeStream(output, awkward), combined_df, "closes")
    assert_final_state_matches_sql(
        output.read(OUTCOMES), streams_sql.STREAM_PREDICTION_OUTCOMES, awkward
    )


def test_single_row_batches_find_adjacent_bars_across_long_gaps(
    spark, make_source, output
):
    prices = (
        bars(1, [10, 11], end=-300)
        + bars(1, [12, 13], end=-100)
        + bars(2, range(50, 90), step=10)
    )
    feed = [
        update(1, 1, -200, 30),
        update(2, 1, -300, 40),
        update(3, 1, 90, 5),
        update(4, 3, -200, 7),
    ]
    requests = [request(1, 1, -300), request(2, 1, -200), request(3, 1, -100)]
    source = make_source(
        assets=[asset(1), asset(2)],
        asset_prices=prices,
        price_feed=feed,
        insight_requests=requests,
    )
    sector_job = SectorReturnStream(output, source)
    outcome_job = OutcomeStream(output, source)
    for row in feed:
        batch_df = make_dataframe(spark, PRICE_FEED, [row])
        sector_job.apply(batch_df)
        outcome_job.apply(
            outcome_job.combine(
                make_dataframe(
                    spark, INSIGHT_REQUESTS, requests if row is feed[0] else []
                ),
                batch_df,
            )
        )
    assert_final_state_matches_sql(
        output.read(SECTOR_RETURNS), streams_sql.STREAM_SECTOR_RETURNS, source
    )
    assert_final_state_matches_sql(
        output.read(OUTCOMES), streams_sql.STREAM_PREDICTION_OUTCOMES, source
    )


def test_bars_outside_lookback_window_are_evicted(spark, make_source, output):
    prices = bars(1, range(1, 61)) + bars(2, range(1, 61), end=-5)
    source = make_source(assets=[asset(1), asset(2)], asset_prices=prices)
    job = PredictionStream(
        output,
        source,
        Ensemble("m", make_stump(1, 0, 0.0, -1, 1)),
        day(0),
        lookback_days=30,
    )
    assert output.read(LIVE_PREDICTIONS).count() == 2
    job.as_of = day(8)
    job.apply(make_dataframe(spark, PRICE_FEED, [update(1, 1, 8, 70)]))
    assert min(row.trading_date for row in output.read(LOOKBACK_BARS).collect()) == day(
        -22
    )
    assert output.read(LIVE_PREDICTIONS).select(
        "asset_id", "trading_date"
    ).collect() == [(1, day(8))]


def test_replay_delivers_each_row_once_across_micro_batches(medium, output):
    batch_sizes = []

    class RowCountJob(StreamJob):
        name = "counting"

        def apply(self, batch_df):
            batch_sizes.append(batch_df.count())

    RowCountJob(output).run(replay_as_stream(medium, PRICE_FEED))
    assert len(batch_sizes) == 3
    assert sum(batch_sizes) == medium.read(PRICE_FEED).count()
