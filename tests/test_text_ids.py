"""Tests that the same jobs accept string asset IDs and preserve them unchanged."""

from random import Random

import pyarrow.parquet as pq
import pytest

from barcast.errors import SourceError
from barcast.models.training import Boosting
from barcast.plans.requests import apply_requests
from barcast.queries import (
    dataset,
    dataset_sql,
    feed,
    feed_sql,
    publishing,
    publishing_sql,
    streams,
    streams_sql,
)
from barcast.schemas import ASSET_PRICES, INSIGHT_REQUESTS, INSIGHTS
from barcast.sources.insight_store import InsightStore
from barcast.sources.locations import Folder
from tests.building import (
    SOURCE_TABLES,
    arrow,
    asset,
    bars,
    make_dataframe,
    make_insight,
    random_walk,
    request,
    update,
)
from tests.comparing import assert_same_rows, run_sql

# Synthetic IDs. The first three would collide if cast to a numeric type.
IDS = ["7", "007", "7.0", "0b6f1c52-9e1d-4c3a-8f7e-2d5a64c1e9b0", "o'brien é"]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    rng = Random(5)
    folder = Folder(spark, str(tmp_path_factory.mktemp("text-ids")))
    tables = {
        "assets": map(asset, IDS),
        "asset_prices": [
            bar
            for asset_id in IDS
            for bar in bars(asset_id, random_walk(rng, 120, momentum=0.6))
        ],
        "price_feed": [
            update(i, asset_id, -i, 100, hours=i)
            for i, asset_id in enumerate([*IDS, None, "new"])
        ],
        "insights": [make_insight("stored", "007")],
        "insight_requests": [
            request(i, asset_id) for i, asset_id in enumerate([*IDS, None])
        ],
    }
    for table in SOURCE_TABLES:
        pq.write_table(
            arrow(table.with_text_ids(), tables.get(table.name, [])),
            folder.delivered(table),
        )
    return folder


def test_build_train_and_publish(spark, source):
    published_df = publishing.retrain_and_publish(
        spark, source.path, settings=Boosting(trees=2, max_depth=2)
    )
    expected = [
        (asset_id, "updated" if asset_id == "007" else "inserted", 3)
        for asset_id in sorted(IDS)
    ]
    assert (
        sorted(published_df.select("asset_id", "action", "factor_rows").collect())
        == expected
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (dataset.refresh_dataset, dataset_sql.REFRESH_DATASET),
        (feed.union_panels, feed_sql.UNION_PANELS),
        (publishing.publish_to_database, publishing_sql.PUBLISH_TO_DATABASE),
        (streams.stream_price_bars, streams_sql.STREAM_PRICE_BARS),
    ],
    ids=["refresh", "panel", "database", "stream"],
)
def test_other_jobs_match_reference_sql(spark, source, query, sql):
    assert_same_rows(query(spark, source.path), run_sql(sql, source))


def test_empty_store_accepts_string_ids(source, output):
    for _ in range(2):
        apply_requests(source.read(INSIGHT_REQUESTS), InsightStore(output))
    assert sorted(row.asset_id for row in output.read(INSIGHTS).collect()) == sorted(
        IDS
    )


def test_upsert_rejects_mixed_numeric_and_string_ids(spark, source, output):
    prices_table = output.table(ASSET_PRICES)
    prices_table.overwrite(make_dataframe(spark, ASSET_PRICES, bars(7, [1])))
    with pytest.raises(SourceError, match="both numbers and text"):
        prices_table.upsert(source.read(ASSET_PRICES))
