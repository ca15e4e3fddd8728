"""Skewed and non-skewed assets give the same results, with low read and shuffle cost for non-skewed assets."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from barcast.operators.bars import deduplicate_bars
from barcast.operators.feed import parse_updates, get_valid_updates
from barcast.operators.feed_history import find_skewed_assets, build_version_panel
from barcast.queries import feed, feed_sql
from barcast.schemas import ASSET_PRICES, PRICE_FEED
from tests.building import bars, update
from tests.comparing import assert_same_rows, run_sql

pytestmark = pytest.mark.usefixtures("as_if_large")

QUERIES = ["live_quote_returns", "union_panels"]


def assert_matches_sql(query_name, source):
    expected = run_sql(getattr(feed_sql, query_name.upper()), source)
    assert_same_rows(getattr(feed, query_name)(source.spark, source.path), expected)


def make_out_of_order_updates(asset_ids):
    """Generate one update per ID, mixing on-time, early, late and tied arrivals, including null and zero closes."""
    rng, updates = Random(7), []
    for update_id, asset_id in enumerate(asset_ids):
        offset = rng.randint(-6, 8)
        close = rng.choice([None, 0, *range(10, 20)])
        hours = rng.choice(
            [24 * offset + rng.randrange(3)] * 3 + [24 * rng.randint(-6, 8)]
        )
        updates.append(
            update(
                update_id,
                asset_id,
                offset,
                close,
                hours,
                rng.choice(["live", "live", "eod", None]),
            )
        )
    return updates


@pytest.fixture
def even_market(make_source):
    """Create a source with 4,000 stored bars and 8,000 updates, evenly distributed across 100 assets."""
    prices = [bar for asset_id in range(100) for bar in bars(asset_id, range(1, 41))]
    return make_source(
        asset_prices=prices, price_feed=make_out_of_order_updates([*range(100)] * 80)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_edge_cases_match_sql_for_skewed_and_non_skewed_assets(make_source, name):
    updates = make_out_of_order_updates(
        [asset_id for asset_id in range(1, 60) for _ in range(asset_id)]
        + [7, None] * 1500
    )
    # The malformed updates are synthetic test data.
    invalid = [update(-1, 3, 1, "$9"), update(-2, 7, 1, 5, trading_date=None)]
    prices = [
        bar
        for asset_id in range(40)
        for bar in bars(
            asset_id, [8, None, 9, float("nan"), 0], end=asset_id % 20 - 10, step=2
        )
    ]
    assert_matches_sql(
        name,
        make_source(
            asset_prices=prices * 2, price_feed=updates + updates[::3] + invalid
        ),
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_and_null_asset_ids_match_sql(make_source, name):
    assert_matches_sql(name, make_source())
    assert_matches_sql(
        name, make_source(asset_prices=bars(1, [8, 9]) + bars(None, [8, 9]))
    )
    assert_matches_sql(
        name, make_source(price_feed=make_out_of_order_updates([1] * 10))
    )
    assert_matches_sql(
        name,
        make_source(
            asset_prices=bars(None, [8, 9]),
            price_feed=make_out_of_order_updates([1] * 1200),
        ),
    )


def test_live_quote_returns_limits_feed_scans(spark, even_market, cost):
    metrics = cost(lambda: feed.live_quote_returns(spark, even_market.path).collect())
    assert metrics.rows_read < 4000 + 4 * 8000


def test_union_panels_shuffles_stored_bars_once_and_updates_twice(
    spark, even_market, cost
):
    metrics = cost(lambda: feed.union_panels(spark, even_market.path).collect())
    assert metrics.rows_shuffled < 200 + 2 * 8000


def test_union_panels_distributes_hot_key_across_partitions(spark, make_source):
    hot_key_updates = [update(-i, 7, 1, 5, hours=i / 100) for i in range(1, 4001)]
    source = make_source(
        price_feed=hot_key_updates
        + make_out_of_order_updates([*range(100)] * 10 + [None] * 1500)
    )
    assert find_skewed_assets(source.read(PRICE_FEED)) == [7]
    partition_ids_df = (
        feed.union_panels(spark, source.path)
        .filter("asset_id = 7")
        .select(spark_partition_id())
    )
    assert max(Counter(partition_ids_df.collect()).values()) < 0.6 * len(
        hot_key_updates
    )


@pytest.mark.parametrize("flooding", [None, [], [3, 50]])
def test_union_panels_is_unaffected_by_skew_handling_and_coalescing(
    even_market, configure, flooding
):
    coalesce_prefix = "spark.sql.adaptive.coalescePartitions"
    configure(
        {
            f"{coalesce_prefix}.enabled": "true",
            f"{coalesce_prefix}.minPartitionSize": "40k",
        }
    )
    stored_df = even_market.read(ASSET_PRICES)
    updates_df = get_valid_updates(parse_updates(even_market.read(PRICE_FEED)))
    panel_df = build_version_panel(deduplicate_bars(stored_df), updates_df, flooding)
    assert_same_rows(panel_df, run_sql(feed_sql.UNION_PANELS, even_market))
