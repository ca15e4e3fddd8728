"""Tests for bar membership lookups in large key sets and the shuffle they avoid during a refresh."""

from datetime import date
from random import Random

import pytest

from barcast.operators import bar_sets
from barcast.plans.dataset import build_dataset
from barcast.queries.dataset import refresh_dataset
from barcast.runtime.literals import create_local_df
from tests.building import asset, bars, day, random_walk, update


@pytest.mark.parametrize("room", [0, bar_sets.MAX_BROADCAST_BYTES])
def test_membership_is_exact_with_and_without_broadcast(
    spark, monkeypatch, as_if_large, room
):
    monkeypatch.setattr(bar_sets, "MAX_BROADCAST_BYTES", room)
    dates = [
        None,
        date(1969, 12, 31),
        date(1970, 1, 1),
        date.max,
        *map(day, range(140)),
    ]
    rows = [
        (asset_id, trading_date)
        for asset_id in ("a", "b", None)
        for trading_date in dates
    ]
    schema = "asset_id string, trading_date date"
    keys = Random(1).sample(rows, 200)
    rows.append(("unknown", day(0)))
    result_df = bar_sets.with_membership(
        create_local_df(spark, rows, schema),
        create_local_df(spark, keys * 2, schema),
        "found",
    )
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(
        ((*row, row in keys) for row in rows), key=str
    )


def test_reading_refreshed_dataset_avoids_full_shuffle(
    spark, make_source, output, cost, as_if_large
):
    rng = Random(2)
    prices = [
        bar for asset_id in range(10) for bar in bars(asset_id, random_walk(rng, 300))
    ]
    feed = [update(i, i, -25 * i, 90) for i in range(10)]
    source = make_source(
        assets=map(asset, range(10)), asset_prices=prices, price_feed=feed
    )
    rows_written = build_dataset(source, output).rows_written
    assert (
        cost(refresh_dataset(spark, source.path).collect).rows_shuffled
        < rows_written / 4
    )
