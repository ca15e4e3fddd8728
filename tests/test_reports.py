"""Tests for asset and prediction reports, checked against hand-computed or per-run expected results."""

from random import Random

import pytest
from pytest import approx

from barcast.operators.backtest import backtest_long_short
from barcast.plans.explain import explain_moves
from barcast.queries import streams_sql
from barcast.queries.common import CURRENT_MODEL, FEED_AS_OF
from barcast.queries.predictions import point_in_time_replay, stale_predictions
from barcast.queries.prices import misspelled_sectors
from barcast.runtime.literals import create_local_df
from barcast.schemas import ASSET_PRICES
from barcast.sources.insight_store import InsightStore
from tests.building import (
    asset,
    bars,
    day,
    make_dataframe,
    make_insight,
    make_node_rows,
    random_walk,
    make_stump,
    update,
)
from tests.comparing import run_sql


def test_backtest_ignores_stock_splits_and_does_not_clip_large_returns(spark):
    split_bars = [{**bar, "adjusted_close": 50.0} for bar in bars(1, [100, 50, 50, 50])]
    split_bars[2]["adjusted_close"] = None
    prices_df = make_dataframe(
        spark, ASSET_PRICES, split_bars + bars(2, [80, 100, 110, None])
    )
    predictions = [
        (1, day(-3), 0.9),
        (2, day(-3), 0.5),
        (1, day(-2), 0.9),
        (2, day(-2), 0.2),
        (2, day(-1), 0.2),
    ]
    result_df = backtest_long_short(
        create_local_df(
            spark, predictions, "asset_id long, trading_date date, prob_up double"
        ),
        prices_df,
    )

    assert (
        result_df.columns[3:]
        == "unpriced_calls turnover hold_return call_return hold_growth growth drawdown".split()
    )
    first, second, third = (row[1:] for row in sorted(result_df.collect()))
    assert first == approx((2, 0, 0, None, 0.125, 0.125, 1.125, 1.125, 0))
    assert second == approx((1, 1, 1, 0.5, 0.1, -0.1, 1.2375, 1.0125, 0.1))
    assert third == approx((0, 1, 1, 0, None, None, 1.2375, 1.0125, 0.1))


def test_sector_spelling_variants_map_to_most_frequent_spelling(spark, make_source):
    sectors = (
        ["Tech"] * 3
        + ["tech"] * 2
        + ["Tech ", "Real Estate", "RealEstate", "Energy", "Enrgy", None, None]
    )
    source = make_source(
        assets=[asset(asset_id, sector) for asset_id, sector in enumerate(sectors)]
    )
    assert sorted(misspelled_sectors(spark, source.path).collect()) == [
        ("RealEstate", 1, "Real Estate", 1),
        ("Tech ", 1, "Tech", 3),
        ("tech", 2, "Tech", 3),
    ]


def test_prediction_staleness_uses_trading_days_not_calendar_days(spark, make_source):
    current_bars = bars(1, range(1, 31), step=2)
    stale_bars = bars(2, range(60, 30, -1), end=-6, step=2)
    short_history = bars(3, [5])
    source = make_source(
        assets=map(asset, (1, 2, 3)),
        asset_prices=current_bars + stale_bars + short_history + bars(1, [9], end=1),
        model_nodes=make_node_rows(CURRENT_MODEL, make_stump(1, 0, 0.0, -1.0, 1.0)),
    )
    assert stale_predictions(spark, source.path).collect() == [
        (2, "A2", day(-6), 3, "down", approx(0.7310586))
    ]


def test_point_in_time_replay_matches_scoring_feed_as_of_each_run(spark, make_source):
    rng = Random(4)
    expiring_bars = bars(4, random_walk(rng, 22), end=-157)
    tables = {
        "assets": [asset(1), asset(2), asset(3, "Energy"), asset(4)],
        "asset_prices": [
            bar
            for asset_id in (1, 2, 3)
            for bar in bars(asset_id, random_walk(rng, 30))
        ]
        + expiring_bars,
        "model_nodes": make_node_rows(
            CURRENT_MODEL,
            make_stump(1, 11, 0.0, -1.0, 1.0) + make_stump(2, 1, 0.0, 0.3, -0.3),
        ),
    }
    feed = [
        update(1, 1, 2, 150),
        update(2, 2, 2, 99, hours=1),
        update(3, 2, 2, 101, hours=1),
        update(4, 3, 3, 90),
    ]
    feed += [
        update(5, 1, 2, 50, hours=24),
        update(6, 1, 4, "n/a", hours=48),
        update(7, 3, -5, None, hours=72),
    ]

    def get_predictions(updates, as_of):
        statement = streams_sql.STREAM_LIVE_PREDICTIONS.replace(
            str(FEED_AS_OF), str(as_of)
        )
        rows = run_sql(statement, make_source(**tables, price_feed=updates)).to_pylist()
        return {
            row["asset_id"]: (
                row["trading_date"],
                approx(row["prob_up"]),
                row["direction"],
            )
            for row in rows
        }

    expected = []
    for as_of in (day(2), day(3), day(5)):
        revised = get_predictions(feed, as_of)
        for asset_id, prediction in sorted(
            get_predictions(
                [row for row in feed if row["sent_at"].date() <= as_of], as_of
            ).items()
        ):
            hindsight = (
                (*revised[asset_id][:2], revised[asset_id][2] != prediction[2])
                if asset_id in revised
                else (None,) * 3
            )
            expected.append((as_of, asset_id, *prediction, *hindsight))

    replayed = point_in_time_replay(
        spark, make_source(**tables, price_feed=feed * 2).path
    ).collect()
    assert sorted(replayed) == expected
    assert {row.flipped for row in replayed} == {True, False, None}
    assert point_in_time_replay(spark, make_source(**tables).path).isEmpty()


def test_explain_moves_is_idempotent_after_partial_failure(
    make_source, output, monkeypatch
):
    stable_prices = [100, 101] * 12 + [100]
    source = make_source(
        assets=[asset(1), asset(2), asset(3, None)],
        asset_prices=bars(1, [*stable_prices, 140])
        + bars(2, [*stable_prices, 100])
        + bars(3, [*stable_prices, 90])
        + bars(4, [*stable_prices, 110]),
        insights=[
            make_insight("given", 4, insight_type="historical"),
            make_insight("call", 1),
        ],
    )
    store = InsightStore(output)
    store.seed(source)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(store, "replace_factors", None)
        explain_moves(source, store)

    for _ in range(2):
        moves = sorted(
            explain_moves(source, store)
            .drop("event_date", "symbol", "action")
            .collect()
        )
        assert moves == [
            approx(row)
            for row in [
                (1, 0.4, 0.1, 0.1, 0.2),
                (3, -0.1, 0.1, 0, -0.2),
                (4, 0.1, 0.1, 0, 0),
            ]
        ]
        inserted = (
            store.insights.read()
            .filter("id NOT IN ('given', 'call')")
            .orderBy("asset_id")
            .collect()
        )
        assert [row.title for row in inserted] == [
            "A1 moved +40.00% on 2024-12-31, mostly through the asset itself",
            "A3 moved -10.00% on 2024-12-31, mostly through the asset itself",
        ]
        assert dict(store.factors.read().groupBy("insight_id").count().collect()) == {
            row.id: 3 for row in inserted
        }
