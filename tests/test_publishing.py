"""Publishing is idempotent and tolerates interruptions and partial failures."""

import logging
import sqlite3
import sys
from contextlib import closing
from dataclasses import replace
from hashlib import md5
from math import nan
from random import Random
from types import SimpleNamespace

import pytest

from barcast.errors import ModelError, PublishError
from barcast.operators.feed import REJECTED_UPDATES
from barcast.operators.requests import REJECTED_REQUESTS
from barcast.plans.delivery import deliver_requests
from barcast.plans.feed import merge_feed
from barcast.plans.publish import FAILED_INSIGHTS, UNSCORED_ASSETS, backfill, publish
from barcast.plans.repair import ORPHAN_FACTORS, repair
from barcast.plans.requests import apply_requests
from barcast.schemas import ASSET_PRICES, INSIGHT_FACTORS, INSIGHT_REQUESTS, INSIGHTS
from barcast.sources import serving
from barcast.sources.insight_store import InsightStore
from barcast.sources.locations import Folder
from tests.building import (
    asset,
    bars,
    day,
    factor,
    make_dataframe,
    make_insight,
    make_node_rows,
    random_walk,
    request,
    make_stump,
    update,
)

RISING = range(100, 130)
FALLING = range(130, 100, -1)


@pytest.fixture
def tables():
    return {
        "assets": [asset(1), asset(2), asset(3, symbol="NEW")],
        "asset_prices": bars(1, RISING) + bars(2, FALLING) + bars(3, [5, 6]),
        "model_nodes": make_node_rows("m", make_stump(1, 0, 0.0, -1.0, 0.0)),
        "insights": [
            make_insight("first", 1),
            make_insight("note", 1, insight_type="historical"),
        ],
        "insight_factors": [
            factor(insight_id=insight_id)
            for insight_id in ("first", "first", "note", "note", "lost")
        ],
    }


def create_seeded_store(source, folder):
    store = InsightStore(folder)
    store.seed(source)
    return store


def collect_store_rows(store):
    return [
        sorted(table.read().collect(), key=repr)
        for table in (store.insights, store.factors)
    ]


def test_publish_upserts_insights_and_reports_results(
    make_source, output, tables, caplog
):
    source = make_source(**tables)
    store = create_seeded_store(source, output)
    with caplog.at_level(logging.INFO, "barcast"):
        report = publish(source, source, store, "m", day(0))

    insights, factors = collect_store_rows(store)
    insights_by_id = {row.id: row for row in insights}
    [new_id] = insights_by_id.keys() - {"first", "note"}
    assert (report.succeeded, report.failed) == (2, 0)
    assert (insights_by_id["first"].title, insights_by_id["first"].confidence) == (
        "A1: model leans up for tomorrow (50%)",
        0.5,
    )
    assert (insights_by_id[new_id].title, insights_by_id[new_id].confidence) == (
        "A2: model leans down for tomorrow (73%)",
        0.7311,
    )
    assert sorted(row.insight_id for row in factors) == sorted(
        ["first", new_id] * 3 + ["note", "note", "lost"]
    )
    assert [row.symbol for row in output.read(UNSCORED_ASSETS).collect()] == ["NEW"]
    assert "NEW" in caplog.text


def test_rerun_recovers_from_partial_write(
    spark, make_source, output, tables, tmp_path, monkeypatch
):
    source = make_source(**tables)
    baseline_store = create_seeded_store(
        source, Folder(spark, str(tmp_path / "undisturbed"))
    )
    store = create_seeded_store(source, output)
    _, old_factors = collect_store_rows(store)
    publish(source, source, baseline_store, "m", day(0))
    expected = collect_store_rows(baseline_store)

    def raise_connection_error(*_, **__):
        raise OSError("connection lost")

    with monkeypatch.context() as patch, pytest.raises(PublishError, match="run again"):
        patch.setattr(store.factors, "upsert", raise_connection_error)
        publish(source, source, store, "m", day(0))
    assert collect_store_rows(store) == [expected[0], old_factors]

    for _ in range(2):
        publish(source, source, create_seeded_store(source, output), "m", day(0))
        assert collect_store_rows(store) == expected


def test_publish_isolates_failures_and_raises_only_when_all_insights_fail(
    make_source, output, tables
):
    tables["model_nodes"] = make_node_rows(
        "half", make_stump(1, 0, 0.0, nan, 1.0)
    ) + make_node_rows("all", make_stump(1, 0, 0.0, nan, nan))
    source = make_source(**tables)
    store = InsightStore(output)

    report = publish(source, source, store, "half", day(0))
    assert (report.succeeded, report.failed) == (1, 1)
    assert output.read(FAILED_INSIGHTS).collect() == [
        (2, day(0), "A2", "bad_confidence")
    ]
    with pytest.raises(PublishError, match="all 2 insights failed"):
        publish(source, source, store, "all", day(0))

    empty_report = publish(source, source, store, "all", day(400))
    assert (empty_report.succeeded, empty_report.failed) == (0, 0)
    assert [row.asset_id for row in store.insights.read().collect()] == [1]


def test_missing_model_raises_before_reading_prices(make_source, output):
    with pytest.raises(ModelError):
        publish(output, make_source(), InsightStore(output), "m", day(0))


def test_backfill_matches_daily_runs(spark, make_source, output, tables, tmp_path):
    rng = Random(2)
    history_specs = {
        1: (40, 0),
        2: (40, -2),
        3: (22, -1),
        4: (30, -7),
        5: (30, -8),
        6: (30, 3),
    }
    prices = [
        bar
        for asset_id, (length, end) in history_specs.items()
        for bar in bars(asset_id, random_walk(rng, length), end=end)
    ]
    tables["asset_prices"] = prices + bars(7, [10, 20], end=-7, step=21)
    tables["assets"] = [asset(asset_id) for asset_id in range(1, 8)]
    tables["model_nodes"] = make_node_rows(
        "m", make_stump(1, 11, 0.0, -0.5, 0.25) + make_stump(2, 12, 0.05, 0.1, 1.0)
    )
    source = make_source(**tables)
    daily_store = create_seeded_store(source, Folder(spark, str(tmp_path / "daily")))
    backfill_store = create_seeded_store(source, output)

    for offset in (-3, -2, -1):
        publish(source, source, daily_store, "m", day(offset), lookback_days=25)
    for _ in range(2):
        published_df = backfill(
            source, source, backfill_store, "m", day(-3), day(-1), lookback_days=25
        ).published
        assert collect_store_rows(backfill_store) == collect_store_rows(daily_store)
    stale_assets_df = published_df.filter("asset_id IN (4, 5)").select("as_of", "runs")
    assert sorted(stale_assets_df.collect()) == [(day(-3), 1), (day(-2), 2)]


def test_older_request_does_not_overwrite_newer_request(
    spark, make_source, output, tables
):
    store = create_seeded_store(make_source(**tables), output)
    newer = request(1, 1, hours=5, title=None, factors=[])
    older = request(2, 1, hours=4)
    invalid = request(3, None)
    for requests in ([newer, invalid, invalid], [older, invalid]):
        apply_requests(make_dataframe(spark, INSIGHT_REQUESTS, requests), store)

    insights, factors = collect_store_rows(store)
    assert [(row.id, row.title, row.model_version) for row in insights][0] == (
        "first",
        None,
        "new",
    )
    assert [row.insight_id for row in factors] == ["lost", "note", "note"]
    assert output.read(REJECTED_REQUESTS).select("request_id", "reason").collect() == [
        (3, "no_asset")
    ]


def test_new_insight_avoids_id_collision(spark, make_source, output):
    default_id = md5(f"predictive|1|{day(0)}".encode()).hexdigest()
    store = create_seeded_store(
        make_source(insights=[make_insight(default_id, 1, insight_type="historical")]),
        output,
    )
    apply_requests(make_dataframe(spark, INSIGHT_REQUESTS, [request(1, 1)]), store)
    types_by_id = {row.id: row.insight_type for row in store.insights.read().collect()}
    assert types_by_id.pop(default_id) == "historical"
    assert list(types_by_id.values()) == ["predictive"]


def test_in_place_repair_quarantines_orphans_and_is_idempotent(
    make_source, output, tables
):
    store = create_seeded_store(make_source(**tables), output)
    assert sorted(row.status for row in repair(output, output).collect()) == [
        "copies",
        "copies",
        "orphan",
    ]
    assert sorted(repair(output, output).collect()) == [
        ("first", "ok", 1, 1, 1),
        ("note", "ok", 1, 1, 1),
    ]
    assert [row.insight_id for row in collect_store_rows(store)[1]] == ["first", "note"]
    assert output.read(ORPHAN_FACTORS).select("insight_id", "copies").collect() == [
        ("lost", 1)
    ]


def test_merge_feed_is_idempotent_and_handles_out_of_order_feeds(make_source, output):
    stored_bars = bars(1, [5, 6])
    malformed_update = update(3, 1, 0, "n/a", hours=9)
    later = make_source(
        asset_prices=stored_bars,
        price_feed=[update(1, 1, 0, 8, hours=2), malformed_update],
    )
    earlier = make_source(
        asset_prices=stored_bars, price_feed=[update(2, 1, 0, 7, hours=1)]
    )
    for source in (later, later, earlier):
        merge_feed(source, output)
    assert [row.close_price for row in sorted(output.read(ASSET_PRICES).collect())] == [
        5,
        8,
    ]
    assert output.read(REJECTED_UPDATES).select("close_price", "reason").collect() == [
        ("n/a", "bad_number")
    ]


@pytest.fixture
def database(make_source, tables, tmp_path):
    """Create a serving database loaded with the stored tables, with a trigger that rejects factors named 'refused'."""
    source = make_source(**tables)
    database = serving.open_sqlite(str(tmp_path / "serving.db"))
    for table in (INSIGHTS, INSIGHT_FACTORS, INSIGHT_FACTORS):
        serving.bulk_load(database, table, source.read(table))
    run_query(
        database,
        """CREATE TRIGGER picky BEFORE INSERT ON insight_factors WHEN new.factor_name = 'refused'
           BEGIN SELECT raise(ABORT, 'no such factor'); END""",
    )
    return database


def run_query(database, sql):
    with closing(database.connect()) as connection:
        return connection.execute(sql).fetchall()


SERVED_INSIGHTS_SQL = """
    SELECT id IN ('first', 'note'), asset_id, model_version, count(insight_id)
    FROM insights LEFT JOIN insight_factors ON insight_id = id GROUP BY id ORDER BY 2, 3
"""


def test_delivery_isolates_failures_and_is_idempotent(spark, output, database):
    valid_requests = [
        request(1, 1, factors=[factor(), None]),
        request(2, 2, factors=None),
    ]
    invalid_requests = [
        request(3, 3, factors=[factor(), factor("refused")]),
        request(4, 2, confidence=60.0),
    ]
    for _ in range(2):
        result_df = deliver_requests(
            make_dataframe(spark, INSIGHT_REQUESTS, valid_requests + invalid_requests),
            database,
            output,
        )
        assert sorted(result_df.collect()) == [
            (1, 1, 1, 0, None),
            (2, 1, 0, 1, "bad_confidence"),
            (3, 0, 0, 1, f"{sqlite3.IntegrityError.__name__}: no such factor"),
        ]
        assert run_query(database, SERVED_INSIGHTS_SQL) == [
            (True, 1, "new", 1),
            (True, 1, "old", 2),
            (False, 2, "new", 0),
        ]


def test_delivery_retries_timeouts_and_counts_integrity_errors_as_failures(
    spark, output, database
):
    run_query(
        database,
        "CREATE TRIGGER slow BEFORE INSERT ON insight_factors BEGIN SELECT wait_for_lock(); END",
    )
    lock_attempts = []

    def wait_for_lock():
        lock_attempts.append(None)
        if len(lock_attempts) == 2:
            raise TimeoutError

    def connect():
        connection = database.connect()
        connection.create_function("wait_for_lock", 0, wait_for_lock)
        return connection

    requests = [
        request(1, 1),
        request(2, 2),
        request(3, 3, factors=[factor("refused")]),
    ]
    flaky_database = replace(database, connect=connect, connections=1)
    result_df = deliver_requests(
        make_dataframe(spark, INSIGHT_REQUESTS, requests), flaky_database, output
    )
    assert sorted(result_df.select("asset_id", "delivered", "failed").collect()) == [
        (1, 1, 0),
        (2, 1, 0),
        (3, 0, 1),
    ]
    assert run_query(database, SERVED_INSIGHTS_SQL) == [
        (True, 1, "new", 1),
        (True, 1, "old", 2),
        (False, 2, "new", 1),
    ]


def test_delivery_raises_and_leaves_database_unchanged_when_all_requests_fail(
    spark, output, database
):
    before = run_query(database, SERVED_INSIGHTS_SQL)
    with pytest.raises(PublishError, match="no such factor"):
        deliver_requests(
            make_dataframe(
                spark, INSIGHT_REQUESTS, [request(1, 1, factors=[factor("refused")])]
            ),
            database,
            output,
        )
    assert run_query(database, SERVED_INSIGHTS_SQL) == before


def test_new_insights_are_inserted_in_index_order(spark, output, database):
    requests_df = make_dataframe(
        spark,
        INSIGHT_REQUESTS,
        [request(i, i) for i in Random(3).sample(range(100, 400), 300)],
    )
    deliver_requests(requests_df, replace(database, connections=1), output)
    deliver_requests(
        make_dataframe(spark, INSIGHT_REQUESTS, [request(400, 400)]), database, output
    )
    inserted_rows = run_query(
        database,
        "SELECT asset_id, id FROM insights WHERE asset_id >= 100 ORDER BY rowid",
    )
    asset_ids, insight_ids = zip(*inserted_rows, strict=True)
    assert asset_ids == tuple(range(100, 401))
    assert insight_ids[-1] == max(insight_ids) and set(map(len, insight_ids)) == {32}


def test_bulk_load_preserves_large_ids_and_nulls(spark, tmp_path):
    database = serving.open_sqlite(str(tmp_path / "loaded.db"), connections=1)
    serving.bulk_load(
        database,
        INSIGHTS,
        make_dataframe(
            spark, INSIGHTS, [make_insight("é", 2**62 + 1), make_insight("", None)]
        ),
    )
    assert run_query(database, "SELECT id, asset_id FROM insights ORDER BY id") == [
        ("", None),
        ("é", 2**62 + 1),
    ]


def test_postgres_requires_psycopg_and_upserts_via_stored_procedure(monkeypatch):
    monkeypatch.setitem(sys.modules, "psycopg", None)
    with pytest.raises(PublishError, match="psycopg"):
        serving.postgres("postgresql:///insights")

    monkeypatch.setitem(
        sys.modules,
        "psycopg",
        SimpleNamespace(connect=lambda *args, **kwargs: (args, kwargs)),
    )
    database = serving.postgres("postgresql:///insights")
    assert database.connect() == (("postgresql:///insights",), {"autocommit": True})
    assert database.upsert.startswith(
        "SELECT upsert_predictive_insight(p_asset_id => %s, p_event_date => %s,"
    )
