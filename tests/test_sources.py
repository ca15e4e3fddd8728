"""Tests for folder and JDBC sources and the shared checkpoint workspace."""

from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from barcast.errors import BarcastError, SourceError
from barcast.operators.bars import filter_to_lookback
from barcast.plans.extract import EXTRACTED_PRICES, ExtractReport, extract
from barcast.queries.dataset import build_training_dataset
from barcast.queries.prices import extract_price_history
from barcast.runtime.concurrency import run_concurrently
from barcast.runtime.workspace import materialize, scratch_scope, get_checkpoint_folder
from barcast.schemas import ASSET_PRICES, ASSETS, INSIGHT_FACTORS
from barcast.sources.locations import JdbcSource, Folder, open_source
from tests.building import arrow, asset, bars, day, factor, make_dataframe
from tests.comparing import assert_same_rows, get_executed_plan


def with_column(source, name, values):
    prices = arrow(ASSET_PRICES, bars(1, [5] * len(values))).drop_columns(name)
    pq.write_table(
        prices.append_column(name, pa.array(values)), source.delivered(ASSET_PRICES)
    )
    return source


def test_missing_table_raises(spark, tmp_path):
    with pytest.raises(SourceError, match="no table assets"):
        Folder(spark, str(tmp_path)).read(ASSETS)


def test_missing_column_raises_instead_of_reading_as_null(make_source):
    source = make_source()
    pq.write_table(
        arrow(ASSET_PRICES, bars(1, [5])).drop_columns("volume"),
        source.delivered(ASSET_PRICES),
    )
    with pytest.raises(SourceError, match="lacks the columns volume"):
        source.read(ASSET_PRICES)


@pytest.mark.parametrize(
    ("name", "stored", "read"),
    [
        ("close_price", Decimal("12.50"), 12.5),
        ("volume", 7, 7.0),
        ("volume", "3e2", 300.0),
        ("volume", " NaN ", None),
        ("trading_date", "2024-12-31", day(0)),
        ("trading_date", "2024-12-31T00:00:00Z", day(0)),
    ],
)
def test_columns_are_cast_to_schema_types(make_source, name, stored, read):
    prices_df = with_column(make_source(), name, [stored, None]).read(ASSET_PRICES)
    assert prices_df.schema == ASSET_PRICES.schema
    assert [row[name] for row in prices_df.collect()] == [read, None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_unparseable_value_fails_the_job(make_source, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    prices_df = with_column(make_source(), "close_price", ["5", "five"]).read(
        ASSET_PRICES
    )
    with pytest.raises(PySparkException, match="asset_prices.close_price: five"):
        prices_df.collect()


@pytest.mark.parametrize(
    ("name", "text"),
    [
        ("close_price", "9.5f"),
        ("close_price", "9d"),
        ("volume", "0x1p3"),
        ("trading_date", "2024-12-31 or so"),
    ],
)
def test_dataset_build_rejects_malformed_strings_that_cast_accepts(
    spark, make_source, name, text
):
    source = with_column(make_source(), name, [text])
    with pytest.raises(PySparkException, match=f"asset_prices.{name}: {text}"):
        build_training_dataset(spark, source.path)


def test_extract_reconciles_row_counts_and_is_readable_as_source(make_source, output):
    source = make_source(
        assets=[asset(1)], asset_prices=bars(2, [3, 4])[::-1] + bars(1, [5, 6, 7]) * 3
    )
    for _ in range(2):
        assert extract(source, output) == ExtractReport(
            assets_copied=1, price_rows_read=11, bars_written=5
        )

    assert_same_rows(output.read(ASSET_PRICES), source.read(ASSET_PRICES).distinct())
    files = list(Path(output.table(EXTRACTED_PRICES).compact()).rglob("*.parquet"))
    assert files
    for file in files:
        sort_keys = [
            (row["asset_id"], row["bar_no"]) for row in pq.read_table(file).to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


@pytest.fixture(scope="module")
def database_url(small):
    """Return the JDBC URL of an in-memory Derby database loaded with the assets and prices from `small`."""
    url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    small.read(ASSETS).write.jdbc(url, ASSETS.name)
    small.read(ASSET_PRICES).replace(float("nan"), None).write.jdbc(
        url, ASSET_PRICES.name
    )
    return url


def test_jdbc_extract_matches_folder_extract(spark, small, database_url):
    assert_same_rows(
        extract_price_history(spark, database_url),
        extract_price_history(spark, small.path),
    )


def test_jdbc_read_is_partitioned_and_pushes_down_filters(spark, database_url):
    source = open_source(spark, database_url)
    plan = get_executed_plan(
        filter_to_lookback(source.read(ASSET_PRICES), day(0)).select("close_price")
    )
    assert f"numPartitions={source.connections}" in plan
    assert "*GreaterThanOrEqual(trading_date,2024-07-04)" in plan
    assert "ReadSchema: struct<close_price:double>" in plan


@pytest.mark.parametrize("count", [0, 200])
def test_jdbc_read_is_range_partitioned_on_string_key(spark, count):
    url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    keys = [f"it's {i % 90} é" for i in range(count)]
    factors_df = make_dataframe(
        spark, INSIGHT_FACTORS, [factor(insight_id=key) for key in keys]
    )
    factors_df.write.option("createTableColumnTypes", "insight_id VARCHAR(40)").jdbc(
        url, INSIGHT_FACTORS.name
    )
    result_df = JdbcSource(spark, url, connections=4).read(INSIGHT_FACTORS)
    assert_same_rows(result_df, factors_df)
    assert all(
        row["count"] < count / 3
        for row in result_df.groupBy(spark_partition_id()).count().collect()
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(BarcastError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_checkpoint_dir_is_read_from_session_config():
    session = SimpleNamespace(
        sparkContext=None, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_checkpoint_folder(session) == "hdfs:///shared"


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    unscoped_paths = get_input_paths(materialize(spark.range(3), "outside"))
    with scratch_scope(spark):
        [scoped_paths] = run_concurrently(
            spark, lambda: get_input_paths(materialize(spark.range(3), "inside"))
        )
        assert scoped_paths and all(map(Path.exists, scoped_paths))
    assert not any(map(Path.exists, scoped_paths))
    assert all(map(Path.exists, unscoped_paths))
