import json
import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession

from barcast.sources.locations import Folder
from tests import awkward_tables, building


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        .config(
            "spark.driver.extraJavaOptions",
            f"-Dderby.stream.error.file={tmp_dir / 'derby.log'}",
        )
        # Use a large, fractional UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(spark, data_root):
    return Folder(spark, str(data_root / "sf0.001"))


@pytest.fixture(scope="session")
def medium(spark, data_root):
    return Folder(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark, small, tmp_path_factory):
    """Return the small dataset with edge-case rows added."""
    return awkward_tables.write(
        small, Folder(spark, str(tmp_path_factory.mktemp("awkward")))
    )


@pytest.fixture
def make_source(spark, tmp_path_factory):
    """Return a factory that writes rows, keyed by table name, to a new directory. Omitted tables are empty."""
    return lambda **tables: building.write_source(
        Folder(spark, str(tmp_path_factory.mktemp("source"))), **tables
    )


@pytest.fixture
def output(spark, tmp_path):
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins and partition coalescing to simulate query plans on large data."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def cost(spark, tmp_path_factory):
    """Return a function that runs an action with a dedicated event log and sums its input and shuffle metrics."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )

    def collect_metrics(action, *args):
        log_dir = tmp_path_factory.mktemp("events")
        log_uri = jvm.java.net.URI(log_dir.as_uri())
        attempt_id = jvm.scala.Option.empty()
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", attempt_id, log_uri, log_conf
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            action(*args)
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "log").read_text().splitlines())
        task_metrics = [
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ]
        assert task_metrics
        return SimpleNamespace(
            rows_read=sum(
                metrics["Input Metrics"]["Records Read"] for metrics in task_metrics
            ),
            rows_shuffled=sum(
                metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
                for metrics in task_metrics
            ),
            bytes_shuffled=sum(
                metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
                for metrics in task_metrics
            ),
        )

    return collect_metrics
