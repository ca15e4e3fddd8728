"""Tests for overwriting and upserting keyed tables."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, spark_partition_id

from barcast.runtime.literals import create_local_df
from barcast.schemas import DATE, LONG, TEXT, Table, struct
from barcast.sources.keyed_table import KeyedTable

NOTES = Table("notes", struct(topic=TEXT, number=LONG), ("topic",))
VERSIONED_NOTES = replace(NOTES, version=struct(edition=LONG))


@pytest.fixture
def notes(spark):
    return lambda *rows: create_local_df(spark, rows, NOTES.schema)


def collect_sorted_rows(table):
    return sorted(map(tuple, table.read().collect()), key=repr)


def test_unwritten_table_is_empty(output):
    table = output.table(NOTES)
    assert not table.exists()
    assert table.read().schema == NOTES.schema
    assert collect_sorted_rows(table) == []


def test_upsert_replaces_all_rows_with_matching_keys(output, notes):
    table = output.table(NOTES)
    table.overwrite(notes(("a", 1), ("a", 2), ("b", 3), ("b", 3), ("c", 4), (None, 5)))
    table.upsert(notes(("a", 6), ("d", 7), (None, 8)))
    table.upsert(
        notes(("a", 9), ("a", 9), ("a", None), ("c", None)),
        delete_when=isnull("number"),
    )
    assert collect_sorted_rows(table) == [
        ("a", 9),
        ("a", 9),
        ("b", 3),
        ("b", 3),
        ("d", 7),
        (None, 8),
    ]
    assert table.read(
        among=notes(("a", 0), ("a", 0), ("c", 0)).select("topic")
    ).collect() == [("a", 9), ("a", 9)]


def test_upsert_keeps_highest_version_regardless_of_arrival_order(spark, output, notes):
    table = output.table(VERSIONED_NOTES)
    table.seed(notes(("a", 0), ("b", 0)))
    for number, edition in ((1, 5), (2, 9), (3, 7)):
        table.upsert(
            notes(("a", number)).withColumn("edition", lit(edition).cast("long"))
        )
    table.seed(notes(("c", 0)))
    assert collect_sorted_rows(table) == [("a", 2, 9), ("b", 0, None)]


@pytest.mark.parametrize(
    ("layout", "expected"),
    [
        (NOTES, [("a", 3), ("b", 2), ("b", 2)]),
        (VERSIONED_NOTES, [("a", 3, 1), ("b", 2, None)]),
    ],
)
def test_upsert_merges_with_externally_written_table(output, notes, layout, expected):
    notes(("a", 1), ("b", 2), ("b", 2)).write.parquet(output.delivered(layout))
    table = output.table(layout)
    table.upsert(notes(("a", 3)).withColumn("edition", lit(1)))
    assert collect_sorted_rows(table) == expected
    table.compact()
    assert collect_sorted_rows(table) == expected


def test_failed_write_leaves_table_unchanged(spark, output, notes):
    table = output.table(NOTES)
    table.overwrite(notes(("a", 1)))
    failing_df = spark.range(8).selectExpr(
        "'a' AS topic", "if(id = 7, raise_error('disk full'), id) AS number"
    )
    for write in (table.overwrite, table.upsert):
        with pytest.raises(PySparkException, match="disk full"):
            write(failing_df)
        assert collect_sorted_rows(table) == [("a", 1)]


def test_reads_have_snapshot_isolation(output, notes):
    table = output.table(NOTES)
    table.overwrite(notes(("a", 1)))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.withColumn("number", col("number") + 1))
    assert (snapshot_df.collect(), collect_sorted_rows(table)) == (
        [("a", 1)],
        [("a", 2)],
    )


def test_changes_are_compacted_into_one_parquet_directory(spark, tmp_path, notes):
    table = KeyedTable(spark, str(tmp_path / "notes"), NOTES, compact_after=3)
    for row in (("a", 1), ("b", 2), ("a", 3)):
        assert table.superseded() == []
        table.upsert(notes(row))

    assert [Path(path).name[:16] for path in table.superseded()] == [
        f"0000000{i}-changes" for i in (1, 2, 3)
    ]
    assert (
        sorted(spark.read.parquet(table.compact()).collect())
        == collect_sorted_rows(table)
        == [("a", 3), ("b", 2)]
    )


def test_only_relevant_month_partitions_are_read_and_rewritten(spark, tmp_path):
    table_spec = Table("diary", struct(day=DATE, number=LONG), ("day",), dated_by="day")
    table = KeyedTable(spark, str(tmp_path / "diary"), table_spec, compact_after=2)

    def make_entries_df(*rows):
        return create_local_df(
            spark,
            [(date(2024, month, 9), number) for month, number in rows],
            table_spec.schema,
        )

    def get_input_partitions(df):
        return {
            (Path(file).parts[-3][:10], Path(file).parts[-2])
            for file in df.inputFiles()
        }

    table.overwrite(make_entries_df((1, 1), (2, 2), (3, 3)))
    for change in ((2, 20), (3, None), (4, 40), (4, 41), (2, 21)):
        table.upsert(make_entries_df(change), delete_when=isnull("number"))
    reopened = KeyedTable(spark, table.path, table_spec)

    assert [(day.month, number) for day, number in collect_sorted_rows(reopened)] == [
        (1, 1),
        (2, 21),
        (4, 41),
    ]
    assert get_input_partitions(reopened.read(months=[date(2024, 1, 31)])) == {
        ("00000001-f", "month=2024-01")
    }
    assert get_input_partitions(reopened.read()) == {
        ("00000001-f", "month=2024-01"),
        ("00000004-m", "month=2024-02"),
        ("00000007-m", "month=2024-04"),
        ("00000008-c", "month=2024-02"),
    }
    assert [int(Path(path).name[:8]) for path in reopened.superseded()] == [2, 3, 5, 6]


def test_hot_key_stays_distributed_after_multiple_upserts(spark, output, as_if_large):
    table = output.table(replace(NOTES, hot_keys=True))
    for start in (0, 8000):
        table.upsert(
            spark.range(start, start + 8000, numPartitions=8).selectExpr(
                "'hot' AS topic", "id AS number"
            )
        )
    partition_stats = (
        table.read()
        .groupBy(spark_partition_id())
        .agg(count("*"), F.min("number"))
        .collect()
    )
    assert (
        sum(row[1] for row in partition_stats) == 8000
        and min(row[2] for row in partition_stats) == 8000
    )
    assert max(row[1] for row in partition_stats) <= 4000


def test_rows_are_cast_to_declared_schema_on_write(spark, output):
    table = output.table(NOTES)
    table.overwrite(spark.sql("SELECT 'extra' AS other, '7' AS number, 1 AS topic"))
    assert collect_sorted_rows(table) == [("1", 7)]
