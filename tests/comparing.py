"""Helpers for comparing results, ignoring row order and allowing for floating-point error."""

import math
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql, source):
    """Run a DuckDB query over the Parquet tables in the source directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(source.path).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected, tolerance=1e-9):
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_columns = sorted(
        actual.column_names,
        key=lambda name: pa.types.is_floating(actual.schema.field(name).type),
    )
    for actual_row, expected_row in zip(
        _sort_rows(actual, sort_columns),
        _sort_rows(expected, sort_columns),
        strict=True,
    ):
        mismatched_columns = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n{actual_row}\n{expected_row}"


def _sort_rows(table, columns):
    return sorted(
        table.to_pylist(), key=lambda row: [_sort_key(row[name]) for name in columns]
    )


def _sort_key(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    return f"{value:.6g}" if isinstance(value, float) else repr(value)


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-13, abs_tol=tolerance
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance)
            for pair in zip(actual, expected, strict=True)
        )
    if isinstance(actual, dict) and isinstance(expected, dict):
        return list(actual) == list(expected) and _values_match(
            list(actual.values()), list(expected.values()), tolerance
        )
    return type(actual) is type(expected) and actual == expected


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    with redirect_stdout(StringIO()) as explain_output:
        df.explain()
    return explain_output.getvalue().split("== Initial Plan ==")[0]
