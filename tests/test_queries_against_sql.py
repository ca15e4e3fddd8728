"""Compare each query that has a SQL equivalent against its DuckDB reference result."""

import importlib
import inspect

import pytest

from tests.comparing import assert_same_rows, run_sql

AREAS = (
    "prices",
    "features",
    "dataset",
    "feed",
    "evaluation",
    "predictions",
    "publishing",
    "streams",
)


def iter_queries_with_sql():
    for area in AREAS:
        query_module = importlib.import_module(f"barcast.queries.{area}")
        sql_module = importlib.import_module(f"barcast.queries.{area}_sql")
        for name, query in inspect.getmembers(query_module, inspect.isfunction):
            if query.__module__ == query_module.__name__ and hasattr(
                sql_module, name.upper()
            ):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.mark.parametrize(("query", "sql"), list(iter_queries_with_sql()))
def test_query_matches_reference_sql(spark, awkward, query, sql):
    expected = run_sql(sql, awkward)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, awkward.path), expected)
