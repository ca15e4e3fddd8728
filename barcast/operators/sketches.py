"""Fixed-size sketches for approximate aggregation over inputs of any size."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame

MAX_SKETCHING_TASKS = 10_000


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count, since a single task has to merge the sketches of all partitions."""
    return df.coalesce(MAX_SKETCHING_TASKS)


def find_frequent_items(df: DataFrame, item_expr: str, min_share: float) -> DataFrame:
    """Return item, estimated_rows and total_rows for SQL expression values in at least ``min_share`` of rows.

    The sketch is sized so that the estimation error is at most a tenth of that share.
    """
    top_k_expr = (
        f"approx_top_k({item_expr}, {ceil(2 / min_share)}, {ceil(30 / min_share)})"
    )
    sketch = limit_sketch_partitions(df).selectExpr(
        f"{top_k_expr} AS top", "count(*) AS total_rows"
    )
    counts = sketch.selectExpr("inline(top) AS (item, estimated_rows)", "total_rows")
    return counts.filter(f"estimated_rows >= double({min_share}) * total_rows")
