"""Filter a large table to a small set of keys without shuffling it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

# Keys are collected as hashes, numbers and dates, so this bounds the broadcast size even for long string keys.
MAX_BROADCAST_KEYS = 1_000_000

# Up to this many numbers or dates are also pushed down as an IN filter, so the scan can skip pages.
MAX_IN_LIST_VALUES = 100


def build_key_filter(keys_df: DataFrame | None) -> Callable[[DataFrame], DataFrame]:
    """Return a function that keeps the rows matching ``keys_df``, or all rows if it is None.

    Key column types must match. Small key sets are broadcast regardless of the session's settings;
    larger ones use a regular semi join.
    """
    if keys_df is None:
        return lambda df: df
    key_hash_sql = f"xxhash64({', '.join(keys_df.columns)})"
    pushdown_cols = [
        name for name, dtype in keys_df.dtypes if dtype in ("bigint", "date")
    ]
    hashed_keys, pushdown_filter = keys_df.selectExpr(
        f"{key_hash_sql} AS _wanted", *pushdown_cols
    ).distinct(), lit(True)
    collected_keys = hashed_keys.limit(MAX_BROADCAST_KEYS + 1).toArrow()
    if len(collected_keys) <= MAX_BROADCAST_KEYS:
        hashed_keys = broadcast(
            keys_df.sparkSession.createDataFrame(collected_keys.select(["_wanted"]))
        )
        for name in pushdown_cols:
            if (
                len(values := collected_keys[name].unique()) <= MAX_IN_LIST_VALUES
                and not values.null_count
            ):
                pushdown_filter &= col(name).isin(values.to_pylist())
    join_condition = expr(f"{key_hash_sql} = _wanted")
    return lambda df: df.filter(pushdown_filter).join(
        hashed_keys.select("_wanted"), join_condition, "left_semi"
    )
