"""Skew-aware joins for data in which a single key can have any number of rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and nothing
downstream relies on its partitioning. That is often not the case in a chain of joins on the same key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from barcast.operators.sketches import find_frequent_items

# A key is hot if it reaches both this share of the rows and the minimum row count.
HOT_SHARE = 0.001
MIN_HOT_ROWS = 1000


def join_with_skew_handling(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Inner, left or anti join to ``lookup_df``, which must have unique keys of the same types as ``df``.

    Hot keys are detected with a sketch, and ``HOT_SHARE`` bounds how many there can be. Their rows use
    a broadcast join to avoid a shuffle; all other rows use a regular join.
    """
    key_hash_sql = f"xxhash64({', '.join(key)})"
    hot_hashes = [
        item
        for item, count, _ in find_frequent_items(df, key_hash_sql, HOT_SHARE).collect()
        if count >= MIN_HOT_ROWS
    ]
    if not hot_hashes:
        return df.join(lookup_df, list(key), how)
    is_hot = expr(key_hash_sql).isin(hot_hashes)
    hot_joined_df = df.filter(is_hot).join(
        broadcast(lookup_df.filter(is_hot)), list(key), how
    )
    return df.filter(~is_hot).join(lookup_df, list(key), how).unionByName(hot_joined_df)
