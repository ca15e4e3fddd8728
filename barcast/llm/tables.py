"""Checkpointing, lookup join and per-worker caching helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from barcast.operators.hot_keys import join_with_skew_handling
from barcast.runtime.workspace import materialize

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

MAX_BROADCAST_BYTES = 32 << 20


def checkpoint_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in the shared folder and let Spark clean up its upstream shuffle files.

    Later steps recover from the written table, so the shuffle files are no longer needed.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(SHUFFLE_CLEANUP, previous_value)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a materialized numeric lookup table with one row per key; ``df`` may be skewed on any key.

    Runs a count on the lookup table and broadcasts it if small enough. Otherwise only hot keys are broadcast.
    """
    if lookup_df.count() * 8 * (len(lookup_df.columns) + 1) <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup_df), key, how)
    return join_with_skew_handling(df, lookup_df, [key], how)


def group_in_tasks(df: DataFrame, *keys: str, tasks: float) -> GroupedData:
    """Group by ``keys``, repartitioning first if ``tasks`` exceeds the session's shuffle partition count.

    Adaptive query execution coalesces small partitions of a grouping but never splits large ones. Without
    repartitioning, task size, and so the work recomputed after an executor loss, would grow with the corpus.
    """
    if tasks > int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS)):
        df = df.repartition(ceil(tasks), *keys)
    return df.groupBy(*keys)


def total(df: DataFrame, column: str) -> int:
    """Return the sum of a column, or 0 for an empty DataFrame."""
    return df.select(F.sum(column)).first()[0] or 0


def cache_per_worker[T](
    spark: SparkSession, build: Callable[..., T], *plain_arguments: object
) -> Callable[[], T]:
    """Return a getter that calls ``build`` once per Python worker and caches the result across tasks."""
    broadcast_cache = spark.sparkContext.broadcast({"arguments": plain_arguments})

    def get_or_create() -> T:
        cache = broadcast_cache.value
        if "built" not in cache:
            cache["built"] = build(*cache["arguments"])
        return cache["built"]

    return get_or_create
