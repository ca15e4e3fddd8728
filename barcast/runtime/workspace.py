"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from barcast.errors import BarcastError
from barcast.runtime import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If unset, use a temporary folder in local mode and raise otherwise."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise BarcastError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barcast-"))
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Enable checkpointing to the shared folder so that iterative MLlib jobs can truncate their lineage."""
    folder = get_checkpoint_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/barcast/{prefix}-{uuid4().hex}"


def new_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path, cleaned up when the enclosing ``scratch_scope`` or the application exits."""
    if scope_folder := _scope.get():
        return f"{scope_folder}/{prefix}-{uuid4().hex}"
    folder = new_scratch_path(spark, prefix)
    filesystem.create_temp_folder(spark, folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this context on exit, so long-running applications do not accumulate it."""
    with filesystem.temporary_folder(
        spark, new_scratch_path(spark, "scratch")
    ) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss, supports column pruning for each reader,
    and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    folder = new_temp_folder(spark, prefix)
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
