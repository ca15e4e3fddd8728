"""Read tables as streams."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from barcast.runtime.workspace import new_temp_folder
from barcast.schemas import Table
from barcast.sources.locations import Folder, Source

REPLAY_BATCHES = 3
MIN_ROWS_PER_FILE = 10_000


def read_file_stream(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a landing folder using the table's declared schema."""
    reader = spark.readStream.schema(table.schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replay_as_stream(
    source: Source, table: Table, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table in about ``num_batches`` micro-batches to process a backlog incrementally.

    A plain Parquet folder with enough files is read in place. A file stream cannot split a file across
    batches, so any other table is first copied, unchanged, into smaller files.
    """
    spark, df = source.spark, source.read(table)
    table = table.with_text_ids(table.has_text_ids(df.schema))
    is_plain_parquet = isinstance(source, Folder) and not source.table(table).exists()
    if is_plain_parquet and len(df.inputFiles()) >= num_batches:
        landing_path = source.delivered(table)
    else:
        landing_path = _write_replay_files(df, table, num_batches)
    num_files = len(spark.read.schema(table.schema).parquet(landing_path).inputFiles())
    max_files_per_batch = (num_files - 1) // max(1, num_batches - 1)
    return read_file_stream(
        spark,
        landing_path,
        table,
        max(1, min(ceil(num_files / num_batches), max_files_per_batch)),
    )


def _write_replay_files(df: DataFrame, table: Table, num_batches: int) -> str:
    spark = df.sparkSession
    rows_per_batch = max(1, ceil(df.count() / num_batches))
    files_per_batch = min(
        spark.sparkContext.defaultParallelism, ceil(rows_per_batch / MIN_ROWS_PER_FILE)
    )
    landing_path = new_temp_folder(spark, table.name)
    df.write.mode("append").option(
        "maxRecordsPerFile", ceil(rows_per_batch / files_per_batch)
    ).parquet(landing_path)
    return landing_path
