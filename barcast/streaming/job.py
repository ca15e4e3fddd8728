"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barcast.runtime.workspace import scratch_scope
from barcast.sources.locations import Folder


class StreamJob(ABC):
    """Maintains tables in a folder. The checkpoint is stored in the same folder, under the job's ``name``.

    A job that starts from stored data seeds its tables on construction, unless they already exist.
    """

    name: str

    def __init__(self, tables: Folder):
        self.tables = tables

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the tables. An interrupted batch is replayed on restart."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with an interval such as '1 minute'. Without one, process available input and stop."""
        writer = stream_df.writeStream.outputMode("update").foreachBatch(self._process)
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", f"{self.tables.path}/_checkpoints/{self.name}"
        ).start()

    def run(self, stream_df: DataFrame, trigger_interval: str | None = None) -> None:
        """Start the query and block until it terminates."""
        self.start(stream_df, trigger_interval).awaitTermination()

    def _process(self, batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(self.tables.spark):
            self.apply(batch_df)
