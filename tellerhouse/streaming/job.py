"""Base class for streaming jobs, providing query management and job-scoped tables."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tellerhouse import storage
from tellerhouse.streaming.tables import DayPartitioner, ByKey, Log, RevisableTable


class StreamingJob(ABC):
    """A streaming job that stores its checkpoint, state and output under one shared ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query.

        With a ``trigger_interval`` such as ``"1 minute"``, the query runs until stopped. Otherwise
        it processes the available input and terminates.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with storage.discarding_intermediates(self.spark):
                self.process(batch_df, batch_id)

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.trigger(**trigger).foreachBatch(process_batch).start()

    def drain(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the output table."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def log(self, name: str, table_schema: StructType, by: str | ByKey) -> Log:
        """Return an append-only table partitioned by key hash or by a column's date."""
        return Log(
            self.spark, f"{self.folder}/{name}", table_schema, _resolve_partitioner(by)
        )

    def revisable(
        self, name: str, table_schema: StructType, by: str | ByKey
    ) -> RevisableTable:
        return RevisableTable(
            self.spark, f"{self.folder}/{name}", table_schema, _resolve_partitioner(by)
        )


def _resolve_partitioner(by: str | ByKey) -> DayPartitioner | ByKey:
    return DayPartitioner(by) if isinstance(by, str) else by
