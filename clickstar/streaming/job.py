"""Base class for streaming jobs, with checkpointing, triggers and idempotent writes."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickstar.session import temporary_settings

TRIGGER_SECONDS = 30

# Streaming defaults. Values set on the session take precedence.
_DEFAULT_STREAM_CONF = {
    # State never expires, so the state store must be able to grow beyond executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


class StreamJob(ABC):
    """Consumes a message stream. An error stops the query; a restart retries the failed batch.

    Attributes:
        aggregates: Whether `transform` is stateful and runs in update output mode.
        state_partitions: Number of state store partitions. Defaults to the session's shuffle
            partitions. The first start fixes the number for the life of the checkpoint.
    """

    aggregates = False
    state_partitions: int | None = None

    def __init__(self, checkpoint: str):
        self.checkpoint = checkpoint

    def transform(self, messages: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Each output micro-batch is passed to `write`."""
        return messages

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent under both full and partial retries."""

    def start(self, messages: DataFrame, trigger_seconds: float) -> StreamingQuery:
        """Run from the checkpoint until stopped."""
        return self._start(messages, processingTime=f"{trigger_seconds} seconds")

    def catch_up(self, messages: DataFrame) -> None:
        """Resume from the checkpoint, process all available messages, then stop."""
        self._start(messages, availableNow=True).awaitTermination()

    def _start(self, messages: DataFrame, **trigger: str | bool) -> StreamingQuery:
        spark = messages.sparkSession
        writer = (
            self.transform(messages)
            .writeStream.outputMode("update" if self.aggregates else "append")
            .foreachBatch(self.write)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
        )
        settings = {
            name: spark.conf.get(name, value)
            for name, value in _DEFAULT_STREAM_CONF.items()
        }
        if self.aggregates and self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # The query copies the session config at startup, so the overrides can be temporary.
        with temporary_settings(spark, settings):
            return writer.start()
