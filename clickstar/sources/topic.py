"""Sources of product-view messages: a live Kafka topic or its Parquet export.

Both return the `MESSAGE_COLUMNS` schema, so jobs are independent of the source.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.functions.times import EPOCH, MICROSECOND, ntz_literal
from clickstar.operators.joins import estimate_size_bytes
from clickstar.operators.ranges import any_of
from clickstar.schemas import MESSAGE_COLUMNS, MESSAGE_KEY, to_ddl
from clickstar.sources.literals import literal

DEFAULT_BATCH_SIZE = 10_000

_MIN_SPLIT_BYTES = 4 * 2**20
# Kafka's sentinel value for a partition's earliest retained offset.
_EARLIEST_OFFSET = -2
_LOGIN_MODULES = {
    "PLAIN": "org.apache.kafka.common.security.plain.PlainLoginModule",
    "SCRAM-SHA-256": "org.apache.kafka.common.security.scram.ScramLoginModule",
    "SCRAM-SHA-512": "org.apache.kafka.common.security.scram.ScramLoginModule",
}


class MessageSource(Protocol):
    """A message source for batch jobs. For streaming, see `clickstar.streaming.feeds`."""

    def read(
        self, spark: SparkSession, offsets: Mapping[int, int] | None = None
    ) -> DataFrame:
        """Read each partition from its given offset (inclusive), or in full if it has none."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's `spark-sql-kafka-0-10` package on the classpath.

    Attributes:
        batch_size: Maximum number of messages per micro-batch.
        fail_on_data_loss: Fail when retention has deleted offsets that are still unread.
        partitions: The topic's partition count. If given, a batch read seeks to the saved
            offsets instead of fetching everything and filtering.
    """

    bootstrap_servers: str
    topic: str = "product_view"
    username: str | None = None
    password: str | None = field(default=None, repr=False)
    security_protocol: str = "SASL_PLAINTEXT"
    sasl_mechanism: str = "PLAIN"
    batch_size: int = DEFAULT_BATCH_SIZE
    fail_on_data_loss: bool = True
    partitions: int | None = None

    def __post_init__(self):
        if bool(self.username) != bool(self.password):
            raise ValueError("Give both a Kafka user name and a password, or neither")
        if self.sasl_mechanism not in _LOGIN_MODULES:
            raise ValueError(
                f"The SASL mechanism must be one of {', '.join(_LOGIN_MODULES)}"
            )

    def options(self, offsets: Mapping[int, int] | None = None) -> dict[str, str]:
        """Build the options for Spark's Kafka reader."""
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
        }
        if offsets and self.partitions:
            start_offsets = {
                partition: offsets.get(partition, _EARLIEST_OFFSET)
                for partition in range(self.partitions)
            }
            options["startingOffsets"] = json.dumps({self.topic: start_offsets})
        if self.username:
            credentials = (
                f"username={_quote(self.username)} password={_quote(self.password)}"
            )
            login_module = _LOGIN_MODULES[self.sasl_mechanism]
            options["kafka.security.protocol"] = self.security_protocol
            options["kafka.sasl.mechanism"] = self.sasl_mechanism
            options["kafka.sasl.jaas.config"] = (
                f"{login_module} required {credentials};"
            )
        return options

    def read(
        self, spark: SparkSession, offsets: Mapping[int, int] | None = None
    ) -> DataFrame:
        reader = spark.read.format("kafka").options(**self.options(offsets))
        records = reader.load(minPartitions=spark.sparkContext.defaultParallelism)
        return _filter_unread(from_kafka_records(records), offsets)

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format("kafka").options(**self.options())
        # `minPartitions` splits the offset range of a hot Kafka partition across tasks.
        records = reader.load(
            maxOffsetsPerTrigger=self.batch_size,
            minPartitions=spark.sparkContext.defaultParallelism,
        )
        return from_kafka_records(records)


@dataclass(frozen=True)
class MessageFiles:
    """Messages stored in Parquet files, in any order.

    Attributes:
        batch_size: Maximum number of messages per micro-batch, regardless of file size.
    """

    path: str
    batch_size: int = DEFAULT_BATCH_SIZE

    def read(
        self, spark: SparkSession, offsets: Mapping[int, int] | None = None
    ) -> DataFrame:
        reader = spark.read.schema(to_ddl(MESSAGE_COLUMNS))
        messages = _filter_unread(
            reader.parquet(self.path, recursiveFileLookup=True), offsets
        )
        return ensure_parallelism(messages, estimate_size_bytes(messages))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return an unordered stream that reads all new files in each micro-batch."""
        # By default, Spark skips a new file that is over a week older than the latest one.
        reader = spark.readStream.schema(to_ddl(MESSAGE_COLUMNS)).option(
            "maxFileAge", "3650000d"
        )
        return reader.parquet(self.path, recursiveFileLookup=True)


def ensure_parallelism(messages: DataFrame, file_bytes: int) -> DataFrame:
    """Repartition messages across all cores, unless the file splits give enough parallelism."""
    # Payloads compress about 10x and are slow to parse, so even small inputs need every core.
    parallelism = messages.sparkSession.sparkContext.defaultParallelism
    if file_bytes <= parallelism / 2 * _MIN_SPLIT_BYTES:
        return messages.repartition(parallelism, *MESSAGE_KEY)
    return messages


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema, with the broker timestamp in UTC."""
    return records.select(
        F.col("partition").cast("bigint").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        (ntz_literal(EPOCH) + F.unix_micros("timestamp") * F.lit(MICROSECOND)).alias(
            "kafka_ts"
        ),
        F.col("key").cast("string").alias("kafka_key"),
        F.col("value").alias("kafka_value"),
    )


def lookup_by_partition(mapping: Mapping[int, int]) -> Column:
    """Look up each message's Kafka partition in `mapping`, returning null if it is absent."""
    keys, values = (
        literal(list(items), "array<bigint>") for items in (mapping, mapping.values())
    )
    return F.map_from_arrays(keys, values)[F.col("kafka_partition")]


def _filter_unread(messages: DataFrame, offsets: Mapping[int, int] | None) -> DataFrame:
    if not offsets:
        return messages
    # Simple predicates are pushed down to the Parquet scan, which skips already consumed data.
    partition_col, offset_col = map(F.col, MESSAGE_KEY)
    predicates = [
        (partition_col == partition) & (offset_col >= start)
        for partition, start in offsets.items()
    ]
    return messages.filter(any_of(predicates) | ~partition_col.isin(*offsets))


def _quote(text: str) -> str:
    return json.dumps(text, ensure_ascii=False)
