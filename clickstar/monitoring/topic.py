"""Metrics for the Kafka topic and its consumer groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.events.parsing import MISSING_ID, is_valid, route_messages
from clickstar.operators.joins import lookup_join
from clickstar.operators.sequences import neighbours
from clickstar.sources.scratch import materialize

_OFFSETS_PER_BLOCK = 4_096


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest committed `next_offset` per group and partition, even after a rewind."""
    return commits.groupBy("consumer_group", "kafka_partition").agg(
        F.max_by("next_offset", "commit_id").alias("next_offset")
    )


def compute_consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute consumer lag per group and partition, and flag unread offsets lost to retention.

    Offsets can have gaps, so lag is computed by counting messages rather than subtracting offsets.
    """
    offset = F.col("kafka_offset")
    next_offset = F.col("next_offset")
    committed_offsets = materialize(get_committed_offsets(commits), "positions")
    # Both collections have one entry per consumer group, so they do not grow with traffic.
    groups = committed_offsets.select(F.collect_set("consumer_group")).scalar()
    lookup_by_partition = committed_offsets.groupBy("kafka_partition").agg(
        F.map_from_entries(
            F.collect_list(F.struct("consumer_group", next_offset))
        ).alias("saved")
    )
    is_unread = next_offset.isNull() | (offset >= next_offset)
    message_metadata = messages.select("kafka_partition", "kafka_offset", "kafka_ts")
    return (
        lookup_join(message_metadata, lookup_by_partition, ["kafka_partition"])
        .withColumn("groups", groups)
        .withColumn("consumer_group", F.explode("groups"))
        .withColumn("next_offset", F.col("saved")[F.col("consumer_group")])
        .groupBy("consumer_group", "kafka_partition", "next_offset")
        .agg(
            F.min(offset).alias("earliest_offset"),
            F.max(offset).alias("latest_offset"),
            F.count_if(is_unread).alias("unread_messages"),
            F.min(F.when(is_unread, F.col("kafka_ts"))).alias("oldest_unread_at"),
        )
        .withColumn(
            "expired_offsets",
            F.greatest(F.col("earliest_offset") - next_offset, F.lit(0)),
        )
        .withColumn("stale", F.col("expired_offsets") > 0)
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each partition."""
    pairs = neighbours(
        messages, ["kafka_partition"], ["kafka_offset", "kafka_ts"], _OFFSETS_PER_BLOCK
    )
    prev_offset = F.col("earlier.kafka_offset")
    offset = F.col("later.kafka_offset")
    return pairs.filter(offset - prev_offset > 1).select(
        "kafka_partition",
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing_offsets"),
        F.col("earlier.kafka_ts").alias("before_ts"),
        F.col("later.kafka_ts").alias("after_ts"),
    )


def count_messages_per_trigger(
    messages: DataFrame, trigger_seconds: int = 30
) -> DataFrame:
    """Count the valid and bad messages that arrived in each trigger interval."""
    interval = F.window("kafka_ts", f"{trigger_seconds} seconds")
    return (
        route_messages(messages)
        .groupBy(interval["start"].alias("batch_start"))
        .agg(
            F.count_if(is_valid()).alias("valid_records"),
            F.count("error_reason").alias("bad_records"),
            F.count_if(F.col("error_reason") == MISSING_ID).alias("missing_id_records"),
        )
        .withColumn("warning", F.col("bad_records") > 0)
    )


def partition_load(messages: DataFrame) -> DataFrame:
    """Return the message count, payload bytes and most frequent key for each partition.

    Messages are partitioned by key, so a hot key such as a crawler can make one consumer lag.
    """
    key = F.col("kafka_key")
    payload_size = F.coalesce(F.length("kafka_value"), F.lit(0))
    hot_key = F.min(
        F.when(key.isNotNull(), F.struct(-F.col("messages"), key, "messages"))
    )
    return (
        messages.groupBy("kafka_partition", key)
        .agg(F.count("*").alias("messages"), F.sum(payload_size).alias("bytes"))
        .groupBy("kafka_partition")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("bytes").alias("payload_bytes"),
            F.count(key).alias("senders"),
            hot_key["kafka_key"].alias("busiest_key"),
            (hot_key["messages"] / F.sum("messages")).alias("busiest_share"),
        )
    )
