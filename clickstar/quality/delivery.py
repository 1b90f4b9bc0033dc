"""Delivery audits for duplicate, late-arriving and missing events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.events.enrichment import STAR_FIELDS
from clickstar.events.parsing import (
    get_deduplicated_events,
    is_valid,
    route_messages,
    get_valid_events,
)
from clickstar.functions.numbers import share_within, sum_if
from clickstar.functions.times import seconds_since
from clickstar.schemas import ARRIVAL_ORDER

# Inclusive upper bound on the delay, in seconds, for each lateness bucket.
_LATENESS_BUCKETS = {
    "future": -1,
    "on_time": 60,
    "within_hour": 3_600,
    "within_day": 86_400,
}


def find_duplicate_events(messages: DataFrame) -> DataFrame:
    """Return the event ids sent more than once, flagging those with conflicting content."""
    # Hash the content to avoid shuffling long URLs.
    content_hash = F.unhex(F.sha2(F.to_json(F.struct(*STAR_FIELDS)), 256))
    return (
        get_valid_events(messages, STAR_FIELDS)
        .groupBy(F.col("id").alias("view_id"))
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct(content_hash).alias("variants"),
            # The set is bounded by the topic's partition count and avoids a second distinct pass.
            F.size(F.collect_set("kafka_partition")).cast("bigint").alias("partitions"),
            F.min("kafka_ts").alias("first_at"),
            F.max("kafka_ts").alias("last_at"),
        )
        .filter(F.col("messages") > 1)
        .withColumn("conflicting", F.col("variants") > 1)
    )


def reconcile(messages: DataFrame, fact: DataFrame) -> DataFrame:
    """Count invalid, loaded, resent and pending messages by Kafka partition and arrival day."""
    group_columns = ("kafka_partition", "arrival_day")
    message_counts = (
        route_messages(messages)
        .withColumn("arrival_day", F.to_date("kafka_ts"))
        .groupBy(F.when(is_valid(), F.col("id")).alias("view_id"), *group_columns)
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct(*ARRIVAL_ORDER)).alias("arrival"),
        )
    )
    is_invalid = F.col("view_id").isNull()
    is_loaded = F.col("is_loaded").isNotNull()
    is_new = ~is_invalid & ~is_loaded
    pending = F.count_if(is_new & (F.col("arrival") == F.col("first_arrival")))
    return (
        message_counts.withColumn(
            "first_arrival", F.min("arrival").over(Window.partitionBy("view_id"))
        )
        .join(_loaded_ids(fact), "view_id", "left")
        .groupBy(*group_columns)
        .agg(
            F.sum("copies").alias("messages"),
            sum_if(is_invalid, "copies").alias("bad_records"),
            sum_if(is_loaded, "copies").alias("already_loaded"),
            (sum_if(is_new, "copies") - pending).alias("resent"),
            pending.alias("pending"),
        )
    )


def lateness_by_store(messages: DataFrame) -> DataFrame:
    """Bucket each store's events by Kafka arrival delay, counting only the first event per id."""
    delay = F.col("delay")
    lateness = F.when(delay.isNull(), "unknown")
    for label, max_delay in _LATENESS_BUCKETS.items():
        lateness = lateness.when(delay <= max_delay, label)
    return (
        get_deduplicated_events(messages, ["store_id", "time_stamp"])
        .withColumn("delay", seconds_since(F.col("time_stamp"), F.col("kafka_ts")))
        .groupBy("store_id", lateness.otherwise("older").alias("lateness"))
        .agg(F.count("*").alias("events"), F.max(delay).alias("max_delay_seconds"))
        .withColumn("share", share_within("events", "store_id"))
    )


def raw_coverage(raw: DataFrame, fact: DataFrame, retention_days: int) -> DataFrame:
    """Count the raw events missing from the fact table by day, with each day's expiration date.

    Use this to size a backfill before running it. An id landed on several days counts on each.
    """
    transfer_day = F.to_date("transferred_at").alias("transfer_day")
    landed = (
        route_messages(raw.select(transfer_day, F.col("raw_data").alias("kafka_value")))
        .groupBy("transfer_day", F.when(is_valid(), F.col("id")).alias("view_id"))
        .agg(F.count("*").alias("copies"))
    )
    return (
        landed.join(_loaded_ids(fact), "view_id", "left")
        .groupBy(
            "transfer_day",
            F.date_add("transfer_day", retention_days).alias("expires_on"),
        )
        .agg(
            F.sum("copies").alias("raw_rows"),
            sum_if(F.col("view_id").isNull(), "copies").alias("invalid_rows"),
            F.count("view_id").alias("events"),
            (F.count("view_id") - F.count("is_loaded")).alias("missing_from_star"),
        )
    )


def _loaded_ids(fact: DataFrame) -> DataFrame:
    return fact.select("view_id").distinct().withColumn("is_loaded", F.lit(True))
