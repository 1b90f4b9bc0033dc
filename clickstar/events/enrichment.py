"""Enrich events with the natural keys of the star schema's six dimensions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.events.parsing import get_valid_events
from clickstar.functions.times import date_key, parse_local_time
from clickstar.functions.urls import extract_country_code, extract_domain
from clickstar.functions.user_agents import common_labels
from clickstar.schemas import ARRIVAL_ORDER

AgentLabeller = Callable[[Column], dict[str, Column]]

# Event fields loaded into the warehouse, in addition to the id.
STAR_FIELDS = (
    "time_stamp",
    "ip",
    "user_agent",
    "api_version",
    "store_id",
    "local_time",
    "current_url",
    "referrer_url",
    "collection",
    "product_id",
)


def enrich(
    events_df: DataFrame, label_agent: AgentLabeller = common_labels
) -> DataFrame:
    """Add device, domain, country and calendar attributes, and apply warehouse column names.

    Rows are transformed independently and never dropped. Unparseable values become null.
    """
    event_ts = F.col("event_ts")
    return (
        events_df.withColumns(
            {
                **label_agent(F.col("user_agent")),
                "domain": extract_domain(F.col("current_url")),
                "referrer_domain": extract_domain(F.col("referrer_url")),
                "event_ts": parse_local_time(F.col("local_time")),
            }
        )
        .withColumns(
            {
                "country_code": extract_country_code(F.col("domain")),
                "event_hour": F.hour(event_ts),
                "date_key": date_key(event_ts),
            }
        )
        .withColumnsRenamed({"id": "view_id", "ip": "ip_address"})
        .drop("user_agent", "local_time")
    )


def with_source_metadata(messages_df: DataFrame) -> DataFrame:
    """Map Kafka messages to the common input schema expected by the loader.

    `arrival` is the ordering key, `source` and `source_position` identify the row, and
    `ingested_at` is the ingestion timestamp. It comes from the broker timestamp so that a replay
    writes the same rows as the original attempt.
    """
    return messages_df.select(
        "kafka_value",
        F.struct(*ARRIVAL_ORDER).alias("arrival"),
        F.concat(F.lit("partition "), F.col("kafka_partition").cast("string")).alias(
            "source"
        ),
        F.col("kafka_offset").alias("source_position"),
        F.col("kafka_ts").alias("ingested_at"),
    )


def get_enriched_events(messages_df: DataFrame) -> DataFrame:
    """Parse and enrich the valid events in `messages_df`, without deduplicating."""
    return enrich(get_valid_events(messages_df, STAR_FIELDS))
