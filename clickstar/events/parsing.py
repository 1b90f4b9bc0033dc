"""Validate messages against the event schema. Supports batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.functions.payloads import decode_event, is_json, decode_payload
from clickstar.operators.ranking import first_per_key
from clickstar.schemas import ARRIVAL_ORDER

# Error reasons stored with dead-letter records.
MALFORMED = "MALFORMED_JSON_OR_SCHEMA_MISMATCH"
MISSING_ID = "MISSING_VIEW_ID"


def route_messages(
    messages_df: DataFrame, fields: Collection[str] = (), lenient: bool = False
) -> DataFrame:
    """Parse each row's `kafka_value` and flag invalid events.

    Decodes `kafka_value` to a string and adds the event's `id`, the requested `fields`, a detailed
    error code in `fault`, and `error_reason`, which is null for valid events.

    Args:
        fields: Event fields to keep. Others are skipped to speed up parsing.
        lenient: Accept events with an id despite type mismatches. Mismatched fields become null.
    """
    payload = F.col("kafka_value")
    event = F.col("_event")
    error_code = F.when(event.isNull(), "empty").otherwise(
        F.coalesce(event["fault"], F.when(event["id"].isNull(), "missing_id"))
    )
    is_rejected = event["id"].isNull() if lenient else error_code.isNotNull()
    error_reason = F.when(error_code == "missing_id", MISSING_ID).when(
        is_rejected, MALFORMED
    )
    return (
        messages_df.withColumn("kafka_value", decode_payload(payload))
        .withColumn("_event", _pushdown_barrier(decode_event(payload, fields)))
        .select(
            *messages_df.columns,
            *(f"_event.{name}" for name in dict.fromkeys(["id", *fields])),
            error_code.alias("fault"),
            error_reason.alias("error_reason"),
        )
    )


def is_valid() -> Column:
    """Return a predicate matching valid events in the output of `route_messages`."""
    return F.col("error_reason").isNull()


def get_valid_events(messages_df: DataFrame, fields: Collection[str]) -> DataFrame:
    """Return valid events with their Kafka metadata, `id` and `fields`, without deduplicating."""
    routed_df = route_messages(messages_df, fields)
    return routed_df.filter(is_valid()).drop(
        "kafka_key", "kafka_value", "fault", "error_reason"
    )


def get_deduplicated_events(messages_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Deduplicate valid events by id, keeping the first to arrive."""
    return first_per_key(
        get_valid_events(messages_df, fields), ["id"], F.struct(*ARRIVAL_ORDER)
    )


def json_messages(messages_df: DataFrame) -> DataFrame:
    """Return messages with exactly one JSON value of any type, with the payload as `raw_data`."""
    payload = F.col("kafka_value")
    return (
        messages_df.withColumn("_is_json", _pushdown_barrier(is_json(payload)))
        .filter("_is_json")
        .select(*ARRIVAL_ORDER, payload.cast("string").alias("raw_data"))
    )


def _pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a generator to block predicate pushdown.

    Spark would otherwise inline the expression into every downstream filter that references it,
    parsing the message again each time. Filters on a generator's output are not pushed down.
    """
    return F.explode_outer(F.array(expr))
