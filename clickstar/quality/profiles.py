"""Data profiling and consistency checks for stored tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.events.parsing import route_messages
from clickstar.functions.numbers import sum_if
from clickstar.functions.payloads import (
    is_json,
    json_type,
    parse_tagged_entries,
    strip_type_tag,
)
from clickstar.functions.times import date_key, seconds_since
from clickstar.functions.urls import extract_country_code, extract_domain
from clickstar.operators.joins import lookup_join, lookup_join_all, union_all
from clickstar.schemas import EVENT_FIELDS, TableSpec

_JSON_TYPES = {
    "string": "string",
    "bigint": "integer",
    "boolean": "boolean",
    "array": "array",
}
# Time zones range from UTC-12 to UTC+14.
_UTC_OFFSET_RANGE_MINUTES = (-12 * 60, 14 * 60)


def profile_columns(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return the row count and null count for every column of each table."""

    def profile_table(spec: TableSpec, df: DataFrame) -> DataFrame:
        counts_df = df.agg(
            F.count("*").alias("row_count"),
            F.array(*map(F.count, df.columns)).alias("filled"),
        )
        return counts_df.withColumns(
            {"table_name": F.lit(spec.name), "names": F.lit(df.columns)}
        )

    return (
        union_all(profile_table(spec, df) for spec, df in tables.items())
        .select("*", F.posexplode("names").alias("index", "column_name"))
        .select(
            "table_name",
            "column_name",
            (F.col("index") + 1).alias("ordinal"),
            "row_count",
            (F.col("row_count") - F.get("filled", "index")).alias("null_count"),
        )
    )


def detect_schema_drift(raw_df: DataFrame) -> DataFrame:
    """List the raw table's top-level fields and JSON types, flagging drift from the event schema."""
    payload = F.col("raw_data")
    declared_types = F.map_from_arrays(
        F.lit(list(EVENT_FIELDS)),
        F.lit(
            [
                _JSON_TYPES[data_type.partition("<")[0]]
                for data_type in EVENT_FIELDS.values()
            ]
        ),
    )
    matches_schema = F.col("json_type").isin(F.lit("null"), F.col("declared_type"))
    return (
        raw_df.select(
            "transferred_at",
            F.inline(F.when(is_json(payload), parse_tagged_entries(payload))),
        )
        .groupBy(
            strip_type_tag(F.col("key")).alias("field_name"),
            json_type(F.col("value")).alias("json_type"),
        )
        .agg(
            F.count("*").alias("documents"),
            F.min("transferred_at").alias("first_seen"),
            F.max("transferred_at").alias("last_seen"),
        )
        .withColumn("declared_type", declared_types[F.col("field_name")])
        .withColumn("drifted", F.col("declared_type").isNull() | ~matches_schema)
    )


def classify_dead_letters(dead_letters_df: DataFrame) -> DataFrame:
    """Count dead letters by ingest day and root cause, since the stored reason is generic."""
    # Bursts repeat the same payload, so deduplicate first to parse it only once.
    deduplicated_df = dead_letters_df.groupBy(
        F.to_date("ingested_at").alias("ingest_day"), "batch_id", "kafka_value"
    ).agg(F.count("*").alias("copies"), F.min("id").alias("first_id"))
    return (
        route_messages(deduplicated_df)
        .groupBy("ingest_day", F.coalesce("fault", F.lit("valid")).alias("cause"))
        .agg(
            F.sum("copies").alias("letters"),
            F.count("*").alias("distinct_letters"),
            F.min("first_id").alias("first_id"),
        )
    )


def check_fact_consistency(
    fact_df: DataFrame, locations_df: DataFrame, referrers_df: DataFrame
) -> DataFrame:
    """Count fact rows that are inconsistent with their source columns, by ingest day."""
    grouped_df = fact_df.groupBy(
        F.to_date("ingested_at").alias("ingest_day"),
        "location_key",
        "referrer_key",
        F.col("ip_address").alias("own_address"),
        extract_domain(F.col("referrer_url")).alias("own_referrer"),
        extract_domain(F.col("current_url")).alias("own_domain"),
        F.col("date_key").eqNullSafe(date_key(F.col("event_ts"))).alias("date_agrees"),
        F.col("event_hour").eqNullSafe(F.hour("event_ts")).alias("hour_agrees"),
    ).count()
    match_conditions = {
        "wrong_date_key": F.col("date_agrees"),
        "wrong_hour": F.col("hour_agrees"),
        "wrong_location": F.col("own_address").eqNullSafe(F.col("ip_address")),
        "wrong_referrer": F.col("own_referrer").eqNullSafe(F.col("referrer_domain")),
        "other_country": extract_country_code(F.col("own_domain")).eqNullSafe(
            F.col("country_code")
        ),
    }
    return (
        lookup_join_all(
            grouped_df,
            [(locations_df, ["location_key"]), (referrers_df, ["referrer_key"])],
        )
        .groupBy("ingest_day")
        .agg(
            F.sum("count").alias("views"),
            *(
                sum_if(~matches, "count").alias(name)
                for name, matches in match_conditions.items()
            ),
        )
    )


def clock_offsets(fact_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Summarize the offsets between client local time and the epoch timestamp for each store.

    The difference, rounded to the nearest 15 minutes, should be a UTC offset.
    `usual_offset_minutes` is the store's most common valid offset, and `wrong_clocks` counts
    views whose offset is out of range.
    """
    offset_seconds = seconds_since(F.col("time_stamp"), F.col("event_ts"))
    minutes = F.floor(offset_seconds / 900 + 0.5) * 15
    offset, views = F.col("offset"), F.col("count")
    most_common = F.min(F.when(offset.isNotNull(), F.struct(-views, offset, views)))
    offset_counts_df = (
        fact_df.dropna(subset=["event_ts", "time_stamp"])
        .groupBy(
            "store_key",
            F.when(minutes.between(*_UTC_OFFSET_RANGE_MINUTES), minutes).alias(
                "offset"
            ),
        )
        .count()
    )
    return (
        lookup_join(offset_counts_df, stores_df, ["store_key"])
        .groupBy("store_id", offset)
        .agg(F.sum(views).alias("count"))
        .groupBy("store_id")
        .agg(
            F.sum(views).alias("views"),
            most_common["offset"].alias("usual_offset_minutes"),
            F.coalesce(most_common["count"], F.lit(0)).alias("in_usual_zone"),
            sum_if(offset.isNull(), "count").alias("wrong_clocks"),
        )
    )
