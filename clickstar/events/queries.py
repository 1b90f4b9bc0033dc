"""Queries that run each event processing step over all messages in a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.events.enrichment import AgentLabeller, get_enriched_events
from clickstar.events.parsing import (
    is_valid,
    json_messages,
    route_messages,
    get_valid_events,
)
from clickstar.functions.agent_families import agent_kind, full_labels
from clickstar.functions.numbers import share_within
from clickstar.functions.payloads import last_entries
from clickstar.functions.times import calendar_parts, date_key, parse_local_time
from clickstar.functions.urls import extract_country_code, extract_domain
from clickstar.functions.user_agents import common_labels
from clickstar.schemas import CLIENT_REQUESTS, EVENT_FIELDS, MESSAGE_KEY
from clickstar.sources import snapshot


def split_bad_records(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Flag each message as valid or invalid, with an error reason for invalid ones."""
    routed_df = route_messages(snapshot.messages(spark, snapshot_dir))
    return routed_df.select(*MESSAGE_KEY, is_valid().alias("is_valid"), "error_reason")


def parse_events(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return valid events with all sixteen typed fields and each option's entries sorted by key."""
    events_df = get_valid_events(snapshot.messages(spark, snapshot_dir), EVENT_FIELDS)
    options = F.transform("option", lambda option: F.sort_array(last_entries(option)))
    return events_df.withColumn("option", options).select(*MESSAGE_KEY, *EVENT_FIELDS)


def filter_valid_json(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return messages valid for schemaless storage: exactly one JSON value of any type."""
    return json_messages(snapshot.messages(spark, snapshot_dir)).select(
        *MESSAGE_KEY, "raw_data"
    )


def classify_user_agents(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the browser, OS, device type and event count for each user agent."""
    return _classify_agents(snapshot.messages(spark, snapshot_dir), common_labels)


def classify_user_agents_full(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Classify user agents with the full taxonomy of bots, tools, apps and browsers."""
    agents_df = _classify_agents(snapshot.messages(spark, snapshot_dir), full_labels)
    return agents_df.withColumn("agent_kind", agent_kind(F.col("browser")))


def client_mix(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Aggregate daily web requests by client type to measure the load from bots and tools."""
    request_day = F.to_date("requested_at").alias("request_day")
    agent_counts_df = (
        snapshot.table(spark, snapshot_dir, CLIENT_REQUESTS)
        .groupBy(request_day, "user_agent")
        .count()
    )
    return (
        agent_counts_df.withColumn(
            "family", full_labels(F.col("user_agent"))["browser"]
        )
        .groupBy("request_day", agent_kind(F.col("family")).alias("agent_kind"))
        .agg(F.sum("count").alias("requests"), F.count("user_agent").alias("agents"))
        .withColumn("share", share_within("requests", "request_day"))
    )


def extract_domains(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the domain, country code and occurrence count for each page or referrer URL."""
    url_fields = ["current_url", "referrer_url"]
    events_df = get_valid_events(snapshot.messages(spark, snapshot_dir), url_fields)
    urls_df = events_df.select(F.explode(F.array(*url_fields)).alias("url")).dropna()
    return (
        urls_df.groupBy("url")
        .agg(F.count("*").alias("uses"))
        .withColumn("domain", extract_domain(F.col("url")))
        .select(
            "url",
            "domain",
            extract_country_code(F.col("domain")).alias("country_code"),
            "uses",
        )
    )


def parse_event_times(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each event's local time, hourly date key and calendar parts (null if unparseable)."""
    return (
        get_valid_events(snapshot.messages(spark, snapshot_dir), ["local_time"])
        .select(*MESSAGE_KEY, parse_local_time(F.col("local_time")).alias("event_ts"))
        .withColumn("date_key", date_key(F.col("event_ts")))
        .withColumns(calendar_parts(F.col("date_key")))
    )


def enrich_events(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return valid events with the natural keys of all six dimensions."""
    return get_enriched_events(snapshot.messages(spark, snapshot_dir)).select(
        *MESSAGE_KEY,
        "view_id",
        "ip_address",
        "product_id",
        "store_id",
        "browser",
        "os",
        "device_type",
        "domain",
        "country_code",
        "referrer_domain",
        "event_ts",
        "event_hour",
        "date_key",
    )


def _classify_agents(messages_df: DataFrame, label_agent: AgentLabeller) -> DataFrame:
    agent_counts_df = (
        get_valid_events(messages_df, ["user_agent"]).groupBy("user_agent").count()
    )
    label_cols = (
        label.alias(name) for name, label in label_agent(F.col("user_agent")).items()
    )
    return agent_counts_df.select(
        "user_agent", *label_cols, F.col("count").alias("events")
    )
