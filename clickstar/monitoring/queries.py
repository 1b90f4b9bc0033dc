"""Run the monitoring queries on a snapshot."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from clickstar.functions.times import TimeGrid
from clickstar.monitoring import flow, growth, incidents, topic
from clickstar.operators.joins import union_all
from clickstar.schemas import CONSUMER_COMMITS, DEAD_LETTERS, FACT, RAW
from clickstar.sources import snapshot
from clickstar.sources.snapshot import MONTH_END, MONTH_START


def data_flow_report(
    spark: SparkSession, snapshot_dir: str, as_of: datetime = MONTH_END
) -> DataFrame:
    """Report throughput, ingest lag, processing rate and bad records against their thresholds."""
    warehouse = snapshot.warehouse(spark, snapshot_dir)
    return flow.flow_report(warehouse.table(FACT), warehouse.table(DEAD_LETTERS), as_of)


def output_freshness(
    spark: SparkSession, snapshot_dir: str, as_of: datetime = MONTH_END
) -> DataFrame:
    """Check the freshness of the fact and raw tables."""
    warehouse = snapshot.warehouse(spark, snapshot_dir)
    return union_all(
        flow.table_freshness(warehouse.table(spec), as_of) for spec in (FACT, RAW)
    )


def flow_history(
    spark: SparkSession,
    snapshot_dir: str,
    start: datetime = MONTH_START,
    end: datetime = MONTH_END,
) -> DataFrame:
    """Compute flow metrics and pass/fail status at five-minute intervals over the month."""
    warehouse = snapshot.warehouse(spark, snapshot_dir)
    schedule = TimeGrid(start, end, timedelta(minutes=5))
    return flow.flow_history(
        warehouse.table(FACT), warehouse.table(DEAD_LETTERS), schedule
    )


def alert_episodes(
    spark: SparkSession,
    snapshot_dir: str,
    start: datetime = MONTH_START,
    end: datetime = MONTH_END,
) -> DataFrame:
    """Group the month's consecutive failed flow checks to show how often alerts would fire."""
    return incidents.alert_episodes(flow_history(spark, snapshot_dir, start, end))


def ingest_outages(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find ingestion outages longer than 15 minutes and count the views each one delayed."""
    return incidents.find_outages(snapshot.table(spark, snapshot_dir, FACT))


def volume_anomalies(
    spark: SparkSession,
    snapshot_dir: str,
    start: datetime = MONTH_START,
    end: datetime = MONTH_END,
) -> DataFrame:
    """Classify the ingest volume of each hour of the month as normal, a spike or a drop."""
    return incidents.volume_anomalies(
        snapshot.warehouse(spark, snapshot_dir).table(FACT), start, end
    )


def dimension_growth(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count the members that the topic's messages would add to each dimension per day."""
    messages = snapshot.messages(spark, snapshot_dir)
    warehouse = snapshot.warehouse(spark, snapshot_dir)
    return growth.dimension_growth(messages, warehouse)


def consumer_backlog(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count unread messages and expired offsets per consumer group and partition."""
    commits = snapshot.table(spark, snapshot_dir, CONSUMER_COMMITS)
    return topic.compute_consumer_lag(snapshot.messages(spark, snapshot_dir), commits)


def offset_gaps(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find missing offset ranges within each partition."""
    return topic.offset_gaps(snapshot.messages(spark, snapshot_dir))


def partition_load(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report partition skew and the most frequent message key in each partition."""
    return topic.partition_load(snapshot.messages(spark, snapshot_dir))


def batch_counts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count valid and bad messages per 30-second trigger, flagging batches with bad messages."""
    return topic.count_messages_per_trigger(snapshot.messages(spark, snapshot_dir))
