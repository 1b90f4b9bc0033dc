"""Queries that run the streaming jobs on a snapshot's topic and read their output tables.

The topic is replayed in several micro-batches, with a stop and a restart between them.
"""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.functions.times import ntz_literal
from clickstar.operators.joins import union_all
from clickstar.plans.raw_landing import RawWriter
from clickstar.schemas import (
    DEAD_LETTERS,
    FACT,
    MESSAGE_KEY,
    RAW,
    RAW_ARCHIVE,
    STAR_TABLES,
)
from clickstar.session import run_concurrently
from clickstar.sources import snapshot
from clickstar.sources.scratch import scratch_path
from clickstar.sources.snapshot import MONTH_END
from clickstar.streaming.aggregates import (
    DeviceProfiles,
    FlowWindows,
    HourlyStoreViews,
    TopProducts,
)
from clickstar.streaming.drills import (
    crash_and_restart,
    start_star_load_twice,
    start_transfer_twice,
)
from clickstar.streaming.feeds import Feed, consume, replay
from clickstar.streaming.journeys import CartMatches, DeviceSessions


def concurrent_writers(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Start the star load and raw transfer twice each, then count rows and keys per table."""
    warehouse = snapshot.clone(spark, snapshot_dir)
    topic = snapshot.topic(snapshot_dir)
    checkpoint_dir = scratch_path(spark, "checkpoints")
    scenarios = {
        "star": partial(
            start_star_load_twice, topic.read(spark), warehouse, checkpoint_dir
        ),
        "raw": partial(start_transfer_twice, topic, warehouse),
    }
    run_concurrently(spark, scenarios)
    return union_all(
        union_all(
            [table.inherited(), table.written().withColumn("added", F.lit(1))]
        ).agg(
            F.lit(table.spec.name).alias("table_name"),
            (F.count("*") - F.count("added")).alias("rows_before"),
            F.count("added").alias("rows_added"),
            F.count_distinct(table.spec.key).alias("distinct_keys"),
        )
        for table in map(warehouse.table, (*STAR_TABLES, RAW))
    )


def stream_hourly_store_views(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count views, visitors and purchases per store and local hour, including late events."""
    return _run_stream_job(spark, snapshot_dir, HourlyStoreViews)


def stream_flow_monitor(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report throughput and bad records in ten-minute windows that slide every five minutes."""
    return _run_stream_job(spark, snapshot_dir, FlowWindows)


def stream_top_products(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the ten most viewed products in each shop country."""
    return _run_stream_job(spark, snapshot_dir, TopProducts)


def stream_sessions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each device's sessions, merging those connected by a late event."""
    return _run_stream_job(spark, snapshot_dir, DeviceSessions)


def stream_view_to_cart(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each cart add with the product view it is attributed to, if any."""
    matches = _run_stream_job(spark, snapshot_dir, CartMatches)
    return matches.select(
        *MESSAGE_KEY, "cart_id", "product_id", "view_id", "seconds_to_cart"
    )


def stream_device_profiles(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each device's activity and its latest store, product and screen resolution."""
    return _run_stream_job(spark, snapshot_dir, DeviceProfiles)


def _run_stream_job(
    spark: SparkSession, snapshot_dir: str, job_class: type
) -> DataFrame:
    job = job_class(spark, scratch_path(spark, "live"))
    replay(snapshot.messages(spark, snapshot_dir), job)
    return job.table.read()
