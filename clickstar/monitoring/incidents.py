"""Detect ingestion outages and volume anomalies in historical data."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions.numbers import floor_div
from clickstar.functions.times import (
    MICROSECOND,
    SECONDS_PER_DAY,
    TimeGrid,
    minutes_between,
    ntz_literal,
)
from clickstar.operators.sequences import neighbours
from clickstar.sources.tables import Table

_PERIODS_PER_BLOCK = 4_096


def find_outages(
    fact: DataFrame, gap_threshold: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Find ingestion gaps longer than `gap_threshold` and count the views that occurred in each."""
    # An outage cannot fit in a threshold-length period, so only its min and max timestamps matter.
    periods = fact.dropna(subset="ingested_at").groupBy(
        TimeGrid.from_epoch(gap_threshold).floor(F.col("ingested_at")).alias("period")
    )
    bounds = periods.agg(
        F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last")
    )
    stopped_at = F.col("stopped_at")
    resumed_at = F.col("resumed_at")
    seconds_grid = TimeGrid.from_epoch(timedelta(seconds=1))
    gap_start = seconds_grid.floor(stopped_at)
    gap_end = seconds_grid.ceiling(resumed_at)
    days = F.sequence(
        floor_div(gap_start, SECONDS_PER_DAY), floor_div(gap_end, SECONDS_PER_DAY)
    )
    outages = (
        neighbours(bounds, [], bounds.columns, _PERIODS_PER_BLOCK)
        .select(
            F.col("earlier.last").alias("stopped_at"),
            F.col("later.first").alias("resumed_at"),
        )
        .filter(resumed_at - stopped_at > F.lit(gap_threshold))
        .withColumn("day", F.explode(days))
    )
    # Using the day as a join key turns the range join into an equi-join with few outages per key.
    timestamp = F.col("time_stamp")
    same_day = floor_div(timestamp, SECONDS_PER_DAY) == F.col("day")
    view_counts = fact.groupBy("time_stamp").count()
    return (
        outages.join(
            view_counts,
            same_day & (timestamp > gap_start) & (timestamp < gap_end),
            "left",
        )
        .groupBy(
            stopped_at,
            resumed_at,
            minutes_between(stopped_at, resumed_at).alias("outage_minutes"),
        )
        .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("delayed_views"))
    )


def volume_anomalies(
    fact: Table, start: datetime, end: datetime, tolerance: float = 5
) -> DataFrame:
    """Compare each hour's ingest volume with the median for that hour of day.

    An hour is flagged as a `spike` or `drop` if it differs from the median by more than
    `tolerance` times the median absolute deviation (MAD).
    """
    grid = TimeGrid(start, end)
    counts = (
        fact.after(start - MICROSECOND)
        .filter(F.col("ingested_at") < ntz_literal(end))
        .groupBy(grid.floor(F.col("ingested_at")).alias("tick"))
        .count()
    )
    hourly_counts = (
        fact.spark.range(grid.size).toDF("tick").join(counts, "tick", "left")
    )
    hour_window = Window.partitionBy(F.hour("hour_start"))
    deviation = F.col("views") - F.col("usual")
    threshold = tolerance * F.greatest("spread", F.lit(1))
    status = (
        F.when(deviation > threshold, "spike")
        .when(deviation < -threshold, "drop")
        .otherwise("normal")
    )
    return (
        hourly_counts.select(
            grid.time_of(F.col("tick")).alias("hour_start"),
            F.coalesce("count", F.lit(0)).alias("views"),
        )
        .withColumn("usual", F.median("views").over(hour_window))
        .withColumn("spread", F.median(F.abs(deviation)).over(hour_window))
        .withColumn("verdict", status)
    )


def alert_episodes(history: DataFrame) -> DataFrame:
    """Group consecutive failed runs of a `flow_history` into incidents, with one alert each.

    `recovered_at` is the time of the next passing run, or null if the incident is ongoing.
    """
    # An unpartitioned window is safe here: the history has only one row per scheduled run.
    reverse_window = Window.orderBy(F.desc("run_at"))
    recovered_at = F.min(F.when(F.col("passed"), F.col("run_at"))).over(reverse_window)
    return (
        history.withColumn("recovered_at", recovered_at)
        .filter(~F.col("passed"))
        .groupBy("recovered_at")
        .agg(
            F.min("run_at").alias("first_failed_at"),
            F.count("*").alias("failed_runs"),
            F.count_if(F.col("recent_rows") == 0).alias("silent_runs"),
            F.max("ingest_lag_minutes").alias("worst_lag_minutes"),
            F.max("bad_records").alias("most_bad_records"),
        )
    )
