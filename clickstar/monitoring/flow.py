"""Current and historical throughput, lag and bad record metrics for warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions.times import (
    MICROSECOND,
    TimeGrid,
    minutes_between,
    ntz_literal,
)
from clickstar.monitoring.schedule import build_scheduled_runs, assign_to_runs
from clickstar.operators.joins import union_all
from clickstar.sources.tables import Table

# The lag, in minutes, reported for a table with no timestamped rows.
NEVER_LOADED_LAG = 999_999.0


@dataclass(frozen=True)
class FlowLimits:
    """The lookback window and inclusive pass thresholds for a monitor."""

    window: timedelta = timedelta(minutes=10)
    min_recent_rows: int = 1
    max_lag_minutes: float = 15
    max_bad_records: int = 100


FLOW_THRESHOLDS = FlowLimits()
FRESHNESS_THRESHOLDS = FlowLimits(window=timedelta(minutes=30), max_lag_minutes=30)


def flow_report(
    fact: Table,
    dead_letters: Table,
    as_of: datetime,
    thresholds: FlowLimits = FLOW_THRESHOLDS,
) -> DataFrame:
    """Return one row with fact table throughput, lag, rate, bad record count and check results."""
    start = as_of - thresholds.window
    bad_records = dead_letters.after(start).select(F.count("*")).scalar()
    metrics = _summarize_activity(
        _read_recent_rows(fact, start), fact.spec.stamp, start
    ).select(
        "recent_rows",
        _ingest_lag(ntz_literal(as_of)),
        _rate(thresholds),
        bad_records.alias("bad_records"),
    )
    checks = _threshold_checks(thresholds)
    return metrics.withColumns(checks).withColumn("passed", F.least(*checks))


def freshness(
    name: str,
    df: DataFrame,
    timestamp_col: str,
    as_of: datetime,
    thresholds: FlowLimits = FRESHNESS_THRESHOLDS,
) -> DataFrame:
    """Return a one-row freshness check for any DataFrame, based on `timestamp_col`."""
    checks = _threshold_checks(thresholds)
    return (
        _summarize_activity(df, timestamp_col, as_of - thresholds.window)
        .select(F.lit(name).alias("table_name"), "*", _ingest_lag(ntz_literal(as_of)))
        .withColumn("passed", checks["throughput_ok"] & checks["lag_ok"])
    )


def table_freshness(
    table: Table, as_of: datetime, thresholds: FlowLimits = FRESHNESS_THRESHOLDS
) -> DataFrame:
    """Check a warehouse table's `freshness`, reading only recent date partitions when possible."""
    df = _read_recent_rows(table, as_of - thresholds.window)
    return freshness(table.spec.name, df, table.spec.stamp, as_of, thresholds)


def flow_history(
    fact: Table,
    dead_letters: Table,
    schedule: TimeGrid,
    thresholds: FlowLimits = FLOW_THRESHOLDS,
) -> DataFrame:
    """Compute flow metrics and pass/fail status for every run of `schedule` in a single pass."""
    timestamp = F.col(fact.spec.stamp)
    # Older rows only affect the lag, so clamp them to one run index outside every window.
    min_run = -schedule.steps_in(thresholds.window)
    arrivals = fact.before(schedule.end + MICROSECOND).select(
        F.greatest(schedule.ceiling(timestamp), F.lit(min_run)).alias("run"),
        timestamp.alias("stamp"),
    )
    bad_records = assign_to_runs(dead_letters, schedule, thresholds.window).select(
        "run", F.lit(True).alias("is_bad")
    )
    run_stats = (
        union_all([build_scheduled_runs(fact.spark, schedule), arrivals, bad_records])
        .groupBy("run")
        .agg(
            F.max("run_at").alias("run_at"),
            F.count("stamp").alias("rows"),
            F.max("stamp").alias("latest_at"),
            F.count("is_bad").alias("bad_records"),
        )
    )
    # An unpartitioned window is safe here: there is one row per run, regardless of traffic.
    run_window = Window.orderBy("run")
    metrics = run_stats.withColumns(
        {
            "recent_rows": F.sum("rows").over(run_window.rangeBetween(min_run + 1, 0)),
            "latest_at": F.max("latest_at").over(run_window),
        }
    )
    return (
        metrics.filter(F.col("run_at").isNotNull())
        .select(
            "run_at",
            "recent_rows",
            _ingest_lag(F.col("run_at")),
            _rate(thresholds),
            "bad_records",
        )
        .withColumn("passed", F.least(*_threshold_checks(thresholds).values()))
    )


def _read_recent_rows(table: Table, start: datetime) -> DataFrame:
    """Read rows after `start`. If there are none, fall back to a full scan for the latest row."""
    recent = table.after(start)
    return table.read() if recent.isEmpty() else recent


def _summarize_activity(
    df: DataFrame, timestamp_col: str, start: datetime
) -> DataFrame:
    recent_rows = F.count_if(F.col(timestamp_col) > ntz_literal(start))
    return df.agg(
        recent_rows.alias("recent_rows"), F.max(timestamp_col).alias("latest_at")
    )


def _ingest_lag(as_of: Column) -> Column:
    lag = F.coalesce(
        minutes_between(F.col("latest_at"), as_of), F.lit(NEVER_LOADED_LAG)
    )
    return lag.alias("ingest_lag_minutes")


def _rate(thresholds: FlowLimits) -> Column:
    minutes = thresholds.window / timedelta(minutes=1)
    return (F.col("recent_rows") / minutes).alias("processing_rate_rows_per_minute")


def _threshold_checks(thresholds: FlowLimits) -> dict[str, Column]:
    return {
        "throughput_ok": F.col("recent_rows") >= thresholds.min_recent_rows,
        "lag_ok": F.col("ingest_lag_minutes") <= thresholds.max_lag_minutes,
        "bad_records_ok": F.col("bad_records") <= thresholds.max_bad_records,
    }
