"""Evaluate all historical runs of a periodic job at once.

A schedule is a `TimeGrid` with one run per grid point in `(start, end]`.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.functions.times import TimeGrid
from clickstar.sources.tables import Table


def build_scheduled_runs(spark: SparkSession, schedule: TimeGrid) -> DataFrame:
    """Return one row per scheduled run, with its index (`run`) and timestamp (`run_at`)."""
    runs = spark.range(1, schedule.size + 1).toDF("run")
    return runs.withColumn("run_at", schedule.time_of(F.col("run")))


def assign_to_runs(table: Table, schedule: TimeGrid, window: timedelta) -> DataFrame:
    """Explode each row to every `run` whose left-open lookback window contains its timestamp."""
    first_run = schedule.ceiling(F.col(table.spec.stamp))
    df = table.after(schedule.start + schedule.step - window)
    return df.filter(F.col(table.spec.day) <= schedule.end.date()).withColumn(
        "run",
        F.explode(F.sequence(first_run, first_run + (schedule.steps_in(window) - 1))),
    )
