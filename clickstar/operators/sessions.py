"""Sessionize each visitor's events using an inactivity timeout.

Time is bucketed into slots as long as the timeout. A slot cannot contain a session boundary, so
sessions can be derived from each slot's first and last timestamp. The only per-visitor window
therefore processes at most 48 rows per day of activity, regardless of event volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions.numbers import floor_div

SESSION_TIMEOUT_SECONDS = 1_800


def to_time_slot(timestamp_col: str = "time_stamp") -> Column:
    """Return the time slot for a timestamp in epoch seconds."""
    return floor_div(F.col(timestamp_col), SESSION_TIMEOUT_SECONDS).alias("slot")


def with_session_start(intervals: DataFrame, visitor_col: str) -> DataFrame:
    """Add `session_start` to intervals of continuous activity, which may overlap.

    Each interval runs from `first_stamp` to `last_stamp`.
    """
    visitor_window = Window.partitionBy(visitor_col).orderBy(
        "first_stamp", "last_stamp"
    )
    previous_end = F.max("last_stamp").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    # The gap is null for a visitor's first interval and on overflow.
    is_same_session = (
        F.try_subtract("first_stamp", previous_end) <= SESSION_TIMEOUT_SECONDS
    )
    with_starts = intervals.withColumn(
        "_opens", F.when(is_same_session, None).otherwise(F.col("first_stamp"))
    )
    return with_starts.withColumn(
        "session_start", F.max("_opens").over(visitor_window)
    ).drop("_opens")


def session_slots(events: DataFrame, visitor_col: str) -> DataFrame:
    """Map each (`visitor_col`, `slot`) that has events to its `session_start`."""
    intervals = events.groupBy(visitor_col, to_time_slot()).agg(
        F.min("time_stamp").alias("first_stamp"),
        F.max("time_stamp").alias("last_stamp"),
    )
    return with_session_start(intervals, visitor_col).select(
        visitor_col, "slot", "session_start"
    )
