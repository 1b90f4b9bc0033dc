"""Event history that a streaming job retains for reprocessing when late events arrive."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.functions.times import (
    EPOCH,
    SECONDS_PER_DAY,
    from_epoch_seconds,
    seconds_since,
)
from clickstar.operators.ranges import Range, within
from clickstar.operators.sessions import SESSION_TIMEOUT_SECONDS, to_time_slot
from clickstar.plans.compaction import compact
from clickstar.schemas import TableSpec
from clickstar.sources.tables import Table
from clickstar.streaming.live_table import COMPACTION_INTERVAL, TARGET_FILE_BYTES

_MAX_EVENT_DELAY_SECONDS = 14 * SECONDS_PER_DAY
_SLOTS_PER_DAY = SECONDS_PER_DAY // SESSION_TIMEOUT_SECONDS


class EventLog:
    """Events partitioned by the day of their `time_stamp`. A retried batch leaves duplicates.

    Timestamps are client-supplied, so events far from their arrival time go to the null partition.
    """

    def __init__(self, spark: SparkSession, path: str, columns: Mapping[str, str]):
        bigint_columns = dict.fromkeys(("time_stamp", "slot", "batch_id"), "bigint")
        schema = {**columns, **bigint_columns, "filed_at": "timestamp_ntz"}
        spec = TableSpec("event_log", schema, stamp="filed_at", day="event_day")
        self.table = Table(spark, spec, path).create()

    def append(self, events: DataFrame, batch_id: int) -> None:
        """Append events, which must have the log's columns plus `time_stamp` and `kafka_ts`."""
        if batch_id and batch_id % COMPACTION_INTERVAL == 0:
            compact(
                self.table,
                TARGET_FILE_BYTES,
                order="slot",
                fold=lambda df: df.distinct(),
            )
        event_ts = F.col("time_stamp")
        delay = seconds_since(event_ts, F.col("kafka_ts"))
        valid_ts = F.when(
            delay.between(-_MAX_EVENT_DELAY_SECONDS, _MAX_EVENT_DELAY_SECONDS), event_ts
        )
        partition_ts = from_epoch_seconds(valid_ts)
        extra_cols = {
            "slot": to_time_slot(),
            "batch_id": F.lit(batch_id),
            "filed_at": partition_ts,
        }
        self.table.append(
            events.withColumns(extra_cols).select(*self.table.spec.columns).distinct()
        )

    def during(self, slot_ranges: Sequence[Range]) -> DataFrame:
        """Read the events in the given slot ranges, using partition pruning and data skipping."""

        def should_scan_day(day: date | None) -> bool:
            return day is None or any(
                low // _SLOTS_PER_DAY
                <= (day - EPOCH.date()).days
                <= high // _SLOTS_PER_DAY
                for low, high in slot_ranges
            )

        return self.table.scan(should_scan_day).filter(within("slot", slot_ranges))
