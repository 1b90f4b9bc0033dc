"""Land every JSON message in the raw table exactly once, regardless of its schema."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.events.parsing import json_messages
from clickstar.functions.times import ntz_literal, utc_now
from clickstar.monitoring.topic import get_committed_offsets
from clickstar.operators.joins import anti_join
from clickstar.operators.ranges import any_of
from clickstar.schemas import MESSAGE_KEY
from clickstar.sources.literals import literal_rows
from clickstar.sources.tables import Table
from clickstar.sources.topic import MessageSource, lookup_by_partition

logger = logging.getLogger(__name__)

TRANSFER_GROUP = "raw-transfer"
HOURLY_ROW_LIMIT = 1_000

_READ_ORDER = ("kafka_offset", "kafka_partition")
# Maximum number of messages scanned per iteration when finding a capped run's end offset.
_MAX_STEP_SIZE = 100_000


class OffsetRange(NamedTuple):
    """A batch's inclusive offset range in one partition, with its earliest Kafka timestamp."""

    partition: int
    first: int
    last: int
    earliest: datetime


def get_offset_ranges(messages: DataFrame) -> list[OffsetRange]:
    """Return the offset range of each non-empty Kafka partition."""
    ranges_df = messages.groupBy("kafka_partition").agg(
        F.min("kafka_offset"), F.max("kafka_offset"), F.min("kafka_ts")
    )
    return sorted(OffsetRange(*row) for row in ranges_df.collect())


class RawWriter:
    """Appends to a raw table, assigning ids that are unique across the table and its archive.

    Creating a writer fences off earlier writers, which fail on their next append.
    """

    def __init__(self, raw: Table, archive: Table):
        self.raw = raw.create().claim()
        self.archive = archive.create()
        existing_ids = raw.read().select("id").union(archive.read().select("id"))
        self._next_id = (existing_ids.agg(F.max("id")).first()[0] or 0) + 1

    def land(
        self, messages: DataFrame, ranges: Sequence[OffsetRange], run_number: int
    ) -> int:
        """Append the JSON messages in `ranges` that have not landed yet, and return their count."""
        count = 0
        if ranges:
            partition, offset = map(F.col, MESSAGE_KEY)
            in_range = any_of(
                [
                    (partition == r.partition) & offset.between(r.first, r.last)
                    for r in ranges
                ]
            )
            new_messages = messages.filter(in_range)
            landed = self._landed_since(min(r.earliest for r in ranges)).filter(
                in_range
            )
            if not landed.isEmpty():
                new_messages = anti_join(new_messages, landed, MESSAGE_KEY)
            metadata_columns = {
                "id": offset + lookup_by_partition(self._reserve_ids(ranges)),
                "transferred_at": F.col("kafka_ts"),
                "run_number": F.lit(run_number),
            }
            count = self.raw.append(
                json_messages(new_messages).withColumns(metadata_columns)
            )
        logger.info(
            "Run %d landed %d messages in %s", run_number, count, self.raw.spec.name
        )
        return count

    def _landed_since(self, start_time: datetime) -> DataFrame:
        raw_df, archive_df = (
            table.since(start_time) for table in (self.raw, self.archive)
        )
        return raw_df.select(*MESSAGE_KEY).union(archive_df.select(*MESSAGE_KEY))

    def _reserve_ids(self, ranges: Sequence[OffsetRange]) -> dict[int, int]:
        """Reserve an id block per range without a shuffle, and return the offset-to-id deltas."""
        id_deltas = {}
        for offset_range in ranges:
            id_deltas[offset_range.partition] = self._next_id - offset_range.first
            self._next_id += offset_range.last - offset_range.first + 1
        return id_deltas


def transfer(
    source: MessageSource,
    writer: RawWriter,
    commits: Table,
    cap: int | None = None,
    run_number: int = 0,
    group: str = TRANSFER_GROUP,
) -> int:
    """Land the unread messages for `group`, commit its offsets and return the landed row count.

    Offsets are committed after the rows are written. After a crash in between, the next run
    rereads the same messages and the writer deduplicates them.

    Args:
        cap: Maximum number of rows to land, lowest offsets first. Skipped messages do not count.
    """
    if cap is not None and cap < 1:
        raise ValueError("The cap must be at least 1")
    committed = get_committed_offsets(
        commits.create().read().filter(F.col("consumer_group") == group)
    )
    start_offsets = dict(committed.select("kafka_partition", "next_offset").collect())
    unread = source.read(commits.spark, start_offsets)
    if cap is not None:
        unread = _limit_messages(unread, cap)

    # A live topic grows between reads, so pin this run's end offsets before writing.
    ranges = get_offset_ranges(unread)
    count = writer.land(unread, ranges, run_number)
    if ranges:
        _commit_offsets(commits, group, ranges)
    return count


def _limit_messages(messages: DataFrame, cap: int) -> DataFrame:
    """Return the messages through the `cap`-th JSON message, which form a prefix of each partition.

    Each iteration finds the next batch of offsets without reading payloads, then parses only those.
    """

    def get_head_count_and_end(df: DataFrame, limit: int) -> tuple[int, Sequence[int]]:
        head = df.select(*_READ_ORDER).orderBy(*_READ_ORDER).limit(limit)
        return head.agg(F.count("*"), F.max(F.struct(*_READ_ORDER))).first()

    remaining = messages
    while True:
        step_size = min(2 * cap + 100, _MAX_STEP_SIZE)
        scanned_count, end = get_head_count_and_end(remaining, step_size)
        if not scanned_count:
            return messages
        json_count, json_end = get_head_count_and_end(
            json_messages(remaining.filter(_at_or_before_position(*end))),
            min(cap, step_size),
        )
        if json_count == cap:
            return messages.filter(_at_or_before_position(*json_end))
        remaining = messages.filter(~_at_or_before_position(*end))
        cap = cap - json_count


def _at_or_before_position(last_offset: int, last_partition: int) -> Column:
    offset, partition = map(F.col, _READ_ORDER)
    return (offset < last_offset) | (
        (offset == last_offset) & (partition <= last_partition)
    )


def _commit_offsets(commits: Table, group: str, ranges: Sequence[OffsetRange]) -> None:
    offsets_df = literal_rows(
        commits.spark,
        ((number, r.partition, r.last + 1) for number, r in enumerate(ranges, start=1)),
        dict.fromkeys(("number", "kafka_partition", "next_offset"), "bigint"),
    )
    metadata_columns = {
        "commit_id": F.col("number") + commits.greatest_key(),
        "consumer_group": F.lit(group),
        "committed_at": ntz_literal(utc_now()),
    }
    commits.append(offsets_df.withColumns(metadata_columns))
