import os
import shutil
import time
from functools import partial

import pytest
from clickstar.sources import snapshot
from clickstar.sources.topic import MessageFiles
from clickstar.streaming.aggregates import (
    DeviceProfiles,
    FlowWindows,
    HourlyStoreViews,
    TopProducts,
)
from clickstar.streaming.feeds import Feed, consume, find_consumed_chunks
from clickstar.streaming.job import StreamJob
from clickstar.streaming.journeys import CartMatches, DeviceSessions
from clickstar.streaming.live_table import MergeOnReadTable
from tests.support import assert_rows, frame, make_message_rows, publish


class BatchRecorder(StreamJob):
    """Record the offsets in each micro-batch and the IDs of the query runs that processed them."""

    def __init__(self, folder):
        super().__init__(str(folder / "checkpoint"))
        self.batches, self.runs = [], set()

    def write(self, batch_df, batch_id):
        self.batches.append(sorted(row.kafka_offset for row in batch_df.collect()))
        self.runs.add(
            batch_df.sparkSession.sparkContext.getLocalProperty("spark.jobGroup.id")
        )


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that publishes a micro-batch of synthetic events and runs a job to consume it."""
    published_payloads = []

    def publish_and_consume(job, *payloads):
        topic_dir = publish(
            tmp_path / "topic",
            make_message_rows(payloads, first_offset=len(published_payloads)),
        )
        published_payloads.extend(payloads)
        consume(spark, MessageFiles(topic_dir), job, trigger_seconds=None)

    return publish_and_consume


def make_event(event_id, timestamp, collection="product_view"):
    common_fields = {"device_id": "d", "product_id": "p"}
    return {
        "id": event_id,
        "time_stamp": timestamp,
        "collection": collection,
        **common_fields,
    }


def test_late_event_merges_two_sessions(spark, tmp_path, feed):
    job = DeviceSessions(spark, str(tmp_path / "job"))
    feed(
        job,
        make_event("a", 0),
        make_event("a", 3_600, "cart_add"),
        make_event("far", 90_000),
    )
    assert job.table.read().count() == 3
    feed(job, make_event("b", 1_800))
    assert_rows(job.table.read(), [("d", 0, 3_600, 2, 1), ("d", 90_000, 90_000, 1, 0)])
    feed(
        job,
        make_event("a", 5_000, "cart_add"),
        make_event("b", -9, "cart_add"),
        make_event("c", 10),
    )
    assert_rows(job.table.read(), [("d", -9, 5_000, 3, 2), ("d", 90_000, 90_000, 1, 0)])


@pytest.mark.parametrize(
    "midnight", [86_400, 1_740_787_200], ids=["wrong clock", "recent"]
)
def test_late_arriving_view_matches_existing_cart_add(spark, tmp_path, feed, midnight):
    job = CartMatches(spark, str(tmp_path / "job"))
    feed(
        job,
        make_event("cart", midnight, "cart_add"),
        make_event("too early", midnight - 1_801),
    )
    assert_rows(job.table.read(), [(None, None)], "view_id", "seconds_to_cart")
    feed(
        job,
        *(make_event(event_id, midnight - 1_800) for event_id in "zy"),
        make_event("too late", midnight + 1),
    )
    assert_rows(job.table.read(), [("y", 1_800)], "view_id", "seconds_to_cart")


def test_single_query_drains_backlog_in_offset_order(spark, tmp_path):
    source = MessageFiles(
        publish(tmp_path / "topic", make_message_rows([None] * 19)[::-1]), 2
    )
    consume(spark, source, job := BatchRecorder(tmp_path), trigger_seconds=None)
    assert job.batches == [*([n, n + 1] for n in range(0, 18, 2)), [18]]
    assert len(job.runs) == 1
    assert not list(tmp_path.rglob("*.done"))
    assert len(find_consumed_chunks(spark, str(tmp_path))) == 1


def test_redelivered_messages_and_backdated_files_are_processed_once(spark, tmp_path):
    source = MessageFiles(
        publish(tmp_path / "topic", make_message_rows([None, None])), 1
    )
    job = BatchRecorder(tmp_path)
    job.catch_up(next(Feed(spark, job).poll(source).shares()))
    assert find_consumed_chunks(spark, str(tmp_path)) == []
    Feed(spark, job).take_in(source.read(spark), source.batch_size)
    publish(tmp_path / "topic", make_message_rows([None], first_offset=2))
    os.utime(tmp_path / "topic" / "1.parquet", (1, 1))
    consume(spark, source, job, trigger_seconds=None)
    assert job.batches == [[0], [1], [2]]


def test_merge_on_read_compaction_keeps_batch_retries_idempotent(spark, tmp_path):
    key_columns = {"name": "string"}
    value_columns = {"count": "bigint"}
    table = MergeOnReadTable(
        spark, str(tmp_path), key_columns, value_columns, compact_every=2
    )
    make_df = partial(frame, spark, {**key_columns, **value_columns})
    table.upsert(make_df([("a", 1), ("b", 1), (None, 1)]), 0)
    table.upsert(make_df([("a", 2)]), 1, remove=make_df([("b", 0)]))
    for _ in range(2):
        table.upsert(table.plus(make_df([(None, 5), ("c", 5)]), 2), 2)
    assert_rows(table.read(), [("a", 2), (None, 6), ("c", 5)])
    assert table.changes.read().count() == 5
