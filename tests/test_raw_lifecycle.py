from datetime import datetime, timedelta

import pytest

from clickstar.events.parsing import json_messages
from clickstar.plans.raw_landing import RawWriter, transfer
from clickstar.plans.retention import Archival, ArchivalError
from clickstar.plans.storage import stored_rows
from clickstar.schemas import CONSUMER_COMMITS, RAW, RAW_ARCHIVE
from clickstar.sources import snapshot
from clickstar.sources.fencing import Superseded
from clickstar.sources.tables import find_obsolete_paths
from clickstar.sources.topic import MessageFiles
from tests.support import (
    NOON,
    assert_rows,
    to_multiset,
    populate_table,
    make_message_rows,
    publish,
)

CUTOFF = NOON - timedelta(days=30)


@pytest.fixture
def raw(warehouse):
    return warehouse.table(RAW)


@pytest.fixture
def archive(warehouse):
    return warehouse.table(RAW_ARCHIVE)


@pytest.fixture
def commits(warehouse):
    return warehouse.table(CONSUMER_COMMITS)


@pytest.fixture
def topic(tmp_path):
    # Synthetic payloads; "junk" is intentionally invalid JSON.
    rows = make_message_rows(["junk", "1", "2", "junk"]) + make_message_rows(
        ["3", "3"], 1, partition=1
    )
    return MessageFiles(publish(tmp_path / "topic", rows))


def test_capped_runs_resume_and_skip_invalid_json(topic, raw, archive, commits):
    populate_table(archive, [(70, "0", CUTOFF, NOON)])
    landed_counts = [
        transfer(topic, RawWriter(raw, archive), commits, cap=3, run_number=run)
        for run in range(3)
    ]
    assert landed_counts == [3, 1, 0]
    assert_rows(
        raw.scan(), [(0, "1"), (0, "3"), (0, "2"), (1, "3")], "run_number", "raw_data"
    )
    assert (
        len({row_id for (row_id,) in to_multiset(raw.read(), "id") if row_id > 70}) == 4
    )
    expected_offsets = [(0, 3), (1, 2), (0, 4), (1, 3)]
    assert_rows(commits.read(), expected_offsets, "kafka_partition", "next_offset")


def test_capped_run_does_not_parse_entire_backlog(
    tmp_path, raw, archive, commits, monkeypatch
):
    parsed_counts = []

    def count_and_parse(messages_df):
        parsed_counts.append(messages_df.count())
        return json_messages(messages_df)

    monkeypatch.setattr("clickstar.plans.raw_landing.json_messages", count_and_parse)
    rows = make_message_rows(["junk"] * 150 + ["1"] * 9_000)
    backlog = MessageFiles(publish(tmp_path / "topic", rows))
    assert transfer(backlog, RawWriter(raw, archive), commits, cap=10) == 10
    assert_rows(raw.scan(), zip(range(150, 160)), "kafka_offset")
    assert sum(parsed_counts) < 500


def test_older_concurrent_writer_is_fenced(warehouse, topic, commits):
    older_writer, newer_writer = (
        RawWriter(*map(warehouse.table, (RAW, RAW_ARCHIVE))) for _ in range(2)
    )
    assert transfer(topic, newer_writer, commits, cap=2) == 2
    with pytest.raises(Superseded):
        transfer(topic, older_writer, commits)
    assert (
        transfer(topic, RawWriter(*map(warehouse.table, (RAW, RAW_ARCHIVE))), commits)
        == 2
    )
    assert len(to_multiset(warehouse.read(RAW), "id")) == 4


def test_crash_before_offset_commit_does_not_create_duplicates(
    topic, raw, archive, commits, monkeypatch
):
    def fail_commit(df):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(commits, "append", fail_commit)
        transfer(topic, RawWriter(raw, archive), commits, cap=2)
    # The retry also deduplicates against rows archived since the crash.
    assert Archival(raw, archive, NOON + timedelta(days=31)).run() == 2
    assert transfer(topic, RawWriter(raw, archive), commits) == 2
    assert not to_multiset(raw.read(), "id") & to_multiset(archive.read(), "id")


def test_archival_uses_exclusive_cutoff_and_resumes_after_interruption(
    warehouse, raw, archive
):
    before_cutoff = CUTOFF - timedelta(microseconds=1)
    timestamps = [datetime(1, 1, 1), before_cutoff, CUTOFF, NOON, None]
    populate_table(
        raw, [(row_id, "{}", timestamp) for row_id, timestamp in enumerate(timestamps)]
    )
    archival = Archival(raw, archive, NOON)

    with pytest.raises(ArchivalError, match="not archived"):
        archival.purge()
    assert archival.copy() == 2
    with pytest.raises(ArchivalError, match="2 expired rows remain"):
        archival.verify()

    assert [archival.run(), archival.run()] == [0, 0]
    assert_rows(raw.read(), zip([2, 3, 4]), "id")
    assert_rows(archive.read(), [(0, NOON), (1, NOON)], "id", "archived_at")
    obsolete_paths = archival.reclaim()
    assert len(obsolete_paths) == 2 and obsolete_paths == find_obsolete_paths(
        warehouse.spark, warehouse.root
    )


def test_reclaim_deletes_obsolete_files_in_scratch_warehouse(spark):
    raw, archive = map(
        snapshot.empty_warehouse(spark).create().table, (RAW, RAW_ARCHIVE)
    )
    populate_table(raw, [(1, "{}", CUTOFF - timedelta(hours=1)), (2, "{}", CUTOFF)])
    archival = Archival(raw, archive, NOON)
    with pytest.raises(ArchivalError, match="still hold expired rows"):
        archival.reclaim()
    archival.run()
    assert stored_rows(raw).count() == 3
    assert archival.reclaim() == find_obsolete_paths(spark, raw.path) == []
    assert to_multiset(stored_rows(raw)) == to_multiset(raw.read())


def test_late_row_in_purged_partition_is_retained_until_archived(raw, archive):
    expired_ts = CUTOFF - timedelta(days=5)
    archival = Archival(populate_table(raw, [(1, "{}", expired_ts)]), archive, NOON)
    archival.run()
    assert populate_table(raw, [(2, "{}", expired_ts)]).read().count() == 1
    assert archival.run() == 1
    assert (raw.read().count(), archive.read().count()) == (0, 2)
