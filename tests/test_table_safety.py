"""Test table consistency under interrupted runs, concurrent writers and rewrites."""

import shutil
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from clickstar.plans.compaction import CompactionError, compact
from clickstar.plans.export import export_star
from clickstar.schemas import (
    DIM_STORE,
    FACT,
    RAW,
)
from clickstar.session import run_concurrently
from clickstar.sources.fencing import Superseded
from clickstar.sources.files import Folder
from clickstar.sources.tables import Table, find_obsolete_paths
from tests.support import NOON, assert_rows, populate_table, frame, publish

DAY = timedelta(days=1)


def test_new_claim_fences_writer_mid_commit(warehouse, monkeypatch):
    table = warehouse.table(RAW).claim()
    original_rename = Folder.rename
    observed_counts = []

    def rename_then_fence(folder, src, dst):
        original_rename(folder, src, dst)
        if dst.endswith(".parquet"):
            observed_counts.append(warehouse.table(RAW).claim().read().count())

    monkeypatch.setattr(Folder, "rename", rename_then_fence)
    with pytest.raises(Superseded):
        populate_table(table, [(day, "", NOON + day * DAY) for day in range(3)])
    assert observed_counts == [table.read().count()] == [1]


def test_only_latest_concurrent_rewrite_commits(spark, warehouse):
    table = populate_table(warehouse.table(DIM_STORE), [(1, "a")])
    earlier_df, later_df = (
        frame(spark, DIM_STORE.columns, [(1, name)]) for name in ("earlier", "later")
    )
    with pytest.raises(Superseded):
        table.replace(earlier_df, verify=lambda written_df: table.replace(later_df))
    assert_rows(table.read(), [(1, "later")])
    assert len(find_obsolete_paths(spark, table.path)) == 2


def test_compaction_preserves_rows_and_is_idempotent(warehouse):
    raw = warehouse.table(RAW)
    batches = [
        [(run % 2, "", NOON - DAY), (run, None, NOON), (run, "", None)]
        for run in range(3)
    ]
    for batch in batches:
        populate_table(raw, batch)
    assert compact(raw, target_bytes=100) == 0
    assert [compact(raw), len(raw.files()), compact(raw)] == [9, 3, 0]
    assert_rows(raw.read(), sum(batches, []))


def test_dimension_compaction_preserves_concurrent_appends(spark, warehouse):
    table = warehouse.table(DIM_STORE)

    def append_rows():
        for key in range(12):
            populate_table(table, [(key, "s")])
            assert table.read().count() == key + 1

    def run_compaction():
        while table.read().count() < 12:
            compact(warehouse.table(DIM_STORE))

    run_concurrently(spark, {"append": append_rows, "merge": run_compaction})
    assert_rows(table.read(), zip(range(12)), "store_key")
    assert len(table.files()) < 12


def test_compaction_aborts_on_data_loss_and_leaves_table_unchanged(
    warehouse, monkeypatch
):
    table = populate_table(
        populate_table(warehouse.table(DIM_STORE), [(1, "a")]), [(2, "b")]
    )
    original_replace = table.replace

    def replace_with_data_loss(df, *args, **kwargs):
        return original_replace(df.filter(F.col("store_key") == 1), *args, **kwargs)

    monkeypatch.setattr(table, "replace", replace_with_data_loss)
    with pytest.raises(CompactionError):
        compact(table)
    assert_rows(table.read(), [(1, "a"), (2, "b")])


def test_export_rewrites_only_partitions_with_new_facts(tmp_path, warehouse):
    timestamps = [NOON, NOON - DAY, None, datetime(1, 1, 1)]
    populate_table(
        warehouse.table(FACT), [{"event_ts": timestamp} for timestamp in timestamps]
    )
    initial_files = set(export_star(warehouse, str(tmp_path / "flat")).files())
    populate_table(warehouse.table(FACT), [{"event_ts": NOON - DAY}, {}])
    updated_files, rerun_files = (
        set(export_star(warehouse, f"{tmp_path}/flat").files()) for _ in range(2)
    )

    assert {file.day for file in initial_files ^ updated_files} == {
        (NOON - DAY).date(),
        None,
    }
    assert rerun_files == updated_files
    export = export_star(warehouse, str(tmp_path / "flat"))
    assert_rows(export.read(), zip([*timestamps, NOON - DAY, None]), "event_ts")
