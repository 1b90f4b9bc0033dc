"""Check that small star schema loads stay cheap as batches accumulate, using synthetic events."""

from pathlib import Path

import pytest

from clickstar.operators.ranges import within
from clickstar.plans.compaction import compact
from clickstar.schemas import DIM_STORE, FACT
from clickstar.sources.files import Folder
from clickstar.sources.tables import find_obsolete_paths
from tests.support import NOON, assert_rows, populate_table, frame, messages


def test_key_lookup_reads_few_files_after_many_appends_and_survives_compaction(
    spark, warehouse
):
    rows = [(key, f"store {key}") for key in range(16)]
    table = warehouse.table(DIM_STORE)
    for row in rows:
        populate_table(table, [row]).keys()
    assert len(table.keys().inputFiles()) <= 4
    assert_rows(table.keys(), rows)

    compact(warehouse.table(DIM_STORE))
    for path in find_obsolete_paths(spark, table.path):
        Path(path).unlink()
    assert_rows(table.keys(), rows)


def test_keys_include_rows_published_by_interrupted_append(warehouse, monkeypatch):
    table = warehouse.table(FACT)
    original_rename = Folder.rename
    assert table.keys().isEmpty()

    def rename_then_fail(folder, src, dst):
        original_rename(folder, src, dst)
        raise InterruptedError

    monkeypatch.setattr(Folder, "rename", rename_then_fail)
    with pytest.raises(InterruptedError):
        populate_table(
            table, [{"view_id": "dated", "ingested_at": NOON}, {"view_id": "undated"}]
        )
    assert_rows(table.keys(), [("dated",)])


def test_id_range_filter_treats_special_characters_literally(spark):
    ids = ["", "it's", "back\\slash", "${env:HOME}", "ünï"]
    df = frame(spark, {"id": "string"}, zip([*ids, "other", None]))
    assert_rows(df.filter(within("id", zip(ids, ids))), zip(ids))
    assert df.filter(within("id", [])).isEmpty()
