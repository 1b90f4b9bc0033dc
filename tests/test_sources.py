import json
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clickstar.schemas import DIM_PRODUCT, DIM_STORE, RAW
from clickstar.sources.jdbc import range_predicates
from clickstar.sources.scratch import delete_scratch, scratch_path
from clickstar.sources.tables import Table, find_obsolete_paths
from clickstar.sources.topic import KafkaTopic, MessageFiles, from_kafka_records
from clickstar.sources.warehouse import Warehouse
from tests.support import (
    NOON,
    assert_rows,
    populate_table,
    frame,
    get_physical_plan,
    publish,
    write_snapshot,
)

DAY = timedelta(days=1)


def list_data_files(directory):
    return set(Path(directory).rglob("*.parquet"))


def test_create_is_idempotent_and_rejects_schema_mismatch(spark, warehouse):
    table = populate_table(warehouse.table(DIM_STORE), [(1, "a")])
    assert_rows(table.create().read(), [(1, "a")])
    with pytest.raises(ValueError, match="not a dim_product table"):
        Table(spark, DIM_PRODUCT, table.path).create()


def test_empty_append_writes_no_data_files(warehouse):
    table = populate_table(warehouse.table(DIM_STORE), [])
    assert table.read().count() == 0
    assert not list_data_files(table.path)


def test_time_filters_prune_partitions(warehouse):
    rows = [(1, "", NOON - DAY), (2, "", NOON), (3, "", NOON + DAY), (4, "", None)]
    table = populate_table(warehouse.table(RAW), rows)
    for filtered_df, expected_ids, expected_file_count in (
        (table.after(NOON), [3], 2),
        (table.before(NOON), [1], 2),
        (table.since(NOON + DAY), [3, 4], 2),
        (table.after(NOON + 2 * DAY), [], 0),
    ):
        assert_rows(filtered_df, zip(expected_ids), "id")
        assert len(filtered_df.inputFiles()) == expected_file_count


def test_replace_preserves_other_rows_existing_readers_and_old_files(spark, warehouse):
    table = populate_table(
        warehouse.table(RAW), [(day, "", NOON + day * DAY) for day in range(3)]
    )
    original_df = table.read()
    old_files = table.files(lambda day: day <= (NOON + DAY).date())
    populate_table(table, [(11, "", NOON)])
    table.replace(frame(spark, RAW.columns, [(10, "", NOON)]), old_files)
    populate_table(table, [(12, "", NOON + DAY)])

    assert_rows(warehouse.read(RAW), zip([10, 11, 12, 2]), "id")
    assert_rows(original_df, zip([0, 1, 2]), "id")
    Path(table.path, "version=2-unfinished", "transfer_day=2025-03-03").mkdir(
        parents=True
    )
    assert find_obsolete_paths(spark, warehouse.root) == [
        f"{table.path}/{file.name}" for file in old_files
    ]
    with pytest.raises(ValueError, match="replaced already"):
        table.replace(original_df, old_files)


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="holds no raw_product_view"):
        Warehouse(spark, str(tmp_path)).table(RAW).after(NOON)


def test_failed_replace_leaves_table_unchanged(warehouse):
    table = populate_table(warehouse.table(DIM_STORE), [(1, "a")])
    with pytest.raises(Exception, match="broken on purpose"):
        table.replace(
            table.read().withColumn("store_id", F.raise_error("broken on purpose"))
        )
    assert_rows(table.read(), [(1, "a")])
    table.replace(table.read().withColumn("store_id", F.lit("b")))
    assert_rows(table.read(), [(1, "b")])


def test_clone_does_not_modify_source_snapshot(spark, tmp_path):
    snapshot_dir = write_snapshot(tmp_path / "snapshot", dim_store=[(1, "a")])
    original_contents = {
        path: path.read_bytes() for path in list_data_files(snapshot_dir)
    }
    clone = (
        Warehouse(spark, str(tmp_path / "clone"), snapshot_dir)
        .table(DIM_STORE)
        .create()
    )
    assert_rows(populate_table(clone, [(2, "b")]).read(), [(1, "a"), (2, "b")])
    with pytest.raises(ValueError, match="cannot be replaced"):
        clone.replace(clone.read())
    with pytest.raises(ValueError, match="read-only"):
        populate_table(
            Warehouse(spark, None, snapshot_dir).table(DIM_STORE), [(3, "c")]
        )
    assert {
        path: path.read_bytes() for path in list_data_files(snapshot_dir)
    } == original_contents


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    first_path = scratch_path(spark, "work")
    second_path = scratch_path(spark, "work")
    assert first_path.startswith(f"{shared_dir}/") and first_path != second_path


def test_delete_scratch_rejects_paths_outside_own_scratch_dir(spark, tmp_path):
    (tmp_path / "kept").touch()
    for path in (f"{tmp_path}/kept", f"{scratch_path(spark, 'work')}/../../other"):
        with pytest.raises(ValueError, match="scratch space"):
            delete_scratch(spark, [path])
    assert (tmp_path / "kept").exists()


def test_shared_dir_is_optional_only_in_local_mode(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("clickstar.sources.scratch.SETTING", "spark.never.set")
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    table = Warehouse(spark, scratch_path(spark, "work")).table(RAW).create()
    assert table.path.startswith(f"file://{tmp_path}/")
    assert_rows(populate_table(table, [(1, "", NOON)]).read(), [(1, "", NOON)])

    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="all executors share"):
        scratch_path(spark, "work")


def test_message_files_resume_from_offsets(spark, tmp_path):
    rows = [(0, 2**40, NOON), (0, 2**40 + 1, NOON), (1, 0, NOON)]
    unread_df = MessageFiles(publish(tmp_path / "topic", rows)).read(
        spark, {0: 2**40 + 1, 5: 9}
    )
    assert_rows(unread_df, rows[1:], "kafka_partition", "kafka_offset", "kafka_ts")
    pushed_filters = get_physical_plan(unread_df).partition("PushedFilters")[2]
    assert f"GreaterThanOrEqual(kafka_offset,{2**40 + 1})" in pushed_filters


def test_kafka_options():
    # Dummy credentials containing characters that must be escaped.
    topic = KafkaTopic("broker:9092", username="loader", password='p"w\\', partitions=2)
    options = topic.options({1: 40})
    assert options["kafka.sasl.jaas.config"].endswith(
        r'username="loader" password="p\"w\\";'
    )
    assert options["failOnDataLoss"] == "true"
    assert json.loads(options["startingOffsets"]) == {
        "product_view": {"0": -2, "1": 40}
    }
    assert topic.options()["startingOffsets"] == "earliest"
    assert "password" not in repr(topic)
    assert "kafka.security.protocol" not in KafkaTopic("broker:9092").options()
    with pytest.raises(ValueError, match="both"):
        KafkaTopic("broker:9092", username="loader")


def test_kafka_records_convert_to_messages_with_utc_timestamps(spark):
    records_df = spark.sql(
        "SELECT 3 AS partition, 9L AS offset, TIMESTAMP '2025-03-01 12:00:00Z' AS timestamp,"
        " binary('k') AS key, binary('v') AS value"
    )
    assert_rows(from_kafka_records(records_df), [(3, 9, NOON, "k", b"v")])


@pytest.mark.parametrize(
    "data_type, values",
    [
        ("bigint", [1, 2, 3]),
        ("bigint", [7]),
        ("timestamp_ntz", [NOON + day * DAY for day in range(9)]),
    ],
)
def test_jdbc_range_predicates_match_each_row_exactly_once(spark, data_type, values):
    df = frame(spark, {"split": data_type}, zip([*values, None]))
    predicates = range_predicates("split", values[0], values[-1], parts=4)
    match_count = sum(
        F.when(F.expr(predicate), 1).otherwise(0) for predicate in predicates
    )
    assert_rows(df.select(match_count), [(1,)] * (len(values) + 1))
