"""Helpers for building small test inputs and comparing results. All test data is synthetic."""

import json
import uuid
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from clickstar.schemas import (
    CLIENT_REQUESTS,
    CONSUMER_COMMITS,
    MESSAGE_COLUMNS,
    WAREHOUSE_TABLES,
    to_ddl,
)

NOON = datetime(2025, 3, 1, 12)
SNAPSHOT_COLUMNS = {
    "product_view_messages": MESSAGE_COLUMNS,
    **{
        spec.name: spec.columns
        for spec in (*WAREHOUSE_TABLES, CONSUMER_COMMITS, CLIENT_REQUESTS)
    },
}
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(columns, rows):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(spark, columns, rows):
    return spark.createDataFrame(make_arrow_table(columns, rows), to_ddl(columns))


def populate_table(table, rows):
    table.append(frame(table.spark, table.spec.columns, rows))
    return table


def make_message_rows(payloads, first_offset=0, partition=0):
    """Build message rows one second apart. Each payload is an event dict, str, bytes or None."""

    def encode_payload(payload):
        text = json.dumps(payload) if isinstance(payload, dict) else payload
        return text.encode() if isinstance(text, str) else text

    return [
        (
            partition,
            offset,
            NOON + timedelta(seconds=offset),
            None,
            encode_payload(payload),
        )
        for offset, payload in enumerate(payloads, start=first_offset)
    ]


def messages(spark, payloads, first_offset=0, partition=0):
    return frame(
        spark, MESSAGE_COLUMNS, make_message_rows(payloads, first_offset, partition)
    )


def publish(folder: Path, rows):
    """Write messages to a new Parquet file in a topic folder."""
    folder.mkdir(exist_ok=True)
    file_index = len(list(folder.iterdir()))
    pq.write_table(
        make_arrow_table(MESSAGE_COLUMNS, rows), folder / f"{file_index}.parquet"
    )
    return str(folder)


def write_snapshot(folder: Path, **rows_by_table):
    """Write every snapshot table to Parquet. Omitted tables are written with no rows."""
    folder.mkdir(exist_ok=True)
    for name, columns in SNAPSHOT_COLUMNS.items():
        table = make_arrow_table(columns, rows_by_table.get(name, []))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def connect_duckdb(folder):
    """Open an in-process DuckDB connection with a view for each snapshot table."""
    connection = duckdb.connect()
    for name in SNAPSHOT_COLUMNS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def to_multiset(rows, *columns):
    """Convert a DataFrame or Arrow table to a multiset of tuples, optionally selecting columns."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    records = table.select(columns or table.column_names).to_pylist()
    return Counter(
        tuple(
            repr(value) if isinstance(value, list) else value
            for value in record.values()
        )
        for record in records
    )


def assert_rows(rows, expected, *columns):
    assert to_multiset(rows, *columns) == Counter(expected)


def count_scanned_rows(spark, action):
    """Run `action` and return the total rows read by its file and cache scans."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def count_shuffled_rows(spark, action):
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def collect_stage_metrics(spark, action):
    """Run `action` and return the metrics for each of its Spark stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(30_000)
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # Ignore evicted stages: Spark evicts skipped stages first, and those read no rows.
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def get_physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()
