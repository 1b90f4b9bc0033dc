"""End-to-end tests of daily warehouse operations through the CLI."""

import json
import shlex
from pathlib import Path

import pytest

from clickstar.analytics.summaries import TRAFFIC_CUBE
from clickstar.catalog import get_all_queries
from clickstar.cli import main
from clickstar.sources.warehouse import Warehouse
from tests.support import NOON, assert_rows, make_message_rows, publish, write_snapshot

# Synthetic payloads: one valid event, one with a type mismatch and one corrupt record.
PAYLOADS = [
    {"id": "a", "ip": "1", "store_id": "7", "product_id": "p", "local_time": str(NOON)},
    {"id": "b", "time_stamp": "noon"},
    "junk",
]


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(command, exit_code=0):
        argv = shlex.split(command.format(tmp=tmp_path))
        if argv[0] not in ("query", "live", "live-table", "retired"):
            argv += ["--warehouse", f"{tmp_path}/warehouse"]
        assert main(argv) == exit_code
        captured = capsys.readouterr()
        lines = captured.out.splitlines()
        return (
            captured.err
            if exit_code
            else [json.loads(x) if x[:1] == "{" else x for x in lines]
        )

    publish(tmp_path / "topic", make_message_rows(PAYLOADS))
    return run_command


def test_stream_check_and_report(spark, run, tmp_path):
    run("stream --messages {tmp}/topic --checkpoints {tmp}/checkpoints --catch-up")
    [report] = run("load --messages {tmp}/topic")
    assert report["bad_records"] == 2 and not any(report["rows_added"].values())

    assert len(run("quality --as-of 2025-03-01T13:05+01:00 --fail")) == 12
    assert run("flow --as-of 2025-03-01T12:05 --fail")[0]["ingest_lag_minutes"] == 5
    assert "lag limit broken" in run(
        "flow --as-of 2025-03-01T12:05 --max-lag-minutes 4 --fail", 1
    )
    [stats] = run(
        "freshness --as-of 2025-03-01T12:05 --tables --also {tmp}/topic kafka_ts --fail"
    )
    assert stats["recent_rows"] == 3
    (tmp_path / "checks.json").write_text(
        json.dumps(
            [{"name": "stores", "sql": "SELECT count(*) FROM dim_store", "expected": 1}]
        )
    )
    assert "check_name=stores, actual=1.0" in run(
        "quality --checks {tmp}/checks.json --fail", 1
    )

    run("summarize")
    assert run("replay-letters")[0]["rows_added"]["fact_product_view"] == 1
    assert run("compact --tables fact_product_view") == [{"fact_product_view": 2}]
    assert all(row["passed"] for row in run("constraints"))
    run("summarize")
    cube_df = Warehouse(spark, f"{tmp_path}/warehouse").read(TRAFFIC_CUBE)
    assert_rows(cube_df.filter("rolled_up = 15"), [(2, 1)], "views", "visitors")
    run("query views_by_country_device --tables {tmp}/warehouse --output {tmp}/report")
    assert spark.read.parquet(f"{tmp_path}/report").first()["views"] == 2
    assert run("sql 'SELECT min(view_id) AS id FROM fact_product_view'") == [
        {"id": "a"}
    ]
    assert (
        run("sql 'SELECT repeat(7, 50) AS long FROM range(30)'")
        == [{"long": "7" * 50}] * 30
    )
    run("export --to {tmp}/flat")
    assert spark.read.parquet(f"{tmp_path}/flat").count() == 2
    assert len(run("retired {tmp}/checkpoints")) == 1
    for view in spark.catalog.listTables():
        spark.catalog.dropTempView(view.name)


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in get_all_queries() if f"`{name}`" not in docs] == []


def test_query_accepts_custom_date_range(spark, run, tmp_path):
    write_snapshot(tmp_path / "export")
    date_args = "--time start=2030-01-01 --time end=2030-01-03"
    run(
        "query volume_anomalies --tables {tmp}/export --output {tmp}/hours " + date_args
    )
    assert spark.read.parquet(f"{tmp_path}/hours").count() == 48


def test_live_table(spark, run, tmp_path):
    run("live flow-windows --folder {tmp}/flow --messages {tmp}/topic --catch-up")
    run("live-table flow-windows --folder {tmp}/flow --output {tmp}/windows")
    windows_df = spark.read.parquet(f"{tmp_path}/windows")
    assert_rows(windows_df, [(1, 2), (1, 2)], "valid_records", "bad_records")


def test_bootstrap_land_and_archive(run, tmp_path):
    write_snapshot(
        tmp_path / "export", consumer_commits=[(1, "raw-transfer", 0, 1, NOON)]
    )
    assert run("bootstrap --from-snapshot {tmp}/export")[0]["consumer_commits"] == 1
    assert run("land --messages {tmp}/topic --cap 5") == [{"landed": 1}]
    run(
        "land-stream --messages {tmp}/topic --checkpoints {tmp}/saved --catch-up --batch-size 2"
    )
    assert "table_name=fact_product_view" in run(
        "freshness --as-of 2025-03-01T12:05 --fail", 1
    )

    [report] = run("archive --as-of 2025-04-01")
    retired = run("retired {tmp}/warehouse")
    assert report == {
        "archived": 2,
        "archived_last_hour": 2,
        "awaiting_removal": retired,
    }
    assert len(retired) == 2 and all(
        "/transfer_day=2025-03-01/" in path for path in retired
    )
    assert run("backfill")[0]["rows_added"]["fact_product_view"] == 1
