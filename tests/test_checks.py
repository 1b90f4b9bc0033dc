from datetime import timedelta

import pytest

from clickstar.monitoring.flow import flow_report, table_freshness
from clickstar.quality.checks import Check, CheckFailed, require_passed, run_checks
from clickstar.quality.constraints import validate_unique_keys
from clickstar.quality.suite import run_suite
from clickstar.schemas import DEAD_LETTERS, DIM_DEVICE, FACT, RAW
from tests.support import NOON, assert_rows, populate_table, frame

MINUTE = timedelta(minutes=1)


def make_valid_fact(view_id, **overrides):
    keys = dict.fromkeys(["date_key", "product_key", "store_key", "device_key"], 1)
    timestamps = {"event_ts": NOON, "ingested_at": NOON}
    return {"view_id": view_id, "ip_address": "1", **keys, **timestamps, **overrides}


def get_failed_checks(report):
    return [row["check_name"] for row in report.collect() if not row["passed"]]


def test_comparison_operators(spark):
    cases = [
        ("5", "gt", 0, True),
        ("0", "gt", 0, False),
        ("-1", None, 0, False),
        ("0", "eq", 0, True),
        ("1", "eq", 0, False),
        ("2", "gte", 2, True),
        ("2", "lt", 2, False),
        ("2", "lte", 2, True),
        ("100", "gt", None, True),
        ("NULL", "between", None, True),
        ("NULL", "eq", 0, False),
        ("1", "ne", 0, False),
        ("7 WHERE false", "eq", 0, True),
    ]
    checks = [
        Check(str(i), f"SELECT {case[0]}", *case[1:3]) for i, case in enumerate(cases)
    ]
    results = [row["passed"] for row in run_checks(spark, checks, {}, NOON).collect()]
    assert results == [case[3] for case in cases]


def test_checks_accept_arbitrary_sql_and_leave_no_temp_views(spark):
    checks = [
        Check("ordered", "SELECT id, 'ignored' FROM numbers ORDER BY id DESC LIMIT 3;"),
        Check(
            "braces",
            "WITH t AS (FROM numbers) SELECT count_if(id RLIKE '1{2}') FROM t -- why",
        ),
        Check("clock", "SELECT hour(as_of) FROM run"),
    ]
    report = run_checks(spark, checks, {"numbers": spark.range(20)}, NOON)
    assert [row["actual"] for row in report.collect()] == [19, 1, 12]
    assert not spark.catalog.listTables()


def test_non_numeric_result_does_not_affect_other_checks(spark):
    values = ["as_of FROM run", "'text'", "array(1)", "'7'", "true"]
    report = run_checks(
        spark, [Check(value, f"SELECT {value}") for value in values], {}, NOON
    )
    assert [(row["actual"], row["passed"]) for row in report.collect()] == [
        (actual, True) for actual in (None, None, None, 7, 1)
    ]
    empty_report = run_checks(spark, [], {}, NOON)
    assert empty_report.columns == report.columns and empty_report.isEmpty()


def test_require_passed_raises_on_first_failed_check_in_list_order(spark):
    checks = [
        Check("z", "SELECT 1"),
        Check("y", "SELECT 3", "lt", 2),
        Check("x", "SELECT 0", "gt", 0),
    ]
    with pytest.raises(
        CheckFailed, match="check_name=y, actual=3.0, operator=lt, expected=2.0"
    ):
        require_passed(run_checks(spark, checks, {}, NOON))


def test_suite_passes_at_thresholds_and_fails_beyond_them(warehouse):
    fact = warehouse.table(FACT)
    dead_letters = warehouse.table(DEAD_LETTERS)
    populate_table(
        dead_letters, [{"id": key, "ingested_at": NOON} for key in range(99)]
    )
    boundary_rows = [
        make_valid_fact("ahead", event_ts=NOON + timedelta(days=1)),
        make_valid_fact("old", event_ts=NOON - timedelta(days=90)),
        *[{"ingested_at": NOON - 120 * MINUTE}] * 3,
    ]
    populate_table(fact, boundary_rows)
    assert get_failed_checks(run_suite(warehouse, NOON)) == []

    populate_table(dead_letters, [{"id": 99, "ingested_at": NOON}])
    populate_table(
        fact, [{"ingested_at": NOON + MINUTE}, {"event_ts": NOON - timedelta(days=91)}]
    )
    report = run_suite(warehouse, NOON)
    assert_rows(
        report.filter("passed").select("check_name"),
        [("fact_table_not_empty",), ("recent_streaming_ingest_exists",)],
    )
    # 100 bad records fail the suite but are still within the flow monitor's threshold.
    assert flow_report(fact, dead_letters, NOON).first()["passed"]


def test_stale_table_reports_lag_regardless_of_last_row_age(warehouse):
    fact = populate_table(warehouse.table(FACT), [make_valid_fact("a")])
    dead_letters = warehouse.table(DEAD_LETTERS)
    for minutes, expected in (
        (10, (0, 10, True)),
        (15, (0, 15, True)),
        (9_000, (0, 9_000, False)),
    ):
        report = flow_report(fact, dead_letters, NOON + minutes * MINUTE)
        assert_rows(report, [expected], "recent_rows", "ingest_lag_minutes", "lag_ok")
    require_passed(table_freshness(fact, NOON))
    with pytest.raises(CheckFailed, match="table_name=raw_product_view.*999999"):
        require_passed(table_freshness(warehouse.table(RAW), NOON))


def test_composite_natural_keys_are_compared_by_column(spark):
    dim_rows = [
        (1, "a", "bc", "d"),
        (2, "ab", "c", "d"),
        (3, "a", "bc", "d"),
        (4, None, "x", "y"),
    ]
    report = validate_unique_keys(
        {DIM_DEVICE: frame(spark, DIM_DEVICE.columns, dim_rows)}
    )
    expected = [("primary", 4, 0, 0, 0, True), ("natural", 4, 1, 1, 1, False)]
    assert_rows(report.drop("table_name"), expected)
