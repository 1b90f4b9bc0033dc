"""The built-in data quality suite: point-in-time checks, backtests and per-sender metrics."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.functions.numbers import percentage
from clickstar.functions.times import TimeGrid, ntz_literal
from clickstar.monitoring.schedule import build_scheduled_runs, assign_to_runs
from clickstar.quality.checks import Expectation, measure, evaluate_measurements
from clickstar.schemas import DEAD_LETTERS, FACT
from clickstar.sources.warehouse import Warehouse

REQUIRED_COLUMNS = (
    "view_id",
    "event_ts",
    "store_key",
    "device_key",
    "date_key",
    "ip_address",
)


@dataclass(frozen=True)
class QualityThresholds:
    """The suite's lookback window, valid event time range and pass/fail thresholds."""

    recent: timedelta = timedelta(hours=2)
    furthest_ahead: timedelta = timedelta(days=1)
    oldest: timedelta = timedelta(days=90)
    min_product_coverage_pct: float = 40
    bad_records_below: int = 100


DEFAULT_THRESHOLDS = QualityThresholds()


def run_suite(
    warehouse: Warehouse,
    as_of: datetime,
    thresholds: QualityThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run the twelve checks and return the measured value and result of each.

    Only three aggregations are needed: one over two narrow columns of the full fact table, and
    one each over the latest daily partitions of the fact and dead-letter tables.
    """
    fact_table = warehouse.table(FACT)
    window_start = as_of - thresholds.recent
    scopes = {
        "all": fact_table.read(),
        "recent": fact_table.after(window_start),
        "letters": warehouse.table(DEAD_LETTERS).after(window_start),
    }

    def expect_not_null(column: str) -> tuple[str, Column, Expectation]:
        return "recent", _count_nulls(column), Expectation(f"no_null_{column}", "eq", 0)

    min_coverage = thresholds.min_product_coverage_pct
    bad_record_limit = thresholds.bad_records_below
    checks = [
        ("all", F.count("*"), Expectation("fact_table_not_empty", "gt", 0)),
        expect_not_null("view_id"),
        expect_not_null("event_ts"),
        (
            "all",
            _count_out_of_range_timestamps(as_of, thresholds),
            Expectation("no_invalid_event_timestamps", "eq", 0),
        ),
        (
            "recent",
            _count_duplicate_ids(),
            Expectation("no_duplicate_view_ids", "eq", 0),
        ),
        (
            "all",
            _product_key_coverage(),
            Expectation("product_key_coverage_above_40pct", "gte", min_coverage),
        ),
        (
            "recent",
            F.count("*"),
            Expectation("recent_streaming_ingest_exists", "gt", 0),
        ),
        expect_not_null("store_key"),
        expect_not_null("device_key"),
        expect_not_null("date_key"),
        expect_not_null("ip_address"),
        (
            "letters",
            F.count("*"),
            Expectation("bad_json_rate_below_threshold", "lt", bad_record_limit),
        ),
    ]
    checks_by_scope = defaultdict(dict)
    for position, (scope, metric, expectation) in enumerate(checks):
        checks_by_scope[scope][position] = (metric, expectation)
    return evaluate_measurements(
        measure(df, checks_by_scope[scope]) for scope, df in scopes.items()
    )


def backtest_suite(
    warehouse: Warehouse,
    schedule: TimeGrid,
    thresholds: QualityThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Backtest the checks on recent rows for every run in `schedule`, in a single pass."""
    violations = {f"null_{name}": _count_nulls(name) for name in REQUIRED_COLUMNS}
    violations["duplicate_view_ids"] = _count_duplicate_ids()
    fact_counts_df = (
        assign_to_runs(warehouse.table(FACT), schedule, thresholds.recent)
        .groupBy("run")
        .agg(
            F.count("*").alias("recent_rows"),
            *(violations[name].alias(name) for name in violations),
        )
    )
    bad_counts_df = (
        assign_to_runs(warehouse.table(DEAD_LETTERS), schedule, thresholds.recent)
        .groupBy("run")
        .agg(F.count("*").alias("bad_records"))
    )
    passed = (
        (F.col("recent_rows") > 0)
        & (F.col("bad_records") < thresholds.bad_records_below)
        & (F.greatest(*violations) == 0)
    )
    runs_df = build_scheduled_runs(warehouse.spark, schedule)
    counts_df = (
        runs_df.join(fact_counts_df, "run", "left")
        .join(bad_counts_df, "run", "left")
        .drop("run")
        .fillna(0)
    )
    return counts_df.withColumn("passed", passed)


def quality_by_sender(
    fact_df: DataFrame,
    stores_df: DataFrame,
    as_of: datetime,
    thresholds: QualityThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute quality metrics by store and tracker version to trace bad events to their source."""
    return (
        fact_df.join(stores_df, "store_key", "left")
        .groupBy("store_id", "api_version")
        .agg(
            F.count("*").alias("views"),
            _count_nulls("event_ts").alias("null_event_ts"),
            _count_nulls("device_key").alias("null_device_key"),
            _count_nulls("ip_address").alias("null_ip_address"),
            _count_duplicate_ids().alias("duplicate_view_ids"),
            _count_out_of_range_timestamps(as_of, thresholds).alias(
                "invalid_timestamps"
            ),
            _product_key_coverage().alias("product_coverage_pct"),
        )
        .withColumn(
            "coverage_ok",
            F.col("product_coverage_pct") >= thresholds.min_product_coverage_pct,
        )
    )


def _count_nulls(column: str) -> Column:
    return F.count_if(F.col(column).isNull())


def _count_duplicate_ids() -> Column:
    """Count rows beyond the first per view ID. Null IDs all count, as they may be duplicates."""
    return F.count("*") - F.count_distinct("view_id")


def _product_key_coverage() -> Column:
    return percentage(F.count("product_key"), F.count("*"))


def _count_out_of_range_timestamps(
    as_of: datetime, thresholds: QualityThresholds
) -> Column:
    earliest = ntz_literal(as_of - thresholds.oldest)
    latest = ntz_literal(as_of + thresholds.furthest_ahead)
    return F.count_if(~F.col("event_ts").between(earliest, latest))
