"""Data quality checks and audits that run against a snapshot."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clickstar.functions.times import TimeGrid
from clickstar.plans.retention import RETENTION_DAYS
from clickstar.quality import constraints, delivery, profiles, suite
from clickstar.quality.checks import Check, run_checks
from clickstar.schemas import (
    DEAD_LETTERS,
    DIM_LOCATION,
    DIM_REFERRER,
    DIM_STORE,
    DIMENSIONS,
    FACT,
    RAW,
    STAR_TABLES,
    TableSpec,
)
from clickstar.sources import snapshot
from clickstar.sources.snapshot import MONTH_END, MONTH_START

# A template for custom checks. It also shows how a missing operator, a missing expected value,
# an unknown operator, a null result and an empty result are handled.
EXAMPLE_CHECKS = (
    Check(
        "distinct_ips",
        "SELECT count(DISTINCT ip_address) FROM fact_product_view",
        expected=0,
    ),
    Check("store_count", "SELECT count(*) FROM dim_store", "lte", 100),
    Check(
        "referred_views",
        "SELECT count(referrer_key) FROM fact_product_view",
        "gte",
        1000,
    ),
    Check(
        "longest_url",
        "SELECT max(length(current_url)) FROM fact_product_view",
        "lt",
        2048,
    ),
    Check(
        "purchases",
        "SELECT count_if(collection = 'purchase') FROM fact_product_view",
        "eq",
    ),
    Check(
        "distinct_versions",
        "SELECT count(DISTINCT api_version) FROM fact_product_view",
        "ne",
        0,
    ),
    Check(
        "worst_hour",
        "SELECT max(event_hour) FROM fact_product_view WHERE event_hour > 23",
        "eq",
        0,
    ),
    Check(
        "negative_hour",
        "SELECT min(event_hour) FROM fact_product_view WHERE event_hour < 0 HAVING count(*) > 0",
        "eq",
        0,
    ),
)


def quality_suite(
    spark: SparkSession, folder: str, as_of: datetime = MONTH_END
) -> DataFrame:
    """Run the twelve built-in checks on the fact and dead-letter tables."""
    return suite.run_suite(snapshot.warehouse(spark, folder), as_of)


def custom_quality_checks(
    spark: SparkSession, folder: str, checks: Sequence[Check] = EXAMPLE_CHECKS
) -> DataFrame:
    """Run named scalar SQL checks on the fact table and the store dimension."""
    tables = {
        spec.name: snapshot.table(spark, folder, spec) for spec in (FACT, DIM_STORE)
    }
    return run_checks(spark, checks, tables, MONTH_END)


def quality_history(
    spark: SparkSession,
    folder: str,
    start: datetime = MONTH_START,
    end: datetime = MONTH_END,
) -> DataFrame:
    """Backtest the checks on recent rows at every full hour between `start` and `end`."""
    return suite.backtest_suite(snapshot.warehouse(spark, folder), TimeGrid(start, end))


def quality_by_store(
    spark: SparkSession, folder: str, as_of: datetime = MONTH_END
) -> DataFrame:
    """Compute quality metrics for each store and tracker version."""
    return suite.quality_by_sender(
        *snapshot.tables(spark, folder, FACT, DIM_STORE), as_of
    )


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each primary and natural key is unique, and count duplicate rows."""
    return constraints.validate_unique_keys(
        _read_tables(spark, folder, (*STAR_TABLES, RAW))
    )


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Check the referential integrity of the fact table's six foreign keys."""
    fact_df = snapshot.table(spark, folder, FACT)
    return constraints.validate_foreign_keys(
        fact_df, _read_tables(spark, folder, DIMENSIONS)
    )


def check_column_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Check string columns against their declared maximum lengths."""
    specs_with_limits = (spec for spec in STAR_TABLES if spec.widths)
    return constraints.validate_column_lengths(
        _read_tables(spark, folder, specs_with_limits)
    )


def fact_consistency_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count fact rows whose derived or dimension values mismatch their source, by ingest day."""
    tables = snapshot.tables(spark, folder, FACT, DIM_LOCATION, DIM_REFERRER)
    return profiles.check_fact_consistency(*tables)


def raw_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the fields and JSON types in the raw table with the event schema."""
    return profiles.detect_schema_drift(snapshot.table(spark, folder, RAW))


def dead_letter_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored dead letters by ingest day and root cause."""
    return profiles.classify_dead_letters(snapshot.table(spark, folder, DEAD_LETTERS))


def duplicate_event_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate event IDs in the topic and report whether their content differs."""
    return delivery.find_duplicate_events(snapshot.messages(spark, folder))


def topic_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile every message in the topic against the fact table."""
    return delivery.reconcile(
        snapshot.messages(spark, folder), snapshot.table(spark, folder, FACT)
    )


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Measure event lateness by store, which shows how long recent reports stay incomplete."""
    return delivery.lateness_by_store(snapshot.messages(spark, folder))


def clock_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's most common UTC offset and its count of views with an invalid offset."""
    return profiles.clock_offsets(*snapshot.tables(spark, folder, FACT, DIM_STORE))


def raw_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report raw events missing from the star schema and their expiry date, by transfer day."""
    return delivery.raw_coverage(
        *snapshot.tables(spark, folder, RAW, FACT), RETENTION_DAYS
    )


def _read_tables(
    spark: SparkSession, folder: str, specs: Iterable[TableSpec]
) -> constraints.Tables:
    warehouse = snapshot.warehouse(spark, folder)
    return {spec: warehouse.read(spec) for spec in specs}
