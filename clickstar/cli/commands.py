"""CLI command handlers. Function names become subcommand names and docstrings become help text."""

from __future__ import annotations

import json
import os
from argparse import Namespace
from collections.abc import Mapping
from dataclasses import asdict, replace
from datetime import timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from clickstar.analytics import summaries
from clickstar.catalog import get_all_queries
from clickstar.functions.agent_families import full_labels
from clickstar.functions.user_agents import common_labels
from clickstar.monitoring import flow as monitors
from clickstar.plans import compaction, recovery
from clickstar.plans.bootstrap import bootstrap_warehouse
from clickstar.plans.export import export_star
from clickstar.plans.raw_landing import RawWriter, transfer
from clickstar.plans.repair import FACT_QUARANTINE, repair_fact
from clickstar.plans.retention import Archival
from clickstar.plans.star_load import StarLoader, load_backlog
from clickstar.quality.checks import Check, require_passed, run_checks
from clickstar.quality.constraints import (
    validate_column_lengths,
    validate_foreign_keys,
    validate_unique_keys,
)
from clickstar.quality.suite import run_suite
from clickstar.schemas import (
    CONSUMER_COMMITS,
    DEAD_LETTERS,
    DIMENSIONS,
    FACT,
    RAW,
    RAW_ARCHIVE,
    WAREHOUSE_TABLES,
    make_archive_spec,
)
from clickstar.sources import snapshot
from clickstar.sources.jdbc import Database
from clickstar.sources.tables import Table, find_obsolete_paths
from clickstar.sources.topic import KafkaTopic, MessageFiles
from clickstar.sources.warehouse import Warehouse
from clickstar.streaming import aggregates, ingest, journeys
from clickstar.streaming.feeds import consume, find_consumed_chunks
from clickstar.streaming.job import StreamJob

# Read secrets from environment variables, since command-line arguments are visible to other users.
KAFKA_USER = "KAFKA_SASL_USERNAME"
KAFKA_PASSWORD = "KAFKA_SASL_PASSWORD"
DATABASE_USER = "PGUSER"
DATABASE_PASSWORD = "PGPASSWORD"

TABLES = {spec.name: spec for spec in WAREHOUSE_TABLES}
AGENT_LABELS = {"common": common_labels, "full": full_labels}
LIVE_JOBS = {
    "clean-events": ingest.CleanEvents,
    "flow-windows": aggregates.FlowWindows,
    "hourly-store-views": aggregates.HourlyStoreViews,
    "top-products": aggregates.TopProducts,
    "device-profiles": aggregates.DeviceProfiles,
    "device-sessions": journeys.DeviceSessions,
    "cart-matches": journeys.CartMatches,
}


def bootstrap(spark: SparkSession, args: Namespace) -> None:
    """Create missing tables and optionally populate empty ones from an existing warehouse."""
    warehouse = Warehouse(spark, args.warehouse).create()
    if args.from_snapshot:
        source = snapshot.warehouse(spark, args.from_snapshot)
        _print_json(
            bootstrap_warehouse(
                warehouse, source.read, (*WAREHOUSE_TABLES, CONSUMER_COMMITS)
            )
        )
    elif args.from_jdbc:
        credentials = (
            os.getenv(name, "") for name in (DATABASE_USER, DATABASE_PASSWORD)
        )
        _print_json(
            bootstrap_warehouse(
                warehouse, partial(Database(args.from_jdbc, *credentials).read, spark)
            )
        )


def load(spark: SparkSession, args: Namespace) -> None:
    """Load all available source messages into the star schema in a single batch."""
    _print_json(asdict(load_backlog(_build_source(args), _build_loader(spark, args))))


def stream(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic into the star schema and quarantine invalid messages."""
    job = ingest.StarLoad(
        _build_loader(spark, args), args.checkpoints, args.environment
    )
    _run_stream(spark, job, args)


def land(spark: SparkSession, args: Namespace) -> None:
    """Ingest new JSON messages into the raw table, resuming from the last committed offsets."""
    writer = RawWriter(*_get_raw_tables(spark, args))
    commits_table = Warehouse(spark, args.warehouse).table(CONSUMER_COMMITS)
    landed_count = transfer(
        _build_source(args), writer, commits_table, args.cap, group=args.group
    )
    _print_json({"landed": landed_count})


def land_stream(spark: SparkSession, args: Namespace) -> None:
    """Stream JSON messages into the raw table."""
    writer = RawWriter(*_get_raw_tables(spark, args))
    _run_stream(
        spark, ingest.RawLanding(writer, f"{args.checkpoints}/{args.table}"), args
    )


def live(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a live table from the topic."""
    _run_stream(spark, LIVE_JOBS[args.job](spark, args.folder), args)


def live_table(spark: SparkSession, args: Namespace) -> None:
    """Show or export the current rows of a live table."""
    _output_result(LIVE_JOBS[args.job](spark, args.folder).table.read(), args)


def quality(spark: SparkSession, args: Namespace) -> None:
    """Run the twelve built-in data quality checks, or custom checks from a JSON file."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.checks:
        checks = [
            Check(**entry) for entry in json.loads(Path(args.checks).read_bytes())
        ]
        tables = {spec.name: df for spec, df in warehouse.read_existing().items()}
        _report_checks(args, run_checks(spark, checks, tables, args.as_of))
    else:
        _report_checks(args, run_suite(warehouse, args.as_of))


def constraints(spark: SparkSession, args: Namespace) -> None:
    """Validate unique keys, foreign keys and column lengths."""
    tables = Warehouse(spark, args.warehouse).read_existing()
    tables.pop(RAW_ARCHIVE, None)
    fk_report_df = validate_foreign_keys(
        tables[FACT], {spec: tables[spec] for spec in DIMENSIONS}
    )
    _report_checks(
        args,
        validate_unique_keys(tables),
        fk_report_df,
        validate_column_lengths(tables),
    )


def flow(spark: SparkSession, args: Namespace) -> None:
    """Check throughput, ingest lag and bad records against their thresholds."""
    fact, dead_letters = map(
        Warehouse(spark, args.warehouse).table, (FACT, DEAD_LETTERS)
    )
    thresholds = replace(_build_flow_limits(args), max_bad_records=args.max_bad_records)
    _report_checks(
        args, monitors.flow_report(fact, dead_letters, args.as_of, thresholds)
    )


def freshness(spark: SparkSession, args: Namespace) -> None:
    """Check that output tables have received rows recently."""
    check_args = (args.as_of, _build_flow_limits(args))
    warehouse_reports = [
        monitors.table_freshness(table, *check_args)
        for table in _get_selected_tables(spark, args)
    ]
    external_reports = [
        monitors.freshness(path, spark.read.parquet(path), timestamp_col, *check_args)
        for path, timestamp_col in args.also
    ]
    _report_checks(args, *warehouse_reports, *external_reports)


def archive(spark: SparkSession, args: Namespace) -> None:
    """Archive raw rows older than the retention period and verify the move."""
    archival = Archival(*_get_raw_tables(spark, args), args.as_of, args.retention_days)
    metrics = {
        "archived": archival.run(),
        "archived_last_hour": archival.archived_last_hour().count(),
        "awaiting_removal": find_obsolete_paths(spark, archival.source.path),
    }
    _print_json(metrics)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files. Safe to run while streams are active."""
    tables = _get_selected_tables(spark, args)
    target_bytes = args.target_mb * 2**20
    _print_json(
        {
            table.spec.name: compaction.compact(table, target_bytes)
            for table in tables
            if table.exists()
        }
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Create or refresh a denormalized export of the star schema, partitioned by event date."""
    export_star(Warehouse(spark, args.warehouse), args.to)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the star schema with missing events from the raw table and its archive."""
    _print_json(asdict(recovery.backfill(Warehouse(spark, args.warehouse).create())))


def replay_letters(spark: SparkSession, args: Namespace) -> None:
    """Replay dead-letter records that were rejected only for a field type mismatch."""
    _print_json(asdict(recovery.replay_dead_letters(Warehouse(spark, args.warehouse))))


def repair(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the fact table to fix key constraint violations. This stops a running stream."""
    warehouse = Warehouse(spark, args.warehouse)
    _print_json(
        repair_fact(warehouse, warehouse.table(FACT), warehouse.table(FACT_QUARANTINE))
    )


def summarize(spark: SparkSession, args: Namespace) -> None:
    """Refresh the traffic cube and the visitor sketches for dashboards."""
    warehouse = Warehouse(spark, args.warehouse)
    summaries.refresh_cube(warehouse, warehouse)
    summaries.refresh_visitor_sketches(warehouse, warehouse)


def retired(spark: SparkSession, args: Namespace) -> None:
    """List obsolete files and directories that are safe to delete."""
    for path in find_obsolete_paths(spark, args.folder) + find_consumed_chunks(
        spark, args.folder
    ):
        print(path)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a report, audit, model or dry run by name."""
    _output_result(
        get_all_queries()[args.name](spark, args.tables, **dict(args.time)), args
    )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query against the warehouse tables."""
    Warehouse(spark, args.warehouse).register_views()
    _output_result(spark.sql(args.statement), args)


def _output_result(result_df: DataFrame, args: Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        for row in result_df.toLocalIterator():
            _print_json(row.asDict(recursive=True))


def _build_source(args: Namespace) -> KafkaTopic | MessageFiles:
    if args.messages:
        return MessageFiles(args.messages, args.batch_size)
    return KafkaTopic(
        args.kafka,
        args.topic,
        username=os.getenv(KAFKA_USER),
        password=os.getenv(KAFKA_PASSWORD),
        security_protocol=args.security_protocol,
        sasl_mechanism=args.sasl_mechanism,
        batch_size=args.batch_size,
        fail_on_data_loss=not args.accept_data_loss,
        partitions=args.partitions,
    )


def _build_loader(spark: SparkSession, args: Namespace) -> StarLoader:
    return StarLoader(
        Warehouse(spark, args.warehouse),
        lenient=args.lenient,
        label_agent=AGENT_LABELS[args.agents],
    )


def _run_stream(spark: SparkSession, job: StreamJob, args: Namespace) -> None:
    consume(
        spark, _build_source(args), job, None if args.catch_up else args.trigger_seconds
    )


def _get_raw_tables(spark: SparkSession, args: Namespace) -> tuple[Table, Table]:
    warehouse = Warehouse(spark, args.warehouse)
    raw_spec = replace(RAW, name=args.table)
    return warehouse.table(raw_spec), warehouse.table(
        make_archive_spec(raw_spec, args.archive_table)
    )


def _get_selected_tables(spark: SparkSession, args: Namespace) -> list[Table]:
    return [
        Warehouse(spark, args.warehouse).table(TABLES[name]) for name in args.tables
    ]


def _build_flow_limits(args: Namespace) -> monitors.FlowLimits:
    window = timedelta(minutes=args.window_minutes)
    return monitors.FlowLimits(window, args.min_recent_rows, args.max_lag_minutes)


def _report_checks(args: Namespace, *reports: DataFrame) -> None:
    """Print all results (one row per check), then raise on the first failure if `--fail` is set."""
    rows = [row for report_df in reports for row in report_df.collect()]
    for row in rows:
        _print_json(row.asDict())
    if args.fail:
        require_passed(rows)


def _print_json(data: Mapping[str, object]) -> None:
    print(json.dumps(data, default=str))
