"""Queries that run the load and maintenance jobs on a snapshot copy and return the results."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.events.enrichment import get_enriched_events, with_source_metadata
from clickstar.events.parsing import route_messages
from clickstar.functions.times import date_key, ntz_literal
from clickstar.operators.joins import anti_join, union_all
from clickstar.plans.bootstrap import bootstrap_warehouse
from clickstar.plans.compaction import compact
from clickstar.plans.dimensions import (
    merge_dimension,
    with_dimension_attributes,
    with_dimension_keys,
)
from clickstar.plans.export import FLAT_VIEWS, export_star
from clickstar.plans.raw_landing import HOURLY_ROW_LIMIT, RawWriter, transfer
from clickstar.plans.recovery import backfill, replay_dead_letters, replay_outcomes
from clickstar.plans.repair import FACT_QUARANTINE, repair_fact
from clickstar.plans.retention import Archival, ArchivalError
from clickstar.plans.storage import stored_rows
from clickstar.quality.profiles import profile_columns
from clickstar.quality.suite import run_suite
from clickstar.schemas import (
    CONSUMER_COMMITS,
    DEAD_LETTERS,
    DIM_DATE,
    DIM_DEVICE,
    DIM_LOCATION,
    DIM_PRODUCT,
    DIM_REFERRER,
    DIM_STORE,
    FACT,
    MESSAGE_KEY,
    SURROGATE_KEY_DIMENSIONS,
    RAW,
    RAW_ARCHIVE,
    STAR_TABLES,
    SURROGATE_KEYS,
    WAREHOUSE_TABLES,
    TableSpec,
)
from clickstar.session import run_concurrently
from clickstar.sources import snapshot
from clickstar.sources.literals import literal_rows
from clickstar.sources.scratch import materialize, scratch_path
from clickstar.sources.snapshot import MONTH_END
from clickstar.sources.tables import Table

_WEEK_AFTER_MONTH = MONTH_END + timedelta(days=7)


def warehouse_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Create and populate the ten tables, rerun table creation, and profile every column."""
    warehouse = snapshot.empty_warehouse(spark)
    bootstrap_warehouse(warehouse, snapshot.warehouse(spark, folder).read)
    warehouse.create()
    return profile_columns({spec: warehouse.read(spec) for spec in WAREHOUSE_TABLES})


def merge_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date dimension after merging in the topic's event hours."""
    return _run_dimension_merge(spark, folder, DIM_DATE)


def merge_dim_device(spark: SparkSession, folder: str) -> DataFrame:
    """Return the device dimension after merging in the topic's browser/OS/type combinations."""
    merged = _run_dimension_merge(spark, folder, DIM_DEVICE)
    return merged.select("browser", "os", "device_type", "device_key", "is_new")


def merge_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product dimension after merging in the topic's products."""
    merged = _run_dimension_merge(spark, folder, DIM_PRODUCT)
    return merged.select("product_id", "product_key", "is_new")


def merge_dim_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return the store dimension after merging in the topic's stores."""
    return _run_dimension_merge(spark, folder, DIM_STORE).select(
        "store_id", "store_key", "is_new"
    )


def merge_dim_referrer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the referrer dimension after merging in the topic's referrer domains."""
    merged = _run_dimension_merge(spark, folder, DIM_REFERRER)
    return merged.select("referrer_domain", "referrer_key", "is_new")


def merge_dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """Return the location dimension after merging in new IPs, each with its first store domain."""
    merged = _run_dimension_merge(spark, folder, DIM_LOCATION)
    return merged.select(
        "ip_address", "domain", "country_code", "location_key", "is_new"
    )


def lookup_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each event's five surrogate keys in the stored dimensions and count the misses."""
    natural_keys = (
        name for spec in SURROGATE_KEY_DIMENSIONS for name in spec.natural_key
    )
    events = get_enriched_events(snapshot.messages(spark, folder))
    # A lookup against a large dimension scans its input twice, so materialize to parse only once.
    natural_keys_df = materialize(
        events.select(*MESSAGE_KEY, "view_id", *natural_keys), "natural-keys"
    )
    keyed = with_dimension_keys(natural_keys_df, snapshot.warehouse(spark, folder))
    unresolved = sum(
        (F.concat(*spec.natural_key).isNotNull() & F.col(spec.key).isNull()).cast("int")
        for spec in SURROGATE_KEY_DIMENSIONS
    )
    return keyed.select(
        *MESSAGE_KEY, "view_id", *SURROGATE_KEYS, unresolved.alias("unresolved")
    )


def raw_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw rows added by three transfers: a capped run, a catch-up run and a no-op."""
    warehouse = snapshot.clone(spark, folder)
    writer = RawWriter(warehouse.table(RAW), warehouse.table(RAW_ARCHIVE))
    commits = warehouse.table(CONSUMER_COMMITS)
    for run_number, cap in enumerate((HOURLY_ROW_LIMIT, None, None), start=1):
        transfer(snapshot.topic(folder), writer, commits, cap, run_number)
    return writer.raw.written().select(
        *MESSAGE_KEY,
        F.col("run_number").cast("int"),
        "raw_data",
        "transferred_at",
        "id",
    )


def raw_archival(
    spark: SparkSession, folder: str, as_of: datetime = MONTH_END
) -> DataFrame:
    """Return all rows of the raw table and its archive after the daily retention run."""
    archival = _build_archival_on_clones(spark, folder, as_of)
    archival.run()
    return union_all(
        table.read().select(F.lit(table.spec.name).alias("table_name"), "*")
        for table in (archival.source, archival.archive)
    )


def archival_retry(
    spark: SparkSession, folder: str, as_of: datetime = MONTH_END
) -> DataFrame:
    """Return row counts for a retention run interrupted between copy and purge, then retried."""
    archival = _build_archival_on_clones(spark, folder, as_of)
    # A DataFrame is a snapshot of its table at read time, so later writes do not affect it.
    expired = archival.expired()
    copied_first = archival.copy()
    remaining_before_retry = archival.expired()
    try:
        archival.verify()
        copied_retry = 0
    except ArchivalError:
        copied_retry = archival.run()

    archive = archival.archive.read()
    remaining = _row_count_subquery(archival.expired())
    return spark.range(1, numPartitions=1).select(
        _row_count_subquery(expired).alias("expired_rows"),
        F.lit(copied_first).cast("bigint").alias("copied_first"),
        F.lit(copied_retry).cast("bigint").alias("copied_retry"),
        _row_count_subquery(remaining_before_retry).alias("left_after_stop"),
        remaining.alias("left_after_retry"),
        _row_count_subquery(archival.archived_last_hour()).alias("archived_last_hour"),
        _row_count_subquery(archival.source.read()).alias("raw_rows"),
        _row_count_subquery(archive).alias("archive_rows"),
        (
            (remaining == 0)
            & (_row_count_subquery(anti_join(expired, archive, ["id"])) == 0)
        ).alias("verified"),
    )


def reclaim_storage(
    spark: SparkSession, folder: str, as_of: datetime = MONTH_END
) -> DataFrame:
    """Compare live and on-disk row counts after a retried retention run reclaims storage."""
    target = snapshot.empty_warehouse(spark)
    bootstrap_warehouse(
        target, snapshot.warehouse(spark, folder).read, [RAW, RAW_ARCHIVE]
    )
    interrupted, retry = (
        Archival(*map(target.table, (RAW, RAW_ARCHIVE)), as_of) for _ in range(2)
    )
    interrupted.stage_copy()
    retry.run()
    retry.reclaim()

    live = F.col("is_live")
    return (
        union_all(
            df.withColumns(
                {"table_name": F.lit(table.spec.name), "is_live": F.lit(is_live)}
            )
            for table in (retry.source, retry.archive)
            for df, is_live in ((table.read(), True), (stored_rows(table), False))
        )
        .groupBy("table_name", F.to_date("transferred_at").alias("transfer_day"))
        .agg(
            F.count_if(live).alias("live_rows"),
            F.count_distinct(F.when(live, F.col("id"))).alias("distinct_ids"),
            F.count_if(~live).alias("stored_rows"),
            F.min("transferred_at").alias("oldest_at"),
        )
    )


def compact_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write each table as small files, compact it, and return row and file statistics by day."""
    source = snapshot.warehouse(spark, folder)
    target = snapshot.empty_warehouse(spark)
    tasks = {
        spec: partial(_write_and_compact, target.table(spec), source.read(spec))
        for spec in (*STAR_TABLES, RAW)
    }
    return union_all(run_concurrently(spark, tasks).values())


def star_export(
    spark: SparkSession,
    folder: str,
    first_run_at: datetime = MONTH_END - timedelta(days=1),
) -> DataFrame:
    """Return the denormalized table after an initial export and an incremental refresh."""
    warehouse = snapshot.warehouse(spark, folder)
    path = scratch_path(spark, "export")
    export_star(
        warehouse,
        path,
        warehouse.read(FACT).filter(F.col("ingested_at") < ntz_literal(first_run_at)),
    )
    return (
        export_star(warehouse, path).scan().select(FLAT_VIEWS.day, *FLAT_VIEWS.columns)
    )


def backfill_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Return the facts backfilled from the raw table and its archive, with their source row ids."""
    warehouse = snapshot.clone(spark, folder).create()
    backfill(warehouse)
    return with_dimension_attributes(warehouse.table(FACT).written(), warehouse).select(
        "view_id",
        F.col("source_position").alias("raw_id"),
        "event_ts",
        "ip_address",
        "collection",
        "product_id",
        "store_id",
        "country_code",
        "device_type",
        "referrer_domain",
    )


def dead_letter_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the dead-letter table with lenient parsing and return each record's outcome."""
    warehouse = snapshot.clone(spark, folder).create(STAR_TABLES)
    replay_dead_letters(warehouse)
    return replay_outcomes(warehouse)


def fact_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Return a copy of the fact table that satisfies its primary key and six foreign keys."""
    target = snapshot.empty_warehouse(spark)
    repair_fact(
        snapshot.warehouse(spark, folder),
        target.table(FACT),
        target.table(FACT_QUARANTINE),
    )
    return target.read(FACT)


def _run_dimension_merge(
    spark: SparkSession, folder: str, spec: TableSpec
) -> DataFrame:
    dimension = snapshot.clone(spark, folder).table(spec).create()
    merge_dimension(
        dimension,
        get_enriched_events(with_source_metadata(snapshot.messages(spark, folder))),
    )
    return _with_is_new(dimension)


def _write_and_compact(table: Table, rows: DataFrame) -> DataFrame:
    """Simulate a stream's small files by splitting rows by hour or key bucket, then compact."""
    spec = table.spec
    split_key = (
        date_key(F.col(spec.stamp)) if spec.stamp else F.pmod(spec.key, F.lit(16))
    )
    table.create().append(rows, split_by=split_key)
    files_before = Counter(file.day for file in table.files())
    compact(table)

    files_after, sizes = Counter(), Counter()
    for file in table.files():
        files_after[file.day] += 1
        sizes[file.day] += file.size
    stats_schema = dict.fromkeys(
        ("files_before", "files_after", "bytes_after"), "bigint"
    )
    file_stats = literal_rows(
        table.spark,
        (
            (day and str(day), files_before[day], files_after[day], sizes[day])
            for day in files_after
        ),
        {"file_day": "date", **stats_schema},
    )
    day = (
        (F.col(spec.stamp) if spec.stamp else F.lit(None))
        .cast("date")
        .alias("stamp_day")
    )
    row_counts = table.read().groupBy(*spec.columns).count()
    return (
        row_counts.groupBy(F.lit(spec.name).alias("table_name"), day)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
        .join(file_stats, F.col("stamp_day").eqNullSafe(F.col("file_day")))
        .drop("file_day")
    )


def _with_is_new(clone: Table) -> DataFrame:
    return union_all(
        df.select(*clone.spec.columns, F.lit(is_new).alias("is_new"))
        for df, is_new in ((clone.inherited(), False), (clone.written(), True))
    )


def _build_archival_on_clones(
    spark: SparkSession, folder: str, as_of: datetime
) -> Archival:
    # A shallow clone cannot purge inherited rows, so the raw table is copied in full.
    full_copy = snapshot.empty_warehouse(spark)
    bootstrap_warehouse(full_copy, snapshot.warehouse(spark, folder).read, [RAW])
    archive = snapshot.clone(spark, folder).table(RAW_ARCHIVE)
    return Archival(full_copy.table(RAW), archive, as_of)


def _row_count_subquery(rows: DataFrame) -> Column:
    return rows.select(F.count("*")).scalar()
