"""Export the star schema as a denormalized table, partitioned by event date, for analytics."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.operators.joins import lookup_join
from clickstar.plans.dimensions import with_dimension_attributes
from clickstar.schemas import DIM_DATE, DIMENSIONS, FACT, TableSpec
from clickstar.sources.fencing import Superseded
from clickstar.sources.tables import Table
from clickstar.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_FACT_COLUMNS = "view_id event_ts time_stamp current_url referrer_url ip_address collection api_version"
_DIMENSION_COLUMNS = (
    "product_id store_id domain country_code browser os device_type referrer_domain"
)

FLAT_VIEWS = TableSpec(
    "flat_product_view",
    {
        **{
            name: FACT.columns[name] for name in (*_FACT_COLUMNS.split(), "ingested_at")
        },
        "hour": "int",
        **dict.fromkeys(_DIMENSION_COLUMNS.split(), "string"),
    },
    stamp="event_ts",
    day="view_day",
    lineage={"fact_hash": "bigint"},
)


def export_star(
    warehouse: Warehouse, path: str, facts: DataFrame | None = None
) -> Table:
    """Incrementally sync the flat table at `path` with the fact table, or with `facts` if given.

    Daily row counts and checksums are compared using a few narrow columns, and only the partitions
    that differ are overwritten. This detects both late events and repairs without a checkpoint.
    """
    export = Table(warehouse.spark, FLAT_VIEWS, path).create()
    facts = warehouse.read(FACT) if facts is None else facts
    fact_hash = F.xxhash64("view_id", "ingested_at", *(spec.key for spec in DIMENSIONS))
    facts = facts.withColumns(
        {"view_day": F.to_date("event_ts"), "fact_hash": fact_hash}
    )

    files = export.files()

    def check_no_concurrent_export(written_df: DataFrame) -> None:
        if export.files() != files:
            raise Superseded(f"Another export has changed {path} in the meantime")

    if days := _find_changed_days(facts, export.read_files(files)):
        day = F.coalesce(F.col("view_day").cast("string"), F.lit(str(None)))
        changed = with_dimension_attributes(
            facts.filter(day.isin(*map(str, days))), warehouse
        )
        flat_df = lookup_join(
            changed, warehouse.read(DIM_DATE).select("date_key", "hour"), ["date_key"]
        )
        export.replace(
            flat_df,
            [file for file in files if file.day in days],
            check_no_concurrent_export,
        )
    logger.info("Exported %d days to %s", len(days), path)
    return export


def _find_changed_days(facts: DataFrame, exported: DataFrame) -> set[date | None]:
    """Return the days whose row counts or checksums differ. Collects at most one row per day."""
    source_df, target_df = (
        df.select("view_day", "fact_hash", F.lit(sign).alias("sign"))
        for df, sign in ((facts, 1), (exported, -1))
    )
    checksum_diff = F.sum(F.col("fact_hash").cast("decimal(20)") * F.col("sign"))
    differs = ((F.sum("sign") != 0) | (checksum_diff != 0)).alias("differs")
    days = source_df.union(target_df).groupBy("view_day").agg(differs).filter("differs")
    return {row["view_day"] for row in days.collect()}
