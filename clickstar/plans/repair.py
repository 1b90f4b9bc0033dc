"""Repair primary and foreign key violations in the fact table caused by concurrent loaders."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.operators.joins import lookup_join_all
from clickstar.operators.ranking import mark_first
from clickstar.quality.checks import require_passed
from clickstar.quality.constraints import validate_foreign_keys, validate_unique_keys
from clickstar.schemas import DIMENSIONS, FACT, TableSpec
from clickstar.session import cached, run_concurrently
from clickstar.sources.tables import Table
from clickstar.sources.warehouse import Warehouse

FACT_QUARANTINE = replace(
    FACT,
    name=f"{FACT.name}_set_aside",
    columns={**FACT.columns, "reason": "string"},
    stamp=None,
    day=None,
)


def repair_fact(
    warehouse: Warehouse, target: Table, quarantine: Table
) -> dict[str, int]:
    """Write a repaired copy of the fact table to `target`, which may be the fact table itself.

    Deduplicates on `view_id`, keeping the earliest ingested row and breaking ties by lowest column
    values. Duplicates and rows with a null id are appended to `quarantine` with a reason.
    Orphaned foreign keys are set to null. Returns the kept and quarantined row counts.
    """
    # Fence off other loaders so that none can append between the read and the overwrite.
    target.create().claim()
    dimensions = {spec: warehouse.read(spec) for spec in DIMENSIONS}
    order = [F.asc_nulls_last(name) for name in ("ingested_at", *FACT.columns)]
    reason = F.when(F.col("view_id").isNull(), "NULL_VIEW_ID").when(
        ~F.col("is_first"), "REPEATED_VIEW_ID"
    )
    flagged = mark_first(warehouse.table(FACT).scan(), "view_id", order).withColumn(
        "reason", reason
    )
    with cached(flagged) as df:
        # Quarantine first, so a retry after a failure may duplicate rejected rows but loses none.
        quarantined_count = quarantine.create().append(
            df.filter(F.col("reason").isNotNull())
        )
        valid_df = _nullify_orphan_keys(df.filter(F.col("reason").isNull()), dimensions)
        valid_count = target.replace(valid_df)

    fact = target.read()
    validations = {
        "primary": lambda: require_passed(validate_unique_keys({FACT: fact})),
        "foreign": lambda: require_passed(validate_foreign_keys(fact, dimensions)),
    }
    run_concurrently(warehouse.spark, validations)
    return {"kept": valid_count, "set_aside": quarantined_count}


def _nullify_orphan_keys(
    facts: DataFrame, dimensions: dict[TableSpec, DataFrame]
) -> DataFrame:
    lookups = [
        (
            dim_df.select(spec.key, F.col(spec.key).alias(f"known_{spec.key}")),
            [spec.key],
        )
        for spec, dim_df in dimensions.items()
    ]
    resolved_keys = {spec.key: F.col(f"known_{spec.key}") for spec in dimensions}
    return lookup_join_all(facts, lookups).withColumns(resolved_keys)
