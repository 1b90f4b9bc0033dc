"""Recover events into the star schema from the raw, archive and dead-letter tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.events.parsing import route_messages
from clickstar.operators.joins import lookup_join
from clickstar.plans.dimensions import with_dimension_attributes
from clickstar.plans.star_load import LoadReport, StarLoader
from clickstar.schemas import DEAD_LETTERS, FACT, RAW, RAW_ARCHIVE
from clickstar.sources.warehouse import Warehouse


def backfill(warehouse: Warehouse) -> LoadReport:
    """Load events from the raw table and its archive that are missing from the star schema.

    Deduplication keeps the lowest row id. Invalid rows are quarantined once, even if duplicated.
    """
    raw_df = warehouse.read(RAW).union(warehouse.read(RAW_ARCHIVE).select(*RAW.columns))
    payloads = raw_df.select(
        F.col("raw_data").alias("kafka_value"),
        F.struct("id", "raw_data", "transferred_at").alias("arrival"),
        F.lit(RAW.name).alias("source"),
        F.col("id").alias("source_position"),
        F.col("transferred_at").alias("ingested_at"),
    )
    return StarLoader(warehouse).load(payloads)


def replay_dead_letters(warehouse: Warehouse) -> LoadReport:
    """Load events rejected only for a type mismatch, leaving the dead-letter table unchanged."""
    loader = StarLoader(warehouse, lenient=True, keep_bad=False)
    return loader.load(_read_dead_letter_payloads(warehouse))


def replay_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the outcome of each dead-letter record after a replay.

    `outcome` is `unreadable`, `already_loaded` (loaded from another source), `repeat` (duplicate of
    an earlier dead-letter record) or `loaded`. Loaded records include their stored values.
    """
    dead_letters = route_messages(
        _read_dead_letter_payloads(warehouse), lenient=True
    ).select(F.col("source_position").alias("letter_id"), F.col("id").alias("view_id"))
    recovered = (
        warehouse.table(FACT).scan().filter(F.col("source") == DEAD_LETTERS.name)
    )
    detail_columns = ("time_stamp", "event_ts", "product_id", "store_id")
    facts = with_dimension_attributes(recovered, warehouse).select(
        "view_id", F.col("source_position").alias("loaded_from"), *detail_columns
    )
    is_loaded = F.col("loaded_from") == F.col("letter_id")
    outcome = (
        F.when(F.col("view_id").isNull(), "unreadable")
        .when(F.col("loaded_from").isNull(), "already_loaded")
        .when(is_loaded, "loaded")
        .otherwise("repeat")
    )
    return lookup_join(dead_letters, facts, ["view_id"]).select(
        "letter_id",
        "view_id",
        outcome.alias("outcome"),
        *(F.when(is_loaded, F.col(name)).alias(name) for name in detail_columns),
    )


def _read_dead_letter_payloads(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(DEAD_LETTERS).select(
        "kafka_value",
        F.col("id").alias("arrival"),
        F.lit(DEAD_LETTERS.name).alias("source"),
        F.col("id").alias("source_position"),
        "ingested_at",
    )
