"""Track dimension table growth, which determines when lookups become too large to broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.events.enrichment import get_enriched_events
from clickstar.operators.joins import union_all
from clickstar.quality.constraints import serialize_key
from clickstar.schemas import DIMENSIONS, TableSpec
from clickstar.sources.warehouse import Warehouse


def dimension_growth(messages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return new and cumulative member counts per dimension and arrival day."""
    incoming = get_enriched_events(messages).select(
        F.inline(F.array(*map(_member_struct, DIMENSIONS))),
        F.to_date("kafka_ts").alias("day"),
    )
    existing = (
        warehouse.read(spec).select(F.inline(F.array(_member_struct(spec))))
        for spec in DIMENSIONS
    )
    # Existing members get a null day, which sorts first in the running total.
    first_day = F.when(F.count("day") == F.count("*"), F.min("day"))
    running_total = F.sum("new_members").over(
        Window.partitionBy("table_name").orderBy("arrival_day")
    )
    return (
        union_all([incoming, *existing])
        .dropna(subset="member")
        .groupBy("table_name", "member")
        .agg(first_day.alias("arrival_day"))
        .groupBy("table_name", "arrival_day")
        .agg(F.count("*").alias("new_members"))
        .withColumn("members", running_total)
        .dropna(subset="arrival_day")
    )


def _member_struct(dimension: TableSpec) -> Column:
    table_name = F.lit(dimension.name)
    member_key = serialize_key(dimension.natural_key)
    return F.struct(table_name.alias("table_name"), member_key.alias("member"))
