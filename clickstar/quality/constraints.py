"""Validate constraints that a database enforces on insert but file-based tables do not."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.functions.numbers import sum_if
from clickstar.operators.joins import union_all
from clickstar.schemas import SURROGATE_KEY_DIMENSIONS, TableSpec
from clickstar.sources.literals import literal_rows

Tables = Mapping[TableSpec, DataFrame]


def validate_unique_keys(tables: Tables) -> DataFrame:
    """Validate primary keys, and the natural keys of surrogate-key dimensions, in one shuffle."""
    constraints = [(spec, "primary", (spec.key,)) for spec in tables]
    constraints += [
        (spec, "natural", spec.natural_key)
        for spec in tables
        if spec in SURROGATE_KEY_DIMENSIONS
    ]
    key_dfs = [
        tables[spec].select(
            F.lit(spec.name).alias("table_name"),
            F.lit(kind).alias("key_kind"),
            serialize_key(columns).alias("key"),
            F.lit(1).alias("rows"),
        )
        for spec, kind, columns in constraints
    ]
    constraint_columns = {"table_name": "string", "key_kind": "string"}
    # An uncounted placeholder row per constraint keeps empty tables in the report.
    placeholders = ((spec.name, kind) for spec, kind, _ in constraints)
    key_dfs.append(
        literal_rows(key_dfs[0].sparkSession, placeholders, constraint_columns)
    )

    is_null = F.col("key").isNull()
    is_duplicate = ~is_null & (F.col("rows") > 1)
    nulls_ok = (F.col("key_kind") == "natural") | (F.col("null_rows") == 0)
    return (
        union_all(key_dfs)
        .groupBy(*constraint_columns, "key")
        .agg(F.count("rows").alias("rows"))
        .groupBy(*constraint_columns)
        .agg(
            F.sum("rows").alias("row_count"),
            sum_if(is_null, "rows").alias("null_rows"),
            F.count_if(is_duplicate).alias("repeated_keys"),
            (sum_if(is_duplicate, "rows") - F.count_if(is_duplicate)).alias(
                "surplus_rows"
            ),
        )
        .withColumn("passed", (F.col("repeated_keys") == 0) & nulls_ok)
    )


def validate_foreign_keys(fact: DataFrame, dimensions: Tables) -> DataFrame:
    """Check the fact table's referential integrity and count unreferenced dimension rows.

    Fact and dimension keys are unioned and aggregated instead of joined six times, so the fact
    table is scanned once and a hot key is reduced to one row before the shuffle.
    """
    keys = [spec.key for spec in dimensions]
    key_dfs = [
        fact.unpivot([], keys, "key_column", "key").withColumn("use", F.lit(True))
    ]
    key_dfs += [
        dim_df.unpivot([], [spec.key], "key_column", "key").withColumn(
            "member", F.lit(True)
        )
        for spec, dim_df in dimensions.items()
    ]
    key_dfs.append(literal_rows(fact.sparkSession, zip(keys), {"key_column": "string"}))

    in_dimension = F.col("members") > 0
    is_null = F.col("key").isNull()
    is_orphan = ~is_null & ~in_dimension
    return (
        union_all(key_dfs)
        .groupBy("key_column", "key")
        .agg(F.count("use").alias("uses"), F.count("member").alias("members"))
        .groupBy("key_column")
        .agg(
            sum_if(is_null, "uses").alias("null_rows"),
            sum_if(~is_null & in_dimension, "uses").alias("matched_rows"),
            sum_if(is_orphan, "uses").alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
            sum_if(F.col("uses") == 0, "members").alias("unused_members"),
        )
        .withColumn("passed", F.col("orphan_rows") == 0)
    )


def validate_column_lengths(tables: Tables) -> DataFrame:
    """Check that strings fit their declared width in code points, in one pass per table."""

    def get_length_stats(spec: TableSpec, df: DataFrame) -> DataFrame:
        results = (
            F.struct(
                F.lit(spec.name).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.lit(width).alias("width"),
                F.max(F.length(name)).alias("longest"),
                F.count_if(F.length(name) > width).alias("too_long"),
            )
            for name, width in spec.widths.items()
        )
        return df.agg(F.array(*results).alias("results")).select(F.inline("results"))

    report = union_all(
        get_length_stats(spec, df) for spec, df in tables.items() if spec.widths
    )
    return report.withColumn("passed", F.col("too_long") == 0)


def serialize_key(columns: tuple[str, ...]) -> Column:
    """Serialize the key columns to one collision-free string, or null if any of them is null."""
    if len(columns) == 1:
        return F.col(columns[0]).cast("string")
    return F.when(F.concat(*columns).isNotNull(), F.to_json(F.array(*columns)))
