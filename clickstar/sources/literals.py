"""Embed small constants from a job's configuration or model in a query plan."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.schemas import to_ddl


def literal(value: list | dict, data_type: str) -> Column:
    """Build a literal column from a list or dict, avoiding the per-element JVM calls of `F.lit`."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Build a small constant DataFrame. Unlike `createDataFrame`, this needs no Python worker."""
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    records_array = literal(records, f"array<struct<{to_ddl(columns)}>>")
    return spark.range(1, numPartitions=1).select(F.inline(records_array))
