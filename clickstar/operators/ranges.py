"""Summarize a batch's values as a few tight ranges for Parquet data skipping.

A single min/max range is not enough, because one outlier can widen it to cover the table's
entire history.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

Range = tuple[int, int] | tuple[str, str]

_MAX_RANGES = 16
_MAX_BUCKETS = 20_000


def covering_ranges(df: DataFrame, column: str) -> list[Range]:
    """Return sorted, inclusive ranges covering every non-null value of a string or integer column.

    Values are bucketed at the finest granularity within the bucket limit, then split at the
    largest gaps.
    """
    values = df.select(column).dropna()
    if isinstance(values.schema[column].dataType, StringType):
        bucket_exprs = [F.substring(column, 1, length) for length in (6, 3, 0)]
    else:
        bucket_exprs = [
            F.shiftright(F.col(column).cast("bigint"), bits) for bits in (0, 16, 32, 56)
        ]
    for bucket_expr in bucket_exprs:
        buckets = (
            values.groupBy(bucket_expr)
            .agg(F.min(column), F.max(column))
            .take(_MAX_BUCKETS + 1)
        )
        if len(buckets) <= _MAX_BUCKETS:
            break
    buckets = sorted((low, high) for _, low, high in buckets)
    gaps = {
        i: _number(buckets[i][0]) - _number(buckets[i - 1][1])
        for i in range(1, len(buckets))
    }
    boundaries = sorted(
        {0, len(buckets), *sorted(gaps, key=gaps.get)[1 - _MAX_RANGES :]}
    )
    return [
        (buckets[start][0], buckets[end - 1][1]) for start, end in pairwise(boundaries)
    ]


def within(column: str, ranges: Iterable[Range]) -> Column:
    """Build a predicate that is true when the column's value is in any of the ranges."""
    # A SQL string takes one Py4J call, whereas each Column operator takes many.
    predicates = (
        f"(`{column}` >= {_to_sql_literal(low)} AND `{column}` <= {_to_sql_literal(high)})"
        for low, high in ranges
    )
    return F.expr(" OR ".join(predicates) or "false")


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to avoid deeply nested expressions."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    mid = len(conditions) // 2
    return any_of(conditions[:mid]) | any_of(conditions[mid:])


def _to_sql_literal(value: int | str) -> str:
    return (
        f"CAST(X'{value.encode().hex()}' AS STRING)"
        if isinstance(value, str)
        else f"{value:d}"
    )


def _number(value: int | str) -> int:
    return (
        int.from_bytes(value.encode()[:8].ljust(8, b"\0"))
        if isinstance(value, str)
        else value
    )
