"""Compare data quality measurements with expected values, and fail the run on a violation."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from clickstar.functions.times import ntz_literal
from clickstar.operators.joins import union_all

DEFAULT_OPERATOR = "gt"
_COMPARISONS = {
    "gt": operator.gt,
    "gte": operator.ge,
    "lt": operator.lt,
    "lte": operator.le,
    "eq": operator.eq,
}


class CheckFailed(RuntimeError):
    """Raised when a report contains a failed check."""


class Expectation(NamedTuple):
    """The condition that a named measurement must satisfy.

    Without `expected` it is informational and always passes. Otherwise it fails if the comparison
    is false, the measurement is null or the operator is unknown.
    """

    name: str
    operator: str | None = None
    expected: float | None = None


class Check(NamedTuple):
    """An `Expectation` together with the scalar Spark SQL query that measures it."""

    name: str
    sql: str
    operator: str | None = None
    expected: float | None = None


def run_checks(
    spark: SparkSession,
    checks: Sequence[Check],
    tables: Mapping[str, DataFrame],
    as_of: datetime,
) -> DataFrame:
    """Run the checks as a single query and return their results in order.

    Check SQL can reference `tables` by name, and `as_of` through the single-row table `run`. The
    measurement is a result's first value: null if it is not numeric, or 0 if the result is empty.
    """
    if not checks:
        return evaluate_measurements(
            [measure(spark.range(0), {0: (F.count("*"), Expectation(""))})]
        ).limit(0)
    sql_tables = {
        **tables,
        "run": spark.range(1, numPartitions=1).select(
            ntz_literal(as_of).alias("as_of")
        ),
    }
    # CTEs scope the table names to this query without modifying the session's temp views.
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in sql_tables)
    measurements = []
    for position, check in enumerate(checks):
        query = check.sql.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
        result = spark.sql(f"WITH {ctes} (\n{query}\n) LIMIT 1", **sql_tables)
        actual = F.when(F.count("*") == 0, 0.0).otherwise(
            F.first(_first_value_as_double(result))
        )
        expectation = Expectation(check.name, check.operator, check.expected)
        measurements.append(measure(result, {position: (actual, expectation)}))
    return evaluate_measurements(measurements)


def measure(
    df: DataFrame, aggregates: Mapping[int, tuple[Column, Expectation]]
) -> DataFrame:
    """Compute several measurements in one pass. Each is keyed by its position in the report."""
    results = (
        F.struct(
            F.lit(position).alias("position"),
            F.lit(expectation.name).alias("check_name"),
            actual.cast("double").alias("actual"),
            F.lit(expectation.operator or DEFAULT_OPERATOR).alias("operator"),
            F.lit(expectation.expected).cast("double").alias("expected"),
        )
        for position, (actual, expectation) in aggregates.items()
    )
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def evaluate_measurements(measurements: Iterable[DataFrame]) -> DataFrame:
    """Combine the results of `measure` into an ordered report with a `passed` column."""
    actual = F.col("actual")
    expected = F.col("expected")
    passed = F.when(expected.isNull(), True)
    for name, compare in _COMPARISONS.items():
        passed = passed.when(F.col("operator") == name, compare(actual, expected))
    report = union_all(measurements).withColumn(
        "passed", F.coalesce(passed, F.lit(False))
    )
    return report.orderBy("position").drop("position")


def require_passed(report: DataFrame | Iterable[Row]) -> None:
    """Raise `CheckFailed` for the first report row where `passed` is false.

    The message lists the row's values and, if it has per-limit flags, the violated limits.
    """
    if isinstance(report, DataFrame):
        report = report.filter(~F.col("passed")).take(1)
    for row in report:
        fields = row.asDict()
        if not fields.pop("passed"):
            violations = [
                name.removesuffix("_ok")
                for name, value in fields.items()
                if value is False
            ]
            details = [
                f"{name}={value}"
                for name, value in fields.items()
                if type(value) is not bool
            ]
            raise CheckFailed(
                ", ".join([*(f"{name} limit broken" for name in violations), *details])
            )


def _first_value_as_double(result: DataFrame) -> Column:
    is_castable = isinstance(
        result.schema[0].dataType, NumericType | BooleanType | StringType
    )
    return (result[0] if is_castable else F.lit(None)).try_cast("double")
