"""Exact arithmetic on counts and 64-bit offsets."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide without casting to double, which has only 53 bits of precision."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "bigint"
    )


def percentage(part: Column, total: Column) -> Column:
    """Return `100 * part / total` rounded half up to two decimals, or null if `total` is 0."""
    percent = F.try_divide(
        (part * 100).cast("decimal(20,0)"), total.cast("decimal(20,0)")
    )
    return F.round(percent, 2).cast("double")


def share_within(value_col: str, *group_cols: str) -> Column:
    """Divide `value_col` of an already aggregated DataFrame by its total over `group_cols`."""
    return F.col(value_col) / F.sum(value_col).over(Window.partitionBy(*group_cols))


def sum_if(condition: Column, value_col: str) -> Column:
    """Sum `value_col` over rows matching `condition`, returning 0 if there are none."""
    return F.coalesce(F.sum(F.when(condition, F.col(value_col))), F.lit(0))
