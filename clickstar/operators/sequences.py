"""Order-dependent calculations for skewed keys with too many rows for one task.

A plain window sends all rows for a key to one task, and a crawler can account for a third of the
traffic. These operators split each key's sequence into fixed-width blocks, process the blocks in
parallel and combine results across block boundaries. Keys and positions must not be null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions.numbers import floor_div

# Block width in seconds: small enough to split a crawler's burst, while keeping blocks per day low.
BURST_SECONDS = 30

_SPANS_PER_BLOCK = 64


def neighbours(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], block_width: int
) -> DataFrame:
    """Pair consecutive rows for each key as the structs `earlier` and `later`.

    The structs contain the `order_by` columns, the first of which must be an integer. Each key's
    first pair has a null `earlier`, and its last pair has a null `later`.
    """
    blocked = df.select(
        *keys, *order_by, floor_div(F.col(order_by[0]), block_width).alias("_block")
    )
    sort_key = F.struct(*order_by)

    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    inner_pairs = blocked.select(
        *keys,
        F.lag(sort_key).over(block_window).alias("earlier"),
        sort_key.alias("later"),
    )

    key_window = Window.partitionBy(*keys).orderBy("_block")
    blocks = (
        blocked.groupBy(*keys, "_block")
        .agg(F.min(sort_key).alias("head"), F.max(sort_key).alias("tail"))
        .withColumn("before", F.lag("tail").over(key_window))
        .withColumn("is_final", F.lead("_block").over(key_window).isNull())
    )
    start_pair = F.struct(
        F.col("before").alias("earlier"), F.col("head").alias("later")
    )
    end_pair = F.struct(F.col("tail").alias("earlier"), F.lit(None).alias("later"))
    boundary_pairs = F.when(F.col("is_final"), F.array(start_pair, end_pair)).otherwise(
        F.array(start_pair)
    )
    return inner_pairs.filter(F.col("earlier").isNotNull()).union(
        blocks.select(*keys, F.inline(boundary_pairs))
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    block_width: int,
    sums: Mapping[str, str],
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and maxima per key, over all rows up to and including the current position.

    `sums` and `maxima` map output column names to source columns. Callers should pre-aggregate
    so that each position has only a few rows.
    """
    aggregates = {name: (F.sum, source) for name, source in sums.items()}
    aggregates |= {name: (F.max, source) for name, source in (maxima or {}).items()}

    blocked = df.withColumn("_block", floor_div(F.col(position), block_width))
    block_totals = blocked.groupBy(*keys, "_block").agg(
        *(agg_fn(source).alias(name) for name, (agg_fn, source) in aggregates.items())
    )
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = F.struct(
        *(
            agg_fn(name).over(preceding_blocks).alias(name)
            for name, (agg_fn, _) in aggregates.items()
        )
    )
    with_carry = blocked.join(
        block_totals.select(*keys, "_block", carry.alias("_carry")), [*keys, "_block"]
    )

    block_window = Window.partitionBy(*keys, "_block").orderBy(position)
    output_cols = {}
    for name, (agg_fn, source) in aggregates.items():
        partials = (F.col("_carry")[name], agg_fn(source).over(block_window))
        output_cols[name] = (
            _null_safe_add(*partials) if name in sums else F.greatest(*partials)
        )
    return with_carry.withColumns(output_cols).drop("_block", "_carry")


def with_rolling_sum(
    df: DataFrame, keys: Sequence[str], position: str, value: str, span: int, name: str
) -> DataFrame:
    """Add `name`: the per-key sum of `value` over the `span` positions ending at the current one.

    Rows near the end of a block are replicated into the next. Each position must have only a few rows.
    """
    block_width = span * _SPANS_PER_BLOCK
    offset = F.pmod(F.col(position), F.lit(block_width))
    block_shifts = F.sequence(F.lit(0), (offset + span > block_width).cast("int"))
    rolling_window = (
        Window.partitionBy(
            *keys, floor_div(F.col(position), block_width) + F.col("_lent")
        )
        .orderBy(offset - F.col("_lent") * block_width)
        .rangeBetween(1 - span, 0)
    )
    return (
        df.withColumn("_lent", F.explode(block_shifts))
        .withColumn(name, F.sum(value).over(rolling_window))
        .filter(F.col("_lent") == 0)
        .drop("_lent")
    )


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    position: str,
    tolerance: int,
    strictly_before: bool = False,
) -> DataFrame:
    """Add `match`: the latest right row with the same keys, at most `tolerance` before the left row.

    `match` is a struct of the right row's position and other non-key columns, or null if there is
    no match. Ties are broken by the lowest values of those columns. No candidate pairs are
    generated: both sides are unioned and sorted, and the last right row is forward-filled. Each
    position should have only a few rows, so match distinct positions and join the rest back.
    """
    value_cols = [name for name in right_df.columns if name not in (*keys, position)]
    block = floor_div(F.col(position), tolerance)
    replicated_right = (
        right_df.groupBy(*keys, position)
        .agg(F.min(F.struct(position, *value_cols)).alias("_mark"))
        .withColumn("_block", F.explode(F.array(block, block + 1)))
    )
    is_left = F.col("_mark").isNull()
    fill_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(position, ~is_left if strictly_before else is_left)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within_tolerance = F.col(position) - F.col("match")[position] <= tolerance
    return (
        left_df.withColumn("_block", block)
        .unionByName(replicated_right, allowMissingColumns=True)
        .withColumn("match", F.last("_mark", ignorenulls=True).over(fill_window))
        .filter(is_left)
        .select(
            *left_df.columns, F.when(within_tolerance, F.col("match")).alias("match")
        )
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))
