"""Deduplicate, rank and number rows without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.operators.sequences import with_running_aggregates

_KEY_BUCKETS = 16_384
_TIE_BREAK_BUCKETS = 64
_POSITIONS_PER_BLOCK = 65_536


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Keep the row with the lowest `order_by` per key, partially deduplicating before the shuffle."""
    value_cols_sql = ", ".join(f"`{name}`" for name in df.columns if name not in keys)
    first_rows = df.groupBy(*keys).agg(
        F.min_by(F.expr(f"struct({value_cols_sql})"), order_by).alias("_first")
    )
    return first_rows.select(*keys, "_first.*")


def mark_first(df: DataFrame, key: str, order_by: Sequence[Column]) -> DataFrame:
    """Keep all rows and add `is_first`, true for exactly one row per key: the first by `order_by`.

    Rows are ranked within each input partition, and only the first from each is ranked globally.
    Even a heavily skewed key therefore sends at most one partition's worth of rows to a task.
    """
    local_window = Window.partitionBy(key, "_split").orderBy(*order_by)
    global_window = Window.partitionBy(key, "_lost_in").orderBy(*order_by, "_split")
    return (
        df.withColumn("_split", F.spark_partition_id())
        .withColumn(
            "_lost_in", F.when(F.row_number().over(local_window) > 1, F.col("_split"))
        )
        .withColumn(
            "is_first",
            F.col("_lost_in").isNull() & (F.row_number().over(global_window) == 1),
        )
        .drop("_split", "_lost_in")
    )


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Keep the first `n` rows per group and add their row number as `place`.

    Spark applies the limit before and after the shuffle, so a task emits at most `n` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def with_rank(df: DataFrame, group: Sequence[str], score: Column) -> DataFrame:
    """Add `place`: the rank within the group by descending integer `score`, with gaps after ties.

    Ranks are computed from a histogram of scores, so the rows themselves are never sorted.
    """
    scored = df.withColumn("_behind", -score)
    histogram = scored.groupBy(*group, "_behind").agg(F.count("*").alias("_tied"))
    cumulative_counts = with_running_aggregates(
        histogram, group, "_behind", _POSITIONS_PER_BLOCK, sums={"_so_far": "_tied"}
    )
    rank = F.col("_so_far") - F.col("_tied") + 1
    ranks = cumulative_counts.select(*group, "_behind", rank.alias("place"))
    return scored.join(ranks, [*group, "_behind"]).drop("_behind")


def with_row_number(
    df: DataFrame, group: Sequence[str], score: Column, key: str
) -> DataFrame:
    """Number each group's rows as `place` by descending integer `score`, breaking ties by `key` hash."""
    salted_score = score * _TIE_BREAK_BUCKETS + F.pmod(
        F.xxhash64(key), F.lit(_TIE_BREAK_BUCKETS)
    )
    tie_row_number = F.row_number().over(
        Window.partitionBy(*group, "place").orderBy(key)
    )
    ranked = with_rank(df, group, salted_score)
    return ranked.withColumn("place", F.col("place") + tie_row_number - 1)


def with_surrogate_keys(
    df: DataFrame,
    key_col: str,
    offset: int | Column,
    natural_key: Sequence[str],
    group: Sequence[str] = (),
) -> DataFrame:
    """Assign each row a surrogate key greater than `offset` and unique within its `group`.

    Rows are hashed on `natural_key` into buckets with independent, interleaved sequences. Unlike
    hash keys, these cannot collide, and they are deterministic across task retries.
    """
    bucket = F.pmod(F.xxhash64(*natural_key), F.lit(_KEY_BUCKETS))
    bucket_window = Window.partitionBy(*group, bucket).orderBy(*natural_key)
    row_index = F.row_number().over(bucket_window).cast("bigint") - 1
    numbered = df.withColumn(key_col, row_index * _KEY_BUCKETS + bucket + 1)
    return numbered.withColumn(key_col, F.col(key_col) + offset)
