"""Joins against stored tables, each with a fast path for small inputs and a scalable fallback."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

ROWS_PER_SHARD_CONF = "spark.clickstar.rowsPerShard"
_DEFAULT_ROWS_PER_SHARD = 5_000
_SHARDS_PER_TASK = 8
# Caps the broadcast list of keys to salt. Any other key accounts for under 0.01% of the rows.
_MAX_HOT_KEYS = 10_000
# Scanning a batch twice is worthwhile when the table is this many times larger.
_MIN_SIZE_RATIO = 4
# Below this size, broadcasting a table is cheaper than choosing a better join strategy.
_TINY_BYTES = 64 * 2**10
# Below this size, processing the rows in one task is faster than scheduling a shuffle.
_SINGLE_TASK_MAX_BYTES = 12 * 2**20
# Caps the prefilter broadcast, which holds an eight-byte hash per key regardless of key length.
_MAX_PREFILTER_KEYS = 2_000_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: measured for files and materialized caches, else derived."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast threshold."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df)


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the session's broadcast threshold in bytes; negative if auto-broadcast is disabled."""
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def fits_one_task(df: DataFrame) -> bool:
    """Return whether `df` is too small to be worth shuffling. False if auto-broadcast is disabled."""
    return (
        get_broadcast_threshold(df) >= 0
        and estimate_size_bytes(df) <= _SINGLE_TASK_MAX_BYTES
    )


def prefilter_by_keys(df: DataFrame, keys: DataFrame, max_keys: int) -> DataFrame:
    """Filter out rows with no match in `keys` during the scan, before any shuffle.

    Only hashes are compared, so false positives are possible. Falls back to `semi_join` when
    there are too many keys to broadcast. Column types must match on both sides.

    Args:
        max_keys: An upper bound on the number of distinct rows in `keys`.
    """
    if max_keys > _MAX_PREFILTER_KEYS:
        return semi_join(df, keys)
    key_hash = F.xxhash64(*keys.columns)
    hashes = F.broadcast(keys.select(key_hash.alias("_hash")).distinct())
    # A semi-join would be pushed into each branch of a union, repeating the broadcast.
    return hashes.join(df, key_hash == F.col("_hash")).drop("_hash")


def lookup_join(df: DataFrame, lookup_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left-join `lookup_df`, which must be unique per join key, so no row is lost or duplicated."""
    return lookup_join_all(df, [(lookup_df, on)])


def lookup_join_all(
    df: DataFrame, lookups: Iterable[tuple[DataFrame, Sequence[str]]]
) -> DataFrame:
    """Left-join several lookup tables to `df`, each on its own join keys.

    A small lookup table is broadcast. If only the keys of `df` are small, they prefilter the
    lookup scan, and the result is broadcast if its size is bounded. Otherwise both sides are
    shuffled, with hot keys salted by a hash of the whole row. `df` should therefore have no
    unused columns and no large groups of exact duplicates.
    """
    joined = df
    for lookup_df, join_keys in lookups:
        on = list(join_keys)
        keys = df.select(*on)
        if fits_broadcast(lookup_df):
            joined = joined.join(F.broadcast(lookup_df), on, "left")
        elif fits_broadcast(keys):
            filtered_lookup = lookup_df.join(F.broadcast(keys), on, "left_semi")
            # The keys bound the row count, but not the size of variable-width value columns.
            value_types = (
                field.dataType for field in lookup_df.schema if field.name not in on
            )
            is_bounded = all(
                isinstance(dtype, NumericType | BooleanType) for dtype in value_types
            )
            joined = joined.join(
                F.broadcast(filtered_lookup) if is_bounded else filtered_lookup,
                on,
                "left",
            )
        else:
            joined = _sharded_left_join(joined, lookup_df, _find_hot_keys(keys), on)
    return joined


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of `keys` on all its columns, using null-safe equality."""
    on = keys.columns
    keys = _prefix_join_keys(keys.distinct(), on)
    if fits_broadcast(keys):
        keys = F.broadcast(keys)
    return df.join(keys, _null_safe_join_condition(on), "left_semi")


def anti_join(df: DataFrame, existing: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `existing`. Expects one row per key in `df`.

    Spark cannot broadcast the left side of an anti-join, so even a small batch would shuffle every
    existing key. To avoid this, the batch's keys prefilter the scan.
    """
    on = list(on)
    existing = existing.select(*on)
    keys = df.select(*on)
    existing_bytes = estimate_size_bytes(existing)
    is_tiny = existing_bytes <= min(_TINY_BYTES, get_broadcast_threshold(existing))
    if (
        not is_tiny
        and fits_broadcast(keys)
        and existing_bytes > _MIN_SIZE_RATIO * estimate_size_bytes(keys)
    ):
        existing = existing.join(F.broadcast(keys), on, "left_semi")
    elif existing_bytes <= get_broadcast_threshold(existing):
        return df.join(F.broadcast(existing), on, "left_anti")
    return df.join(existing.distinct(), on, "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _find_hot_keys(keys: DataFrame) -> DataFrame:
    """Return the most frequent keys, including null, with the number of shards each needs."""
    on = keys.columns
    conf = keys.sparkSession.conf
    shard_size = int(conf.get(ROWS_PER_SHARD_CONF, str(_DEFAULT_ROWS_PER_SHARD)))
    max_shards = _SHARDS_PER_TASK * int(conf.get("spark.sql.shuffle.partitions"))
    num_shards = F.least(F.ceil(F.count("*") / shard_size), F.lit(max_shards))
    hot_keys = (
        keys.groupBy(*on).agg(num_shards.alias("_shards")).filter(F.col("_shards") > 1)
    )
    return _prefix_join_keys(
        hot_keys.orderBy(F.desc("_shards"), *on).limit(_MAX_HOT_KEYS), on
    )


def _sharded_left_join(
    df: DataFrame, lookup_df: DataFrame, hot_keys: DataFrame, on: list[str]
) -> DataFrame:
    def with_shard(side: DataFrame, shard: Column) -> DataFrame:
        with_shard_counts = side.join(
            F.broadcast(hot_keys), _null_safe_join_condition(on), "left"
        )
        return with_shard_counts.select(*side.columns, shard.alias("_shard"))

    num_shards = F.coalesce("_shards", F.lit(1))
    # Derive the salt from the row's content so that shard assignment is deterministic on task retry.
    salted_df = with_shard(df, F.pmod(F.xxhash64(*df.columns), num_shards))
    replicated_lookup = with_shard(
        lookup_df, F.explode(F.sequence(F.lit(0).cast("bigint"), num_shards - 1))
    )
    return salted_df.join(replicated_lookup, [*on, "_shard"], "left").drop("_shard")


def _prefix_join_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    return df.withColumnsRenamed({name: f"_other_{name}" for name in on})


def _null_safe_join_condition(on: Sequence[str]) -> Column:
    return reduce(
        operator.and_, (F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in on)
    )
