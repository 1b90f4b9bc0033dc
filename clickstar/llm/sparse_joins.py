"""Joins that reduce shuffling when most rows on the large side have no match.

A fixed-size broadcast Bloom filter identifies unmatched rows before the shuffle. This is only an
optimization: the remaining rows are joined exactly, and a saturated filter passes every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.operators.joins import fits_broadcast, lookup_join, union_all

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_FILTER_WORDS = 2**19


def row_key() -> Column:
    """Build a key that identifies a document even if its `doc_id` is null or not unique."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Return documents as (`key`, `row`), nesting their columns to avoid name collisions."""
    return docs.select(row_key(), F.struct("*").alias("row"))


def anti_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return documents whose `row_key` is not in `keys`, which must be distinct and materialized."""
    flagged = sparse_left_join(
        with_row_key(docs), keys.select("key", F.lit(True).alias("listed")), ["key"]
    )
    return flagged.filter(F.col("listed").isNull()).select("row.*")


def sparse_left_join(df: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left-join a materialized lookup table with one row per join key."""
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(on), "left")
    candidates, unmatched = split_by_key_filter(df, lookup, on)
    return union_all([candidates.join(lookup, list(on), "left"), unmatched])


def sparse_inner_join(df: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner-join a materialized lookup table with one row per key, splitting hot keys in `df`."""
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(on))
    candidates, _ = split_by_key_filter(df, lookup, on)
    joined = lookup_join(candidates, lookup.withColumn("_found", F.lit(True)), on)
    return joined.filter("_found").drop("_found")


def split_by_key_filter(
    df: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches with a Bloom filter on `lookup`."""
    hash_expr = f"xxhash64({', '.join(on)})"
    word_index = F.expr(f"pmod({hash_expr}, {_FILTER_WORDS})")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(({hash_expr} >> {shift}) & 63))"
            for shift in (32, 40, 48)
        )
    )
    bloom_filter = lookup.groupBy(word_index.alias("_place")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = df.join(F.broadcast(bloom_filter), word_index == F.col("_place"), "left")
    might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return tuple(
        probed.filter(condition).drop("_place", "_bits")
        for condition in (might_match, ~might_match)
    )
