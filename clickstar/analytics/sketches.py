"""Approximate aggregations using mergeable sketches whose size is bounded regardless of traffic."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.times import seconds_since

# 2^14 HyperLogLog registers: at most 16 KB, with a standard error of 0.8%.
_LOG_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# Each input partition yields one frequency sketch. These merge into this many groups, then globally.
_MERGE_GROUPS = 256


def visitor_sketches(fact: DataFrame) -> DataFrame:
    """Build a HyperLogLog visitor sketch and an exact view count per store and day."""
    # Hash IP addresses first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("ip_address"), _LOG_REGISTERS)
    return (
        fact.dropna(subset=["ip_address", "store_key", "event_ts"])
        .groupBy("store_key", F.to_date("event_ts").alias("view_day"))
        .agg(F.count("*").alias("views"), sketch.alias("sketch"))
    )


def estimate_unique_visitors(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate unique visitors per store and day, per store, per day and overall."""
    grain = F.lit(["store_day", "store", "day", "all"])[F.grouping_id().cast("int")]
    return (
        sketches.cube("store_key", "view_day")
        .agg(
            grain.alias("grain"),
            F.sum("views").alias("views"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("visitors"),
        )
        .select("grain", "store_key", "view_day", "views", "visitors")
    )


def estimate_delay_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate the daily p50, p95 and p99 delay from event time to ingestion, in seconds."""
    delay = seconds_since(F.col("time_stamp"), F.col("ingested_at"))
    quantiles = F.percentile_approx(
        delay, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        fact.dropna(subset=["ingested_at", "time_stamp"])
        .groupBy(F.to_date("ingested_at").alias("ingest_day"))
        .agg(
            F.count("*").alias("views"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
            F.max(delay).alias("max_delay"),
        )
    )


def find_heavy_hitters(
    fact: DataFrame, columns: Sequence[str], min_share: float = 0.001
) -> DataFrame:
    """Find values that account for at least `min_share` of a string column's non-null rows.

    A Misra-Gries sketch bounds the frequency error to `min_share / 4`, so every qualifying value
    is reported and none with a frequency below `min_share / 2`.
    """
    # The count error of Spark's sketch is at most 3.5 * rows / num_counters.
    num_counters = F.lit(math.ceil(3.5 / (min_share / 4)))
    top_k = F.lit(math.ceil(2 / min_share))
    sketch = F.col("summary")
    merged_sketches = (
        fact.unpivot([], list(columns), "column_name", "value")
        .dropna()
        .withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("column_name", "group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("value"), num_counters
            ).alias("summary"),
            F.count("*").alias("rows"),
        )
        .groupBy("column_name")
        .agg(
            F.call_function("approx_top_k_combine", sketch, num_counters).alias(
                "summary"
            ),
            F.sum("rows").alias("total_rows"),
        )
    )
    top_values = F.inline(F.call_function("approx_top_k_estimate", sketch, top_k))
    return merged_sketches.select(
        "column_name", top_values.alias("hot_value", "estimated_rows"), "total_rows"
    ).filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("total_rows"))
