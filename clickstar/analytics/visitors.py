"""Visitor analytics: active visitors, cohort retention, bot detection and identity resolution."""

from __future__ import annotations

import string
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.events.parsing import get_valid_events
from clickstar.functions.numbers import sum_if
from clickstar.operators.graphs import connected_components
from clickstar.operators.joins import lookup_join, union_all
from clickstar.operators.sequences import with_rolling_sum
from clickstar.sources.scratch import materialize


def compute_daily_activity(fact: DataFrame, start: date, end: date) -> DataFrame:
    """Compute exact daily active, 7-day active and new visitors for each day in [`start`, `end`).

    Each active day is exploded into at most seven days, stopping before the visitor's next visit.
    This counts each visitor once per day without a distinct count over every window.
    """
    visitor_window = Window.partitionBy("ip_address").orderBy("day")
    day = F.col("day")
    active_until = F.least(day + 6, F.lead(day).over(visitor_window) - 1)
    expanded_days = (
        _distinct_visitor_days(fact)
        .withColumns(
            {
                "until": active_until,
                "is_first": F.lag(day).over(visitor_window).isNull(),
            }
        )
        .select(
            "day", "is_first", F.explode(F.sequence(day, "until")).alias("view_day")
        )
    )
    date_spine = fact.sparkSession.range((end - start).days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("view_day")
    )
    view_day = F.col("view_day")
    return (
        union_all(
            [date_spine, expanded_days.filter((view_day >= start) & (view_day < end))]
        )
        .groupBy(view_day)
        .agg(
            F.count_if(day == view_day).alias("daily_visitors"),
            F.count(day).alias("weekly_visitors"),
            F.count_if((day == view_day) & F.col("is_first")).alias("new_visitors"),
        )
    )


def compute_cohort_retention(fact: DataFrame) -> DataFrame:
    """Compute day-N retention for each daily cohort of new visitors."""
    return (
        _distinct_visitor_days(fact)
        .withColumn("cohort_day", F.min("day").over(Window.partitionBy("ip_address")))
        .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("days_later"))
        .agg(F.count("*").alias("visitors"))
        .withColumn(
            "cohort_size", F.max("visitors").over(Window.partitionBy("cohort_day"))
        )
        .withColumn("retention", F.col("visitors") / F.col("cohort_size"))
    )


def detect_bursts(
    fact: DataFrame, window_seconds: int = 60, min_views: int = 20
) -> DataFrame:
    """Find IP addresses with at least `min_views` views in any rolling window of `window_seconds`."""
    views = fact.select("ip_address", "time_stamp").dropna()
    per_second = views.groupBy("ip_address", "time_stamp").count()
    rolling_views = F.col("pace")
    return (
        with_rolling_sum(
            per_second, ["ip_address"], "time_stamp", "count", window_seconds, "pace"
        )
        .groupBy("ip_address")
        .agg(
            F.max(rolling_views).alias("peak_views"),
            F.min(F.struct(-rolling_views, "time_stamp"))["time_stamp"].alias(
                "peak_stamp"
            ),
            sum_if(rolling_views >= min_views, "count").alias("burst_views"),
            F.sum("count").alias("views"),
        )
        .filter(F.col("peak_views") >= min_views)
        .withColumn(
            "traffic_share", F.col("views") / views.select(F.count("*")).scalar()
        )
    )


def resolve_identities(messages: DataFrame) -> DataFrame:
    """Group devices that share accounts, directly or transitively, into shopper identities.

    Graph nodes are accounts, and only devices with multiple accounts add edges. A guest email
    shared by a million devices is therefore one node rather than a million edges.
    """
    normalized_email = F.translate(
        F.trim("email_address"), string.ascii_uppercase, string.ascii_lowercase
    )
    logins = materialize(
        get_valid_events(messages, ["device_id", "email_address"])
        .filter(F.col("device_id") != "")
        .select("device_id", F.nullif(normalized_email, F.lit("")).alias("account"))
        .distinct(),
        "logins",
    )
    # Use each device's minimum account as its primary (`home`) and link its other accounts to it.
    primary_accounts = logins.groupBy("device_id").agg(F.min("account").alias("home"))
    edges = lookup_join(logins, primary_accounts, ["device_id"]).select(
        "account", "home"
    )
    components = connected_components(edges.toDF("source", "target")).toDF(
        "home", "component"
    )

    identified_devices = lookup_join(
        primary_accounts.dropna(), components, ["home"]
    ).select("device_id", F.coalesce("component", "home").alias("component"))
    # `components` has one row per linked account. An identity with no edges has exactly one account.
    identities = (
        union_all([identified_devices, components])
        .groupBy("component")
        .agg(
            F.min("device_id").alias("identity_id"),
            F.count("device_id").alias("devices"),
            F.greatest(F.count("home"), F.lit(1)).alias("accounts"),
        )
    )
    anonymous_devices = primary_accounts.filter(F.col("home").isNull()).select(
        "device_id", "device_id", F.lit(1), F.lit(0)
    )
    return (
        lookup_join(identified_devices, identities, ["component"])
        .drop("component")
        .union(anonymous_devices)
    )


def _distinct_visitor_days(fact: DataFrame) -> DataFrame:
    """Return one row per visitor and active day, which bounds the size of per-visitor windows."""
    return (
        fact.select("ip_address", F.to_date("event_ts").alias("day"))
        .dropna()
        .distinct()
    )
