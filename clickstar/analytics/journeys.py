"""Visitor journey analytics: sessions, funnels, page transitions and attribution.

Only fact rows with a non-null `ip_address` and `time_stamp` are included. `time_stamp` is always
interpreted as seconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions.numbers import share_within
from clickstar.functions.times import SECONDS_PER_DAY
from clickstar.functions.urls import extract_domain, is_external
from clickstar.operators.graphs import find_tree_roots
from clickstar.operators.joins import lookup_join, union_all
from clickstar.operators.sequences import (
    BURST_SECONDS,
    as_of_join,
    neighbours,
    with_running_aggregates,
)
from clickstar.operators.sessions import (
    SESSION_TIMEOUT_SECONDS,
    session_slots,
    to_time_slot,
    with_session_start,
)
from clickstar.sources.scratch import materialize

PURCHASE_STEPS = ("product_view", "cart_add", "checkout", "purchase")
ATTRIBUTION_SECONDS = 7 * SECONDS_PER_DAY

_SLOT_KEYS = ["ip_address", "slot"]
_SESSION_KEYS = ["ip_address", "session_start"]


def filter_timestamped_views(fact: DataFrame) -> DataFrame:
    """Return the fact rows with a non-null IP address and timestamp."""
    return fact.filter(
        F.col("ip_address").isNotNull() & F.col("time_stamp").isNotNull()
    )


def sessions(fact: DataFrame) -> DataFrame:
    """Return one row per session with its time range, counts, entry/exit URLs and purchase flag."""
    views = filter_timestamped_views(fact)
    timestamp = F.col("time_stamp")
    url = F.col("current_url")
    # The min of each key gives the smallest non-null URL at the first (entry) or last (exit) second.
    # Bitwise NOT reverses the sort order and, unlike negation, cannot overflow.
    entry_sort_key = F.struct(timestamp, url.isNull(), url)
    exit_sort_key = F.struct(F.bitwise_not(timestamp), url.isNull(), url, timestamp)
    # Each slot's product set is bounded by the catalogue size, regardless of its view count.
    slots = views.groupBy("ip_address", to_time_slot()).agg(
        F.count("*").alias("views"),
        F.collect_set("product_key").alias("products"),
        F.min(entry_sort_key).alias("entry"),
        F.min(exit_sort_key).alias("leave"),
        F.bool_or(F.col("collection").eqNullSafe("purchase")).alias("purchased"),
    )
    slot_bounds = {
        "first_stamp": F.col("entry.time_stamp"),
        "last_stamp": F.col("leave.time_stamp"),
    }
    views_once_per_slot = F.when(F.col("number") > 0, 0).otherwise(F.col("views"))
    return (
        with_session_start(slots.withColumns(slot_bounds), "ip_address")
        .select("*", F.posexplode_outer("products").alias("number", "product_key"))
        .groupBy(_SESSION_KEYS)
        .agg(
            F.max("last_stamp").alias("session_end"),
            F.sum(views_once_per_slot).alias("views"),
            F.size(F.collect_set("product_key")).cast("bigint").alias("products"),
            F.min("entry")["current_url"].alias("entry_url"),
            F.min("leave")["current_url"].alias("exit_url"),
            F.bool_or("purchased").alias("purchased"),
        )
    )


def compute_funnel(
    fact: DataFrame, stores: DataFrame, steps: Sequence[str] = PURCHASE_STEPS
) -> DataFrame:
    """Count the sessions per store that reach each of `steps` in order, with conversion rates.

    Each step is greedily matched to its earliest eligible event, which leaves the most events
    available for later steps.
    """
    views = filter_timestamped_views(fact)
    timestamp = F.col("time_stamp")
    collection = F.col("collection")
    # Each set holds distinct seconds from one slot, so its size is at most `SESSION_TIMEOUT_SECONDS`.
    step_timestamps = F.array(
        *(F.collect_set(F.when(collection == step, timestamp)) for step in steps)
    )
    slots = (
        views.filter(collection.isin(*steps) & F.col("store_key").isNotNull())
        .groupBy("ip_address", to_time_slot(), "store_key")
        .agg(step_timestamps.alias("moments"))
        .join(session_slots(views, "ip_address"), _SLOT_KEYS)
        .withColumns({"reached_at": F.col("session_start"), "reached": F.lit(0)})
    )
    funnel_keys = [*_SESSION_KEYS, "store_key"]
    for index in range(len(steps)):
        eligible_timestamps = F.filter(
            F.col("moments")[index], lambda ts: ts >= F.col("reached_at")
        )
        slots = slots.withColumn(
            "reached_at",
            F.min(F.array_min(eligible_timestamps)).over(
                Window.partitionBy(funnel_keys)
            ),
        ).withColumn(
            "reached", F.col("reached") + F.col("reached_at").isNotNull().cast("int")
        )

    depth_counts = (
        slots.select(*funnel_keys, "reached")
        .distinct()
        .groupBy("store_key", "reached")
        .count()
    )
    step_sessions = F.when(F.col("reached") >= F.col("step"), F.col("count")).otherwise(
        0
    )
    previous_step_sessions = F.lag("sessions").over(
        Window.partitionBy("store_id").orderBy("step")
    )
    return (
        stores.select(
            "*", F.posexplode(F.lit(list(steps))).alias("index", "collection")
        )
        .withColumn("step", F.col("index") + 1)
        .join(depth_counts, "store_key", "left")
        .groupBy("store_id", "step", "collection")
        .agg(F.sum(step_sessions).alias("sessions"))
        .withColumn("conversion", F.try_divide("sessions", previous_step_sessions))
    )


def transitions(fact: DataFrame) -> DataFrame:
    """Aggregate in-session transitions between event types. Null marks session entry or exit."""
    events = filter_timestamped_views(fact).select(
        "ip_address", to_time_slot(), "time_stamp", "collection"
    )
    events = materialize(events.distinct(), "moments")
    session_events = events.dropna(subset="collection").join(
        session_slots(events, "ip_address"), _SLOT_KEYS
    )
    return (
        neighbours(
            session_events, _SESSION_KEYS, ["time_stamp", "collection"], BURST_SECONDS
        )
        .groupBy(
            F.col("earlier.collection").alias("from_collection"),
            F.col("later.collection").alias("to_collection"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.avg(F.col("later.time_stamp") - F.col("earlier.time_stamp")).alias(
                "mean_seconds"
            ),
        )
        .withColumn("share", share_within("moves", "from_collection"))
        .select("from_collection", "to_collection", "moves", "share", "mean_seconds")
    )


def attribute_last_touch(
    fact: DataFrame, referrers: DataFrame, window_seconds: int = ATTRIBUTION_SECONDS
) -> DataFrame:
    """Attribute each purchase to the visitor's latest external referrer in the lookback window.

    Running aggregates avoid joining purchases to touches. Each purchase reads the cumulative touch
    count and latest touch at purchase time, then subtracts the count just before its window starts.
    """
    views = filter_timestamped_views(fact)
    timestamp = F.col("time_stamp")
    purchase_ts = F.col("purchase_stamp")
    touches = (
        views.join(referrers, "referrer_key")
        .filter(
            is_external(F.col("referrer_domain"), extract_domain(F.col("current_url")))
        )
        .groupBy("ip_address", "time_stamp")
        .agg(
            F.count_distinct("referrer_domain").alias("domains"),
            F.struct(timestamp, F.min("referrer_domain").alias("domain")).alias(
                "touch"
            ),
        )
    )
    window_bounds = (
        views.filter(F.col("collection") == "purchase")
        .select("ip_address", timestamp.alias("purchase_stamp"))
        .distinct()
        .withColumn("too_early", F.try_subtract(purchase_ts, F.lit(window_seconds + 1)))
        .withColumn(
            "time_stamp", F.explode(F.array_compact(F.array(purchase_ts, "too_early")))
        )
    )
    history = with_running_aggregates(
        materialize(union_all([touches, window_bounds]), "touches"),
        ["ip_address"],
        "time_stamp",
        block_width=3_600,
        sums={"so_far": "domains"},
        maxima={"latest": "touch"},
    )
    signed_count = F.when(timestamp == purchase_ts, F.col("so_far")).otherwise(
        -F.col("so_far")
    )
    attributed_touch = F.when(F.col("touches") > 0, F.col("latest"))
    return (
        history.filter(purchase_ts.isNotNull())
        .groupBy("ip_address", purchase_ts)
        .agg(F.sum(signed_count).alias("touches"), F.max("latest").alias("latest"))
        .select(
            "ip_address",
            purchase_ts,
            attributed_touch["domain"].alias("referrer_domain"),
            attributed_touch["time_stamp"].alias("touch_stamp"),
            "touches",
        )
    )


def entries(fact: DataFrame) -> DataFrame:
    """Trace each page view's referrer chain back to its entry page.

    A view's parent is the visitor's latest view of the referring page in the previous 30 minutes.
    """
    page_views = materialize(
        filter_timestamped_views(fact)
        .dropna(subset="current_url")
        .groupBy("ip_address", "time_stamp", "current_url")
        .agg(F.min("referrer_url").alias("referrer"))
        .withColumn("node", F.monotonically_increasing_id()),
        "page-views",
    )
    columns = ("ip_address", "time_stamp", "node")
    children = page_views.select(*columns, F.col("referrer").alias("page")).dropna()
    parents = page_views.select(*columns, F.col("current_url").alias("page"))
    join_keys = ["ip_address", "page", "time_stamp"]
    lookups = children.select(*join_keys).distinct()
    matches = as_of_join(
        lookups,
        parents,
        join_keys[:2],
        "time_stamp",
        SESSION_TIMEOUT_SECONDS,
        strictly_before=True,
    )
    matched_children = children.join(matches, join_keys)
    parent = F.col("match.node").alias("parent")
    edges = materialize(matched_children.select("node", parent).dropna(), "links")

    entry_lookup = page_views.select(
        "node", "time_stamp", "current_url", "referrer"
    ).toDF("root", "entry_stamp", "entry_url", "entry_referrer")
    views_with_root = page_views.join(find_tree_roots(edges), "node", "left").select(
        "ip_address",
        "time_stamp",
        "current_url",
        F.coalesce("depth", F.lit(0)).alias("depth"),
        F.coalesce("root", "node").alias("root"),
    )
    return lookup_join(views_with_root, entry_lookup, ["root"]).drop("root")
