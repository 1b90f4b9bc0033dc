"""Live tables that late events can update: device sessions and view-to-cart matches.

Spark's session windows and stream-stream joins either need a watermark, which drops late
events, or generate all pairs. These jobs store events in a log instead, and each batch
recomputes only the results within 30 minutes of one of its events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstar.events.parsing import get_valid_events
from clickstar.operators.joins import (
    lookup_join,
    semi_join,
    prefilter_by_keys,
    union_all,
)
from clickstar.operators.ranges import any_of, covering_ranges, within
from clickstar.operators.sequences import as_of_join
from clickstar.operators.sessions import (
    SESSION_TIMEOUT_SECONDS,
    to_time_slot,
    with_session_start,
)
from clickstar.schemas import MESSAGE_KEY
from clickstar.session import cached
from clickstar.streaming.event_log import EventLog
from clickstar.streaming.job import StreamJob
from clickstar.streaming.live_table import MergeOnReadTable


class DeviceSessions(StreamJob):
    """Sessions per device, including open ones. A late event may extend one or merge two."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(f"{folder}/checkpoint")
        self.log = EventLog(
            spark,
            f"{folder}/events",
            {"device_id": "string", "id": "string", "adds": "boolean"},
        )
        self.table = MergeOnReadTable(
            spark,
            f"{folder}/sessions",
            key={"device_id": "string", "session_start": "bigint"},
            values={"session_end": "bigint", "events": "bigint", "cart_adds": "bigint"},
            period="session_start",
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        is_cart_add = F.col("collection").eqNullSafe("cart_add")
        return (
            get_valid_events(messages, ["device_id", "time_stamp", "collection"])
            .filter((F.col("device_id") != "") & F.col("time_stamp").isNotNull())
            .select(
                "device_id",
                "id",
                "time_stamp",
                "kafka_ts",
                to_time_slot(),
                is_cart_add.alias("adds"),
            )
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as events:
            self.log.append(events, batch_id)
            event_count = events.count()
            with cached(self._changed_spans(events, event_count, batch_id)) as spans:
                start_changed = ~F.col("is_new") & (
                    F.col("first_stamp") != F.col("session_start")
                )
                old_bounds = {
                    "session_start": F.col("first_stamp"),
                    "session_end": F.col("last_stamp"),
                }
                superseded_sessions = spans.filter(start_changed).withColumns(
                    old_bounds
                )
                sessions = self._sessions(events, event_count, spans, batch_id)
                self.table.upsert(sessions, batch_id, superseded_sessions)

    def _changed_spans(
        self, events: DataFrame, event_count: int, batch_id: int
    ) -> DataFrame:
        """Return the batch's time spans and affected stored sessions, with new session starts."""
        new_spans = events.groupBy("device_id", "slot").agg(
            F.min("time_stamp").alias("first_stamp"),
            F.max("time_stamp").alias("last_stamp"),
        )
        scan_filter = any_of(
            [_overlaps_slot_range(*slots) for slots in covering_ranges(events, "slot")]
        )
        devices = events.select("device_id")
        stored_spans = self.table.before(
            batch_id, devices, scan_filter, event_count
        ).withColumnsRenamed(
            {"session_start": "first_stamp", "session_end": "last_stamp"}
        )
        spans = with_session_start(
            union_all([new_spans.drop("slot"), stored_spans]), "device_id"
        )
        window = Window.partitionBy(*self.table.key)
        is_new = F.col("events").isNull()
        flags = {
            "is_new": is_new,
            "is_touched": F.bool_or(is_new).over(window),
            "merges": F.count("events").over(window) > 1,
        }
        return spans.withColumns(flags).filter("is_touched")

    def _sessions(
        self, events: DataFrame, event_count: int, spans: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the changed sessions, incrementing their stored counts for unseen event ids.

        Only merged sessions are fully recounted, since their event ids may overlap. Unneeded
        logged events are filtered out in the scan; false positives do not affect the counts.
        """
        key, is_merged = self.table.key, F.col("merges")
        # A session has an event in every slot that it covers, so this adds no empty slots.
        covered_slot = F.explode(
            F.sequence(to_time_slot("first_stamp"), to_time_slot("last_stamp"))
        )
        slots = spans.select(*key, "is_new", is_merged, covered_slot.alias("slot"))
        event_dfs = [events.withColumn("is_earlier", F.lit(False))]
        if batch_id:
            stored_slots = slots.filter("NOT is_new")
            duplicate_candidates = self.log.during(
                covering_ranges(stored_slots, "slot")
            )
            duplicate_candidates = duplicate_candidates.filter(
                within("id", covering_ranges(events, "id"))
            )
            merged_slots = stored_slots.filter(is_merged).select("device_id", "slot")
            events_to_recount = self.log.during(covering_ranges(merged_slots, "slot"))
            prior_events = prefilter_by_keys(
                events_to_recount, merged_slots, merged_slots.count()
            ).union(
                prefilter_by_keys(
                    duplicate_candidates, events.select("device_id", "id"), event_count
                )
            )
            prior_events = prior_events.filter(F.col("batch_id") < batch_id)
            event_dfs.append(prior_events.withColumn("is_earlier", F.lit(True)))

        already_counted = F.col("is_earlier") & ~is_merged
        all_events = union_all(event_dfs).select(
            "device_id", "slot", "id", "adds", "is_earlier"
        )
        increments = (
            lookup_join(
                all_events, slots.drop("is_new").distinct(), ["device_id", "slot"]
            )
            .dropna(subset="session_start")
            .groupBy(*key, "id")
            .agg(
                (~F.bool_or(already_counted)).cast("bigint").alias("events"),
                (F.bool_or("adds") & ~F.bool_or(F.col("adds") & already_counted))
                .cast("bigint")
                .alias("cart_adds"),
            )
        )
        stored_counts = (
            F.when(~is_merged, F.col(name)).alias(name)
            for name in ("events", "cart_adds")
        )
        return (
            union_all([increments, spans.select(*key, "last_stamp", *stored_counts)])
            .groupBy(*key)
            .agg(
                F.max("last_stamp").alias("session_end"),
                F.sum("events").alias("events"),
                F.sum("cart_adds").alias("cart_adds"),
            )
        )


def _overlaps_slot_range(first_slot: int, last_slot: int) -> Column:
    """Check whether a stored session overlaps the range, padded by one slot on each side."""
    lower_bound = max((first_slot - 1) * SESSION_TIMEOUT_SECONDS, -(2**63))
    upper_bound = min((last_slot + 2) * SESSION_TIMEOUT_SECONDS, 2**63 - 1)
    return (F.col("session_end") >= lower_bound) & (
        F.col("session_start") <= upper_bound
    )


class CartMatches(StreamJob):
    """Matches each cart add to the device's latest view of the product in the prior 30 minutes."""

    SUBJECT = ("device_id", "product_id")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(f"{folder}/checkpoint")
        join_key_schema = dict.fromkeys(self.SUBJECT, "string")
        self.views = EventLog(
            spark, f"{folder}/views", {**join_key_schema, "id": "string"}
        )
        self.table = MergeOnReadTable(
            spark,
            f"{folder}/matches",
            key=dict.fromkeys(MESSAGE_KEY, "bigint"),
            values={
                "cart_id": "string",
                **join_key_schema,
                "time_stamp": "bigint",
                "slot": "bigint",
                "view_id": "string",
                "seconds_to_cart": "bigint",
            },
            period="slot",
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return (
            get_valid_events(messages, [*self.SUBJECT, "time_stamp", "collection"])
            .filter(F.col("collection").isin("product_view", "cart_add"))
            .withColumns(
                {"device_id": F.nullif("device_id", F.lit("")), "slot": to_time_slot()}
            )
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Match the batch's cart adds, and rematch stored ones that a new view may precede."""
        join_keys = [*self.SUBJECT, "time_stamp"]
        slot = F.col("slot")
        is_view = F.col("collection") == "product_view"
        with cached(batch_df) as events:
            views = events.filter(is_view).dropna(subset=join_keys)
            self.views.append(views, batch_id)
            affected_slots = views.select(
                *self.SUBJECT, F.explode(F.array(slot, slot + 1)).alias("slot")
            )
            new_carts = events.filter(~is_view).withColumnRenamed("id", "cart_id")
            affected_carts = union_all(
                [new_carts, self.table.before(batch_id, among=affected_slots)]
            )
            with cached(
                affected_carts.select(*MESSAGE_KEY, "cart_id", *join_keys, slot)
            ) as carts:
                matches = self._match(
                    carts.select(*join_keys, slot).dropna().distinct()
                )
                self.table.upsert(lookup_join(carts, matches, join_keys), batch_id)

    def _match(self, cart_keys: DataFrame) -> DataFrame:
        """As-of join each distinct cart key to the logged views. Duplicates share the match."""
        timestamp = F.col("time_stamp")
        slot = F.col("slot")
        lookup_slots = cart_keys.select(
            *self.SUBJECT, F.explode(F.array(slot - 1, slot)).alias("slot")
        )
        logged_views = self.views.during(covering_ranges(lookup_slots, "slot"))
        views = semi_join(logged_views, lookup_slots).select(
            *self.SUBJECT, timestamp, "id"
        )
        return as_of_join(
            cart_keys, views, self.SUBJECT, "time_stamp", SESSION_TIMEOUT_SECONDS
        ).select(
            *self.SUBJECT,
            timestamp,
            F.col("match.id").alias("view_id"),
            (timestamp - F.col("match.time_stamp")).alias("seconds_to_cart"),
        )
