"""Live tables maintained by streaming aggregations.

No watermark is used: late events must always be counted, and a far-future timestamp from a skewed
clock must not close any window. Partial aggregation runs before the shuffle, so a hot key only
shuffles one row per task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.events.parsing import is_valid, route_messages, get_valid_events
from clickstar.functions.times import date_key, parse_local_time
from clickstar.functions.urls import extract_country_code, extract_domain
from clickstar.monitoring.flow import FLOW_THRESHOLDS, FlowLimits
from clickstar.operators.ranking import top_n_per_group
from clickstar.schemas import ARRIVAL_ORDER
from clickstar.session import cached
from clickstar.streaming.job import StreamJob
from clickstar.streaming.live_table import MergeOnReadTable


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update mode.

    `dropDuplicates` would shuffle all duplicates of a row to one task; this pre-aggregates them.
    In a streaming query, `current_timestamp` is the batch timestamp and is stable across retries.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    timestamped = stream.withColumn("_batch_time", F.current_timestamp())
    return (
        timestamped.groupBy(*stream.columns)
        .agg(is_new.alias("_new"))
        .filter("_new")
        .drop("_new")
    )


class FlowWindows(StreamJob):
    """Counts valid and bad messages per sliding arrival-time window and checks flow thresholds."""

    aggregates = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        thresholds: FlowLimits = FLOW_THRESHOLDS,
        slide: timedelta = timedelta(minutes=5),
    ):
        super().__init__(f"{folder}/checkpoint")
        self.limits, self.slide = thresholds, slide
        self.table = MergeOnReadTable(
            spark,
            f"{folder}/windows",
            key={"window_start": "timestamp_ntz"},
            values={
                "valid_records": "bigint",
                "bad_records": "bigint",
                "rows_per_minute": "double",
                "passed": "boolean",
            },
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        thresholds = self.limits
        duration, slide = (
            f"{span.total_seconds()} seconds"
            for span in (thresholds.window, self.slide)
        )
        valid_count = F.col("valid_records")
        bad_count = F.col("bad_records")
        return (
            route_messages(messages)
            .groupBy(
                F.window("kafka_ts", duration, slide)["start"].alias("window_start")
            )
            .agg(
                F.count_if(is_valid()).alias("valid_records"),
                F.count("error_reason").alias("bad_records"),
            )
            .withColumn(
                "rows_per_minute",
                valid_count / (thresholds.window / timedelta(minutes=1)),
            )
            .withColumn(
                "passed",
                (valid_count >= thresholds.min_recent_rows)
                & (bad_count <= thresholds.max_bad_records),
            )
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, batch_id)


class DeviceProfiles(StreamJob):
    """Maintains one profile per device, with each field's latest non-null value by event time."""

    aggregates = True
    FIELDS = ("store_id", "product_id", "resolution")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(f"{folder}/checkpoint")
        self.table = MergeOnReadTable(
            spark,
            f"{folder}/profiles",
            key={"device_id": "string"},
            values={
                "messages": "bigint",
                "first_seen": "timestamp_ntz",
                "last_seen": "timestamp_ntz",
                **dict.fromkeys(self.FIELDS, "string"),
            },
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        event_order = F.struct("time_stamp", *ARRIVAL_ORDER)

        def latest_non_null(name: str) -> Column:
            return F.max_by(name, F.when(F.col(name).isNotNull(), event_order)).alias(
                name
            )

        return (
            get_valid_events(messages, ["device_id", "time_stamp", *self.FIELDS])
            .filter(F.col("device_id") != "")
            .groupBy("device_id")
            .agg(
                F.count("*").alias("messages"),
                F.min("kafka_ts").alias("first_seen"),
                F.max("kafka_ts").alias("last_seen"),
                *map(latest_non_null, self.FIELDS),
            )
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, batch_id)


class HourlyStoreViews(StreamJob):
    """Maintains exact distinct counts of views, visitors and purchases per store and local hour."""

    aggregates = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(f"{folder}/checkpoint")
        self.table = MergeOnReadTable(
            spark,
            f"{folder}/hours",
            key={"store_id": "string", "date_key": "bigint"},
            values={"views": "bigint", "visitors": "bigint", "purchases": "bigint"},
            period="date_key",
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        events = get_valid_events(
            messages, ["store_id", "local_time", "ip", "collection"]
        ).select(
            "store_id",
            date_key(parse_local_time(F.col("local_time"))).alias("date_key"),
            F.col("id").alias("views"),
            F.col("ip").alias("visitors"),
            F.when(F.col("collection") == "purchase", F.col("id")).alias("purchases"),
        )
        unpivoted = events.unpivot(
            self.table.key, self.table.values, "measure", "member"
        )
        return deduplicate_stream(unpivoted.dropna(subset=["date_key", "member"]))

    def write(self, batch: DataFrame, batch_id: int) -> None:
        table = self.table
        counts = (
            F.count_if(F.col("measure") == name).alias(name) for name in table.values
        )
        with cached(batch.groupBy(*table.key).agg(*counts)) as increments:
            if increments.count():
                table.upsert(table.plus(increments, batch_id), batch_id)


class TopProducts(StreamJob):
    """Ranks the top N products by views per store country, deduplicating on event ID."""

    aggregates = True

    def __init__(self, spark: SparkSession, folder: str, top_n: int = 10):
        super().__init__(f"{folder}/checkpoint")
        self.places = top_n
        self.counts = MergeOnReadTable(
            spark,
            f"{folder}/counts",
            key={"country_code": "string", "product_id": "string"},
            values={"views": "bigint"},
        )
        self.table = MergeOnReadTable(
            spark,
            f"{folder}/board",
            key={"country_code": "string", "place": "int"},
            values={"product_id": "string", "views": "bigint"},
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        events = get_valid_events(messages, ["current_url", "product_id"]).dropna(
            subset="product_id"
        )
        country = extract_country_code(extract_domain(F.col("current_url")))
        return deduplicate_stream(
            events.select(country.alias("country_code"), "product_id", "id")
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        key_cols = self.counts.key
        with cached(
            batch.groupBy(*key_cols).agg(F.count("*").alias("views"))
        ) as increments:
            if not increments.count():
                return
            with cached(self.counts.plus(increments, batch_id)) as totals:
                self.counts.upsert(totals, batch_id)
                # Counts never decrease, so only products updated in this batch can enter the top N.
                candidates = totals.unionByName(
                    self.table.before(batch_id).drop("place")
                )
                latest_counts = candidates.groupBy(*key_cols).agg(
                    F.max("views").alias("views")
                )
                order_by = [F.desc("views"), "product_id"]
                leaderboard = top_n_per_group(
                    latest_counts, ["country_code"], order_by, self.places
                )
                self.table.upsert(leaderboard, batch_id)
