"""Schemas for Kafka messages, events and warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


def to_ddl(columns: Mapping[str, str]) -> str:
    """Render a mapping of column names to Spark types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


MESSAGE_COLUMNS = {
    "kafka_partition": "bigint",
    "kafka_offset": "bigint",
    "kafka_ts": "timestamp_ntz",
    "kafka_key": "string",
    "kafka_value": "binary",
}
MESSAGE_KEY = ("kafka_partition", "kafka_offset")
ARRIVAL_ORDER = ("kafka_ts", "kafka_partition", "kafka_offset")

# Fields sent by the store's tracker. Any of them may be missing or null.
EVENT_FIELDS = {
    "id": "string",
    "time_stamp": "bigint",
    "ip": "string",
    "user_agent": "string",
    "resolution": "string",
    "device_id": "string",
    "api_version": "string",
    "store_id": "string",
    "local_time": "string",
    "show_recommendation": "boolean",
    "current_url": "string",
    "referrer_url": "string",
    "email_address": "string",
    "collection": "string",
    "product_id": "string",
    "option": "array<map<string,string>>",
}


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema, keys and partitioning.

    Attributes:
        columns: Ordered column names and Spark types. In the ten warehouse tables, the first
            column is the primary key.
        natural_key: The columns that identify a dimension member in an event.
        widths: The maximum expected length, in code points, of each length-limited string column.
        stamp: The timestamp column whose date determines a row's partition.
        day: The name of the date partition column.
        lineage: Metadata columns that record a row's source. Excluded from reads by default.
    """

    name: str
    columns: Mapping[str, str]
    natural_key: tuple[str, ...] = ()
    widths: Mapping[str, int] = field(default_factory=dict)
    stamp: str | None = None
    day: str | None = None
    lineage: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        """The name of the first column."""
        return next(iter(self.columns))


# `source` is a topic partition or a table; `source_position` is the offset or row ID in it.
_SOURCE_LINEAGE = {"source": "string", "source_position": "bigint"}

DIM_DATE = TableSpec(
    "dim_date",
    {"date_key": "bigint", "year": "int", "month": "int", "day": "int", "hour": "int"},
    natural_key=("date_key",),
)
DIM_DEVICE = TableSpec(
    "dim_device",
    {
        "device_key": "bigint",
        "browser": "string",
        "os": "string",
        "device_type": "string",
    },
    natural_key=("browser", "os", "device_type"),
    widths={"browser": 100, "os": 100, "device_type": 50},
)
DIM_PRODUCT = TableSpec(
    "dim_product",
    {"product_key": "bigint", "product_id": "string"},
    natural_key=("product_id",),
    widths={"product_id": 100},
)
DIM_STORE = TableSpec(
    "dim_store",
    {"store_key": "bigint", "store_id": "string"},
    natural_key=("store_id",),
    widths={"store_id": 50},
)
DIM_REFERRER = TableSpec(
    "dim_referrer",
    {"referrer_key": "bigint", "referrer_domain": "string"},
    natural_key=("referrer_domain",),
    widths={"referrer_domain": 255},
)
DIM_LOCATION = TableSpec(
    "dim_location",
    {
        "location_key": "bigint",
        "ip_address": "string",
        "country_code": "string",
        "domain": "string",
    },
    natural_key=("ip_address",),
    widths={"ip_address": 50, "country_code": 10, "domain": 255},
)
FACT = TableSpec(
    "fact_product_view",
    {
        "view_id": "string",
        "date_key": "bigint",
        "product_key": "bigint",
        "store_key": "bigint",
        "location_key": "bigint",
        "device_key": "bigint",
        "referrer_key": "bigint",
        "event_ts": "timestamp_ntz",
        "event_hour": "int",
        "time_stamp": "bigint",
        "current_url": "string",
        "referrer_url": "string",
        "ip_address": "string",
        "collection": "string",
        "api_version": "string",
        "ingested_at": "timestamp_ntz",
    },
    widths={"view_id": 100, "ip_address": 50, "collection": 100, "api_version": 20},
    stamp="ingested_at",
    day="ingest_day",
    lineage=_SOURCE_LINEAGE,
)
DEAD_LETTERS = TableSpec(
    "bad_product_view_records",
    {
        "id": "bigint",
        "batch_id": "bigint",
        "kafka_value": "string",
        "error_reason": "string",
        "ingested_at": "timestamp_ntz",
    },
    widths={"error_reason": 255},
    stamp="ingested_at",
    day="ingest_day",
    lineage={**_SOURCE_LINEAGE, "value_hash": "bigint"},
)
RAW = TableSpec(
    "raw_product_view",
    {"id": "bigint", "raw_data": "string", "transferred_at": "timestamp_ntz"},
    stamp="transferred_at",
    day="transfer_day",
    lineage={
        "kafka_partition": "bigint",
        "kafka_offset": "bigint",
        "run_number": "bigint",
    },
)
CONSUMER_COMMITS = TableSpec(
    "consumer_commits",
    {
        "commit_id": "bigint",
        "consumer_group": "string",
        "kafka_partition": "bigint",
        "next_offset": "bigint",
        "committed_at": "timestamp_ntz",
    },
)
# The web server access log, which also includes clients that never run the tracker.
CLIENT_REQUESTS = TableSpec(
    "client_requests",
    {"request_id": "bigint", "requested_at": "timestamp_ntz", "user_agent": "string"},
)


def make_archive_spec(source: TableSpec, name: str | None = None) -> TableSpec:
    """Build an archive table spec with the source columns plus an `archived_at` timestamp."""
    return TableSpec(
        name or f"{source.name}_archive",
        {**source.columns, "archived_at": "timestamp_ntz"},
        stamp="archived_at",
        day="archive_day",
        lineage=source.lineage,
    )


RAW_ARCHIVE = make_archive_spec(RAW)

# The date key is derived from the event; the other five are surrogate keys that need a lookup.
SURROGATE_KEY_DIMENSIONS = (
    DIM_DEVICE,
    DIM_PRODUCT,
    DIM_STORE,
    DIM_LOCATION,
    DIM_REFERRER,
)
SURROGATE_KEYS = tuple(dimension.key for dimension in SURROGATE_KEY_DIMENSIONS)
DIMENSIONS = (DIM_DATE, *SURROGATE_KEY_DIMENSIONS)
STAR_TABLES = (FACT, *DIMENSIONS, DEAD_LETTERS)
WAREHOUSE_TABLES = (*STAR_TABLES, RAW, RAW_ARCHIVE)
