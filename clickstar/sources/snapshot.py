"""Read snapshots: exports of the topic and warehouse tables, with one `<name>.parquet` each.

The `queries` module of each package runs that package's jobs against a snapshot. Jobs write
to scratch space, so a snapshot is never modified. Queries that only read warehouse tables
also accept a live warehouse instead of a snapshot.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clickstar.schemas import FACT, TableSpec
from clickstar.sources.scratch import scratch_path
from clickstar.sources.topic import MessageFiles
from clickstar.sources.warehouse import Warehouse

# The default reporting period for snapshot queries.
MONTH_START = datetime(2025, 2, 1)
MONTH_END = datetime(2025, 3, 1)


def topic(folder: str) -> MessageFiles:
    """Return the snapshot's topic as a message source."""
    return MessageFiles(f"{folder}/product_view_messages.parquet")


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """Read all messages from the snapshot's topic."""
    return topic(folder).read(spark)


def warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Open `folder` for reading, whether it is a snapshot or the root of a live warehouse."""
    live_warehouse = Warehouse(spark, root=folder)
    return (
        live_warehouse
        if live_warehouse.table(FACT).exists()
        else Warehouse(spark, None, snapshot=folder)
    )


def table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read a single table."""
    return warehouse(spark, folder).read(spec)


def tables(spark: SparkSession, folder: str, *specs: TableSpec) -> list[DataFrame]:
    """Read multiple tables in the given order."""
    return list(map(warehouse(spark, folder).read, specs))


def clone(spark: SparkSession, folder: str) -> Warehouse:
    """A place in scratch space whose tables, once created, start with the exported rows."""
    return Warehouse(spark, scratch_path(spark, "warehouse"), snapshot=folder)


def empty_warehouse(spark: SparkSession) -> Warehouse:
    """A place in scratch space that holds no table yet."""
    return Warehouse(spark, scratch_path(spark, "warehouse"))
