"""The warehouse: a root directory with one subdirectory per table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from clickstar.schemas import WAREHOUSE_TABLES, TableSpec
from clickstar.session import run_concurrently
from clickstar.sources.tables import Table


@dataclass(frozen=True)
class Warehouse:
    """The tables stored under `root`.

    If `snapshot` points to a directory of `<table>.parquet` exports, each table starts as a
    zero-copy clone of its export. Without a root, the warehouse is a read-only view of it.
    """

    spark: SparkSession
    root: str | None
    snapshot: str | None = None
    claimed: Mapping[TableSpec, Table] = field(default_factory=dict)

    def table(self, spec: TableSpec) -> Table:
        """Return the table for `spec`, whether or not it exists yet."""
        if spec in self.claimed:
            return self.claimed[spec]
        path = f"{self.root}/{spec.name}" if self.root else None
        base = f"{self.snapshot}/{spec.name}.parquet" if self.snapshot else None
        return Table(self.spark, spec, path, base)

    def claim(self, specs: Iterable[TableSpec]) -> Warehouse:
        """Return a copy of this warehouse with new append fencing tokens for the given tables."""
        unclaimed = replace(self, claimed={})
        claim_tasks = {spec: unclaimed.table(spec).claim for spec in specs}
        return replace(self, claimed=run_concurrently(self.spark, claim_tasks))

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current rows of a table."""
        return self.table(spec).read()

    def read_existing(self) -> dict[TableSpec, DataFrame]:
        """Read the current rows of each table in `WAREHOUSE_TABLES` that exists."""
        tables = map(self.table, WAREHOUSE_TABLES)
        return {table.spec: table.read() for table in tables if table.exists()}

    def register_views(self) -> None:
        """Register the current contents of each existing table as a temporary view."""
        for spec, df in self.read_existing().items():
            df.createOrReplaceTempView(spec.name)

    def create(self, specs: Iterable[TableSpec] = WAREHOUSE_TABLES) -> Warehouse:
        """Create any missing tables, leaving existing ones unchanged."""
        run_concurrently(self.spark, {spec: self.table(spec).create for spec in specs})
        return self
