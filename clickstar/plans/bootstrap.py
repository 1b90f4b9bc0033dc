"""Initialize a warehouse and migrate data into it from an existing one."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame

from clickstar.schemas import WAREHOUSE_TABLES, TableSpec
from clickstar.session import run_concurrently
from clickstar.sources.fencing import Superseded
from clickstar.sources.warehouse import Warehouse


def bootstrap_warehouse(
    warehouse: Warehouse,
    read_source: Callable[[TableSpec], DataFrame],
    specs: Iterable[TableSpec] = WAREHOUSE_TABLES,
) -> dict[str, int]:
    """Create missing tables and copy source rows unchanged into any table never written to.

    Each table is loaded atomically and skipped on later runs, so this is idempotent.
    Returns the number of rows copied into each table.
    """

    def load_table(spec: TableSpec) -> int:
        table = warehouse.table(spec).create()

        def check_no_concurrent_write(written_df: DataFrame) -> None:
            if not table.is_untouched():
                raise Superseded(
                    f"Another run has written to {spec.name} in the meantime"
                )

        return (
            table.replace(read_source(spec), (), check_no_concurrent_write)
            if table.is_untouched()
            else 0
        )

    return run_concurrently(
        warehouse.spark, {spec.name: partial(load_table, spec) for spec in specs}
    )
