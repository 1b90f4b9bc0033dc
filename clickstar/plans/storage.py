"""Inspect and reclaim a table's physical storage, including files not visible to readers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickstar.schemas import to_ddl
from clickstar.sources.files import Folder
from clickstar.sources.scratch import delete_scratch, is_scratch
from clickstar.sources.tables import Table, find_obsolete_paths


def reclaim(table: Table) -> list[str]:
    """Delete the table's obsolete files where allowed, and return the paths pending deletion.

    A run deletes only files it created, which is guaranteed for tables in its own scratch space.
    In a persistent warehouse, all deletion is left to external storage cleanup.
    """
    paths = find_obsolete_paths(table.spark, table.path)
    if not is_scratch(table.spark, table.path):
        return paths
    delete_scratch(table.spark, paths)
    return []


def stored_rows(table: Table) -> DataFrame:
    """Read every data file under the table's directory, including hidden and uncommitted files."""
    paths = Folder(table.spark, table.path).walk()
    reader = table.spark.read.schema(to_ddl(table.spec.columns))
    return reader.parquet(*(path for path in paths if path.endswith(".parquet")))
