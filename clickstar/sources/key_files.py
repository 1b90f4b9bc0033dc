"""Track a table's key columns for runs that look up existing keys after each append."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from clickstar.sources.fencing import FencingToken

_SMALL_PART_MAX_ROWS = 400_000
_MAX_SMALL_PARTS = 12


class _Part(NamedTuple):
    names: Sequence[str]
    rows: int
    is_copy: bool = False


class KeyFiles:
    """A table's existing keys, plus those appended by the current run.

    A stream writes one file per micro-batch, and opening them all would slow down later batches.
    Keys from small appends are therefore compacted into one file under a staging path of the run.
    """

    def __init__(self, existing_keys_df: DataFrame, path: str, token: FencingToken):
        self._path, self._claim = path, token
        # Even an empty file scan has planning overhead.
        self._found = (
            existing_keys_df.limit(0)
            if existing_keys_df.isEmpty()
            else existing_keys_df
        )
        self._parts: list[_Part] = []
        self._all: DataFrame | None = self._found

    def add(self, file_names: Sequence[str], row_count: int) -> None:
        """Register the files written by an append."""
        self._parts.append(_Part(file_names, row_count))
        self._all = None

    def read(self) -> DataFrame:
        """Return all keys. The result is valid until the first read after the next append."""
        if self._all is None:
            small_parts = [
                part for part in self._parts if part.rows < _SMALL_PART_MAX_ROWS
            ]
            if len(small_parts) > _MAX_SMALL_PARTS:
                staging_path = self._claim.staging_place()
                self._read(small_parts).coalesce(1).write.parquet(
                    f"{self._path}/{staging_path}"
                )
                self._parts.append(
                    _Part(
                        [staging_path],
                        sum(part.rows for part in small_parts),
                        is_copy=True,
                    )
                )
                self._drop(small_parts)
            self._all = self._found.union(self._read(self._parts))
        return self._all

    def close(self) -> None:
        """Delete the compacted key files."""
        self._drop(list(self._parts))

    def _read(self, parts: Iterable[_Part]) -> DataFrame:
        paths = (f"{self._path}/{name}" for part in parts for name in part.names)
        reader = self._found.sparkSession.read.schema(self._found.schema)
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _drop(self, parts: Iterable[_Part]) -> None:
        for part in parts:
            self._parts.remove(part)
            if part.is_copy:
                self._claim.clear(*part.names)
