"""A keyed merge-on-read table that a stream updates by appending change records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.operators.joins import semi_join, prefilter_by_keys, union_all
from clickstar.operators.ranges import covering_ranges, within
from clickstar.operators.ranking import first_per_key
from clickstar.plans.compaction import compact
from clickstar.schemas import TableSpec
from clickstar.sources.tables import Table

COMPACTION_INTERVAL = 120
TARGET_FILE_BYTES = 32 * 2**20


class MergeOnReadTable:
    """Each batch appends upserts and tombstones; reads resolve the latest record per key.

    A retried batch appends the same rows under the same batch id, and reads deduplicate them.
    Every `compact_every` batches, small files are compacted to one row per key; large files are
    not rewritten. Batch ids must come from a single checkpoint, so keep the table and its
    checkpoint together.

    Args:
        period: An integer time column that is immutable per key. Compacted files are sorted by
            it, so a batch can skip data outside its own periods.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Mapping[str, str],
        values: Mapping[str, str],
        period: str | None = None,
        compact_every: int = COMPACTION_INTERVAL,
    ):
        self.key, self.values = list(key), list(values)
        self.period = period
        self.compact_every = compact_every
        columns = {**key, **values, "batch_id": "bigint", "removed": "boolean"}
        self.changes = Table(spark, TableSpec("live_table", columns), path).create()

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._current(self.changes.read())

    def before(
        self,
        batch_id: int,
        among: DataFrame | None = None,
        scan_filter: Column | None = None,
        max_keys: int | None = None,
    ) -> DataFrame:
        """Return the table state before `batch_id`, ignoring earlier attempts at that batch.

        Args:
            among: Keep only rows that match this DataFrame. Its columns must be immutable per key.
            scan_filter: A predicate applied to the scan. If a change satisfies it, all later
                changes to the same key must too.
            max_keys: An upper bound on the row count of `among`. If set, other keys are filtered
                out before any shuffle, though a few false positives may remain.
        """
        changes = self.changes.read()
        changes = (
            changes.filter(F.col("batch_id") < batch_id)
            if batch_id
            else changes.limit(0)
        )
        if scan_filter is not None:
            changes = changes.filter(scan_filter)
        if among is not None:
            if batch_id and self.period in among.columns:
                changes = changes.filter(
                    within(self.period, covering_ranges(among, self.period))
                )
            changes = (
                semi_join(changes, among)
                if max_keys is None
                else prefilter_by_keys(changes, among, max_keys)
            )
        return self._current(changes)

    def upsert(
        self, updates: DataFrame, batch_id: int, remove: DataFrame | None = None
    ) -> None:
        """Upsert `updates`, which must have one row per key, and delete the rows in `remove`."""
        if batch_id and batch_id % self.compact_every == 0:
            # Rows from an earlier attempt at this batch must not overwrite the prior state.
            is_committed = F.col("batch_id") < batch_id
            compact(
                self.changes,
                TARGET_FILE_BYTES,
                self.period,
                lambda df: self._latest(df.filter(is_committed)),
            )
        change_dfs = [
            updates.select(*self.key, *self.values, F.lit(False).alias("removed"))
        ]
        if remove is not None:
            change_dfs.append(
                remove.select(*self.key, *self.values, F.lit(True).alias("removed"))
            )
        self.changes.append(
            union_all(change_dfs).withColumn("batch_id", F.lit(batch_id))
        )

    def plus(self, increments: DataFrame, batch_id: int) -> DataFrame:
        """Return new totals for the keys in `increments`. All value columns must be counts."""
        stored_totals = self.before(batch_id, among=increments.select(*self.key))
        totals = (F.sum(name).alias(name) for name in self.values)
        return increments.unionByName(stored_totals).groupBy(*self.key).agg(*totals)

    def _current(self, changes: DataFrame) -> DataFrame:
        return (
            self._latest(changes)
            .filter(~F.col("removed"))
            .select(*self.key, *self.values)
        )

    def _latest(self, changes: DataFrame) -> DataFrame:
        return first_per_key(changes, self.key, -F.col("batch_id"))
