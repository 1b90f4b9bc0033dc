"""Move expired rows from a table to its archive: copy, confirm the copy, purge, verify."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.times import HOUR, ntz_literal
from clickstar.operators.joins import anti_join
from clickstar.plans.storage import reclaim, stored_rows
from clickstar.sources.tables import StagedWrite, Table

logger = logging.getLogger(__name__)

RETENTION_DAYS = 30


class ArchivalError(RuntimeError):
    """Raised when the source or archive is not in the state that an archival step requires."""


@dataclass(frozen=True)
class Archival:
    """A single retention run. All steps share one cutoff, so no row can expire between them."""

    source: Table
    archive: Table
    as_of: datetime
    retention_days: int = RETENTION_DAYS

    @property
    def cutoff(self) -> datetime:
        """The retention cutoff. Rows with a strictly earlier timestamp have expired."""
        return self.as_of - timedelta(days=self.retention_days)

    def run(self) -> int:
        """Run all steps and return the number of rows copied. A retry resumes a partial run."""
        copied = self.copy()
        self.purge()
        self.verify()
        logger.info("Archived %d rows of %s", copied, self.source.spec.name)
        return copied

    def copy(self) -> int:
        """Append the expired rows that are missing from the archive, and return their count."""
        return self.archive.publish(self.stage_copy())

    def stage_copy(self) -> StagedWrite:
        """Run the first phase of `copy`: stage the rows without making them visible to readers."""
        self.archive.create().claim()
        pending = self.unarchived(self.expired())
        return self.archive.stage(
            pending.withColumn("archived_at", ntz_literal(self.as_of))
        )

    def purge(self) -> None:
        """Delete the expired rows from the source, but only if all their ids are in the archive.

        Fully expired partitions are dropped without being read. Only the cutoff day is rewritten.
        """
        spec = self.source.spec
        cutoff_day = self.cutoff.date()
        # Only the files validated here are removed, so concurrently appended rows are safe.
        files = self.source.files(lambda day: day is not None and day <= cutoff_day)
        is_expired = F.col(spec.stamp) < ntz_literal(self.cutoff)
        if not self.unarchived(
            self.source.read_files(files).filter(is_expired)
        ).isEmpty():
            raise ArchivalError(f"Some expired rows of {spec.name} are not archived")
        cutoff_df = self.source.read_files(
            file for file in files if file.day == cutoff_day
        )
        if cutoff_df.filter(is_expired).isEmpty():
            files, cutoff_df = [
                file for file in files if file.day < cutoff_day
            ], cutoff_df.limit(0)
        if files:
            self.source.replace(cutoff_df.filter(~is_expired), files)

    def reclaim(self) -> list[str]:
        """Reclaim storage in both tables and return the paths left for external cleanup.

        If there are none, also check that the source's data files contain no expired rows.
        """
        pending_paths = reclaim(self.source) + reclaim(self.archive)
        is_expired = F.col(self.source.spec.stamp) < ntz_literal(self.cutoff)
        if (
            not pending_paths
            and not stored_rows(self.source).filter(is_expired).isEmpty()
        ):
            raise ArchivalError(
                f"The files of {self.source.spec.name} still hold expired rows"
            )
        return pending_paths

    def verify(self) -> None:
        """Raise `ArchivalError` if any expired rows remain in the source."""
        if remaining := self.expired().count():
            raise ArchivalError(
                f"{remaining} expired rows remain in {self.source.spec.name}"
            )

    def expired(self) -> DataFrame:
        """Return the source rows older than the cutoff. Rows with a null timestamp never expire."""
        return self.source.before(self.cutoff)

    def unarchived(self, expired: DataFrame) -> DataFrame:
        """Return the expired rows whose id is not in the archive."""
        key = self.source.spec.key
        # Ids increase over time, so filtering on their range prunes most of the append-only archive.
        key_range = (
            expired.select(agg_func(key)).scalar() for agg_func in (F.min, F.max)
        )
        return anti_join(
            expired, self.archive.read().filter(F.col(key).between(*key_range)), [key]
        )

    def archived_last_hour(self) -> DataFrame:
        """Return the rows archived by this run or by any attempt in the preceding hour."""
        return self.archive.after(self.as_of - HOUR)
