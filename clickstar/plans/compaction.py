"""Compact the small files from streaming writes: a 30-second trigger appends 2,880 times a day."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.sources.literals import literal
from clickstar.sources.tables import DataFile, Table

logger = logging.getLogger(__name__)

TARGET_BYTES = 128 * 2**20


class CompactionError(RuntimeError):
    """Raised when the compacted files do not match the input rows. The table is left unchanged."""


def compact(
    table: Table,
    target_bytes: int = TARGET_BYTES,
    order: str | None = None,
    fold: Callable[[DataFrame], DataFrame] | None = None,
) -> int:
    """Compact each day's files under half the target size and return the number of files merged.

    Concurrent streaming appends are safe, and readers always see each row exactly once. Large
    files are skipped, so the cost scales with newly added data rather than table size.

    Args:
        order: The column to sort compacted files by, enabling page skipping for filters on it.
            Defaults to the natural key for a dimension, otherwise the table's key.
        fold: An optional transform that drops redundant rows from the data being compacted.
    """
    spec = table.spec
    files_by_day = _find_small_files(table, target_bytes)
    files = [file for day_files in files_by_day.values() for file in day_files]
    if not files:
        return 0
    df = table.read_files(files)
    df = fold(df).select(*df.columns) if fold else df

    def verify_checksum(written_df: DataFrame) -> None:
        if _compute_checksum(written_df) != _compute_checksum(df):
            raise CompactionError(f"Merging would have changed the rows of {spec.name}")

    target_file_counts = {
        str(day): max(sum(file.size for file in day_files) // target_bytes, 1)
        for day, day_files in files_by_day.items()
    }
    partition_cols = [spec.day] if spec.day else []
    day = F.coalesce(
        *(F.col(name).cast("string") for name in partition_cols), F.lit(str(None))
    )
    bucket = F.pmod(
        F.xxhash64(*spec.columns),
        literal(target_file_counts, "map<string,bigint>")[day],
    )
    compacted = df.repartition(
        sum(target_file_counts.values()), *partition_cols, bucket
    )
    compacted = compacted.sortWithinPartitions(
        *partition_cols, order or (*spec.natural_key, spec.key)[0]
    )
    table.replace(compacted, files, verify_checksum, arrange=False)
    logger.info("Merged %d files of %s", len(files), spec.name)
    if len(target_file_counts) < sum(target_file_counts.values()) < len(files):
        # Small files are mostly overhead, so a day with several output files may need another pass.
        return len(files) + compact(table, target_bytes, order, fold)
    return len(files)


def _find_small_files(
    table: Table, target_bytes: int
) -> dict[date | None, list[DataFile]]:
    files_by_day = defaultdict(list)
    for file in table.files():
        if 2 * file.size < target_bytes:
            files_by_day[file.day].append(file)
    return {day: files for day, files in files_by_day.items() if len(files) > 1}


def _compute_checksum(df: DataFrame) -> tuple:
    """Return an order-independent checksum: the row count and the sum of row hashes."""
    return tuple(
        df.agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(20)"))).first()
    )
