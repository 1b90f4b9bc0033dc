"""Run vectorized Python on the executors over size-bounded Arrow batches."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from clickstar.sources.files import Folder
from clickstar.sources.scratch import scratch_root

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

# Limits per-task memory, since intermediate arrays can be up to 50x the size of the input text.
SLICE_BYTES = 2 * 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]
_prepared_applications: set[str] = set()
_prepare_lock = threading.Lock()


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def make_arrow_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create a UDF from a function that maps an Arrow array to another of equal length.

    `func` is broadcast. If it is a bound method, each Python worker reuses its instance across
    tasks, including any cached state.
    """
    prepare_workers(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_slices(batches):
            yield broadcast_func.value(batch)
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()

    evaluate.__name__ = func.__name__
    return F.arrow_udf(evaluate, return_type)


def iter_slices(batches: Iterable[Rows]) -> Iterator[Rows]:
    """Yield non-empty slices of at most `SLICE_BYTES`. An oversized row gets its own slice."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > SLICE_BYTES:
            midpoint = len(batch) // 2
            yield from iter_slices([batch.slice(0, midpoint), batch.slice(midpoint)])
        elif len(batch):
            yield batch


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield a partition's rows as dicts, converting only one slice at a time to Python objects."""
    for batch in iter_slices(batches):
        yield from batch.to_pylist()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 3 * SLICE_BYTES)
    sc = spark.sparkContext
    with _prepare_lock:
        # If the package is not a directory, it came from an archive that Spark already distributed.
        if _PACKAGE_DIR.is_dir() and sc.applicationId not in _prepared_applications:
            folder = Folder(spark, scratch_root(spark))
            archive_name = f"{_PACKAGE_DIR.name}-workers.zip"
            folder.write_bytes(archive_name, _zip_package())
            sc.addPyFile(f"{folder.path}/{archive_name}")
            _prepared_applications.add(sc.applicationId)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
            )
    return buffer.getvalue()
