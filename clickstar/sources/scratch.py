"""Scratch storage that is shared by all executors and survives executor failures."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickstar.sources.files import Folder

SETTING = "spark.checkpoint.dir"

# Maps (application ID, checkpoint directory) to the application's scratch root.
_scratch_roots: dict[tuple[str, str], str] = {}


def scratch_root(spark: SparkSession) -> str:
    """This application's own folder inside the shared one that `spark.checkpoint.dir` names.

    It lasts until the application ends. Only a local session may leave the setting unset.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(f"Set {SETTING} to a folder that all executors share")
        checkpoint_dir = f"file://{tempfile.gettempdir()}"
    cache_key = (sc.applicationId, checkpoint_dir)
    if cache_key not in _scratch_roots:
        root = Folder(spark, checkpoint_dir.rstrip("/")).create_until_exit("clickstar")
        _scratch_roots.setdefault(cache_key, root)
    return _scratch_roots[cache_key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under `scratch_root`."""
    return f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def is_scratch(spark: SparkSession, path: str) -> bool:
    """Return whether a path is under one of this application's scratch roots."""
    roots = (
        root
        for (app_id, _), root in _scratch_roots.items()
        if app_id == spark.sparkContext.applicationId
    )
    return any(
        path.startswith(f"{root}/") and "/.." not in path[len(root) :] for root in roots
    )


def delete_scratch(spark: SparkSession, paths: Iterable[str]) -> None:
    """Free some of this application's scratch space early. Any other path is refused."""
    for path in paths:
        if not is_scratch(spark, path):
            raise ValueError(f"{path} is not in this application's scratch space")
        parent, _, name = path.rpartition("/")
        Folder(spark, parent).remove(name)


class IterationCheckpointer:
    """Checkpoints each iteration's state, then deletes the previous checkpoint."""

    def __init__(self, prefix: str):
        self._purpose = prefix
        self._last: list[str] = []

    def materialize(self, df: DataFrame) -> DataFrame:
        """Checkpoint the next state. The previous checkpoint must not be read afterwards."""
        previous_paths, self._last = self._last, [
            scratch_path(df.sparkSession, self._purpose)
        ]
        materialized_df = _write_and_read_back(df, *self._last)
        delete_scratch(df.sparkSession, previous_paths)
        return materialized_df

    def materialize_and_count(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Checkpoint the next state and count its rows in the same pass."""
        observation = Observation()
        materialized_df = self.materialize(
            df.observe(observation, F.count("*").alias("rows"))
        )
        return materialized_df, observation.get["rows"]


def materialize(df: DataFrame, prefix: str, **options: str) -> DataFrame:
    """Write rows to scratch space, with any Parquet `options`, and read them back.

    This cuts their lineage, fixes any generated values and tells Spark their true size.
    """
    return _write_and_read_back(df, scratch_path(df.sparkSession, prefix), **options)


def materialize_and_count(
    df: DataFrame, prefix: str, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows, or only those matching `where`, in one pass."""
    observation = Observation()
    count_expr = F.count("*") if where is None else F.count_if(where)
    materialized_df = materialize(
        df.observe(observation, count_expr.alias("rows")), prefix
    )
    return materialized_df, observation.get["rows"]


def _write_and_read_back(df: DataFrame, path: str, **options: str) -> DataFrame:
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
