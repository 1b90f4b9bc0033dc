"""Spark session setup for the CLI, plus configuration, caching and concurrency helpers."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

# These settings only affect speed and memory use. Job results do not depend on them.
TUNING_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A micro-batch compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_settings_lock = threading.Lock()


def build_session(
    app_name: str = "clickstar", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. The master and resources come from `spark-submit`."""
    config = {**TUNING_CONF, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    with _settings_lock, _override_conf(spark, settings):
        yield


def small_data_mode(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable codegen and adaptive execution for small inputs, where their overhead dominates.

    Requires exclusive use of the session. A running streaming query has its own session.
    """
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.codegen.factoryMode": "NO_CODEGEN",
        "spark.sql.constraintPropagation.enabled": "false",
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.ui.explainMode": "simple",
    }
    return _override_conf(spark, settings)


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit, even after an error.

    Lineage is preserved, so blocks lost to an executor failure are recomputed.
    """
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def background(
    spark: SparkSession, num_threads: int
) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits actions to a thread pool, and wait for all of them on exit."""
    with ThreadPoolExecutor(max_workers=max(num_threads, 1)) as pool:

        def submit(action: Callable, *args: object) -> Future:
            return pool.submit(inheritable_thread_target(spark)(action), *args)

        yield submit


def run_concurrently(
    spark: SparkSession, actions: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent Spark actions concurrently so that small jobs share the cluster.

    All actions finish before the first error is raised, so a retry never races an in-flight write.
    """
    with background(spark, len(actions)) as submit:
        futures = {name: submit(action) for name, action in actions.items()}
    return {name: future.result() for name, future in futures.items()}
