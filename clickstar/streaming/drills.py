"""Rehearse how the loads recover from crashes and double starts before relying on it."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from clickstar.plans.raw_landing import RawWriter, transfer
from clickstar.plans.star_load import Stage, StarLoader
from clickstar.schemas import CONSUMER_COMMITS, RAW, RAW_ARCHIVE
from clickstar.session import run_concurrently
from clickstar.sources.fencing import Superseded
from clickstar.sources.topic import MessageSource
from clickstar.sources.warehouse import Warehouse
from clickstar.streaming.feeds import Feed, iter_replay_chunks, replay
from clickstar.streaming.ingest import StarLoad

logger = logging.getLogger(__name__)


class InjectedFailure(RuntimeError):
    """A drill stopped the stream on purpose."""


def crash_and_restart(
    messages: DataFrame,
    warehouse: Warehouse,
    checkpoints: str,
    batches: int,
    crashes: Mapping[int, Stage],
) -> None:
    """Stream messages into the warehouse, failing once in each batch of `crashes` at its stage.

    After each failure the job starts again from its checkpoint. Any other error is raised.
    """
    pending = dict(crashes)

    def crash_if_planned(batch_id: int, stage: Stage) -> None:
        if pending.get(batch_id) is stage:
            del pending[batch_id]
            raise InjectedFailure(f"Batch {batch_id} stops now that {stage.value}")

    job = StarLoad(
        StarLoader(warehouse, on_stage=crash_if_planned), checkpoints, "drill"
    )
    for stream in iter_replay_chunks(messages, job, batches):
        planned = len(pending)
        try:
            job.catch_up(stream)
        except StreamingQueryException:
            if len(pending) == planned:
                raise
            logger.info("Restarting from %s", job.checkpoint)
            job.catch_up(stream)


def start_star_load_twice(
    messages: DataFrame, warehouse: Warehouse, checkpoints: str
) -> None:
    """Start a second load while the first is inside a batch, then rerun the one that gave way."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        rivals = []

        def start_rival(batch_id: int, stage: Stage) -> None:
            if not rivals:
                rival = StarLoad(StarLoader(warehouse), checkpoints, "second")
                rivals.append(pool.submit(replay, messages, rival))

        first = StarLoad(
            StarLoader(warehouse, on_stage=start_rival), checkpoints, "first"
        )
        try:
            replay(messages, first)
        except StreamingQueryException as failure:
            if Superseded.__name__ not in str(failure):
                raise
            logger.warning("The first star load gave way to the second")
        for rival in rivals:
            rival.result()

    rerun = StarLoad(StarLoader(warehouse), checkpoints, "first")
    rerun.catch_up(Feed(warehouse.spark, rerun).stream())


def start_transfer_twice(source: MessageSource, warehouse: Warehouse) -> None:
    """Run two transfers that have read the same next id, and then rerun the one that gave way."""

    def open_writer() -> RawWriter:
        return RawWriter(warehouse.table(RAW), warehouse.table(RAW_ARCHIVE))

    def finishes(writer: RawWriter) -> bool:
        try:
            transfer(source, writer, warehouse.table(CONSUMER_COMMITS))
        except Superseded as failure:
            logger.warning("A transfer gave way: %s", failure)
            return False
        return True

    warehouse.create([CONSUMER_COMMITS])
    runs = {name: partial(finishes, open_writer()) for name in ("first", "second")}
    if not all(run_concurrently(warehouse.spark, runs).values()):
        transfer(source, open_writer(), warehouse.table(CONSUMER_COMMITS))
