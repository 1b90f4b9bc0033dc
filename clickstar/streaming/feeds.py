"""Run a resumable streaming job on a source, in arrival order and with bounded batch sizes.

Kafka provides this natively. Files can arrive in any order and size, so their messages are first
split into chunks of one micro-batch each, stored with the job's checkpoint. Each chunk is a
single file, and the job reads them as a file stream with one file per trigger.
"""

from __future__ import annotations

import json
import math
import time
import uuid
from collections.abc import Iterator
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from clickstar.schemas import MESSAGE_COLUMNS, to_ddl
from clickstar.sources.files import Folder
from clickstar.sources.topic import KafkaTopic, MessageFiles, ensure_parallelism
from clickstar.streaming.job import TRIGGER_SECONDS, StreamJob
from clickstar.streaming.shares import in_shares

REPLAY_BATCH_SIZE_CONF = "spark.clickstar.replayBatchSize"
_DEFAULT_REPLAY_BATCH_SIZE = 1_000_000
# File suffixes for published chunks, which the job's stream can see, and unpublished ones.
_PUBLISHED, _HELD = ".parquet", ".held"
_CHUNK_WRITE_OPTIONS = {
    "maxRecordsPerFile": 0,
    "compression": "zstd",
    # Small row groups let multiple tasks read one chunk in parallel.
    "parquet.block.row.count.limit": 10_000,
}


class Feed:
    """A job's queue of chunks. Chunks from the same ingest batch are stored in one directory."""

    def __init__(self, spark: SparkSession, job: StreamJob):
        self._spark = spark
        self.path = f"{job.checkpoint}/feed"
        self._folder = Folder(spark, self.path)
        if self._folder.glob("*.json"):
            raise ValueError(
                f"{self.path} has an older format; resuming would repeat its messages"
            )

    def poll(self, source: MessageFiles) -> Feed:
        """Ingest any source files that have not been ingested yet."""
        _FileIngestJob(self, source.batch_size, publish=False).catch_up(
            source.stream(self._spark)
        )
        return self

    def take_in(
        self,
        messages: DataFrame,
        batch_size: int,
        ingest_id: int = 0,
        publish: bool = False,
    ) -> Feed:
        """Split messages into chunks of `batch_size` in arrival order. The last may be smaller.

        The write is atomic and idempotent for a given `ingest_id`.
        """
        if batch_size < 1:
            raise ValueError("The batch size must be at least 1")
        if self._folder.has(ingest_dir := f"shares-{ingest_id:010}"):
            return self
        chunked, num_chunks = in_shares(messages, batch_size)
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        chunked.write.options(**_CHUNK_WRITE_OPTIONS).parquet(
            f"{self.path}/{staging_dir}"
        )
        self._line_up(staging_dir, num_chunks, _PUBLISHED if publish else _HELD)
        self._folder.rename(staging_dir, ingest_dir)
        return self

    def stream(self) -> DataFrame:
        """Publish all chunks and return a stream over them."""
        for name in self._folder.glob(f"shares-*/*{_HELD}"):
            self._publish(name)
        return self._published()

    def shares(self) -> Iterator[DataFrame]:
        """Publish one chunk at a time and yield the stream, so a job can stop between chunks."""
        for name in self._folder.glob(f"shares-*/*{_HELD}"):
            self._publish(name)
            yield self._published()

    def _line_up(self, staging_dir: str, num_chunks: int, suffix: str) -> None:
        """Number the chunks and set increasing mtimes, since Spark reads the oldest file first."""
        last_mtime = map(
            self._folder.modified, self._folder.glob("shares-*/[0-9]*")[-1:]
        )
        start_ms = max([time.time_ns() // 10**6, *last_mtime]) + 1
        parts = self._folder.glob(f"{staging_dir}/part-*.parquet")
        parts_by_index = {
            int(part.removeprefix(f"{staging_dir}/part-").split("-")[0]): part
            for part in parts
        }
        for index in range(num_chunks):
            self._folder.rename(
                parts_by_index[index], name := f"{staging_dir}/{index:010}{suffix}"
            )
            self._folder.set_modified(name, start_ms + index)

    def _publish(self, name: str) -> None:
        self._folder.rename(name, name.removesuffix(_HELD) + _PUBLISHED)

    def _published(self) -> DataFrame:
        reader = self._spark.readStream.schema(to_ddl(MESSAGE_COLUMNS)).option(
            "maxFilesPerTrigger", 1
        )
        messages = reader.parquet(f"{self.path}/shares-*/*{_PUBLISHED}")
        first_chunk_sizes = self._folder.sizes(f"shares-*/{0:010}{_PUBLISHED}")
        return ensure_parallelism(messages, min(first_chunk_sizes.values(), default=0))


class _FileIngestJob(StreamJob):
    """Ingests each micro-batch of new source files into a feed."""

    def __init__(self, feed: Feed, batch_size: int, publish: bool):
        super().__init__(f"{feed.path}/intake")
        self._feed = feed
        self._batch_size = batch_size
        self._publish = publish

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self._feed.take_in(batch, self._batch_size, batch_id, self._publish)


def consume(
    spark: SparkSession,
    source: KafkaTopic | MessageFiles,
    job: StreamJob,
    trigger_seconds: float | None = TRIGGER_SECONDS,
) -> None:
    """Run a job indefinitely from its checkpoint, with at most one batch per trigger interval.

    If `trigger_seconds` is None, process all available data as fast as possible and stop.
    """
    if isinstance(source, KafkaTopic):
        if trigger_seconds is None:
            job.catch_up(source.stream(spark))
        else:
            job.start(source.stream(spark), trigger_seconds).awaitTermination()
        return
    feed = Feed(spark, job)
    if trigger_seconds is None:
        job.catch_up(feed.poll(source).stream())
        return
    ingest_job = _FileIngestJob(feed, source.batch_size, publish=True)
    with ExitStack() as stack:
        queries = []
        for stream_job, messages in (
            (job, feed.poll(source).stream()),
            (ingest_job, source.stream(spark)),
        ):
            queries.append(stream_job.start(messages, trigger_seconds))
            stack.callback(queries[-1].stop)
        # `awaitAnyTermination` would also return for the session's unrelated queries.
        while not any(query.awaitTermination(1) for query in queries):
            pass


def iter_replay_chunks(
    messages: DataFrame, job: StreamJob, num_batches: int
) -> Iterator[DataFrame]:
    """Split recorded messages into `num_batches` chunks for a new job and publish them in turn.

    More chunks are created if their size would exceed `spark.clickstar.replayBatchSize`.
    """
    spark = messages.sparkSession
    max_batch_size = int(
        spark.conf.get(REPLAY_BATCH_SIZE_CONF, str(_DEFAULT_REPLAY_BATCH_SIZE))
    )
    batch_size = min(math.ceil(messages.count() / num_batches) or 1, max_batch_size)
    return Feed(spark, job).take_in(messages, batch_size).shares()


def replay(messages: DataFrame, job: StreamJob, num_batches: int = 2) -> None:
    """Run a new job over recorded messages, restarting from its checkpoint after each batch."""
    # Spark cannot coalesce small state store partitions, and each costs a commit per batch.
    parallelism = messages.sparkSession.sparkContext.defaultParallelism
    job.state_partitions = job.state_partitions or parallelism
    for stream in iter_replay_chunks(messages, job, num_batches):
        job.catch_up(stream)


def find_consumed_chunks(spark: SparkSession, path: str) -> list[str]:
    """List the fully consumed chunk directories of jobs checkpointed directly under `path`."""
    root = Folder(spark, path)
    consumed_dirs = []
    for feed in root.glob("*/feed"):
        last_chunk = _last_committed_chunk(
            Folder(spark, f"{path}/{feed.removesuffix('/feed')}")
        )
        for ingest_dir in root.glob(f"{feed}/shares-{'[0-9]' * 10}"):
            if all(
                chunk <= f"{feed}/{last_chunk}"
                for chunk in root.glob(f"{ingest_dir}/[0-9]*")
            ):
                consumed_dirs.append(f"{path}/{ingest_dir}")
    return consumed_dirs


def _last_committed_chunk(checkpoint: Folder) -> str:
    """Return the chunk path of the last committed batch, relative to the feed directory."""
    commits = [
        int(name.removeprefix("commits/")) for name in checkpoint.glob("commits/[0-9]*")
    ]
    if not commits:
        return ""
    offset = json.loads(
        checkpoint.read_text(f"offsets/{max(commits)}").splitlines()[-1]
    )
    log = f"sources/0/{offset['logOffset']}"
    _, *entries = checkpoint.read_text(
        log if checkpoint.has(log) else f"{log}.compact"
    ).splitlines()
    return max("/".join(json.loads(entry)["path"].split("/")[-2:]) for entry in entries)
