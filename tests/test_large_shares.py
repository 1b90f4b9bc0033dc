"""Test read parallelism for a large batch. Payloads are synthetic hashes, which barely compress."""

from pyspark.sql import functions as F

from clickstar.streaming.feeds import Feed
from clickstar.streaming.job import StreamJob


class TaskMessageCounter(StreamJob):
    """Records the number of messages per task in the latest batch."""

    def write(self, batch, batch_id):
        self.sizes = dict(batch.groupBy(F.spark_partition_id()).count().collect())


def test_large_batch_is_read_on_all_cores_without_shuffle(spark, tmp_path):
    messages = spark.range(120_000).selectExpr(
        "0L AS kafka_partition",
        "id AS kafka_offset",
        "timestamp_ntz'2025-03-01' AS kafka_ts",
        "'' AS kafka_key",
        "unhex(sha2(string(id), 512) || sha2(string(~id), 512)) AS kafka_value",
    )
    job = TaskMessageCounter(str(tmp_path))
    stream = Feed(spark, job).take_in(messages, 120_000).stream()
    job.catch_up(stream)
    assert "Repartition" not in stream._jdf.queryExecution().analyzed().toString()
    assert len(job.sizes) >= spark.sparkContext.defaultParallelism
    assert sum(job.sizes.values()) == 120_000
