"""Check that a small live-table batch scans about the same number of rows with 10x the history."""

from datetime import timedelta

import pytest

from clickstar.functions.times import EPOCH
from clickstar.schemas import MESSAGE_COLUMNS
from clickstar.streaming.journeys import CartMatches, DeviceSessions
from clickstar.streaming.live_table import MergeOnReadTable
from tests.support import NOON, frame, make_message_rows, count_scanned_rows

START_EPOCH_SECONDS = (NOON - EPOCH) // timedelta(seconds=1)


def generate_traffic(spark, seconds):
    """Generate synthetic shopper cart adds mixed with product views from one always-active bot."""
    rows = []
    for second in seconds:
        device, kind = (
            (f"shopper {second}", "cart_add")
            if second % 20
            else ("bot", "product_view")
        )
        event = {
            "id": f"{second:08}",
            "time_stamp": START_EPOCH_SECONDS + second,
            "product_id": "p",
        }
        rows += make_message_rows(
            [{**event, "device_id": device, "collection": kind}], second
        )
    return frame(spark, MESSAGE_COLUMNS, rows)


@pytest.mark.parametrize("job_class", [DeviceSessions, CartMatches])
def test_journey_scan_cost_stays_bounded_as_history_grows(spark, tmp_path, job_class):
    def measure_scan_cost(end):
        job = job_class(spark, f"{tmp_path}/{end}")
        batches = [
            range(0, end - 9_000, 10),
            range(end - 9_000, end, 10),
            range(end, end + 60, 10),
        ]
        *history, increment = (
            job.transform(generate_traffic(spark, seconds)) for seconds in batches
        )
        for batch_id, batch in enumerate(history):
            job.write(batch, batch_id)
        return count_scanned_rows(spark, lambda: job.write(increment, len(history)))

    assert measure_scan_cost(180_000) <= 1.2 * measure_scan_cost(18_000)


def test_hourly_upsert_scan_cost_stays_constant_as_history_grows(spark, tmp_path):
    def measure_scan_cost(hours):
        table = MergeOnReadTable(
            spark, f"{tmp_path}/{hours}", {"hour": "bigint"}, {"n": "bigint"}, "hour"
        )
        *history, increment = (
            spark.range(*bounds, numPartitions=1).selectExpr("id AS hour", "1L AS n")
            for bounds in ((0, hours), (hours, hours + 9), (hours + 8, hours + 10))
        )
        for batch_id, batch in enumerate(history):
            table.upsert(batch, batch_id)
        return count_scanned_rows(
            spark, lambda: table.upsert(table.plus(increment, 2), 2)
        )

    assert measure_scan_cost(10_000) == measure_scan_cost(1_000)
