"""Check that sessionization shuffle size is independent of unrelated devices, using synthetic events."""

from clickstar.streaming.journeys import DeviceSessions
from tests.support import assert_rows, messages, count_shuffled_rows


def test_late_event_does_not_shuffle_history_of_other_devices(
    shuffling_spark, tmp_path
):
    def measure_shuffle(num_other_devices):
        job = DeviceSessions(shuffling_spark, f"{tmp_path}/{num_other_devices}")

        def write_batch(batch_id, events):
            payloads = [
                dict(zip(("device_id", "id", "time_stamp"), event)) for event in events
            ]
            job.write(job.transform(messages(shuffling_spark, payloads)), batch_id)

        other_events = [(f"device {i}", "b", 100) for i in range(num_other_devices)]
        write_batch(0, [("d", "a", 0), ("d", "c", 3_600), *other_events])
        shuffled_row_count = count_shuffled_rows(
            shuffling_spark, lambda: write_batch(1, [("d", "b", 1_800)])
        )
        assert_rows(job.table.read().filter("device_id = 'd'"), [("d", 0, 3_600, 3, 0)])
        return shuffled_row_count

    assert measure_shuffle(2_000) <= 1.2 * measure_shuffle(200)
