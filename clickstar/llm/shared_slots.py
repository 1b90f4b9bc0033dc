"""Share slot statistics by position across the wrappers of a host.

Pages with the same boilerplate can be spread over so many wrappers that none has enough samples to
distinguish it from content. Such slots use statistics from all the host's pages with that position.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.workers import iter_records, make_arrow_udf
from clickstar.llm.wrappers import MAX_SAMPLES, Pattern, SlotStats, merge_slots
from clickstar.sources.scratch import materialize

_SLOT_LIST_TYPE = "array<struct<place bigint, slot string, undecided boolean>>"
_SLOT_LIST_ARROW_TYPE = pa.list_(
    pa.struct([("place", pa.int64()), ("slot", pa.string()), ("undecided", pa.bool_())])
)


def fill_undecided_slots(wrappers: DataFrame) -> DataFrame:
    """Fill undecided slots in (`host`, `layout`, `wrapper`, ...) rows with host-level statistics."""
    list_slots_udf = make_arrow_udf(wrappers.sparkSession, _list_slots, _SLOT_LIST_TYPE)
    slots = materialize(
        wrappers.select("host", "layout", F.inline(list_slots_udf("wrapper"))), "slots"
    )
    partitioned = slots.select("host", "place", "slot").repartition("host", "place")
    merged_slots = partitioned.sortWithinPartitions("host", "place").mapInArrow(
        _merge_slots_by_position, partitioned.schema
    )
    shared_slots = (
        slots.filter("undecided")
        .select("host", "layout", "place")
        .join(merged_slots, ["host", "place"])
        .groupBy("host", "layout")
        .agg(F.collect_list(F.struct("place", "slot")).alias("shared"))
    )
    filled_wrapper = make_arrow_udf(wrappers.sparkSession, _fill_slots, "string")(
        F.struct("wrapper", "shared")
    )
    joined = wrappers.join(shared_slots, ["host", "layout"], "left")
    return joined.withColumn("wrapper", filled_wrapper).select(*wrappers.columns)


def _list_slots(wrappers: pa.Array) -> pa.Array:
    def extract_slots(wrapper_json: str) -> list[tuple]:
        slots = Pattern.from_json(wrapper_json).slots()
        return [
            (position, json.dumps(slot), len(slot.witnesses) < MAX_SAMPLES)
            for position, slot in slots
        ]

    return pa.array(map(extract_slots, wrappers.to_pylist()), _SLOT_LIST_ARROW_TYPE)


def _merge_slots_by_position(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        (*key, json.dumps(merge_slots(_parse_slot(row) for row in group)))
        for key, group in groupby(iter_records(batches), itemgetter("host", "place"))
    )
    while chunk := list(islice(rows, 10_000)):
        yield pa.record_batch(dict(zip(("host", "place", "slot"), zip(*chunk))))


def _fill_slots(rows: pa.StructArray) -> pa.Array:
    def fill_wrapper(row: dict) -> str:
        wrapper = Pattern.from_json(row["wrapper"])
        shared_slots = {
            entry["place"]: _parse_slot(entry) for entry in row["shared"] or ()
        }
        slots = (shared_slots.get(position, slot) for position, slot in wrapper.slots())
        return json.dumps(wrapper.with_slots(slots), separators=",:")

    return pa.array(map(fill_wrapper, rows.to_pylist()), pa.string())


def _parse_slot(row: dict) -> SlotStats:
    return SlotStats(*json.loads(row["slot"]))
