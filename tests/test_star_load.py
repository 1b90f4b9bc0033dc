import logging

import pytest
from clickstar.plans.bootstrap import bootstrap_warehouse
from clickstar.plans.recovery import backfill, replay_dead_letters, replay_outcomes
from clickstar.plans.repair import FACT_QUARANTINE, repair_fact
from clickstar.quality.constraints import validate_foreign_keys, validate_unique_keys
from clickstar.schemas import (
    DEAD_LETTERS,
    DIM_STORE,
    FACT,
    RAW,
    RAW_ARCHIVE,
)
from tests.support import (
    NOON,
    assert_rows,
    to_multiset,
    populate_table,
    frame,
    messages,
)

# Synthetic events: the first two share an ID but differ in content; the last two are malformed.
BATCH = [
    {
        "id": "a",
        "ip": "1",
        "product_id": "p",
        "current_url": "//shop.fr",
        "store_id": 7,
    },
    {"id": "a", "ip": "1", "product_id": "q", "current_url": "//shop.de"},
    {
        "id": "b",
        "ip": "1",
        "local_time": "2025-03-01 12:00:00",
        "referrer_url": "nowhere",
    },
    "junk",
    "junk",
]
EXPECTED_ROW_COUNTS = {
    "fact_product_view": 2,
    "dim_date": 1,
    "dim_device": 1,
    "dim_product": 2,
    "dim_store": 1,
    "dim_location": 1,
    "dim_referrer": 1,
    "bad_product_view_records": 2,
}


def test_bootstrap_is_idempotent(spark, warehouse):
    def read_source(spec):
        return frame(spark, spec.columns, [(1, "a"), (1, "a"), (None, None)])

    assert [
        bootstrap_warehouse(warehouse, read_source, [DIM_STORE]) for _ in range(2)
    ] == [
        {"dim_store": 3},
        {"dim_store": 0},
    ]
    assert to_multiset(warehouse.read(DIM_STORE)) == to_multiset(read_source(DIM_STORE))


def test_backfill_quarantines_invalid_row_once_and_is_idempotent(warehouse):
    populate_table(
        warehouse.table(RAW), [(2, '{"id":"a","ip":"late"}', NOON), (3, "[]", None)]
    )
    populate_table(
        warehouse.table(RAW_ARCHIVE),
        [(1, '{"id":"a","ip":"early"}'), (3, "[]"), (3, "[]")],
    )
    backfill(warehouse)
    assert not any(backfill(warehouse).rows_added.values())
    assert_rows(warehouse.read(FACT), [("a", "early")], "view_id", "ip_address")
    assert_rows(warehouse.read(DEAD_LETTERS), [("[]",)], "kafka_value")


def test_replay_retains_dead_letters_and_is_idempotent(warehouse):
    mistyped_payload = '{"id":"a","time_stamp":"x","store_id":"s"}'
    populate_table(warehouse.table(FACT), [("known",)])
    payloads = [
        mistyped_payload,
        mistyped_payload,
        '{"id":"known","option":1}',
        '{"id":"cut"',
        None,
    ]
    populate_table(
        warehouse.table(DEAD_LETTERS),
        [(row_id, 0, payload) for row_id, payload in enumerate(payloads)],
    )
    assert replay_dead_letters(warehouse).rows_added[FACT.name] == 1
    assert not any(replay_dead_letters(warehouse).rows_added.values())
    outcomes = ["loaded", "repeat", "already_loaded", "unreadable", "unreadable"]
    assert_rows(replay_outcomes(warehouse), enumerate(outcomes), "letter_id", "outcome")


def test_in_place_repair_accounts_for_every_row_and_is_idempotent(warehouse):
    populate_table(warehouse.table(DIM_STORE), [(1, "s")])
    orphan_row = {"view_id": "a", "store_key": 9, "ingested_at": NOON}
    rows = [
        orphan_row,
        orphan_row,
        {"view_id": "a", "store_key": 1},
        {"view_id": "b", "store_key": 1},
        {},
    ]
    fact = populate_table(warehouse.table(FACT), rows)
    quarantine = warehouse.table(FACT_QUARANTINE)

    assert repair_fact(warehouse, fact, quarantine) == {"kept": 2, "set_aside": 3}
    assert repair_fact(warehouse, fact, quarantine) == {"kept": 2, "set_aside": 0}
    assert_rows(fact.read(), [("a", None), ("b", 1)], "view_id", "store_key")
    expected = [
        (9, "REPEATED_VIEW_ID"),
        (1, "REPEATED_VIEW_ID"),
        (None, "NULL_VIEW_ID"),
    ]
    assert_rows(quarantine.read(), expected, "store_key", "reason")
