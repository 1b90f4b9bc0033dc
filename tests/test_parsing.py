import json
import random

import pytest
from pyspark.sql import functions as F

from clickstar.events.parsing import (
    MALFORMED,
    MISSING_ID,
    json_messages,
    route_messages,
)
from clickstar.functions.payloads import last_entries, last_value
from clickstar.quality.profiles import detect_schema_drift
from clickstar.schemas import EVENT_FIELDS, RAW
from tests.support import assert_rows, frame, messages

# Synthetic (payload, expected fault) pairs. Most payloads are intentionally malformed.
INVALID_PAYLOAD_CASES = [
    (None, "empty"),
    ("", "empty"),
    (" \t\r\n", "empty"),
    ("junk", "not_object"),
    ("null", "not_object"),
    ("42", "not_object"),
    ("[]", "not_object"),
    ('[{"id":"x"}]', "not_object"),
    ('\ufeff{"id":"x"}', "not_object"),
    ('{"id":"x",', "broken_json"),
    ('{"id":"x",}', "broken_json"),
    ('{"id":"x","time_stamp":"12"', "broken_json"),
    ('{"id":"x","ip":"bad \\q escape"}', "broken_json"),
    ('{"id":"x","time_stamp":"12"}', "bad_time_stamp"),
    ('{"id":"x","time_stamp":""}', "bad_time_stamp"),
    ('{"id":"x","time_stamp":1.0}', "bad_time_stamp"),
    ('{"id":"x","time_stamp":1e3}', "bad_time_stamp"),
    ('{"id":"x","time_stamp":9223372036854775808}', "bad_time_stamp"),
    ('{"option":1,"show_recommendation":1,"time_stamp":[]}', "bad_time_stamp"),
    ('{"id":"x","time_stamp":{"k":1,"k":2}}', "bad_time_stamp"),
    ('{"id":01.5}', "broken_json"),
    ('{"id":1.5,"ip":1.}', "broken_json"),
    ('{"id":"x","show_recommendation":"true"}', "bad_show_recommendation"),
    ('{"id":"x","option":{"k":"v"}}', "bad_option"),
    ('{"id":"x","option":["size"]}', "bad_option"),
    ('{"id":"x","option":"[{}]"}', "bad_option"),
    ('{"id":"x","option":"null"}', "bad_option"),
    ('{"id":"x","option":[],"option":1}', "bad_option"),
    ("{}", "missing_id"),
    ('{"ID":"x"}', "missing_id"),
    ('{"id":"x","id":null}', "missing_id"),
    ('{"id":""}', None),
    ('{"id":7,"extra":1,"fault":"mine"}', None),
    ("{'id':'x'}", None),
    ('{"id":"x"} tail', None),
    ('{"id":"x","time_stamp":-9223372036854775808,"option":[null,{}]}', None),
    ('{"id":"x","time_stamp":"early","time_stamp":1}', None),
    ('{"id":"x","option":1,"option":[]}', None),
    (b'{"id":"x\xff"}', None),
]


@pytest.mark.parametrize("fields", [(), EVENT_FIELDS], ids=["no fields", "all fields"])
def test_faults_and_error_reasons_are_independent_of_selected_fields(spark, fields):
    reasons = {None: None, "missing_id": MISSING_ID}
    routed_df = route_messages(
        messages(spark, [payload for payload, _ in INVALID_PAYLOAD_CASES]), fields
    )
    expected = [
        (offset, fault, reasons.get(fault, MALFORMED))
        for offset, (_, fault) in enumerate(INVALID_PAYLOAD_CASES)
    ]
    assert_rows(routed_df.select("kafka_offset", "fault", "error_reason"), expected)


def test_string_fields_coerce_any_value_to_compact_text(spark):
    prefix = (
        rb'{"id": 7, "ip": {"a": [1, true]}, "store_id": " \u00e9\n", "product_id": "'
    )
    routed_df = route_messages(messages(spark, [prefix + b'\xff"}']), EVENT_FIELDS)
    expected = [("7", '{"a":[1,true]}', " \u00e9\n", "\ufffd")]
    assert_rows(routed_df.select("id", "ip", "store_id", "product_id"), expected)


def test_string_fields_preserve_decimal_literals(spark):
    long_decimal = "0.12345678901234567890123"
    payload = (
        f'{{"id": 12345678.5, "ip": {long_decimal}, "store_id": {{"a": [1.50, 7, "2.0"]}}, "time_stamp": 5,'
        ' "product_id": "x\\":1.0,", "option": [{"size": 1e2}]}'
    )
    routed_df = route_messages(messages(spark, [payload]), EVENT_FIELDS)
    actual = routed_df.select(
        "id", "ip", "store_id", "time_stamp", "product_id", "option"
    ).first()
    assert actual == (
        "12345678.5",
        long_decimal,
        '{"a":[1.50,7,"2.0"]}',
        5,
        'x":1.0,',
        [{"size": "1e2"}],
    )


def test_lenient_routing_nulls_only_the_mistyped_field(spark):
    payloads = [
        '{"option":[["a"],{"id":"inner"}],"id":"x","time_stamp":5,"store_id":"s"}',
        '{"time_stamp":{"k":1,"k":2},"id":"y","show_recommendation":true}',
        '{"time_stamp":"5"}',
        '{"id":"z","store_id":"s"',
    ]
    routed_df = route_messages(messages(spark, payloads), EVENT_FIELDS, lenient=True)
    rejected_row = (None, None, None, None, MALFORMED)
    assert_rows(
        routed_df.select(
            "id", "time_stamp", "show_recommendation", "store_id", "error_reason"
        ),
        [
            ("x", 5, None, "s", None),
            ("y", None, True, None, None),
            rejected_row,
            rejected_row,
        ],
    )


def test_duplicate_option_key_keeps_last_value(spark):
    payload = '{"id":"x","option":[{"value":"a","label":"size","value":"b"}]}'
    option = F.col("option")[0]
    routed_df = route_messages(messages(spark, [payload]), ["option"])
    value, entries = routed_df.select(
        last_value(option, "value"), last_entries(option)
    ).first()
    assert value == "b"
    assert entries == [("label", "size"), ("value", "b")]


def test_json_filter_matches_stdlib_parser(spark):
    def is_valid_json(payload):
        try:
            json.loads(payload.decode())
        except ValueError:
            return False
        return True

    # Fuzz with random token sequences, most of which are invalid JSON.
    tokens = [
        *"{}[],:\"' \n\t\\",
        '"a"',
        '"a":',
        "1",
        "01",
        "-",
        "1.5e3",
        "null",
        "true",
        "\u00e9",
    ]
    rng = random.Random(1)
    fuzz_cases = {
        "".join(rng.choices(tokens, k=rng.randint(0, 6))) for _ in range(6_000)
    }
    edge_cases = [
        '{"a":1,"a":2}',
        '1,"b":2',
        "1]",
        '1}{"a":1',
        "1],[2",
        '"a\tb"',
        "[1,]",
        "/**/1",
    ]
    payloads = [text.encode() for text in sorted(fuzz_cases) + edge_cases] + [
        b'"\xff"',
        b"\xef\xbb\xbf1",
    ]
    expected = [(payload.decode(),) for payload in payloads if is_valid_json(payload)]
    assert len(expected) > 50
    assert_rows(json_messages(messages(spark, [*payloads, None])), expected, "raw_data")


def test_schema_drift_infers_types_from_json_literals(spark):
    document = (
        r'{"id":7,"id":"7","a\"b":"{","time_stamp":1.0,"big":123456789012345678901234567890,'
        r'"exp":1e2,"option":null,"nested":{"k":1,"k":2},"":"' + "\\\\" * 50_000 + '"}'
    )
    raw_df = frame(
        spark, RAW.columns, [(1, document), (2, "[1]"), (3, '{"late":1} tail')]
    )
    expected = [
        ("id", "string", False),
        ('a"b', "string", True),
        ("time_stamp", "number", True),
        ("big", "integer", True),
        ("exp", "number", True),
        ("option", "null", False),
        ("nested", "object", True),
        ("", "string", True),
    ]
    assert_rows(
        detect_schema_drift(raw_df), expected, "field_name", "json_type", "drifted"
    )
