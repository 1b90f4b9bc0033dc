"""A small synthetic snapshot full of edge cases that are rare in real data.

It covers ties, gaps exactly at each threshold, nulls in every column, text that sorts differently
in UTF-16, deliberately corrupted payloads, and skewed keys that hold a third of the rows.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support import write_snapshot

MONTH_END = datetime(2025, 3, 1)
HOLDOUT_TIMESTAMP = 1_740_182_400

IP_ADDRESSES = ["crawler"] * 4 + [
    "10.0.0.1",
    "10.0.0.2",
    "10.0.0.3",
    "::1",
    "",
    " ",
    None,
]
PRODUCTS = [
    "",
    "1",
    "01",
    "1 ",
    "2",
    "3",
    "A",
    "a",
    "\uff5e",
    "\U0001f48d",
    *"456789xy",
]
COLLECTIONS = ["product_view", "cart_add", "checkout", "purchase"] * 3 + [
    "",
    "Purchase",
    None,
]
URLS = [
    "https://www.shop.fr/rings/1",
    "https://www.shop.fr/rings/2?utm_source=a&utm_campaign=&utm_source=b",
    "https://shop.co.uk/?x=utm_source=no&utm_source=#utm_campaign=no",
    "https://shop.co.uk/#?utm_source=no",
    "//awww.wwwww.w.Shop.stra\u00dfe:8443/a b?utm_source=two\nlines",
    "https://u:p@search.example./",
    "http://[::1/x",
    "http://[::1]/x",
    "shop.fr/x",
    "",
    None,
]
DOMAINS = [
    "shop.fr",
    "shop.co.uk",
    "",
    "a.example",
    "B.example",
    "c.example",
    "d",
    "e",
    "\u00e9",
]
USER_AGENTS = [
    "Android Chrome/1",
    "Android Mobile Firefox/2",
    "iPad Mobile Safari/3",
    "?",
    "",
    None,
]
ACCOUNTS = ["", None, None, None, " U{}@x ", "u{}@x", "\u00c9{}", "\tu{}"]
LOCAL_TIMES = [
    "2025-03-09 02:30:00",
    "2025-03-01 00:00:00",
    "2025-03-01 00:59:59",
    "1582-10-10 10:00:00",
    "9999-12-31 23:59:59",
    "2025-02-29 10:00:00",
    "2025-03-01 24:00:00",
    "2025-03-01 10:00:00\n",
    "2025-3-1 1:00:00",
    None,
]
OPTIONS = [
    [],
    [None, {}],
    [{"value": 54, "label": "size"}, {"label": "size", "value": "54"}],
    [{"label": "size", "value": ""}, {"label": "finish", "value": None}],
    None,
]
BAD_PAYLOADS = [
    None,
    b"",
    b" \n",
    b"null",
    b'[{"id":"x"}]',
    b'{"id":"cut',
    b"{}",
    b'{"ID":"x"}',
    b'{"id":"e1","time_stamp":"7"}',
    b'{"id":"e2","show_recommendation":1,"product_id":"new"}',
    b'{"option":[["a"],{"id":"inner"}],"id":"e999","store_id":7}',
    b'{"id":"e998","option":"[]","time_stamp":1.5}',
    b"\xe2\x82junk\xff",
]


def write_edge_case_snapshot(snapshot_dir, seed=7):
    rng = random.Random(seed)
    raw_rows = [
        (row_id, _random_raw_text(rng), _random_timestamp_near_cutoff(rng))
        for row_id in range(100, 220)
    ]
    return write_snapshot(
        snapshot_dir,
        product_view_messages=_generate_messages(rng),
        consumer_commits=[
            (1, "raw-transfer", 0, 90, MONTH_END),
            (2, "raw-transfer", 0, 20, MONTH_END),
            (3, "raw-transfer", 1, 5, MONTH_END),
            (4, "audit-feed", 9, 1, MONTH_END),
        ],
        fact_product_view=_generate_facts(rng),
        dim_date=[(2025030100, 2025, 3, 1, 0), (2025022823, 2025, 2, 28, 23)],
        dim_device=[
            (3, "Chrome", "Android", "Tablet"),
            (-4, "Other", "Other", "Desktop"),
        ],
        dim_product=list(enumerate(PRODUCTS[:-2])),
        dim_store=[(1, "7"), (2, ""), (5, "unused")],
        dim_referrer=list(enumerate(DOMAINS)),
        dim_location=[
            (1, "crawler", "FR", "shop.fr"),
            (2, "", None, None),
            (3, "::1", "", "x."),
        ],
        bad_product_view_records=[
            (
                row_id,
                rng.randrange(2),
                _random_malformed_text(rng),
                "old",
                _random_datetime(rng),
            )
            for row_id in range(150)
        ],
        raw_product_view=raw_rows,
        raw_product_view_archive=[
            (
                row_id,
                _random_raw_text(rng),
                _random_timestamp_near_cutoff(rng),
                _random_datetime(rng),
            )
            for row_id in rng.choices(range(80, 130), k=60)
        ],
    )


def _random_epoch_seconds(rng):
    if rng.random() < 0.06:
        return rng.choice([None, -1, 0, -1801, HOLDOUT_TIMESTAMP * 1000, 2**53 + 1])
    week_offset = rng.choice([-604_800, 0, 0, 601_200])
    return (
        HOLDOUT_TIMESTAMP
        + week_offset
        + 1800 * rng.randrange(-3, 4)
        + rng.choice([0, 0, 0, 1, 59, 60])
    )


def _random_datetime(rng):
    if rng.random() < 0.06:
        return None
    days = rng.choice([0, 0, 0, -1, 1, 6, 7, 14, 27, 28, 90])
    minutes = rng.choice([0, 5, 10, 15, 30, 60, 120])
    return MONTH_END - timedelta(
        days, minutes=minutes, microseconds=rng.choice([0, 0, 1, -1])
    )


def _random_timestamp_near_cutoff(rng):
    timestamp = _random_datetime(rng)
    return timestamp and timestamp - timedelta(days=30)


def _generate_facts(rng):
    def random_foreign_key(cardinality):
        return rng.choice([None, 1, 1, *range(cardinality)])

    facts = [
        (
            rng.choice(["hot", None, f"e{rng.randrange(60)}", f"f{i}"]),
            rng.choice([None, 2025030100, 2025022823, 7]),
            *(
                random_foreign_key(cardinality)
                for cardinality in (len(PRODUCTS), 4, 5, 5, len(DOMAINS) + 1)
            ),
            _random_datetime(rng),
            rng.choice([None, 0, 23, 24]),
            _random_epoch_seconds(rng),
            *rng.choices(URLS[:2] * 4 + URLS, k=2),
            rng.choice(IP_ADDRESSES + [f"rare{rng.randrange(30)}"] * 3),
            rng.choice(COLLECTIONS),
            rng.choice([None, "1", "\U0001f48d" * 20, "x" * 21]),
            _random_datetime(rng),
        )
        for i in range(900)
    ]
    return facts + facts[:40]


def _event(rng):
    fields = {
        "id": rng.choice(
            ["again", "", f"e{rng.randrange(400)}", f"e{rng.randrange(400)}"]
        ),
        "time_stamp": _random_epoch_seconds(rng),
        "ip": rng.choice(IP_ADDRESSES),
        "user_agent": rng.choice(USER_AGENTS),
        "resolution": rng.choice(["1x1", "", None]),
        "device_id": rng.choice(
            ["hot", "hot", "", None, *[f"d{rng.randrange(70)}"] * 3]
        ),
        "store_id": rng.choice(["7", 7, "07", "", None]),
        "local_time": rng.choice(LOCAL_TIMES),
        "show_recommendation": rng.choice([True, False, None]),
        "current_url": rng.choice(URLS),
        "referrer_url": rng.choice(URLS),
        "email_address": rng.choice(ACCOUNTS),
        "collection": rng.choice(COLLECTIONS),
        "product_id": rng.choice([1, "1", "1", None, *rng.choices(PRODUCTS, k=2)]),
        "option": rng.choice(OPTIONS),
        "extra": rng.choice([{"id": 1}, 0.5, 5]),
    }
    if fields["email_address"]:
        fields["email_address"] = fields["email_address"].format(rng.randrange(150))
    sampled_fields = {
        name: value for name, value in fields.items() if rng.random() < 0.95
    }
    return json.dumps(
        sampled_fields, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )


def _generate_messages(rng):
    offsets, rows = {0: 0, 1: 2**33, 2: 4_090}, []
    for _ in range(700):
        partition = rng.randrange(3)
        offsets[partition] += rng.choice([1] * 20 + [2, 4_096, 20_000])
        arrival_time = MONTH_END + timedelta(
            days=rng.randrange(8), seconds=30 * rng.randrange(-2, 12)
        )
        payload = (
            rng.choice(BAD_PAYLOADS) if rng.random() < 0.1 else _event(rng).encode()
        )
        rows.append(
            (
                partition,
                offsets[partition],
                arrival_time,
                rng.choice(IP_ADDRESSES),
                payload,
            )
        )
    return rows


def _random_malformed_text(rng):
    payload = rng.choice(BAD_PAYLOADS)
    return None if payload is None else payload.decode(errors="replace")


def _random_raw_text(rng):
    return rng.choice([_event(rng), _event(rng), _random_malformed_text(rng) or "7"])
