"""Test reports against expected rows computed by hand, independently of their SQL definitions."""

from datetime import date, timedelta

import pytest

from clickstar.catalog import get_all_queries
from clickstar.functions.times import EPOCH
from tests.support import NOON, assert_rows, make_message_rows, write_snapshot

NOON_EPOCH_SECONDS = (NOON - EPOCH) // timedelta(seconds=1)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, *time_args, facts=(), **tables):
        snapshot_dir = write_snapshot(
            tmp_path / name, fact_product_view=facts, **tables
        )
        return get_all_queries()[name](spark, snapshot_dir, *time_args)

    return run_report


def at(minutes):
    return NOON + timedelta(minutes=minutes)


def view(ip_address, timestamp, collection, **extra_fields):
    return {
        "ip_address": ip_address,
        "time_stamp": timestamp,
        "collection": collection,
        **extra_fields,
    }


def test_funnel_counts_only_ordered_steps_within_session(report):
    steps = [
        *[("a", 0, "product_view"), ("a", 0, "cart_add"), ("a", 1_800, "checkout")],
        ("a", 3_601, "purchase"),
        *[("b", 5, "cart_add"), ("b", 9, "product_view"), ("b", 10, "checkout")],
    ]
    facts = [view(*step, store_key=1) for step in steps]
    funnel_df = report("purchase_funnel", facts=facts, dim_store=[(1, "s")])
    expected = [(1, 2, None), (2, 1, 0.5), (3, 1, 1.0), (4, 0, 0.0)]
    assert_rows(funnel_df, expected, "step", "sessions", "conversion")


def test_purchase_is_attributed_to_last_external_referrer_within_one_week(report):
    week_seconds = 604_800
    facts = [
        view("a", -1, "home_view", referrer_key=1),
        view("a", 0, "home_view", referrer_key=2),
        view("a", 0, "home_view", referrer_key=1),
        view(
            "a",
            week_seconds,
            "purchase",
            referrer_key=3,
            current_url="//www.shop.fr/pay",
        ),
        view("b", 7, "purchase"),
    ]
    referrers = [(1, "blog.org"), (2, "search.net"), (3, "shop.fr")]
    attribution_df = report("referrer_attribution", facts=facts, dim_referrer=referrers)
    assert_rows(
        attribution_df, [("a", week_seconds, "blog.org", 0, 2), ("b", 7, None, None, 0)]
    )


def test_event_with_null_collection_extends_session_without_adding_transition(report):
    steps = [(0, "home"), (0, "home"), (1_500, None), (3_000, "cart"), (9_000, "home")]
    transitions_df = report(
        "page_transitions", facts=[view("a", *step) for step in steps]
    )
    assert_rows(
        transitions_df,
        [
            (None, "home", 2, 1.0, None),
            ("home", "cart", 1, 0.5, 3_000),
            ("home", None, 1, 0.5, None),
            ("cart", None, 1, 1.0, None),
        ],
    )


def test_flow_history_and_alert_episodes(report):
    tables = {
        "facts": [{"ingested_at": at(minutes)} for minutes in (0, 0, 19)],
        "bad_product_view_records": [{"id": 1, "ingested_at": at(15)}],
    }
    assert_rows(
        report("flow_history", NOON, at(20), **tables),
        [
            (at(5), 2, 5.0, 0.2, 0, True),
            (at(10), 0, 10.0, 0.0, 0, False),
            (at(15), 0, 15.0, 0.0, 1, False),
            (at(20), 1, 1.0, 0.1, 1, True),
        ],
    )
    columns = "first_failed_at", "recovered_at", "failed_runs", "worst_lag_minutes"
    episodes_df = report("alert_episodes", NOON, at(20), **tables)
    assert_rows(episodes_df, [(at(10), at(20), 2, 15)], *columns)


def test_hourly_quality_check_uses_two_hour_lookback(report):
    rows = [("a", 0), ("a", 60), (None, 61)]
    facts = [
        {"view_id": view_id, "ingested_at": at(minutes)} for view_id, minutes in rows
    ]
    history_df = report("quality_history", NOON, at(180), facts=facts)
    expected = [(at(60), 2, 0, 1), (at(120), 2, 1, 1), (at(180), 1, 1, 1)]
    assert_rows(
        history_df,
        expected,
        "run_at",
        "recent_rows",
        "null_view_id",
        "duplicate_view_ids",
    )


def test_outage_requires_ingestion_gap_over_15_minutes(report):
    rows = [(0, 15), (15, 16), (31, 30), (31, 31)]
    facts = [
        {
            "ingested_at": at(ingest_minute),
            "time_stamp": NOON_EPOCH_SECONDS + 60 * event_minute,
        }
        for ingest_minute, event_minute in rows
    ]
    assert_rows(report("ingest_outages", facts=facts), [(at(15), at(31), 16.0, 2)])


def test_consumer_backlog_uses_latest_commit_after_offset_rewind(report):
    topic_rows = [(0, 10, at(0)), (0, 14, at(1)), (1, 5, at(2))]
    commits = [(1, "g", 0, 14, NOON), (2, "g", 0, 7, NOON), (3, "h", 0, 11, NOON)]
    assert_rows(
        report(
            "consumer_backlog",
            product_view_messages=topic_rows,
            consumer_commits=commits,
        ),
        [
            ("g", 0, 7, 10, 14, 2, at(0), 3, True),
            ("h", 0, 11, 10, 14, 1, at(1), 0, False),
            *((group, 1, None, 5, 5, 1, at(2), 0, False) for group in "gh"),
        ],
    )


def test_partition_load_reports_most_frequent_key(report):
    keyed_messages = [("x", b"12"), ("y", b"345"), ("y", None), (None, b"6")]
    topic_rows = [
        (0, offset, NOON, *message) for offset, message in enumerate(keyed_messages)
    ]
    columns = "messages", "payload_bytes", "senders", "busiest_key", "busiest_share"
    load_df = report("partition_load", product_view_messages=topic_rows)
    assert_rows(load_df, [(4, 6, 2, "y", 0.5)], *columns)


def test_clock_offsets_round_to_nearest_15_minutes(report):
    offsets = (58, 61, -330, 9_000)
    facts = [
        {"store_key": 1, "time_stamp": NOON_EPOCH_SECONDS, "event_ts": at(m)}
        for m in offsets
    ]
    columns = "views", "usual_offset_minutes", "in_usual_zone", "wrong_clocks"
    offsets_df = report("clock_offsets", facts=facts, dim_store=[(1, "s")])
    assert_rows(offsets_df, [(4, 60, 2, 1)], *columns)


def test_raw_coverage_counts_each_missing_event_once(report):
    payloads = ['{"id":"stored"}', '{"id":"lost"}', '{"id":"lost"}', "[]"]
    raw_rows = [(row_id, payload, NOON) for row_id, payload in enumerate(payloads)]
    columns = "expires_on", "raw_rows", "invalid_rows", "events", "missing_from_star"
    coverage_df = report("raw_coverage", facts=[("stored",)], raw_product_view=raw_rows)
    assert_rows(coverage_df, [(date(2025, 3, 31), 4, 1, 2, 1)], *columns)


def test_dimension_growth_counts_member_as_new_only_on_first_day(report):
    topic_rows = make_message_rows([{"id": 1, "store_id": store} for store in "ab"])
    topic_rows += make_message_rows(
        [{"id": 2, "store_id": store} for store in "bcd"], first_offset=86_400
    )
    growth_df = report(
        "dimension_growth", product_view_messages=topic_rows, dim_store=[(1, "a")]
    )
    expected = [(date(2025, 3, 1), 1, 2), (date(2025, 3, 2), 2, 4)]
    store_growth_df = growth_df.filter("table_name = 'dim_store'")
    assert_rows(store_growth_df, expected, "arrival_day", "new_members", "members")


def test_client_mix_groups_requests_by_user_agent_type(report):
    user_agents = ["curl/8", "curl/8", "Wget/1", "ExampleBot/2", None]
    request_rows = [
        (row_id, NOON, user_agent) for row_id, user_agent in enumerate(user_agents)
    ]
    client_mix_df = report("client_mix", client_requests=request_rows)
    expected = [("tool", 3, 2, 0.6), ("robot", 1, 1, 0.2), ("unknown", 1, 0, 0.2)]
    assert_rows(client_mix_df, expected, "agent_kind", "requests", "agents", "share")
