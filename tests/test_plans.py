"""Check physical plans for performance problems that would only surface at scale."""

import re

import pytest

from clickstar.catalog import get_all_queries, get_package_queries
from clickstar.sources.scratch import materialize
from tests.support import get_physical_plan

READ_ONLY_QUERIES = [
    name
    for package in ("events", "quality", "monitoring")
    for name in get_package_queries(package)
]
REPORTS = [
    "views_by_country_device",
    "hourly_traffic",
    "trending_products",
    "active_visitors",
    "crawler_bursts",
    "purchase_funnel",
    "page_transitions",
    "co_viewed_products",
]


@pytest.fixture
def plan_of(shuffling_spark, data_dir):
    shuffling_spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    snapshot_dir = str(data_dir / "sf0.001")
    return lambda name: get_physical_plan(
        get_all_queries()[name](shuffling_spark, snapshot_dir)
    )


@pytest.mark.parametrize("name", READ_ONLY_QUERIES + REPORTS)
def test_plan_has_no_python_udfs_or_cross_joins(plan_of, name):
    assert not re.search(
        "EvalPython|InPandas|CartesianProduct|NestedLoopJoin", plan_of(name)
    )


@pytest.mark.parametrize("name", ["visitor_sessions", "views_by_country_device"])
def test_fact_table_is_scanned_once_without_broadcast_joins(plan_of, name):
    assert len(re.findall("FileScan.*fact_product_view", plan_of(name))) == 1


def test_filters_do_not_reparse_json(plan_of):
    parse_nodes = [
        node for node in plan_of("enrich_events").splitlines() if "from_json" in node
    ]
    assert len(parse_nodes) == 1


@pytest.mark.parametrize(
    "name, unread",
    [
        ("offset_gaps", "kafka_value"),
        ("consumer_backlog", "kafka_value"),
        ("quality_suite", "current_url"),
        ("views_by_country_device", "current_url"),
        ("quality_by_store", "current_url"),
        ("purchase_funnel", "current_url"),
    ],
)
def test_unused_wide_columns_are_pruned(plan_of, name, unread):
    assert unread not in "".join(re.findall("ReadSchema: .*", plan_of(name)))
