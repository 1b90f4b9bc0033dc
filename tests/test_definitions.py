"""Check that every query with a plain SQL definition returns exactly the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from clickstar.catalog import PACKAGES, get_all_queries, get_package_queries
from clickstar.definitions import load_sql
from tests.awkward import write_edge_case_snapshot
from tests.support import to_multiset, connect_duckdb, write_snapshot

DEFINITION_PATHS = {
    name: f"{package}/{name}"
    for package in PACKAGES
    for name in get_package_queries(package)
    if (files(f"clickstar.{package}") / "sql" / f"{name}.sql").is_file()
}


@pytest.fixture(scope="module")
def inputs(spark, shuffling_spark, data_dir, tmp_path_factory):
    return {
        "shop": (spark, str(data_dir / "sf0.01")),
        "awkward": (
            shuffling_spark,
            write_edge_case_snapshot(tmp_path_factory.mktemp("awkward")),
        ),
        "empty": (spark, write_snapshot(tmp_path_factory.mktemp("empty"))),
    }


@pytest.fixture(scope="module")
def outcomes(request, inputs):
    """Yield futures for the selected cases, run concurrently as each leaves most cores idle."""

    def run_case(name, snapshot):
        session, path = inputs[snapshot]
        expected = (
            connect_duckdb(path).sql(load_sql(DEFINITION_PATHS[name])).to_arrow_table()
        )
        return get_all_queries()[name](session, path).toArrow(), expected

    selected = (item for item in request.session.items if item.module is request.module)
    cases = [item.callspec.params for item in selected]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["snapshot"]): pool.submit(run_case, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("snapshot", ["shop", "awkward", "empty"])
@pytest.mark.parametrize("name", DEFINITION_PATHS)
def test_query_matches_sql_definition(outcomes, name, snapshot):
    actual, expected = outcomes[name, snapshot].result()
    assert to_multiset(actual, *expected.column_names) == to_multiset(expected)

    # A SQL definition may omit only a surrogate key, which must be non-null and unique.
    for column in set(actual.column_names) - set(expected.column_names):
        assert column == "id" or column.endswith("_key")
        assert actual[column].null_count == 0
        assert len(actual[column].unique()) == actual.num_rows
