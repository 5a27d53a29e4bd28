"""Smoke tests for queries with no reference SQL, run on edge-case and empty snapshots."""

from importlib.resources import files

import pytest

from bankstrata.catalog import PACKAGES, get_all_queries

SQL_PACKAGE_BY_QUERY = {
    file.name.removesuffix(".sql"): package
    for package in PACKAGES
    for file in sorted((files("bankstrata") / package / "sql").iterdir(), key=str)
}

# These have no SQL equivalent. Other modules test them against brute-force results or error bounds.
QUERIES_WITHOUT_SQL = sorted(get_all_queries().keys() - SQL_PACKAGE_BY_QUERY.keys())


@pytest.fixture(scope="module")
def result(spark, snapshots, side_by_side):
    def run_query(name: str, snapshot: str):
        return get_all_queries()[name](spark, snapshots[snapshot]).toArrow()

    return side_by_side("result", run_query)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("snapshot", ["awkward", "empty"])
def test_query_without_sql_is_empty_only_for_empty_input(result, snapshot, name):
    assert (result(name=name, snapshot=snapshot).num_rows == 0) == (snapshot == "empty")
