"""Test that queries ordering rows per key return the same results with hot-key handling active."""

import pytest

from bankstrata.catalog import get_all_queries
from bankstrata.plain_sql import load_sql
from tests.compare import assert_same_rows, run_duckdb_query

ORDERED_QUERIES = {
    "account_running_totals": "gold",
    "dimension_by_update_time": "dimension",
    "dimension_repair": "dimension",
    "fraud_case_queue": "fraud",
    "fraud_high_value": "fraud",
    "fraud_new_device_after_contact_change": "fraud",
    "fraud_shared_devices": "fraud",
    "fraud_velocity": "fraud",
    "repeated_charges": "fraud",
    "risk_rating_transitions": "dimension",
    "stream_customer_dimension": "streaming",
    "stream_transactions_after_update": "streaming",
}


@pytest.fixture(scope="module")
def crowded_result(spark, awkward, side_by_side):
    def run_query(name: str):
        return get_all_queries()[name](spark, awkward).toArrow()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("bankstrata.operators.timeline.SLICE_ROWS", 2)
        yield side_by_side("crowded_result", run_query)


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_hot_key_handling_preserves_results(crowded_result, awkward, name):
    expected = run_duckdb_query(awkward, load_sql(ORDERED_QUERIES[name], name))
    assert_same_rows(crowded_result(name=name), expected)
