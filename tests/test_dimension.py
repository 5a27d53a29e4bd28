"""Tests for loading the SCD Type 2 customer dimension."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from bankstrata.control import DIMENSION_JOB
from bankstrata.dimension.facts import TransactionFacts, add_missing_customers
from bankstrata.dimension.integrity import audit_dimension, repair_dimension, repaired
from bankstrata.dimension.load import (
    catch_up_dimension,
    keyed_changes,
    load_dimension,
    preview_changes,
)
from bankstrata.feeds import CUSTOMERS, TRANSACTIONS
from bankstrata.functions.times import instant
from bankstrata.inputs import Snapshot
from bankstrata.sources.scratch import materialize
from tests.build import add_silver, add_customer_updates, at, payment, update
from tests.compare import assert_same_rows, collect_sorted_rows

VALIDITY_COLUMNS = ("effective_from", "effective_to", "is_current")


def load(lake, day: int, *updates: dict, **options):
    add_customer_updates(lake, at(day), *updates)
    return load_dimension(lake, at(day), **options)


def versions(lake, *columns: str) -> list[tuple]:
    return collect_sorted_rows(lake.dimension.read(), "customer_sk", *columns)


def test_change_and_revert_each_create_a_new_version(lake):
    for day, city in enumerate(["Agra", "Pune", "Agra"], start=1):
        load(lake, day, update("C1", at(day - 1), city=city))
    assert versions(lake, "city", *VALIDITY_COLUMNS, "created_at") == [
        (1, "Agra", at(1), at(2), False, at(1)),
        (2, "Pune", at(2), at(3), False, at(2)),
        (3, "Agra", at(3), None, True, at(3)),
    ]


def test_load_handles_new_changed_unchanged_and_absent_customers(lake):
    load(lake, 1, update("CHANGED"), update("SAME", phone=None), update("UNHEARD"))
    run = load(
        lake,
        2,
        update("CHANGED", at(0.1), city="Passed over"),
        update("CHANGED", at(0.2), city="Agra"),
        update("CHANGED", update_timestamp="soon", city="Unreadable time"),
        update("SAME", at(0.3), phone=""),
        update("NEW", update_timestamp=None),
    )
    assert versions(lake, "customer_id", "city", "is_current") == [
        (1, "CHANGED", "Pune", False),
        (2, "SAME", "Pune", True),
        (3, "UNHEARD", "Pune", True),
        (4, "NEW", "Pune", True),
        (5, "CHANGED", "Agra", True),
    ]
    assert collect_sorted_rows(lake.staging.read(), "customer_id") == [
        ("CHANGED",),
        ("NEW",),
        ("SAME",),
    ]
    assert collect_sorted_rows(lake.changes.read(), "customer_id") == [("CHANGED",)]
    assert (run.records_read, run.records_written, run.records_rejected) == (5, 3, 0)
    assert lake.control.progress(DIMENSION_JOB).watermark == at(2)


def test_reloading_same_updates_is_idempotent(lake):
    load(lake, 1, update("C1"))
    files_before = lake.dimension.read().inputFiles()
    lake.control.set_watermark(DIMENSION_JOB, None)
    assert load_dimension(lake, at(2)).records_read == 1
    assert lake.dimension.read().inputFiles() == files_before


def test_empty_load_creates_tables(lake):
    assert load_dimension(lake, at()).records_read == 0
    assert all(table.exists() for table in (lake.staging, lake.changes, lake.dimension))


@pytest.mark.parametrize(
    "skip_stale, cities", [(False, ["New", "Old"]), (True, ["New"])]
)
def test_stale_update_is_applied_unless_skip_stale_is_set(lake, skip_stale, cities):
    load(lake, 1, update("C1", at(0.5), city="New"))
    run = load(lake, 2, update("C1", at(0.4), city="Old"), skip_stale=skip_stale)
    assert [city for _, city in versions(lake, "city")] == cities
    assert run.records_rejected == skip_stale


def test_update_with_invalid_timestamp_does_not_replace_timestamped_profile(lake):
    invalid_timestamp = {"update_timestamp": "01/01/2020 00:00"}
    load(lake, 1, update("DATED"), update("UNDATED", **invalid_timestamp))
    updates = (
        update(customer_id, city="Agra", **invalid_timestamp)
        for customer_id in ("DATED", "UNDATED", "NEW")
    )
    assert load(lake, 2, *updates, skip_stale=True).records_rejected == 1
    current_rows = collect_sorted_rows(
        lake.dimension.read(F.col("is_current")), "customer_id", "city"
    )
    assert current_rows == [("DATED", "Pune"), ("NEW", "Agra"), ("UNDATED", "Agra")]


def test_load_does_not_scan_closed_versions_or_processed_silver_partitions(lake):
    for day, city in enumerate(["Agra", "Pune", "Kochi"], start=1):
        updates = update("C1", at(day), city=city), update("C2", at(1 / day))
        load(lake, day, *updates, skip_stale=True)
    closed_version_files = Path(lake.dimension.path).glob("is_current=false/*.parquet")
    processed_silver_files = Path(lake.silver(CUSTOMERS).path).glob(
        "*/*/day=[23]/*.parquet"
    )
    history_files = [*closed_version_files, *processed_silver_files]
    for file in history_files:
        file.write_bytes(b"not Parquet, made up for the test")
    load(
        lake,
        4,
        update("C1", at(4)),
        update("C2", at(0.9), city="Stale"),
        skip_stale=True,
    )
    current_rows = collect_sorted_rows(
        lake.dimension.read(F.col("is_current")), "customer_sk", "city"
    )
    assert len(history_files) == 4 and current_rows == [(2, "Pune"), (5, "Pune")]


def test_merge_fails_on_concurrent_insert_without_data_loss(lake, monkeypatch):
    def assign_keys_with_concurrent_insert(*args):
        keyed = keyed_changes(*args)
        add_missing_customers(lake, at(2))
        return keyed

    add_silver(lake, TRANSACTIONS, at(1), payment("T1", customer_id="PLACEHOLDER"))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="meanwhile"):
        patch.setattr(
            "bankstrata.dimension.load.keyed_changes",
            assign_keys_with_concurrent_insert,
        )
        load(lake, 2, update("C1"))
    load_dimension(lake, at(3))
    assert versions(lake, "customer_id") == [(1, "PLACEHOLDER"), (2, "C1")]


def test_preview_leaves_dimension_and_watermark_unchanged(lake):
    load(lake, 1, update("C1"))
    add_customer_updates(
        lake, at(2), update("C1", at(1), email="b@example.com", city="Agra")
    )
    state_before = lake.dimension.read().inputFiles(), lake.control.progress(
        DIMENSION_JOB
    )
    assert collect_sorted_rows(preview_changes(lake), "changed_columns") == [
        ("email,city",)
    ]
    assert collect_sorted_rows(lake.changes.read(), "city") == [("Agra",)]
    assert (
        lake.dimension.read().inputFiles(),
        lake.control.progress(DIMENSION_JOB),
    ) == state_before


def test_catch_up_matches_incremental_loads(spark, awkward):
    snapshot = Snapshot(spark, awkward)
    silver_df = materialize(
        snapshot.read("silver_customers").dropDuplicates(list(CUSTOMERS.key))
    )
    incremental_lake = snapshot.lake("customer_dim")
    catch_up_lake = snapshot.lake("customer_dim")
    for day in range(3):
        batch_df = silver_df.filter(f"pmod(hash(update_timestamp), 3) = {day}")
        for lake in (incremental_lake, catch_up_lake):
            lake.silver(CUSTOMERS).append(
                batch_df.withColumn("processed_timestamp", instant(at(day)))
            )
        load_dimension(incremental_lake, at(day))
    catch_up_dimension(catch_up_lake)

    expected = incremental_lake.dimension.read().drop("customer_sk").toArrow()
    assert_same_rows(catch_up_lake.dimension.read().drop("customer_sk"), expected)
    assert catch_up_lake.control.progress(DIMENSION_JOB).watermark == at(2)


def test_repair_passes_audit_and_is_idempotent(spark, awkward):
    corrupt_df = Snapshot(spark, awkward).read("customer_dim")
    repaired_df = materialize(repaired(corrupt_df))
    assert audit_dimension(corrupt_df).select("problem").distinct().count() == 7
    assert audit_dimension(repaired_df).isEmpty()
    assert_same_rows(repaired(repaired_df), repaired_df.toArrow())


def test_placeholder_is_added_once_and_closed_by_first_profile(lake):
    add_silver(lake, TRANSACTIONS, at(1), payment("T1", at(0.5)))
    assert add_missing_customers(lake, at(2)).count() == 1
    assert add_missing_customers(lake, at(3)).count() == 0
    load(lake, 4, update("C1"))
    assert versions(lake, "city", *VALIDITY_COLUMNS) == [
        (1, None, at(0.5), at(4), False),
        (2, "Pune", at(4), None, True),
    ]


def test_late_arriving_profiles_rekey_facts_without_rewriting_settled_files(lake):
    facts = TransactionFacts(lake)
    load(lake, 1, update("C1"))
    early_arriving_events = [
        payment("MOVED", at(3)),
        payment("STRANGER", at(3), customer_id="C2"),
    ]
    add_silver(
        lake, TRANSACTIONS, at(3), payment("EARLY", at(1)), *early_arriving_events
    )
    facts.refresh()
    settled_files = {
        file for file in facts.read().inputFiles() if "settled=true" in file
    }
    assert collect_sorted_rows(facts.read(), "customer_sk") == [(1,), (1,), (None,)]

    add_customer_updates(lake, at(2), update("C1", at(2), city="Agra"), update("C2"))
    catch_up_dimension(lake)
    facts.refresh()
    keys = collect_sorted_rows(facts.read(), "transaction_id", "customer_sk")
    assert keys == [("EARLY", 1), ("MOVED", 2), ("STRANGER", 3)]
    assert settled_files and settled_files < set(facts.read().inputFiles())


def test_facts_are_rebuilt_when_repair_removes_referenced_version(lake):
    facts = TransactionFacts(lake)
    load(lake, 1, update("C1"))
    duplicate_overrides = {
        "customer_sk": F.lit(2).cast("long"),
        "effective_from": instant(at(2)),
    }
    lake.dimension.append(lake.dimension.read().withColumns(duplicate_overrides))
    lake.control.set_watermark(DIMENSION_JOB, at(3))
    add_silver(lake, TRANSACTIONS, at(3), payment("T1", at(2.5)))
    facts.refresh()
    assert collect_sorted_rows(facts.table.read(), "customer_sk", "settled") == [
        (2, True)
    ]

    repair_dimension(lake)
    facts.refresh()
    assert collect_sorted_rows(facts.table.read(), "customer_sk", "settled") == [
        (1, True)
    ]
