"""Tests for the bronze-to-silver load, its watermark and audit log, and silver maintenance."""

import math
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from bankstrata.control import BATCH_JOBS, INITIAL_WATERMARK, Load
from bankstrata.feeds import CUSTOMERS, FINITE_AMOUNT_RULE, TRANSACTIONS
from bankstrata.lake import Lake
from bankstrata.operators.bloom import split_duplicate_candidates
from bankstrata.plans.drills import (
    InjectedFailure,
    crash_before_publishing,
    crash_before_watermark,
)
from bankstrata.plans.paths import run_batch_jobs
from bankstrata.plans.quarantine import quarantine_bronze
from bankstrata.plans.readmission import readmit_transactions
from bankstrata.plans.replays import ReplayBloomFilter
from bankstrata.plans.silver import load_silver
from bankstrata.plans.upkeep import compact_silver, rebuild_silver
from bankstrata.sources.literals import create_literal_df
from bankstrata.sources.table import Table
from tests.build import add_bronze, add_silver, at, make_df, payment, update
from tests.compare import collect_sorted_rows
from tests.shuffles import count_shuffled_rows
from tests.snapshots import with_ingestion_fields, loaded

JOB = TRANSACTIONS.load_job


def counts(run) -> tuple[int, int, int, int]:
    return (
        run.records_read,
        run.records_rejected,
        run.records_duplicates,
        run.records_written,
    )


def read_silver_ids(lake) -> list[str]:
    return [
        txn_id
        for (txn_id,) in collect_sorted_rows(
            lake.silver(TRANSACTIONS).read(), "transaction_id"
        )
    ]


def corrupt_bronze_files(lake, feed) -> None:
    for file in Path(lake.bronze_path(feed)).rglob("*.parquet"):
        file.write_bytes(b"not Parquet, made up for the test")


def test_load_validates_deduplicates_timestamps_and_logs(lake):
    invalid = [payment(None), payment("T3", amount=0.0), payment("T4", amount=None), {}]
    add_bronze(
        lake,
        TRANSACTIONS,
        at(1),
        payment("T1"),
        payment("T2", amount=math.nan),
        *invalid,
    )
    add_bronze(lake, TRANSACTIONS, at(2), payment("T1", amount=5.0))
    run = load_silver(lake, TRANSACTIONS, at(3))

    silver_df = lake.silver(TRANSACTIONS).read()
    assert collect_sorted_rows(
        silver_df, "transaction_id", "ingestion_time", "processed_timestamp"
    ) == [
        ("T1", at(1), at(3)),
        ("T2", at(1), at(3)),
    ]
    assert all("/year=2026/month=3/day=2/" in file for file in silver_df.inputFiles())
    assert counts(run) == (7, 4, 1, 2) and run.start_time <= run.end_time
    assert [row.asDict() for row in lake.control.runs.read().collect()] == [vars(run)]
    # The dropped duplicate was the latest row; the watermark must cover it so it is not reread.
    assert lake.control.progress(JOB).watermark == at(2)


def test_load_without_new_rows_only_updates_audit_log(lake):
    add_bronze(lake, TRANSACTIONS, at(1), payment("T1"))
    load_silver(lake, TRANSACTIONS, at(2))
    state_before = lake.silver(TRANSACTIONS).notes(), lake.control.progress(JOB)
    run = load_silver(lake, TRANSACTIONS, at(3))
    assert (run.status, counts(run)) == ("SUCCESS", (0, 0, 0, 0))
    assert (
        lake.silver(TRANSACTIONS).notes(),
        lake.control.progress(JOB),
    ) == state_before


def test_watermark_advances_when_all_rows_are_rejected(lake):
    add_bronze(lake, TRANSACTIONS, at(1), payment("T1", amount=math.inf), payment(None))
    run = load_silver(lake, TRANSACTIONS.with_rules(FINITE_AMOUNT_RULE), at(2))
    assert counts(run) == (2, 2, 0, 0) and lake.control.progress(JOB).watermark == at(1)


@pytest.mark.parametrize(
    "only_unseen, expected", [(False, ["T1", "T1"]), (True, ["T1"])]
)
def test_only_unseen_controls_deduplication_across_loads(lake, only_unseen, expected):
    add_silver(lake, TRANSACTIONS, at(1), payment("T1"))
    add_bronze(lake, TRANSACTIONS, at(2), payment("T1"))
    run = load_silver(lake, TRANSACTIONS, at(3), only_unseen)
    assert read_silver_ids(lake) == expected and run.records_duplicates == only_unseen


def test_restart_includes_rows_ingested_after_crash(lake):
    add_bronze(lake, TRANSACTIONS, at(1), payment("T1"), payment(None))
    crashing_lake = Lake(lake.spark, lake.base_path)
    crash_before_watermark(crashing_lake)
    with pytest.raises(InjectedFailure):
        load_silver(crashing_lake, TRANSACTIONS, at(2))
    add_bronze(lake, TRANSACTIONS, at(3), payment("T2"))

    assert counts(load_silver(lake, TRANSACTIONS, at(4))) == (3, 1, 0, 2)
    assert read_silver_ids(lake) == ["T1", "T2"] and lake.control.progress(
        JOB
    ).watermark == at(3)


@pytest.mark.parametrize("run_time", [at(2), at(1.9)])
def test_write_fails_when_run_time_is_not_after_last_load(lake, run_time):
    add_bronze(lake, TRANSACTIONS, at(1), payment("T1"))
    load_silver(lake, TRANSACTIONS, at(2))
    assert load_silver(lake, TRANSACTIONS, run_time).status == "SUCCESS"
    add_bronze(lake, TRANSACTIONS, at(1.5), payment("T2"))
    for job in (load_silver, rebuild_silver):
        with pytest.raises(ValueError, match="not after the last load"):
            job(lake, TRANSACTIONS, run_time)
    assert collect_sorted_rows(lake.control.runs.read(), "status") == [
        ("FAILED",),
        ("SUCCESS",),
        ("SUCCESS",),
    ]
    assert read_silver_ids(lake) == ["T1"] and lake.control.progress(
        JOB
    ).watermark == at(1)


def test_direct_parquet_read_matches_table_read(spark, lake):
    def read_verified_ids() -> list[str]:
        silver = lake.silver(TRANSACTIONS)
        parquet_df = spark.read.parquet(silver.path)
        assert sorted(parquet_df.dtypes) == sorted(silver.read().dtypes)
        assert collect_sorted_rows(
            parquet_df, *silver.schema.names
        ) == collect_sorted_rows(silver.read())
        return read_silver_ids(lake)

    add_silver(lake, TRANSACTIONS, at(1), payment("OLD"))
    add_silver(lake, TRANSACTIONS, at(2), payment("GONE"))
    add_bronze(lake, TRANSACTIONS, at(2), payment("OLD"), payment("NEW"))
    crashing_lake = Lake(spark, lake.base_path)
    crash_before_publishing(crashing_lake)
    with pytest.raises(InjectedFailure, match="before they were published"):
        load_silver(crashing_lake, TRANSACTIONS, at(3))
    assert read_verified_ids() == ["GONE", "OLD"]
    load_silver(lake, TRANSACTIONS, at(3))
    assert read_verified_ids() == ["GONE", "NEW", "OLD", "OLD"]
    compact_silver(lake, TRANSACTIONS)
    assert read_verified_ids() == ["GONE", "NEW", "OLD"]
    rebuild_silver(lake, TRANSACTIONS, at(4))
    assert read_verified_ids() == ["NEW", "OLD"]


def test_incremental_read_scans_only_partitions_with_new_loads(lake):
    silver = lake.silver(TRANSACTIONS)
    for day in (1, 2, 3):
        add_silver(lake, TRANSACTIONS, at(day), payment(f"T{day}"))
    backdated_row = {**loaded(payment("LATE"), at(2)), "processed_timestamp": at(4)}
    silver.append(create_literal_df(lake.spark, [backdated_row], TRANSACTIONS.silver))
    (first_day_file,) = Path(silver.path).glob("*/*/day=2/*.parquet")
    first_day_file.write_bytes(b"not Parquet, made up for the test")
    assert collect_sorted_rows(silver.loaded_after(at(2)), "transaction_id") == [
        ("LATE",),
        ("T3",),
    ]
    assert silver.loaded_after(at(4)).isEmpty()


def test_resetting_watermark_triggers_reload(lake):
    lake.control.initialize(at())
    add_bronze(lake, TRANSACTIONS, at(1), payment("T1"))
    load_silver(lake, TRANSACTIONS, at(2))
    lake.control.set_watermark(JOB, INITIAL_WATERMARK)
    load_silver(lake, TRANSACTIONS, at(3))
    assert read_silver_ids(lake) == ["T1", "T1"]


def test_failure_is_logged_raised_and_stops_later_jobs(lake):
    add_bronze(lake, CUSTOMERS, at(1), update("C1"))
    corrupt_bronze_files(lake, CUSTOMERS)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_batch_jobs(lake, at(2))
    audit_df = lake.control.runs.read().selectExpr(
        "job_name", "status", "error_message != ''"
    )
    assert collect_sorted_rows(audit_df) == [
        (CUSTOMERS.load_job, "FAILED", True),
        (JOB, "SUCCESS", None),
    ]
    assert lake.control.progress(CUSTOMERS.load_job).watermark is None


def test_unreadable_watermark_fails_without_reloading(lake):
    add_bronze(lake, TRANSACTIONS, at(1), payment("T1"))
    load_silver(lake, TRANSACTIONS, at(2))
    for file in Path(lake.control.watermarks.path).rglob("*.parquet"):
        file.write_bytes(b"not Parquet, made up for the test")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_silver(lake, TRANSACTIONS, at(3))
    assert read_silver_ids(lake) == ["T1"]


def test_partitions_before_watermark_are_pruned(lake):
    add_bronze(lake, TRANSACTIONS, at(1), payment("T1"))
    corrupt_bronze_files(lake, TRANSACTIONS)
    add_bronze(lake, TRANSACTIONS, at(6), payment("T2"))
    lake.control.set_watermark(JOB, at(5))
    assert counts(load_silver(lake, TRANSACTIONS, at(7))) == (1, 0, 0, 1)


def test_loads_external_bronze_with_timezone_aware_timestamps(spark, tmp_path):
    bronze_df = create_literal_df(
        spark, [with_ingestion_fields(payment("T1"), at(1))], TRANSACTIONS.bronze
    )
    tz_aware_df = bronze_df.withColumn(
        "ingestion_time", F.expr("TIMESTAMP '2026-03-02 00:00:00Z'")
    )
    tz_aware_df.write.parquet(
        str(tmp_path / "old"), partitionBy=["year", "month", "day"]
    )
    lake = Lake(
        spark, str(tmp_path / "lake"), {"bronze_transactions": str(tmp_path / "old")}
    )
    lake.control.initialize(at())
    load_silver(lake, TRANSACTIONS, at(2))
    assert lake.control.progress(JOB).watermark == at(1)


def test_concurrent_jobs_preserve_each_others_watermarks(lake):
    lake.control.initialize(at())

    def run_job(job: str):
        return lake.control.run_job(job, lambda progress: Load(1, 0, 1, at(len(job))))

    with ThreadPoolExecutor(len(BATCH_JOBS)) as pool:
        list(pool.map(run_job, BATCH_JOBS))
    lake.control.initialize(at(50))
    watermarks = collect_sorted_rows(
        lake.control.watermarks.read(), "job_name", "last_processed_timestamp"
    )
    assert watermarks == sorted((job, at(len(job))) for job in BATCH_JOBS)
    assert lake.control.runs.read().count() == len(BATCH_JOBS)


def test_quarantine_rerun_appends_only_new_rows(lake):
    add_bronze(lake, TRANSACTIONS, at(1), payment(None), payment(None), payment("T1"))
    quarantine_bronze(lake, TRANSACTIONS)
    quarantine_bronze(lake, TRANSACTIONS)
    add_bronze(lake, TRANSACTIONS, at(2), payment("T2", account_id=None, amount=-1.0))
    assert collect_sorted_rows(quarantine_bronze(lake, TRANSACTIONS), "reasons") == [
        ("account_id_null,amount_not_positive",),
        *[("transaction_id_null",)] * 2,
    ]


def test_transaction_without_customer_is_readmitted_once_if_account_has_one_holder(
    lake,
):
    holders = [
        ("SOLE", "C1"),
        ("SOLE", ""),
        ("JOINT", "C1"),
        ("JOINT", "C2"),
        ("", "C3"),
    ]
    existing = (
        payment(f"T{n}", account_id=a, customer_id=c)
        for n, (a, c) in enumerate(holders)
    )
    add_silver(lake, TRANSACTIONS, at(1), *existing)
    accounts = {"A": "SOLE", "B": "JOINT", "C": "", "RESENT": "SOLE", "T0": "SOLE"}
    orphans = (
        payment(txn_id, account_id=a, customer_id=None)
        for txn_id, a in accounts.items()
    )
    unrecoverable = payment("D", account_id="SOLE", customer_id=None, amount=0.0)
    add_bronze(lake, TRANSACTIONS, at(2), *orphans, unrecoverable, payment("RESENT"))

    outcomes_df = readmit_transactions(lake, at(3))
    assert collect_sorted_rows(
        outcomes_df, "transaction_id", "outcome", "customer_id"
    ) == [
        ("A", "readmitted", "C1"),
        ("B", "several_holders", None),
        ("C", "no_holder", None),
        ("RESENT", "superseded", None),
        ("T0", "superseded", None),
    ]
    readmit_transactions(lake, at(3))
    readmitted_df = lake.silver(TRANSACTIONS).loaded_after(at(1))
    assert collect_sorted_rows(
        readmitted_df, "transaction_id", "customer_id", "ingestion_time"
    ) == [("A", "C1", at(2))]


def test_compaction_leaves_one_file_per_day(lake):
    for hour in (1, 2, 3):
        add_silver(
            lake, TRANSACTIONS, at(hours=hour), payment("T0"), payment(f"T{hour}")
        )
    compact_silver(lake, TRANSACTIONS)
    assert read_silver_ids(lake) == ["T0", "T1", "T2", "T3"]
    assert len(lake.silver(TRANSACTIONS).read().inputFiles()) == 1


@pytest.mark.parametrize("small_day, moves", [(5_000, 1.1), (1_000, 0.1)])
def test_silver_jobs_shuffle_small_partitions_once_and_only_duplicates_in_large_ones(
    spark, lake, monkeypatch, small_day, moves
):
    # Scale the row-count thresholds down to the size of the test data.
    monkeypatch.setattr("bankstrata.plans.days.FEW_ROWS", 0)
    monkeypatch.setattr("bankstrata.plans.days.SMALL_DAY", small_day)
    rows_per_day = 2_000
    for day, first_id in ((1, 0), (5, rows_per_day - 20)):
        template_df = create_literal_df(
            spark, [with_ingestion_fields(payment(None), at(day))], TRANSACTIONS.bronze
        )
        ids_df = spark.range(first_id, first_id + rows_per_day)
        events_df = (
            ids_df.crossJoin(template_df)
            .withColumn("transaction_id", F.expr("string(id)"))
            .drop("id")
        )
        bronze_path = lake.bronze_path(TRANSACTIONS)
        events_df.coalesce(1).write.parquet(
            bronze_path, "append", ["year", "month", "day"]
        )
    add_silver(lake, TRANSACTIONS, at(), payment("0"))
    original_stage, shuffled_counts = Table._stage, []

    def measure_and_stage(table, df):
        shuffled_counts.append(
            count_shuffled_rows(df) + (df.count() if table.rebalance else 0)
        )
        return original_stage(table, df)

    def count_rows_by_day() -> list[int]:
        return [
            n
            for _, n in collect_sorted_rows(
                lake.silver(TRANSACTIONS).read().groupBy("day").count()
            )
        ]

    monkeypatch.setattr(type(lake.silver(TRANSACTIONS)), "_stage", measure_and_stage)
    load_silver(lake, TRANSACTIONS, at(6))
    assert count_rows_by_day() == [1, rows_per_day, rows_per_day - 20]
    compact_silver(lake, TRANSACTIONS)
    assert count_rows_by_day() == [1, rows_per_day - 1, rows_per_day - 20]
    rebuild_silver(lake, TRANSACTIONS, at(7))
    assert count_rows_by_day() == [1, rows_per_day - 1, rows_per_day - 20]
    assert len(shuffled_counts) == 3 and max(shuffled_counts) < moves * 2 * rows_per_day
    assert len(lake.silver(TRANSACTIONS).read().inputFiles()) <= 5


@pytest.mark.parametrize("capacity, certain", [(3, ["ONCE"]), (2, [])])
def test_split_duplicate_candidates_preserves_rows_regardless_of_broadcast_capacity(
    spark, monkeypatch, capacity, certain
):
    monkeypatch.setattr("bankstrata.operators.bloom.BROADCAST_CAPACITY", capacity)
    ids = ["ONCE", "TWICE", "TWICE", "KNOWN", None, None]
    df, existing_df = (
        make_df(spark, "id string", zip(values)) for values in (ids, ["KNOWN", "OTHER"])
    )
    unique_df, candidates_df = split_duplicate_candidates(df, ["id"], existing_df)
    assert collect_sorted_rows(unique_df) == list(zip(certain))
    assert collect_sorted_rows(unique_df.union(candidates_df)) == collect_sorted_rows(
        df
    )


def test_rebuild_is_repeatable_and_leaves_no_backlog(lake):
    add_silver(lake, TRANSACTIONS, at(1), payment("OLD"))
    add_silver(lake, TRANSACTIONS, at(2), payment("GONE"))
    add_bronze(lake, TRANSACTIONS, at(2), payment("OLD"), payment("NEW"))
    for day in (3, 4):
        assert rebuild_silver(lake, TRANSACTIONS, at(day)) == ["2026-3-3"]
        assert read_silver_ids(lake) == ["NEW", "OLD"]
    assert load_silver(lake, TRANSACTIONS, at(5)).records_read == 0


def test_replay_bloom_filter_stays_accurate_beyond_initial_capacity(lake):
    bloom_filter, loaded_ids = ReplayBloomFilter(lake), []
    for day, count in enumerate([40, 10, 400]):
        ids = [f"T{day}-{n}" for n in range(count)]
        add_silver(lake, TRANSACTIONS, at(day), *map(payment, ids))
        bloom_filter.refresh()
        loaded_ids += ids
    incoming_rows = zip([*loaded_ids, *(f"NEW{n}" for n in range(1000)), None])
    flags = dict(
        collect_sorted_rows(
            bloom_filter.check(
                make_df(lake.spark, "transaction_id string", incoming_rows)
            )
        )
    )
    assert (
        all(flags[txn_id] for txn_id in loaded_ids)
        and len(flags) == len(loaded_ids) + 1000
    )
    assert sum(flags.values()) <= len(loaded_ids) + 10
