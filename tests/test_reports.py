"""Test reports on small inputs against hand-computed results. 1 March 2026 is a Sunday."""

import math
from collections.abc import Callable
from datetime import date, datetime
from typing import NamedTuple

import pytest

from bankstrata.catalog import get_all_queries
from bankstrata.control import BATCH_JOBS, DIMENSION_JOB
from tests.build import at, payment, update
from tests.compare import collect_sorted_rows
from tests.snapshots import with_ingestion_fields, loaded, write_snapshot

TRANSACTION_JOB, CUSTOMER_JOB, _ = BATCH_JOBS


class Case(NamedTuple):
    """Input snapshot tables and the expected report rows after applying the `where` filter."""

    tables: dict[str, list[dict]]
    expected: list[tuple]
    where: str = "true"


CASES: dict[str, Callable[[], Case]] = {}


def case(build: Callable[[], Case]) -> Callable[[], Case]:
    """Register a test case for the query with the same name as the decorated function."""
    CASES[build.__name__] = build
    return build


def make_date(day: int) -> date:
    return at(day).date()


def silver(*events: dict) -> dict:
    return {"silver_transactions": [loaded(event, at(9)) for event in events]}


def version(
    surrogate_key: int,
    start: datetime,
    end: datetime | None,
    customer_id: str = "C1",
    **fields,
) -> dict:
    validity = {"effective_from": start, "effective_to": end, "is_current": end is None}
    return (
        update(customer_id, **fields)
        | validity
        | {"customer_sk": surrogate_key, "created_at": start}
    )


def watermark(job_name: str, timestamp: datetime) -> dict:
    return {
        "job_watermarks": [
            {"job_name": job_name, "last_processed_timestamp": timestamp}
        ]
    }


def make_message(offset: int, value: bytes = b"{}", partition: int = 0) -> dict:
    position = {"msg_offset": offset, "msg_partition": partition}
    return position | {"msg_timestamp": at(minutes=offset), "value": value}


def run(
    run_number: int,
    status: str,
    records_read: int = 0,
    records_written: int = 0,
    records_rejected: int = 0,
) -> dict:
    return {
        "run_id": f"R{run_number}",
        "job_name": "load",
        "records_read": records_read,
        "records_written": records_written,
        "records_rejected": records_rejected,
        "start_time": at(run_number),
        "end_time": at(run_number, seconds=run_number),
        "status": status,
        "error_message": f"error {run_number}" if status == "FAILED" else None,
    }


JOB_RUN_TABLES = {
    "job_runs": [
        run(1, "SUCCESS", 10, 6, 1),
        run(2, "FAILED"),
        run(3, "FAILED"),
        run(4, "SUCCESS"),
        run(5, "FAILED"),
    ]
}


@case
def feed_volume_checks() -> Case:
    tables = {
        "bronze_transactions": [
            with_ingestion_fields(payment("T"), at(day)) for day in (0, 7, 7, 7, 8)
        ],
        "bronze_customers": [with_ingestion_fields(update("C1"), at(0))],
    }
    expected = [
        ("customers", make_date(7), 0, 1.0, "silent"),
        ("customers", make_date(8), 0, 0.0, "silent"),
        ("transactions", make_date(7), 3, 1.0, "high"),
        ("transactions", make_date(8), 1, 0.0, "high"),
    ]
    return Case(tables, expected, "ingestion_date >= '2026-03-08'")


@case
def silver_load_latency() -> Case:
    load_hours = {"T1": (1, 2), "T2": (0, 2), "T3": (5, 8)}
    rows = [
        loaded(payment(txn_id), at(hours=ingestion_hour))
        | {"processed_timestamp": at(hours=processed_hour)}
        for txn_id, (ingestion_hour, processed_hour) in load_hours.items()
    ]
    return Case(
        {"silver_transactions": rows},
        [("transactions", make_date(0), 2, 3, 7_200.0, 10_800.0)],
    )


@case
def daily_load_counts() -> Case:
    events = [
        payment("T1"),
        payment("T1"),
        payment("T2", amount=math.nan),
        payment(None),
    ]
    rows = [
        with_ingestion_fields(event, at(hours=hour))
        for hour, event in enumerate(events)
    ]
    expected = [("transactions", make_date(0), 4, 1, 1, 2, 0.25, at(hours=3))]
    return Case({"bronze_transactions": rows}, expected)


@case
def arrival_lateness() -> Case:
    update_timestamps = [
        "",
        *(
            time.isoformat()
            for time in (at(1, microseconds=1), at(1, minutes=-1), at())
        ),
    ]
    rows = [
        with_ingestion_fields(update("C1", update_timestamp=timestamp), at(1))
        for timestamp in update_timestamps
    ]
    buckets = ("future", "later", "under_1h", "unreadable")
    return Case(
        {"bronze_customers": rows},
        [("customers", make_date(1), bucket, 1, 0.25) for bucket in buckets],
    )


@case
def bronze_column_profile() -> Case:
    cities = [None, "", "  ", " Pune", "Pune", "Pune"]
    rows = [with_ingestion_fields(update("C1", city=city), at()) for city in cities]
    expected = [
        ("customers", "city", 6, 1, 4, 2, 1, 5),
        ("transactions", "city", 0, 0, 0, 0, 0, None),
    ]
    return Case({"bronze_customers": rows}, expected, "field_name = 'city'")


@case
def conflicting_transaction_replays() -> Case:
    events = [
        *[payment("SAME"), payment("T1")] * 2,
        payment("T1", amount=11.0, city="Agra"),
    ]
    rows = [with_ingestion_fields(event, at(day)) for day, event in enumerate(events)]
    return Case(
        {"bronze_transactions": rows}, [("T1", 3, 2, "amount,city", at(1), at(4))]
    )


@case
def reconcile_bronze_silver() -> Case:
    bronze_loads = {"FINE": 1, "LOST": 1, "TWICE": 2, "WAITING": 3}
    silver_loads = [
        ("EXPIRED", 0),
        ("FINE", 1),
        ("UNBACKED", 1),
        ("TWICE", 2),
        ("TWICE", 5),
    ]
    tables = {
        "bronze_transactions": [
            with_ingestion_fields(payment(txn_id), at(day))
            for txn_id, day in bronze_loads.items()
        ],
        "silver_transactions": [
            loaded(payment(txn_id), at(day)) for txn_id, day in silver_loads
        ],
    }
    expected = [
        ("LOST", "missing_in_silver", 1, 0),
        ("TWICE", "repeated_in_silver", 1, 2),
        ("UNBACKED", "missing_in_bronze", 0, 1),
    ]
    return Case(tables | watermark(TRANSACTION_JOB, at(2)), expected)


@case
def topic_offset_gaps() -> Case:
    messages = [
        make_message(3),
        make_message(4),
        make_message(8),
        make_message(6, partition=1),
    ]
    expected = [("customers", 0, 5, 7, 3, at(minutes=4), at(minutes=8))]
    return Case({"customer_messages": messages}, expected)


@case
def payload_schema_drift() -> Case:
    payloads = [b'{"phone": 7, "Phone": "7"}', b'{"phone": 7.5}', b"["]
    messages = [
        make_message(offset, payload) for offset, payload in enumerate(payloads)
    ]
    expected = [
        ("customers", "Phone", "string", "unknown_field", 1, at(), at()),
        ("customers", "phone", "number", "wrong_type", 2, at(), at(minutes=1)),
    ]
    return Case({"customer_messages": messages}, expected)


@case
def run_history_newest_first() -> Case:
    return Case(
        JOB_RUN_TABLES,
        [("R1", 5, "load", "SUCCESS", at(1), 1.0, 10, 6, 1, 3, None)],
        "run_rank = 5",
    )


@case
def job_health() -> Case:
    return Case(JOB_RUN_TABLES, [("load", make_date(1), 5, 3, 1, 10, 6, 0.1, 3.0, 5.0)])


@case
def job_outages() -> Case:
    resolved_outage = ("R2", "load", at(2), 2, "error 2", at(4, seconds=4))
    return Case(
        JOB_RUN_TABLES, [resolved_outage, ("R5", "load", at(5), 1, "error 5", None)]
    )


@case
def job_status() -> Case:
    expected = [("load", at(0), "FAILED", at(5), "error 5", at(4, seconds=4))]
    return Case(JOB_RUN_TABLES | watermark("load", at(0)), expected)


@case
def job_backlog() -> Case:
    rows = [with_ingestion_fields(update("C1"), at(day)) for day in (1, 2, 3)]
    expected = [
        (CUSTOMER_JOB, at(1), 2, at(2), at(3)),
        (DIMENSION_JOB, None, 0, None, None),
        (TRANSACTION_JOB, None, 0, None, None),
    ]
    return Case({"bronze_customers": rows} | watermark(CUSTOMER_JOB, at(1)), expected)


@case
def bronze_retention() -> Case:
    ingestion_times = [
        datetime(2026, 1, *day_hour)
        for day_hour in [(22, 9), (23, 9), (23, 10), (24, 0)]
    ]
    tables = {
        "bronze_customers": [
            with_ingestion_fields(update("C1"), time) for time in ingestion_times
        ],
        "bronze_transactions": [
            with_ingestion_fields(payment("T1"), ingestion_times[0])
        ],
    }
    expected = [
        ("customers", 2026, 1, 22, 1, 0, "expire"),
        ("customers", 2026, 1, 23, 2, 1, "hold"),
        ("customers", 2026, 1, 24, 1, 1, "keep"),
        ("transactions", 2026, 1, 22, 1, 1, "hold"),
    ]
    return Case(tables | watermark(CUSTOMER_JOB, ingestion_times[1]), expected)


@case
def stale_customer_updates() -> Case:
    update_and_load_days = [(3, 4), (1, 5), (2, 5), (3, 6)]
    rows = [
        loaded(update("C1", at(update_day)), at(load_day))
        for update_day, load_day in update_and_load_days
    ]
    expected = [
        ("C1", at(day).isoformat(), at(5), at(day), at(3), day == 2) for day in (1, 2)
    ]
    return Case({"silver_customers": rows}, expected)


@case
def dimension_as_of() -> Case:
    start = datetime(2025, 9, 1)
    end = datetime(2025, 10, 1)
    expected = [
        (start, "C1", "Asha", "a@example.com", None, "Pune", None, 1, start, end)
    ]
    return Case({"customer_dim": [version(1, start, end)]}, expected)


@case
def dimension_current_view() -> Case:
    rows = [
        version(1, at(0), at(1)),
        version(2, at(2), None),
        version(3, at(1), None, city="Agra"),
    ]
    expected = [("C1", "Asha", "a@example.com", None, "Agra", None, 3, at(1), 3, at(0))]
    return Case({"customer_dim": rows}, expected)


@case
def dimension_change_log() -> Case:
    rows = [version(1, at(0), at(1)), version(2, at(1), None, phone="", city=None)]
    return Case({"customer_dim": rows}, [(2, "city", "C1", at(1), "Pune", None)])


@case
def risk_rating_transitions() -> Case:
    ratings = {0: "LOW", 1: " low", 3: "HIGH", 4: "LOW", 5: None}
    rows = [
        version(day, at(day), None, risk_rating=rating)
        for day, rating in ratings.items()
    ]
    expected = [
        ("HIGH", "LOW", 1, 1, 1.0, 1.0),
        ("LOW", "HIGH", 1, 1, 0.5, 3.0),
        ("LOW", "UNKNOWN", 1, 1, 0.5, 1.0),
    ]
    return Case({"customer_dim": rows}, expected)


@case
def daily_customers_by_risk() -> Case:
    rows = [
        version(1, datetime(2025, 12, 28, 12), None, risk_rating="LOW"),
        version(2, datetime(2025, 12, 30), datetime(2025, 12, 31), risk_rating="HIGH"),
    ]
    rating_by_day = {29: "LOW", 30: "HIGH", 31: "LOW"}
    expected = [
        (date(2025, 12, day), rating, 1) for day, rating in rating_by_day.items()
    ]
    return Case({"customer_dim": rows}, expected, "customers > 0")


@case
def gold_daily_summary() -> Case:
    events = [
        payment("T1"),
        payment("T2", amount=30.0),
        payment("NAN", amount=math.nan),
    ]
    return Case(
        silver(*events), [(make_date(0), None, None, None, 2, 1, 40.0, 20.0, 30.0)]
    )


@case
def gold_monthly_subtotals() -> Case:
    events = [payment("T1", channel="WEB"), payment("T2")]
    expected = [
        (0, None, None, None, 2, 1, 20.0),
        (1, make_date(0), None, None, 2, 1, 20.0),
        (2, make_date(0), None, None, 2, 1, 20.0),
        (3, make_date(0), None, "WEB", 1, 1, 10.0),
        (3, make_date(0), None, None, 1, 1, 10.0),
    ]
    return Case(silver(*events), expected)


@case
def customer_kpis() -> Case:
    events = [
        payment("T1", at(0), channel="WEB"),
        payment("T2", at(0.5), channel="ATM", account_id="A2"),
        payment("T3", at(2), amount=40.0),
    ]
    return Case(
        silver(*events), [("C1", 3, 60.0, 20.0, 40.0, at(0), at(2), 2, 2, -70, "ATM")]
    )


@case
def customer_risk_mart() -> Case:
    events = [payment(f"T{day}", at(day), risk_rating="HIGH") for day in (0, 1)]
    dimension = {"customer_dim": [version(1, at(1), None, risk_rating=" low")]}
    expected = [
        (make_date(0), "LOW", "Pune", 1, 1, 10.0, 1),
        (make_date(0), "UNKNOWN", None, 1, 1, 10.0, 0),
    ]
    return Case(silver(*events) | dimension, expected)


@case
def top_merchants_by_city() -> Case:
    events = [
        payment(f"T{i}", city="Pune", merchant=merchant)
        for i, merchant in enumerate("ABCDEFGHIJKZZZZZ")
    ]
    expected = [
        (make_date(0), "Pune", 1, "Z", 5, 50.0, 5 / 16),
        (make_date(0), "Pune", 10, "I", 1, 10.0, 1 / 16),
    ]
    return Case(silver(*events), expected, "merchant_rank NOT BETWEEN 2 AND 9")


@case
def amount_percentiles() -> Case:
    events = [payment(f"T{i}", amount=float(i)) for i in range(1, 11)]
    return Case(silver(*events), [(None, 10, 5.0, 9.0, 10.0)])


@case
def account_running_totals() -> Case:
    expected = [
        ("A", "A1", make_date(0), 1, at(), 5.0, 5.0),
        ("B", "A1", make_date(0), 2, at(), 10.0, 15.0),
        ("C", "A1", make_date(31), 1, at(31), 10.0, 10.0),
    ]
    return Case(
        silver(payment("B"), payment("C", at(31)), payment("A", amount=5.0)), expected
    )


@case
def customer_cohort_retention() -> Case:
    events = [
        payment("T1", at(1)),
        payment("T2", at(7)),
        payment("T3", at(8), customer_id="NONE"),
    ]
    dimension = {
        "customer_dim": [version(1, at(0), None), version(2, at(30), None, "C2")]
    }
    return Case(silver(*events) | dimension, [(make_date(0), make_date(1), 2, 1, 0.5)])


@case
def city_daily_trend() -> Case:
    amount_by_day = {2: 14.0, 3: 7.0, 9: 21.0}
    events = [
        payment(f"T{day}", at(day), city="Pune", amount=amount_by_day[day])
        for day in amount_by_day
    ]
    return Case(silver(*events), [("Pune", make_date(9), 1, 21.0, 4.0, 1.5)])


@case
def fraud_away_from_home() -> Case:
    cities = [" PUNE", "Agra", "agra"]
    events = [payment(f"T{day}", at(day), city=city) for day, city in enumerate(cities)]
    dimension = {"customer_dim": [version(1, at(0), None)]}
    return Case(
        silver(*events) | dimension, [("T1", "C1", at(1), 10.0, "Agra", "Pune")]
    )


@case
def fraud_new_device_after_contact_change() -> Case:
    device_usage = [
        ("OLD", at(0)),
        ("OLD", at(2)),
        ("NEW", at(4)),
        ("LATE", at(4, microseconds=1)),
    ]
    events = [
        payment(f"T{i}", time, device_id=device_id)
        for i, (device_id, time) in enumerate(device_usage)
    ]
    dimension = {
        "customer_dim": [version(1, at(0), at(1)), version(2, at(1), None, phone="1")]
    }
    return Case(silver(*events) | dimension, [("T2", "C1", "NEW", at(4), 10.0, at(1))])


@case
def fraud_case_queue() -> Case:
    high_value_events = [
        payment(f"L{hour}", at(hours=hour), amount=200_000.0) for hour in range(2)
    ]
    city_change_events = [
        payment("M1", customer_id="C2", city="Pune"),
        payment("M2", customer_id="C2", city="Agra", amount=150_000.0),
    ]
    expected = [
        (make_date(0), "C1", 2, 0, 0, 2, 400_000.0, 2),
        (make_date(0), "C2", 1, 0, 1, 1, 150_000.0, 1),
    ]
    return Case(silver(*high_value_events, *city_change_events), expected)


@case
def fraud_rings() -> Case:
    customer_device_pairs = ["A1", "B1", "B2", "C2", "D3"]
    events = [
        payment(pair, customer_id=pair[0], device_id=pair[1])
        for pair in customer_device_pairs
    ]
    labels = {
        "fraud_labels": [{"transaction_id": "C2", "is_fraud": True, "labeled_at": at()}]
    }
    return Case(
        silver(*events) | labels, [(customer_id, "A", 3, 1) for customer_id in "ABC"]
    )


@pytest.fixture(scope="module")
def reported(spark, side_by_side, tmp_path_factory):
    def run_case(name: str) -> list[tuple]:
        tables, _, predicate = CASES[name]()
        snapshot_dir = write_snapshot(root_dir / name, **tables)
        return collect_sorted_rows(
            get_all_queries()[name](spark, snapshot_dir).filter(predicate)
        )

    root_dir = tmp_path_factory.mktemp("reports")
    return side_by_side("reported", run_case)


@pytest.mark.parametrize("name", CASES)
def test_report_matches_expected_rows(reported, name):
    assert reported(name=name) == CASES[name]().expected
