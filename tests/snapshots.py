"""Builders for small test snapshots. All names, addresses and malformed payloads are synthetic."""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from bankstrata.control import BATCH_JOBS
from bankstrata.inputs import SCHEMAS

MICROSECOND = timedelta(microseconds=1)

# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_IDS = ["", " C1", "c1", "Café", "Café", "～", "\U0001f600"]
CUSTOMER_IDS = [*(f"C{number}" for number in range(1, 30)), *EDGE_CASE_IDS]
CITIES = [
    "Pune",
    "pune ",
    "PUNE",
    "Delhi",
    "Agra",
    "",
    "  ",
    None,
    "Éze",
    "éze",
    "Éze",
]
RATINGS = ["LOW", "MEDIUM", "HIGH", " high ", "low", "", None, "severe"]
AMOUNTS = [
    10.0,
    10.0,
    10.0,
    50.0,
    50.01,
    0.1,
    0.2,
    10_000.0,
    10_000.01,
    100_000.0,
    250_000.5,
]
BAD_AMOUNTS = [0.0, -0.0, -5.0, None]
BAD_TIMES = [
    None,
    "",
    "soon",
    "2025-02-30T10:00:00",
    "2025-11-01 10:00:00",
    "2025",
    "2025-11-01T24:00:00",
]
SCHEMA_DRIFT_OVERRIDES = [
    {"amount": "12"},
    {"amount": True},
    {"City": "x"},
    {"city": 7},
    {"tags": [{"a": 1}]},
]
BAD_PAYLOADS = [
    None,
    b"",
    b" \n",
    b"null",
    b"12",
    b"[]",
    b"ping",
    b"\xff\xfe",
    b'{"customer_id": "C1"',
    b'[{"customer_id": "C1"}]',
    b'{"customer_id": "C1"} and more',
    b'{"customer_id": "C1"}{"customer_id": "C2"}',
    b'{"customer_id": "\xff"}',
    b"{'customer_id': 'C1'}",
]


def write_snapshot(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write the rows as a Parquet snapshot. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(schema)
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def with_ingestion_fields(event: Mapping, time: datetime) -> dict:
    date_parts = {"year": time.year, "month": time.month, "day": time.day}
    return {**event, "ingestion_time": time, **date_parts}


def loaded(event: Mapping, time: datetime) -> dict:
    return {
        **with_ingestion_fields(event, time),
        "processed_timestamp": time,
        "source_layer": "bronze",
    }


class EdgeCaseDataGenerator:
    """Generate random low-cardinality tables with frequent ties, boundary values and nulls.

    One hot customer key accounts for a third of all rows, including a long dimension history
    with heavily overlapping versions.
    """

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def write(self, folder: Path) -> str:
        silver_days = [
            datetime(2025, 11, 1) + timedelta(days) for days in (0, 1, 3, 7, 29, 30, 31)
        ]
        bronze_days = [*silver_days[-2:], datetime(2025, 12, 31), datetime(2026, 1, 1)]
        topic_days = [datetime(2026, 2, day) for day in (9, 14, 15, 16, 19, 22)]
        return write_snapshot(
            folder,
            transaction_messages=self.messages(self.transaction, topic_days, 900),
            customer_messages=self.messages(self.update, topic_days, 400),
            bronze_transactions=self.bronze(self.transaction, bronze_days, 600),
            bronze_customers=self.bronze(self.update, bronze_days, 400),
            silver_transactions=self.silver_transactions(silver_days, 1200),
            silver_customers=self.silver_customers(silver_days, 500),
            customer_dim=[
                self.version(2**33 - 7 * index, silver_days) for index in range(260)
            ],
            fraud_labels=[self.label(silver_days) for _ in range(200)],
            job_watermarks=[
                {"job_name": BATCH_JOBS[0], "last_processed_timestamp": bronze_days[1]},
                {"job_name": BATCH_JOBS[2], "last_processed_timestamp": silver_days[4]},
                {"job_name": BATCH_JOBS[1].upper()},
            ],
            job_runs=[self.run(index, silver_days) for index in range(150)],
        )

    def pick(self, values):
        return self.random.choice(values)

    def rarely(self, rare_value, default, probability: float = 0.08):
        return rare_value if self.random.random() < probability else default

    def customer(self) -> str:
        return self.rarely("HOT", self.pick(CUSTOMER_IDS), 1 / 3)

    def time(self, days: list[datetime]) -> datetime:
        """Return a random time on a five-minute grid around midnight, or one microsecond off it."""
        offset = timedelta(minutes=5 * self.random.randint(-9, 9))
        return self.pick(days) + offset + self.pick([0, 0, 0, 1, -1]) * MICROSECOND

    def time_text(self, time: datetime) -> str | None:
        iso_variants = [
            time.isoformat(),
            time.isoformat() + "Z",
            (time + timedelta(hours=5, minutes=30)).isoformat() + "+05:30",
            (time - timedelta(hours=8)).isoformat() + "-08:00",
        ]
        return self.rarely(self.pick(BAD_TIMES), self.pick(iso_variants))

    def stated_time(self, arrival_time: datetime) -> str | None:
        minutes_late = self.pick([0, 0, 0, 0, 1, 5, 10, 30, 60, 360, 1440, -1440, 4320])
        base_time = self.rarely(datetime(1969, 12, 31, 23), arrival_time, 0.01)
        return self.time_text(base_time - timedelta(minutes=minutes_late))

    def transaction(self, arrival_time: datetime) -> dict:
        customer_id = self.customer()
        customer_index = (
            CUSTOMER_IDS.index(customer_id) if customer_id in CUSTOMER_IDS else 3
        )
        device_id = f"D{customer_index + self.pick([0, 1]) if customer_index % 13 else customer_index}"
        edge_case_amount = self.pick([float("nan"), float("inf"), *BAD_AMOUNTS])
        return {
            "transaction_id": self.rarely(
                self.pick([None, "", "T0"]), self.transaction_id()
            ),
            "customer_id": self.rarely(None, customer_id, 0.02),
            "account_id": self.rarely(None, self.pick(["A1", "A1", "A2", ""]), 0.02),
            "transaction_type": self.pick(["UPI", "ATM", "CARD", "atm", None]),
            "merchant": self.pick(
                [None, "", 'Say "hi"\\\n', *(f"M{n}" for n in range(14))]
            ),
            "amount": self.rarely(edge_case_amount, self.pick(AMOUNTS)),
            "city": self.pick(CITIES),
            "risk_rating": self.pick(RATINGS),
            "device_id": self.pick([None, "", "PUBLIC", device_id, device_id]),
            "channel": self.pick(["WEB", "POS", "", None]),
            "event_timestamp": self.stated_time(arrival_time),
        }

    def transaction_id(self) -> str:
        return f"T{self.random.randrange(1500)}"

    def profile(self) -> dict:
        phones = ["1", "9" * 30, "9" * 30 + " "]
        return {
            "customer_id": self.customer(),
            "customer_name": self.rarely(
                self.pick(["", None, "\U0001f600" * 255]), "Asha"
            ),
            "email": self.rarely(self.pick([None, "b@example.com"]), "a@example.com"),
            "phone": self.rarely(self.pick(phones), self.pick([None, ""]), 0.2),
            "city": self.rarely(self.pick(CITIES), "Pune", 0.3),
            "risk_rating": self.rarely(self.pick(RATINGS), "LOW", 0.4),
        }

    def update(self, arrival_time: datetime) -> dict:
        return {**self.profile(), "update_timestamp": self.stated_time(arrival_time)}

    def bronze(self, make_event, days: list[datetime], count: int) -> list[dict]:
        rows = [
            with_ingestion_fields(make_event(time), time)
            for time in (self.time(days) for _ in range(count))
        ]
        return [
            *rows,
            *rows[:40],
            with_ingestion_fields({}, days[-1] + timedelta(hours=5)),
        ]

    def silver(self, make_event, days: list[datetime], count: int) -> list[dict]:
        return [
            loaded(make_event(time), time)
            for time in (self.time(days) for _ in range(count))
        ]

    def silver_transactions(self, days: list[datetime], count: int) -> list[dict]:
        required_columns = ("transaction_id", "customer_id", "account_id", "amount")
        unique_per_load = {
            (row["transaction_id"], row["processed_timestamp"]): row
            for row in self.silver(self.transaction, days, count)
            if all(row[name] is not None for name in required_columns)
            and not row["amount"] <= 0
        }
        return list(unique_per_load.values())

    def silver_customers(self, days: list[datetime], count: int) -> list[dict]:
        unique_per_load = {
            (
                row["customer_id"],
                row["update_timestamp"],
                row["processed_timestamp"],
            ): row
            for row in self.silver(self.update, days, count)
            if row["customer_name"] is not None and row["email"] is not None
        }
        return list(unique_per_load.values())

    def version(self, surrogate_key: int, days: list[datetime]) -> dict:
        profile = self.profile()
        if profile["customer_id"] in ("C2", "C3", ""):
            profile["customer_id"] = "NEVER_SEEN"
        start = self.time([datetime(2025, 6, 1), *days])
        end = self.rarely(None, self.time(days), 0.2)
        return {
            **profile,
            "customer_sk": surrogate_key,
            "effective_from": start,
            "effective_to": self.rarely(start, end),
            "is_current": self.rarely(end is not None, end is None),
            "created_at": start,
        }

    def label(self, days: list[datetime]) -> dict:
        return {
            "transaction_id": f"T{self.random.randrange(150)}",
            "is_fraud": self.rarely(True, False, 0.2),
            "labeled_at": self.pick(days),
        }

    def run(self, run_number: int, days: list[datetime]) -> dict:
        start = self.time(days)
        return {
            "run_id": f"{self.pick(EDGE_CASE_IDS)}{run_number}",
            "job_name": self.pick(BATCH_JOBS[:2]),
            "records_read": self.pick([0, 10]),
            "records_written": self.pick([0, 7]),
            "records_rejected": self.pick([0, 1]),
            "records_duplicates": self.pick([None, None, 4]),
            "start_time": start,
            "end_time": start + timedelta(seconds=self.pick([0, 1.5, 90.000001, -2])),
            "status": self.pick(["SUCCESS", "SUCCESS", "FAILED", "success"]),
            "error_message": self.pick([None, "", "line one\nline two"]),
        }

    def messages(self, make_event, days: list[datetime], count: int) -> list[dict]:
        offsets = {0: 0, 1: 4090, 2: 2**24 - 20}
        rows = []
        for time in sorted(self.time(days) for _ in range(count)):
            partition = self.pick(list(offsets))
            offsets[partition] += self.rarely(self.pick([2, 3, 5000]), 1, 0.04)
            rows.append(
                {
                    "msg_offset": offsets[partition],
                    "msg_partition": partition,
                    "msg_timestamp": time,
                    "value": self.rarely(
                        self.pick(BAD_PAYLOADS), self.payload(make_event(time))
                    ),
                }
            )
        self.random.shuffle(rows)
        return rows

    def payload(self, event: dict) -> bytes:
        fields = {**event, **self.rarely(self.pick(SCHEMA_DRIFT_OVERRIDES), {})}
        if self.random.random() < 0.5:
            fields = {
                name: value
                for name, value in reversed(fields.items())
                if value is not None
            }
        return json.dumps(fields, ensure_ascii=self.pick([True, False])).encode()
