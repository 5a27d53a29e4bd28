"""Builders for small test inputs. All names and addresses are synthetic."""

import json
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from bankstrata import schemas
from bankstrata.feeds import CUSTOMERS, TRANSACTIONS, Feed
from bankstrata.lake import Lake
from bankstrata.sources.literals import create_literal_df
from bankstrata.transactions import clean_transactions
from tests.snapshots import with_ingestion_fields, loaded

LABELS_SCHEMA = "transaction_id string, is_fraud boolean, labeled_at timestamp_ntz"


def at(day: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from 2026-03-01."""
    return datetime(2026, 3, 1) + timedelta(days=day, **timedelta_kwargs)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    column_names = [column.split()[0] for column in schema.split(",")]
    return create_literal_df(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    )


def payment(transaction_id: str | None, time: datetime = at(), **fields) -> dict:
    defaults = {
        "customer_id": "C1",
        "account_id": "A1",
        "merchant": "Shop",
        "amount": 10.0,
    }
    return (
        {"transaction_id": transaction_id, "event_timestamp": time.isoformat()}
        | defaults
        | fields
    )


def update(customer_id: str | None, time: datetime = at(), **fields) -> dict:
    defaults = {"customer_name": "Asha", "email": "a@example.com", "city": "Pune"}
    return {
        "customer_id": customer_id,
        "update_timestamp": time.isoformat(),
        **defaults,
        **fields,
    }


def add_bronze(lake: Lake, feed: Feed, time: datetime, *events: dict) -> None:
    bronze_df = create_literal_df(
        lake.spark,
        (with_ingestion_fields(event, time) for event in events),
        feed.bronze,
    )
    bronze_df.coalesce(1).write.parquet(
        lake.bronze_path(feed), "append", list(schemas.DATE_PARTITION_COLUMNS)
    )


def add_silver(lake: Lake, feed: Feed, time: datetime, *events: dict) -> None:
    silver_df = create_literal_df(
        lake.spark, (loaded(event, time) for event in events), feed.silver
    )
    lake.silver(feed).append(silver_df)


def add_customer_updates(lake: Lake, time: datetime, *events: dict) -> None:
    add_silver(lake, CUSTOMERS, time, *events)


def transactions(spark: SparkSession, *events: dict) -> DataFrame:
    """Build a DataFrame of cleaned transactions from the given events."""
    silver_rows = (loaded(event, at()) for event in events)
    return clean_transactions(
        create_literal_df(spark, silver_rows, TRANSACTIONS.silver)
    )


def messages(
    spark: SparkSession, first_offset: int, *payloads: dict | bytes | None
) -> DataFrame:
    """Build messages for one partition, one second apart, serializing dict payloads as JSON."""
    records = (
        {
            "msg_offset": offset,
            "msg_partition": 0,
            "msg_timestamp": at(seconds=offset),
            "value": (
                json.dumps(payload).encode() if isinstance(payload, dict) else payload
            ),
        }
        for offset, payload in enumerate(payloads, first_offset)
    )
    return create_literal_df(spark, records, schemas.MESSAGE_SCHEMA).coalesce(1)
