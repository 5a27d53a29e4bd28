"""Streaming jobs over a snapshot's messages. Each returns its output table on completion."""

from contextlib import ExitStack
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.feeds import CUSTOMERS, FEEDS, TRANSACTIONS
from bankstrata.inputs import Snapshot
from bankstrata.streaming import alerts, customers, ingest, transactions

# Time at which the consumers subscribed to a snapshot's topics.
ATTACH_TIME = datetime(2026, 2, 9)


def ingest_transactions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest transactions into bronze, one row per message.

    Rows are not validated or filtered, so silver can always be rebuilt with different rules.
    """
    snapshot = Snapshot(spark, folder)
    topic = snapshot.topic(TRANSACTIONS)
    return ingest.ingest_into_lake(snapshot.lake(), TRANSACTIONS, topic).wait()


def ingest_customers_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest customer updates into bronze, one row per message.

    Rows are not validated or filtered, so silver can always be rebuilt with different rules.
    """
    snapshot = Snapshot(spark, folder)
    return ingest.ingest_into_lake(
        snapshot.lake(), CUSTOMERS, snapshot.topic(CUSTOMERS)
    ).wait()


def ingest_from_live_position(
    spark: SparkSession, folder: str, attach_time: datetime = ATTACH_TIME
) -> DataFrame:
    """Return both bronze tables, tagged by `feed`, starting at the latest offsets at `attach_time`.

    The consumers run until stopped (here, once caught up) and skip messages that expire unread.
    This suits feeds whose history is not needed or was backfilled separately.
    """
    snapshot = Snapshot(spark, folder)
    lake, jobs = snapshot.lake(), []
    with ExitStack() as stack:
        for feed in FEEDS:
            topic = replace(snapshot.topic(feed), live=True)
            topic.attach(spark, lake.checkpoint(feed.topic), attach_time)
            jobs.append(ingest.ingest_into_lake(lake, feed, topic, every="0 seconds"))
            stack.callback(jobs[-1].stop)
        for job in jobs:
            job.catch_up()
    first_df, second_df = (
        lake.bronze(f).select(F.lit(f.name).alias("feed"), "*") for f in FEEDS
    )
    return first_df.unionByName(second_df, allowMissingColumns=True)


def dead_letter_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw messages from both topics whose payload is not a single JSON object.

    Bronze stores them as rows of nulls; producers need the original bytes, partition and offset to
    fix them.
    """
    snapshot = Snapshot(spark, folder)
    return ingest.dead_letters(snapshot.lake(), *map(snapshot.topic, FEEDS)).wait()


def stream_silver_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first valid message for each transaction.

    Provides validated rows without waiting for a batch load. Invalid messages are quarantined.
    """
    snapshot = Snapshot(spark, folder)
    return transactions.live_silver(
        snapshot.lake(), snapshot.topic(TRANSACTIONS)
    ).wait()


def stream_hourly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate transaction totals by hour and channel.

    Windows are never finalized: late events update their own hour, and duplicates are ignored.
    """
    snapshot = Snapshot(spark, folder)
    return transactions.hourly_totals(
        snapshot.lake(), snapshot.topic(TRANSACTIONS)
    ).wait()


def stream_customer_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each customer's transactions.

    A gap over 30 minutes ends a session. Sessions are visible while open; late events update them.
    """
    snapshot = Snapshot(spark, folder)
    return transactions.customer_sessions(
        snapshot.lake(), snapshot.topic(TRANSACTIONS)
    ).wait()


def stream_customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 customer dimension from the update stream alone.

    Records every change rather than one per load, and skips stale or duplicate updates.
    """
    snapshot = Snapshot(spark, folder)
    return customers.live_dimension(snapshot.lake(), snapshot.topic(CUSTOMERS)).wait()


def stream_latest_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's latest profile from the dimension or the update stream.

    Serves lookups that cannot wait for the dimension load. The latest update is kept regardless of
    arrival order.
    """
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lake("customer_dim")
    return customers.latest_profiles(lake, snapshot.topic(CUSTOMERS)).wait()


def stream_high_value_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag transactions that exceed the customer's amount limit.

    High-risk profiles have a lower limit. The sender-supplied risk rating is not trusted for this.
    """
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lake("customer_dim")
    return alerts.high_value_alerts(lake, snapshot.topic(TRANSACTIONS)).wait()


def stream_velocity_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag sliding windows in which a customer made too many transactions.

    An alert is raised during the burst, and its aggregates are updated as more events arrive.
    """
    snapshot = Snapshot(spark, folder)
    return alerts.velocity_alerts(snapshot.lake(), snapshot.topic(TRANSACTIONS)).wait()


def stream_city_change_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag impossible travel between the cities of consecutive transactions.

    Alerts are raised immediately, then retracted or reassigned if a late event falls in between.
    """
    snapshot = Snapshot(spark, folder)
    return alerts.city_change_alerts(
        snapshot.lake(), snapshot.topic(TRANSACTIONS)
    ).wait()


def stream_transactions_after_update(spark: SparkSession, folder: str) -> DataFrame:
    """Flag transactions made shortly after a customer profile update.

    Spending right after a profile change suggests account takeover. Either feed may lag the other.
    """
    snapshot = Snapshot(spark, folder)
    return alerts.after_update_alerts(
        snapshot.lake(), *map(snapshot.topic, FEEDS)
    ).wait()
