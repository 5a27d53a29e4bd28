"""Ingest messages into bronze and write undecodable ones to a dead-letter folder."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.feeds import CUSTOMERS, TRANSACTIONS, Feed
from bankstrata.functions.payloads import classify_payload_error, with_event_fields
from bankstrata.functions.times import current_utc_timestamp
from bankstrata.lake import Lake
from bankstrata.schemas import DATE_PARTITION_COLUMNS
from bankstrata.sources.topics import Topic
from bankstrata.streaming.sinks import StreamingTable, write_stream_to_folder


def to_bronze(messages: DataFrame, feed: Feed, broker_time: bool = False) -> DataFrame:
    """Return one unvalidated row per message, with the micro-batch timestamp as ingestion time.

    With `broker_time`, the message timestamp is used instead, making archive replays deterministic.
    Messages must then arrive in timestamp order, or a silver load may skip some.
    """
    ingestion_time = F.col("msg_timestamp") if broker_time else current_utc_timestamp()
    return with_ingestion_time(
        with_event_fields(messages, feed.event), ingestion_time
    ).select(*feed.bronze.names)


def with_ingestion_time(events: DataFrame, ingestion_time: Column) -> DataFrame:
    """Add `ingestion_time` and the date partition columns derived from it."""
    partition_exprs = (
        f"{part}(ingestion_time) AS {part}" for part in DATE_PARTITION_COLUMNS
    )
    return events.withColumn("ingestion_time", ingestion_time).selectExpr(
        "*", *partition_exprs
    )


def ingest(
    spark: SparkSession,
    feed: Feed,
    topic: Topic,
    bronze_path: str,
    checkpoint: str,
    every: str | None = None,
    broker_time: bool = False,
) -> StreamingTable:
    """Append a topic to a bronze folder partitioned by ingestion date, without shuffle or state."""
    bronze_df = to_bronze(topic.stream(spark, checkpoint), feed, broker_time)
    return write_stream_to_folder(
        bronze_df, bronze_path, DATE_PARTITION_COLUMNS, checkpoint, every
    )


def ingest_into_lake(
    lake: Lake,
    feed: Feed,
    topic: Topic,
    every: str | None = None,
    broker_time: bool = False,
) -> StreamingTable:
    """Run `ingest` with the lake's bronze path and checkpoint location."""
    checkpoint = lake.checkpoint(feed.topic)
    return ingest(
        lake.spark, feed, topic, lake.bronze_path(feed), checkpoint, every, broker_time
    )


def dead_letters(
    lake: Lake, transactions: Topic, customers: Topic, every: str | None = None
) -> StreamingTable:
    """Save the raw payload and position of undecodable messages, which bronze stores as nulls."""
    topics = {TRANSACTIONS.name: transactions, CUSTOMERS.name: customers}
    checkpoint = lake.checkpoint("dead_letters")
    messages = reduce(
        DataFrame.union,
        (
            topic.stream(lake.spark, f"{checkpoint}/{feed}").withColumn(
                "feed", F.lit(feed)
            )
            for feed, topic in topics.items()
        ),
    )
    reason = classify_payload_error().alias("reason")
    metadata_columns = ("feed", "msg_partition", "msg_offset", "msg_timestamp")
    classified_df = messages.select(*metadata_columns, reason, "value")
    undecodable_df = classified_df.filter("reason IS NOT NULL")
    return write_stream_to_folder(
        undecodable_df,
        lake.path("quarantine/dead_letters"),
        ["feed"],
        checkpoint,
        every,
    )
