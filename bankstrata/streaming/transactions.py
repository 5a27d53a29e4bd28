"""Streaming tables built from the transaction feed: silver, hourly totals and sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.feeds import TRANSACTIONS
from bankstrata.functions.payloads import with_event_fields
from bankstrata.functions.times import truncate_timestamp, utc_now
from bankstrata.lake import Lake
from bankstrata.operators.joins import join_lookup
from bankstrata.operators.quality import passes_rules, rejected
from bankstrata.operators.sessions import merge_sessions
from bankstrata.plans.silver import with_lineage
from bankstrata.schemas import ARRIVAL_ORDER
from bankstrata.sources.scratch import materialize
from bankstrata.sources.table import CommitMetadata
from bankstrata.sources.topics import Topic
from bankstrata.streaming.events import (
    NEW_KEY_MARKER_COLUMN,
    EVENT_TIME_KEY_COLUMNS,
    select_first_arrivals,
    mark_new_keys,
    parse_timely_transactions,
    parse_valid_transactions,
)
from bankstrata.streaming.ingest import with_ingestion_time
from bankstrata.streaming.sinks import (
    StreamingTable,
    merge_batch_idempotently,
    write_stream_to_table,
)

SESSION_GAP = timedelta(minutes=30)

HOURLY_TOTALS_SCHEMA = """hour_start timestamp_ntz, channel string, transactions bigint,
    total_amount double, max_amount double"""
SESSIONS_SCHEMA = """customer_id string, session_start timestamp_ntz, session_end timestamp_ntz,
    transactions bigint, total_amount double"""


def live_silver(lake: Lake, topic: Topic, every: str | None = None) -> StreamingTable:
    """Append each transaction's first valid message to silver and quarantine invalid messages.

    Replaces ingestion and the batch load, writing to the silver table that reports read. The
    message timestamp is used as the ingestion time, and each micro-batch counts as a load.
    """
    checkpoint = lake.checkpoint("live_transactions")
    keys = TRANSACTIONS.key
    events = with_event_fields(topic.stream(lake.spark, checkpoint), TRANSACTIONS.event)
    is_valid = passes_rules(TRANSACTIONS.rules).eqNullSafe(True)
    silver = lake.silver(TRANSACTIONS)
    quarantine = lake.table("quarantine/live_transactions")

    def merge_batch(batch_df: DataFrame, commit_metadata: CommitMetadata) -> None:
        materialized_df = materialize(batch_df, lake.spark)
        is_marker = F.col(NEW_KEY_MARKER_COLUMN).isNotNull()
        invalid_df = rejected(
            materialized_df.filter(~is_marker).drop(NEW_KEY_MARKER_COLUMN),
            TRANSACTIONS.rules,
        )
        merge_batch_idempotently(
            invalid_df.hint("rebalance"), quarantine, quarantine.append, commit_metadata
        )
        deduplicated_df = select_first_arrivals(
            materialized_df.filter(is_marker | is_valid), keys
        )
        run_time = utc_now()
        silver.require_new(run_time)
        timestamped_df = with_ingestion_time(deduplicated_df, F.col("msg_timestamp"))
        silver.append(
            with_lineage(timestamped_df, run_time, source="topic"), commit_metadata
        )

    def read_silver() -> DataFrame:
        event_columns = TRANSACTIONS.event.names
        return silver.read().selectExpr(
            *event_columns, "ingestion_time AS msg_timestamp"
        )

    # Only quarantine needs the raw payload.
    pruned_df = events.withColumn("value", F.when(~is_valid, F.col("value")))
    streaming_table = write_stream_to_table(
        mark_new_keys(pruned_df, keys, is_valid), silver, merge_batch, checkpoint, every
    )
    return StreamingTable(streaming_table.queries, read_silver)


def hourly_totals(lake: Lake, topic: Topic, every: str | None = None) -> StreamingTable:
    """Maintain totals by event-time hour and channel; late events update their own hour."""
    checkpoint = lake.checkpoint("hourly_totals")
    events = parse_valid_transactions(topic.stream(lake.spark, checkpoint))
    projected_df = events.select(
        *TRANSACTIONS.key, "event_time", "channel", "amount", *ARRIVAL_ORDER
    )
    table = lake.table("gold/hourly_totals", HOURLY_TOTALS_SCHEMA)

    def merge_batch(batch_df: DataFrame, commit_metadata: CommitMetadata) -> None:
        hour_start = truncate_timestamp("event_time", timedelta(hours=1))
        deduplicated_df = select_first_arrivals(batch_df, TRANSACTIONS.key)
        increments_df = deduplicated_df.select(
            hour_start, "channel", F.lit(1), "amount", "amount"
        )
        totals_df = (
            table.read()
            .union(increments_df)
            .groupBy("hour_start", "channel")
            .agg(
                F.sum("transactions").alias("transactions"),
                F.sum("total_amount").alias("total_amount"),
                F.max("max_amount").alias("max_amount"),
            )
        )
        table.replace(totals_df, commit_metadata)

    return write_stream_to_table(
        mark_new_keys(projected_df, TRANSACTIONS.key),
        table,
        merge_batch,
        checkpoint,
        every,
    )


def customer_sessions(
    lake: Lake, topic: Topic, every: str | None = None, gap: timedelta = SESSION_GAP
) -> StreamingTable:
    """Maintain customer sessions, including open ones; a late event can merge two sessions.

    Spark's session windows emit only after the watermark passes, which would take days here.
    Instead, each micro-batch is merged with its customers' sessions that end late enough to be
    affected. The table is partitioned by session end date; earlier partitions are not rewritten.
    """
    checkpoint = lake.checkpoint("customer_sessions")
    events = parse_timely_transactions(topic.stream(lake.spark, checkpoint), "amount")
    table = lake.dated_table("gold/customer_sessions", SESSIONS_SCHEMA, "session_end")

    def merge_batch(batch_df: DataFrame, commit_metadata: CommitMetadata) -> None:
        new_sessions = materialize(
            select_first_arrivals(batch_df, EVENT_TIME_KEY_COLUMNS), lake.spark
        ).selectExpr(
            "customer_id",
            "event_time AS session_start",
            "event_time AS session_end",
            "1L AS transactions",
            "amount AS total_amount",
        )
        min_event_time = new_sessions.agg(F.min("session_start")).first()[0]
        if min_event_time is None:
            return
        is_recent = F.col("event_date") >= (min_event_time - gap).date()
        affected_sessions, unaffected_sessions = (
            join_lookup(
                table.read(is_recent),
                new_sessions.select("customer_id"),
                ["customer_id"],
                join_type,
            )
            for join_type in ("semi", "anti")
        )
        sum_columns = ["transactions", "total_amount"]
        merged_sessions = merge_sessions(
            affected_sessions.union(new_sessions), "customer_id", gap, sum_columns
        )
        table.replace_where(
            is_recent, unaffected_sessions.unionByName(merged_sessions), commit_metadata
        )

    return write_stream_to_table(
        mark_new_keys(events, EVENT_TIME_KEY_COLUMNS),
        table,
        merge_batch,
        checkpoint,
        every,
    )
