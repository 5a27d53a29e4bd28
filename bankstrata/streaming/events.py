"""Parse, validate and deduplicate events from topic messages."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.feeds import CUSTOMERS, TRANSACTIONS
from bankstrata.functions.evaluation import evaluate_once
from bankstrata.functions.payloads import with_event_fields
from bankstrata.functions.times import parse_timestamp
from bankstrata.operators.quality import passes_rules
from bankstrata.schemas import ARRIVAL_ORDER, PROFILE_SCHEMA
from bankstrata.transactions import USABLE_TRANSACTION_FILTER

# Streaming rules ignore events whose event time and message timestamp differ by more than this.
MAX_CLOCK_SKEW = timedelta(hours=24)

# Deduplication key for transactions within the allowed clock skew.
EVENT_TIME_KEY_COLUMNS = ("transaction_id", "event_time")

# True in the marker rows added by `mark_new_keys`, null in event rows.
NEW_KEY_MARKER_COLUMN = "_is_new"


def parse_valid_transactions(messages: DataFrame) -> DataFrame:
    """Return valid transactions with a usable amount and `event_time`, including duplicates."""
    valid_df = with_event_fields(messages, TRANSACTIONS.event).filter(
        passes_rules(TRANSACTIONS.rules)
    )
    timestamped_df = valid_df.withColumn(
        "event_time", evaluate_once(parse_timestamp("event_timestamp"))
    )
    return timestamped_df.filter(USABLE_TRANSACTION_FILTER)


def customer_updates(messages: DataFrame) -> DataFrame:
    """Return valid profiles with `update_time` (null if unparseable) and arrival order columns."""
    valid_df = with_event_fields(messages, CUSTOMERS.event).filter(
        passes_rules(CUSTOMERS.rules)
    )
    update_time = evaluate_once(parse_timestamp("update_timestamp")).alias(
        "update_time"
    )
    return valid_df.select(*PROFILE_SCHEMA.names, update_time, *ARRIVAL_ORDER)


def is_within_clock_skew(time_column: str) -> Column:
    return F.abs(F.col(time_column) - F.col("msg_timestamp")) <= F.lit(MAX_CLOCK_SKEW)


def parse_timely_transactions(messages: DataFrame, *columns: str) -> DataFrame:
    """Return transactions within `MAX_CLOCK_SKEW`, with `columns` and arrival order columns."""
    timely_df = parse_valid_transactions(messages).filter(
        is_within_clock_skew("event_time")
    )
    return timely_df.select(
        *EVENT_TIME_KEY_COLUMNS, "customer_id", *columns, *ARRIVAL_ORDER
    )


def mark_new_keys(
    events: DataFrame, keys: Sequence[str], condition: Column | str = "true"
) -> DataFrame:
    """Return the events plus a marker row for each key first seen in the current micro-batch.

    Only events matching `condition` contribute keys. The state stores keys without payloads and
    has no watermark, so arbitrarily late duplicates are detected and lagging partitions lose no
    data. A key is new if it has appeared in only one micro-batch. Requires update output mode.
    """
    # Events and markers reuse this shuffle, so the topic is read and parsed only once.
    shuffled_df = (
        events.select(F.struct("*").alias("row"))
        .repartition("row.msg_partition", "row.msg_offset")
        .select(F.inline(F.array("row")))
    )
    markers_df = (
        shuffled_df.filter(condition)
        .withColumn("_batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(
            (F.min("_batch_time") == F.max("_batch_time")).alias(NEW_KEY_MARKER_COLUMN)
        )
    )
    return shuffled_df.unionByName(
        markers_df.filter(NEW_KEY_MARKER_COLUMN), allowMissingColumns=True
    )


def select_first_arrivals(batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first event by arrival order for each key marked as new in a micro-batch.

    `dropDuplicates` would keep an arbitrary duplicate and shuffle all of a key's rows to one task.
    Aggregating keeps the first arrival and combines duplicates before the shuffle.
    """
    value_columns = [
        name
        for name in batch_df.columns
        if name not in (*keys, *ARRIVAL_ORDER, NEW_KEY_MARKER_COLUMN)
    ]
    event = F.when(
        F.col(NEW_KEY_MARKER_COLUMN).isNull(), F.struct(*ARRIVAL_ORDER, *value_columns)
    )
    per_key_df = batch_df.groupBy(*keys).agg(
        F.min(event).alias("_first"),
        F.max(NEW_KEY_MARKER_COLUMN).alias(NEW_KEY_MARKER_COLUMN),
    )
    return per_key_df.filter(NEW_KEY_MARKER_COLUMN).select(*keys, "_first.*")
