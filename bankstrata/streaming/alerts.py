"""Streaming fraud alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.dimension.views import get_current_versions
from bankstrata.feeds import TRANSACTIONS
from bankstrata.fraud import rules
from bankstrata.functions.text import rating
from bankstrata.lake import Lake
from bankstrata.operators.joins import join_lookup
from bankstrata.operators.timeline import max_measure, sum_measure
from bankstrata.operators.trailing import add_trailing_aggregates
from bankstrata.schemas import ARRIVAL_ORDER
from bankstrata.sources.scratch import materialize
from bankstrata.sources.table import CommitMetadata
from bankstrata.sources.topics import Topic
from bankstrata.streaming.events import (
    EVENT_TIME_KEY_COLUMNS,
    customer_updates,
    select_first_arrivals,
    is_within_clock_skew,
    mark_new_keys,
    parse_timely_transactions,
    parse_valid_transactions,
)
from bankstrata.streaming.revisions import StreamingAlertRule, maintain_alerts
from bankstrata.streaming.sinks import StreamingTable, write_stream_to_table

HIGH_RISK_AMOUNT_LIMIT = 10_000
WINDOW_SLIDE = timedelta(minutes=5)
AFTER_UPDATE_SPAN = timedelta(hours=6)

HIGH_VALUE_ALERTS_SCHEMA = """transaction_id string, customer_id string, event_time timestamp_ntz,
    amount double, amount_limit int, customer_sk bigint, profile_risk string"""


def high_value_alerts(
    lake: Lake, topic: Topic, every: str | None = None
) -> StreamingTable:
    """Alert on transactions above the customer's limit, using the profile current on arrival."""
    checkpoint = lake.checkpoint("high_value")
    events = parse_valid_transactions(topic.stream(lake.spark, checkpoint))
    transactions_df = events.select(
        *TRANSACTIONS.key, "customer_id", "event_time", "amount", *ARRIVAL_ORDER
    )
    table = lake.table("alerts/high_value", HIGH_VALUE_ALERTS_SCHEMA, rebalance=True)

    def append_alerts(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        deduplicated_df = select_first_arrivals(batch_df, TRANSACTIONS.key)
        candidates_df = materialize(
            deduplicated_df.filter(F.col("amount") > HIGH_RISK_AMOUNT_LIMIT), lake.spark
        )
        table.append(_filter_over_limit(candidates_df, lake.dimension.read()), metadata)

    return write_stream_to_table(
        mark_new_keys(transactions_df, TRANSACTIONS.key),
        table,
        append_alerts,
        checkpoint,
        every,
    )


def velocity_alerts(
    lake: Lake, topic: Topic, every: str | None = None
) -> StreamingTable:
    """Alert on each sliding window in which a customer's transaction count reaches the limit."""
    messages_df = topic.stream(lake.spark, lake.checkpoint(VELOCITY_RULE.name))
    return maintain_alerts(
        lake, VELOCITY_RULE, parse_timely_transactions(messages_df, "amount"), every
    )


def city_change_alerts(
    lake: Lake, topic: Topic, every: str | None = None
) -> StreamingTable:
    """Alert on impossible travel between the cities of a customer's consecutive transactions."""
    messages_df = topic.stream(lake.spark, lake.checkpoint(CITY_CHANGE_RULE.name))
    return maintain_alerts(
        lake, CITY_CHANGE_RULE, parse_timely_transactions(messages_df, "city"), every
    )


def after_update_alerts(
    lake: Lake, transactions: Topic, customers: Topic, every: str | None = None
) -> StreamingTable:
    """Alert on transactions made soon after a profile update, regardless of arrival order."""
    checkpoint = lake.checkpoint(AFTER_UPDATE_RULE.name)
    transactions_df = parse_timely_transactions(
        transactions.stream(lake.spark, f"{checkpoint}/spent"), "amount"
    )
    updates_df = (
        customer_updates(customers.stream(lake.spark, f"{checkpoint}/updated"))
        .filter(is_within_clock_skew("update_time"))
        .withColumns(
            {"updater": F.col("customer_id"), "event_time": F.col("update_time")}
        )
        .select("customer_id", "updater", "event_time", *ARRIVAL_ORDER)
    )
    events = transactions_df.unionByName(updates_df, allowMissingColumns=True)
    return maintain_alerts(lake, AFTER_UPDATE_RULE, events, every)


def _filter_over_limit(events: DataFrame, dimension_df: DataFrame) -> DataFrame:
    # A micro-batch has few customers, so semi-join first to avoid shuffling the dimension.
    batch_customers_df = join_lookup(
        dimension_df, events.select("customer_id").distinct(), ["customer_id"], "semi"
    )
    profiles_df = get_current_versions(batch_customers_df).selectExpr(
        "customer_id", "customer_sk", "risk_rating AS profile_risk"
    )
    limit = F.when(rating("profile_risk") == "HIGH", HIGH_RISK_AMOUNT_LIMIT)
    return (
        join_lookup(events, profiles_df, ["customer_id"])
        .withColumn("amount_limit", limit.otherwise(rules.AMOUNT_LIMIT))
        .filter("amount > amount_limit")
    )


def _find_high_velocity_windows(events: DataFrame) -> DataFrame:
    window_duration, slide_duration = (
        f"{duration.seconds} seconds"
        for duration in (rules.VELOCITY_WINDOW, WINDOW_SLIDE)
    )
    return (
        events.groupBy(
            "customer_id", F.window("event_time", window_duration, slide_duration)
        )
        .agg(F.count("*").alias("transactions"), F.sum("amount").alias("total_amount"))
        .filter(F.col("transactions") >= rules.VELOCITY_LIMIT)
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        .drop("window")
    )


def _find_transactions_after_update(events: DataFrame) -> DataFrame:
    """Return transactions made within `AFTER_UPDATE_SPAN` after a profile update.

    Updates are the events with a null transaction ID. Trailing aggregates avoid joining each
    transaction to every update.
    """
    is_update = F.col("transaction_id").isNull()
    aggregated_df = add_trailing_aggregates(
        events.drop("updater"),
        rules.build_customer_timeline(),
        AFTER_UPDATE_SPAN,
        last_update_time=max_measure(F.when(is_update, F.col("event_time"))),
        updates=sum_measure(is_update.cast("long")),
    )
    return aggregated_df.filter(~is_update & (F.col("updates") > 0))


VELOCITY_RULE = StreamingAlertRule(
    name="velocity",
    columns="""customer_id string, window_start timestamp_ntz, window_end timestamp_ntz,
        transactions bigint, total_amount double""",
    time="window_start",
    reach=rules.VELOCITY_WINDOW,
    evaluate=_find_high_velocity_windows,
)
CITY_CHANGE_RULE = StreamingAlertRule(
    name="city_change",
    columns="""transaction_id string, event_time timestamp_ntz, customer_id string, city string,
        previous_city string, previous_time timestamp_ntz""",
    time="event_time",
    reach=rules.MIN_TRAVEL_TIME,
    evaluate=lambda events: rules.city_changes(events).drop("previous_transaction_id"),
)
AFTER_UPDATE_RULE = StreamingAlertRule(
    name="after_update",
    columns="""transaction_id string, event_time timestamp_ntz, customer_id string, amount double,
        last_update_time timestamp_ntz, updates bigint""",
    time="event_time",
    reach=AFTER_UPDATE_SPAN,
    evaluate=_find_transactions_after_update,
    key=(*EVENT_TIME_KEY_COLUMNS, "updater"),
)
