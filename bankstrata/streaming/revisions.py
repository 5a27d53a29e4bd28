"""Alerts that are raised immediately and recomputed when late events arrive.

An out-of-order event can update, trigger or invalidate an alert. Waiting for a watermark would
delay every alert by days. Instead, events are logged and each micro-batch re-evaluates the rule
for only the affected customers and time ranges.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.lake import Lake
from bankstrata.operators.joins import join_lookup
from bankstrata.schemas import ARRIVAL_ORDER
from bankstrata.sources.scratch import materialize
from bankstrata.sources.table import CommitMetadata, Table
from bankstrata.streaming.events import (
    EVENT_TIME_KEY_COLUMNS,
    select_first_arrivals,
    mark_new_keys,
)
from bankstrata.streaming.sinks import (
    StreamingTable,
    merge_batch_idempotently,
    write_stream_to_table,
)


@dataclass(frozen=True)
class StreamingAlertRule:
    """A batch rule mapping events with `customer_id` and `event_time` to alerts with `columns`.

    An alert must depend only on its customer's events within `reach` of its `time` column. Events
    are deduplicated by `key` before evaluation, keeping the first arrival.
    """

    name: str
    columns: str
    time: str
    reach: timedelta
    evaluate: Callable[[DataFrame], DataFrame]
    key: Sequence[str] = EVENT_TIME_KEY_COLUMNS


def maintain_alerts(
    lake: Lake, rule: StreamingAlertRule, events: DataFrame, every: str | None
) -> StreamingTable:
    """Incrementally update the alerts table to match the rule's output over all events so far."""
    log_schema = events.drop(*ARRIVAL_ORDER).schema.toNullable()
    event_log = lake.dated_table(f"alerts/{rule.name}_events", log_schema, "event_time")
    alerts_table = lake.dated_table(f"alerts/{rule.name}", rule.columns, rule.time)

    def merge_batch(batch_df: DataFrame, commit_metadata: CommitMetadata) -> None:
        new_events = materialize(select_first_arrivals(batch_df, rule.key), lake.spark)
        min_event_time = new_events.agg(F.min("event_time")).first()[0]
        if min_event_time is not None:
            merge_batch_idempotently(
                new_events, event_log, event_log.append, commit_metadata
            )
            _recompute_alerts(
                rule,
                alerts_table,
                event_log,
                new_events,
                min_event_time,
                commit_metadata,
            )

    marked_df = mark_new_keys(events, rule.key)
    return write_stream_to_table(
        marked_df, alerts_table, merge_batch, lake.checkpoint(rule.name), every
    )


def _recompute_alerts(
    rule: StreamingAlertRule,
    alerts_table: Table,
    event_log: Table,
    new_events: DataFrame,
    min_event_time: datetime,
    commit_metadata: CommitMetadata,
) -> None:
    lookback = F.lit(rule.reach)
    affected_customers = new_events.groupBy("customer_id").agg(
        (F.min("event_time") - lookback).alias("_revise_from")
    )
    in_recompute_range = F.col(rule.time) >= F.col("_revise_from")

    recent_events = event_log.read(
        F.col("event_date") >= (min_event_time - 2 * rule.reach).date()
    )
    input_events = join_lookup(
        recent_events, affected_customers, ["customer_id"], "inner"
    ).filter(F.col("event_time") >= F.col("_revise_from") - lookback)
    candidate_alerts = rule.evaluate(input_events.drop("_revise_from"))
    recomputed_alerts = join_lookup(
        candidate_alerts, affected_customers, ["customer_id"], "inner"
    ).filter(in_recompute_range)

    is_recent = F.col("event_date") >= (min_event_time - rule.reach).date()
    recent_alerts = join_lookup(
        alerts_table.read(is_recent), affected_customers, ["customer_id"]
    )
    unaffected_alerts = recent_alerts.filter(~in_recompute_range.eqNullSafe(True))
    alerts_table.replace_where(
        is_recent, unaffected_alerts.unionByName(recomputed_alerts), commit_metadata
    )
