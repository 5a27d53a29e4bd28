"""Sessionization: grouping each key's activity into sessions separated by an inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankstrata.functions.times import truncate_timestamp


def merge_sessions(
    intervals: DataFrame, key: str, gap: timedelta, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `gap` apart, summing `sum_cols`.

    An interval runs from `session_start` to `session_end` and is a single event or a previously
    merged session. Intervals that start in the same `gap`-sized time bucket always share a session
    and are pre-aggregated, so the window sees at most one row per key and bucket, even for hot keys.
    """
    aggregations = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]
    key_window = Window.partitionBy(key).orderBy("session_start")
    active_until = F.max("session_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(
            key, truncate_timestamp("session_start", gap).alias("_period")
        )
        .agg(*aggregations)
        .withColumn("_after_pause", F.col("session_start") > active_until + F.lit(gap))
        .withColumn("_session", F.count_if("_after_pause").over(key_window))
        .groupBy(key, "_session")
        .agg(*aggregations)
        .drop("_session")
    )
