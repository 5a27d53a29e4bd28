"""Offset gap and schema drift detection on raw topic messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankstrata.feeds import Feed
from bankstrata.functions.payloads import infer_field_types
from bankstrata.functions.times import floor_to_multiple
from bankstrata.operators.timeline import Timeline
from bankstrata.schemas import STRING_TYPE

OFFSETS_PER_BLOCK = 4096


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return each range of offsets missing between two messages in a topic partition.

    A topic has only a few partitions, so they are split into offset blocks for parallelism. Within
    a block, only the first and last messages of a contiguous range can be adjacent to a gap, so
    only those are compared across blocks.
    """
    offset = F.col("msg_offset")
    block_window = Window.partitionBy(
        "msg_partition", floor_to_multiple(offset, OFFSETS_PER_BLOCK)
    ).orderBy(offset)
    boundary_messages = (
        messages.select("msg_partition", "msg_offset", "msg_timestamp")
        .withColumn(
            "starts_run", ~F.lag(offset).over(block_window).eqNullSafe(offset - 1)
        )
        .withColumn(
            "ends_run", ~F.lead(offset).over(block_window).eqNullSafe(offset + 1)
        )
        .filter("starts_run OR ends_run")
    )
    offset_timeline = Timeline(
        ["msg_partition"],
        ["msg_offset"],
        floor_to_multiple(offset, OFFSETS_PER_BLOCK**2),
    )
    return (
        offset_timeline.neighbours(boundary_messages, "msg_offset", "msg_timestamp")
        .filter("ends_run AND next.msg_offset - msg_offset > 1")
        .selectExpr(
            "msg_partition",
            "msg_offset + 1 AS first_missing",
            "next.msg_offset - 1 AS last_missing",
            "next.msg_offset - msg_offset - 1 AS missing_messages",
            "msg_timestamp AS time_before",
            "next.msg_timestamp AS time_after",
        )
    )


def detect_schema_drift(messages: DataFrame, feed: Feed) -> DataFrame:
    """Compare every observed top-level field and JSON type with the feed's schema."""
    field_name = F.col("field_name")
    actual_type = F.col("json_type")
    string_fields = [
        field.name for field in feed.event if field.dataType == STRING_TYPE
    ]
    expected_type = F.when(field_name.isin(string_fields), "string").otherwise("number")
    verdict = (
        F.when(~field_name.isin(feed.event.names), "unknown_field")
        .when(actual_type.isin("null", expected_type), "ok")
        .otherwise("wrong_type")
    )
    return (
        infer_field_types(messages)
        .groupBy(field_name, actual_type)
        .agg(
            verdict.alias("verdict"),
            F.count("*").alias("messages"),
            F.min("msg_timestamp").alias("first_seen"),
            F.max("msg_timestamp").alias("last_seen"),
        )
    )
