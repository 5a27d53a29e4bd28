"""Streaming tables for the customer feed: an SCD2 dimension and each customer's latest profile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.dimension.load import CUSTOMER_SCD2
from bankstrata.dimension.views import get_current_versions
from bankstrata.lake import Lake
from bankstrata.operators.dedup import first_per_key
from bankstrata.operators.joins import join_lookup
from bankstrata.operators.scd2 import chain
from bankstrata.operators.timeline import max_measure, sum_measure
from bankstrata.schemas import ARRIVAL_ORDER, PROFILE_SCHEMA
from bankstrata.sources.scratch import materialize
from bankstrata.sources.table import EMPTY_METADATA, CommitMetadata
from bankstrata.sources.topics import Topic
from bankstrata.streaming.buckets import CustomerBucketedTable
from bankstrata.streaming.events import customer_updates
from bankstrata.streaming.sinks import StreamingTable, write_stream_to_table

_PROFILE_DDL = ", ".join(f"{name} string" for name in PROFILE_SCHEMA.names)
LIVE_DIMENSION_SCHEMA = f"""{_PROFILE_DDL}, version_no bigint, effective_from timestamp_ntz,
    effective_to timestamp_ntz, is_current boolean, update_time timestamp_ntz"""
LATEST_PROFILES_SCHEMA = f"""{_PROFILE_DDL}, update_time timestamp_ntz, origin string,
    msg_timestamp timestamp_ntz, msg_partition bigint, msg_offset bigint"""


def live_dimension(
    lake: Lake, topic: Topic, every: str | None = None
) -> StreamingTable:
    """Maintain an SCD2 dimension with one version per change, effective from its message timestamp.

    An update applies only if it is newer than all of the customer's previously received updates.
    The current row stores the latest `update_time`, which advances even if no attribute changes.
    """
    checkpoint = lake.checkpoint("live_customer_dim")
    updates_df = customer_updates(topic.stream(lake.spark, checkpoint)).dropna(
        subset="update_time"
    )
    dimension = CustomerBucketedTable(
        lake, "warehouse/live_customer_dim", LIVE_DIMENSION_SCHEMA, "is_current"
    )

    def merge_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        deduplicated_df = first_per_key(
            batch_df, ["customer_id", "update_time"], ARRIVAL_ORDER
        )
        incoming_df = materialize(deduplicated_df, lake.spark)
        partition_filter = F.col("is_current") & dimension.touched_by(incoming_df)
        matched_df, unmatched_df = (
            join_lookup(
                dimension.table.read(partition_filter),
                incoming_df.select("customer_id"),
                ["customer_id"],
                how,
            )
            for how in ("semi", "anti")
        )
        updated_df = _apply_scd2_updates(incoming_df, matched_df).select(
            *unmatched_df.columns
        )
        dimension.replace_where(
            partition_filter, unmatched_df.union(updated_df), metadata
        )

    streaming_table = write_stream_to_table(
        updates_df, dimension.table, merge_batch, checkpoint, every
    )
    return StreamingTable(
        streaming_table.queries, lambda: dimension.table.read().drop("update_time")
    )


def latest_profiles(
    lake: Lake, topic: Topic, every: str | None = None
) -> StreamingTable:
    """Maintain each customer's latest profile, seeded from the dimension's current rows.

    Each row stores its update time and arrival order, so an older update never overwrites it, even
    when messages arrive out of order.
    """
    checkpoint = lake.checkpoint("latest_profiles")
    updates_df = customer_updates(topic.stream(lake.spark, checkpoint))
    profiles = CustomerBucketedTable(
        lake, "warehouse/latest_profiles", LATEST_PROFILES_SCHEMA
    )
    latest_first = [F.desc_nulls_last(name) for name in ("update_time", *ARRIVAL_ORDER)]

    def upsert_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        incoming_df = materialize(batch_df, lake.spark)
        partition_filter = profiles.touched_by(incoming_df)
        combined_df = profiles.table.read(partition_filter).unionByName(
            incoming_df, allowMissingColumns=True
        )
        profiles.replace_where(
            partition_filter,
            first_per_key(combined_df, ["customer_id"], latest_first),
            metadata,
        )

    if not profiles.table.exists():
        seed_df = get_current_versions(lake.dimension.read())
        upsert_batch(seed_df.withColumn("origin", F.lit("dimension")), EMPTY_METADATA)

    stream_df = updates_df.withColumn("origin", F.lit("stream"))
    streaming_table = write_stream_to_table(
        stream_df, profiles.table, upsert_batch, checkpoint, every
    )
    return StreamingTable(
        streaming_table.queries, lambda: profiles.table.read().drop(*ARRIVAL_ORDER)
    )


def _apply_scd2_updates(updates_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Apply updates to the versions in `current_df` and return them along with any new versions.

    A customer's stored row has null arrival columns, so it sorts before their updates.
    """
    existing_df = current_df.withColumnRenamed("version_no", "step").drop(
        "effective_to", "is_current"
    )
    incoming_df = updates_df.withColumns(
        {"step": F.lit(1), "effective_from": F.col("msg_timestamp")}
    )
    timeline = CUSTOMER_SCD2.timeline(*ARRIVAL_ORDER)
    combined_df = timeline.sliced(
        incoming_df.unionByName(existing_df, allowMissingColumns=True)
    )

    with_prior_max_df = timeline.running(
        combined_df, inclusive=False, known=max_measure(F.col("update_time"))
    )
    in_order_df = with_prior_max_df.filter("known IS NULL OR update_time > known")
    changes_df = CUSTOMER_SCD2.drop_repeats(in_order_df, timeline)
    versions_df = chain(
        timeline.running(changes_df, version_no=sum_measure(F.col("step"))), timeline
    )

    latest_times_df = updates_df.groupBy("customer_id").agg(
        F.max("update_time").alias("newest")
    )
    latest_update_time = F.greatest("update_time", "newest")
    return join_lookup(versions_df, latest_times_df, ["customer_id"]).withColumn(
        "update_time", latest_update_time
    )
