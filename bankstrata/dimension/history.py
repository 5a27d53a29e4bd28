"""Customer history ordered by event time rather than load time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.dimension.load import CUSTOMER_SCD2
from bankstrata.dimension.staging import latest_updates, with_update_time
from bankstrata.operators.joins import join_lookup
from bankstrata.operators.scd2 import close_at_next_version
from bankstrata.operators.timeline import max_measure, row_count
from bankstrata.schemas import PROFILE_SCHEMA


def build_history_by_update_time(silver: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions by update time, so late-arriving updates are ordered correctly."""
    updates = (
        latest_updates(silver, per=["customer_id", "update_time"])
        .filter("update_time IS NOT NULL")
        .selectExpr(*PROFILE_SCHEMA.names, "update_time AS effective_from")
    )
    timeline = CUSTOMER_SCD2.timeline("effective_from")
    changes = CUSTOMER_SCD2.drop_repeats(timeline.sliced(updates), timeline)
    versions = timeline.running(
        changes, next_of=["effective_from"], version_no=row_count()
    )
    return close_at_next_version(versions).select(
        *PROFILE_SCHEMA.names,
        "version_no",
        "effective_from",
        "effective_to",
        "is_current"
    )


def find_stale_updates(silver: DataFrame) -> DataFrame:
    """Return updates that were loaded after a newer update for the same customer.

    Rows flagged `latest_in_run` would cause a dimension load to revert the profile to stale data.
    """
    load_keys = ["customer_id", "processed_timestamp"]
    updates = with_update_time(silver.select(*load_keys, "update_timestamp"))
    max_time_per_load = updates.groupBy(*load_keys).agg(
        F.max("update_time").alias("newest_in_run")
    )
    prior_max_times = CUSTOMER_SCD2.timeline("processed_timestamp").running(
        max_time_per_load,
        inclusive=False,
        newest_known=max_measure(F.col("newest_in_run")),
    )
    return (
        join_lookup(updates, prior_max_times, load_keys, "inner")
        .filter("update_time < newest_known")
        .selectExpr(
            "customer_id",
            "update_timestamp",
            "processed_timestamp",
            "update_time",
            "newest_known",
            "update_time = newest_in_run AS latest_in_run",
        )
    )
