"""Load silver customer updates into the dimension. Versions are effective-dated by load time."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.control import DIMENSION_JOB, Load, JobWatermark, JobRun
from bankstrata.dimension.staging import (
    latest_updates,
    newest_update_times,
    stage,
    stage_pending,
)
from bankstrata.feeds import CUSTOMERS
from bankstrata.functions.times import instant
from bankstrata.lake import Lake
from bankstrata.operators.joins import join_lookup
from bankstrata.operators.ranking import number_rows
from bankstrata.operators.scd2 import CHANGED, NEW, UNCHANGED, Scd2Spec, chain
from bankstrata.schemas import PROFILE_ATTRIBUTES, PROFILE_SCHEMA
from bankstrata.sources.layers import DimensionTable
from bankstrata.sources.scratch import materialize

CUSTOMER_SCD2 = Scd2Spec(key="customer_id", tracked=PROFILE_ATTRIBUTES)


def load_dimension(lake: Lake, run_time: datetime, skip_stale: bool = False) -> JobRun:
    """Merge each customer's latest pending update: close changed versions and open new ones.

    Updates are compared with the pre-merge dimension, and closed and new versions are committed
    atomically. The load is idempotent, so a failed run is safe to retry. With `skip_stale`, an
    update is rejected if an earlier load processed a newer one, which prevents reverting the
    profile. Unparseable timestamps are treated as the oldest.
    """

    def load_increment(progress: JobWatermark) -> Load:
        increment = lake.silver(CUSTOMERS).loaded_after(progress.watermark)
        read_count, new_watermark = get_increment_stats(increment)
        if not read_count:
            for table in (lake.staging, lake.changes, lake.dimension):
                table.create()
            return Load()
        customer_count = staged_count = lake.staging.replace(stage(increment)).rows
        if skip_stale and progress.watermark is not None:
            max_update_times = newest_update_times(lake, progress.watermark)
            staged_count = lake.staging.replace(
                _drop_stale_updates(lake.staging.read(), max_update_times)
            ).rows
        next_key = lake.dimension.next_key()
        new_versions = keyed_changes(
            lake.staging.read(), lake.dimension.read(), next_key
        )
        changed_count = lake.changes.replace(
            new_versions.filter(F.col("change_type") == CHANGED)
        ).rows
        if changed_count or not new_versions.isEmpty():
            _merge(
                lake.dimension,
                as_open_versions(new_versions, instant(run_time), run_time),
                next_key,
            )
        return Load(
            read_count, customer_count - staged_count, staged_count, new_watermark
        )

    return lake.control.run_job(DIMENSION_JOB, load_increment)


def catch_up_dimension(lake: Lake) -> JobRun:
    """Load a backlog as if the dimension had been loaded after every silver load.

    This preserves the intermediate versions that `load_dimension` skips. All silver loads are
    applied in a single pass, so the cost does not depend on the number of loads.
    """

    def load_backlog(progress: JobWatermark) -> Load:
        increment = lake.silver(CUSTOMERS).loaded_after(progress.watermark)
        read_count, new_watermark = get_increment_stats(increment)
        if not read_count:
            return Load()
        latest_per_load = latest_updates(
            increment, per=["customer_id", "processed_timestamp"]
        )
        updates = materialize(
            latest_per_load.selectExpr(
                *PROFILE_SCHEMA.names, "processed_timestamp AS effective_from"
            )
        )
        next_key = lake.dimension.next_key()
        new_versions = _build_backlog_versions(updates, lake.dimension.read(), next_key)
        if not new_versions.isEmpty():
            _merge(lake.dimension, new_versions, next_key)
        return Load(read_count, 0, updates.count(), new_watermark)

    return lake.control.run_job(DIMENSION_JOB, load_backlog)


def preview_changes(lake: Lake) -> DataFrame:
    """Classify pending updates and overwrite the change table.

    The dimension and watermark are not modified.
    """
    current_versions = lake.dimension.read().filter("is_current")
    classified = materialize(
        CUSTOMER_SCD2.classify(stage_pending(lake), current_versions)
    )
    lake.changes.replace(classified.filter(F.col("change_type") == CHANGED))
    return classified


def keyed_changes(staged: DataFrame, dimension: DataFrame, next_key: int) -> DataFrame:
    """Return new and changed staged customers, with surrogate keys starting at `next_key`.

    New customers are numbered first, then changed ones, each by ID, so retries assign the same keys.
    """
    classified = CUSTOMER_SCD2.classify(
        staged, CUSTOMER_SCD2.current_of(dimension, staged)
    )
    changes = classified.filter(F.col("change_type") != UNCHANGED)
    order_by = [F.col("change_type") != NEW, "customer_id"]
    return number_rows(changes, order_by, "customer_sk", next_key)


def as_open_versions(
    profiles: DataFrame, effective_from: Column, run_time: datetime
) -> DataFrame:
    return profiles.withColumns(
        {
            "effective_from": effective_from,
            "effective_to": instant(None),
            "is_current": F.lit(True),
            "created_at": instant(run_time),
        }
    )


def get_increment_stats(increment: DataFrame) -> tuple[int, datetime | None]:
    """Return the row count and latest `processed_timestamp` of a silver increment."""
    return increment.agg(F.count("*"), F.max("processed_timestamp")).first()


def _drop_stale_updates(staged: DataFrame, max_update_times: DataFrame) -> DataFrame:
    matched_times = join_lookup(
        max_update_times, staged.select("customer_id"), ["customer_id"], "semi"
    )
    joined = staged.join(matched_times, "customer_id", "left")
    return joined.filter("newest IS NULL OR update_timestamp >= newest")


def _build_backlog_versions(
    updates: DataFrame, dimension: DataFrame, next_key: int
) -> DataFrame:
    """Build SCD Type 2 versions from a backlog of updates.

    A customer's first update is compared with the dimension, and later ones with the prior update.
    """
    timeline = CUSTOMER_SCD2.timeline("effective_from")
    updates = timeline.sliced(updates)
    candidates = (
        timeline.neighbours(updates, *PROFILE_ATTRIBUTES)
        .select(
            *updates.columns, CUSTOMER_SCD2.differs_from_previous().alias("differs")
        )
        .filter("differs IS NOT FALSE")
    )
    classified = CUSTOMER_SCD2.classify(
        candidates, CUSTOMER_SCD2.current_of(dimension, updates)
    )
    changes = classified.filter(
        F.coalesce("differs", F.col("change_type") != UNCHANGED)
    )
    versions = chain(
        changes.selectExpr(*updates.columns, "effective_from AS created_at"), timeline
    )
    order_by = ["effective_from", "customer_id"]
    return number_rows(versions, order_by, "customer_sk", next_key)


def _merge(
    dimension: DimensionTable, new_versions: DataFrame, expected_next_key: int
) -> None:
    if dimension.exists() and dimension.next_key() != expected_next_key:
        raise RuntimeError(
            f"Another job has handed out keys of {dimension.path} meanwhile"
        )
    is_current = F.col("is_current")
    dimension.replace_where(
        is_current, CUSTOMER_SCD2.supersede(dimension.read(is_current), new_versions)
    )
