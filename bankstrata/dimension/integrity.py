"""Detect and repair violations of SCD Type 2 invariants, which storage does not enforce."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.dimension.load import CUSTOMER_SCD2
from bankstrata.dimension.staging import stage
from bankstrata.functions.times import instant
from bankstrata.lake import Lake
from bankstrata.operators.dedup import first_per_key
from bankstrata.operators.joins import join_lookup
from bankstrata.operators.scd2 import UNCHANGED, chain
from bankstrata.plans.increments import make_rebuild_metadata

INTEGRITY_CHECKS = {
    "multiple_current": "is_current AND current_rows > 1",
    "no_current": "next IS NULL AND current_rows = 0",
    "flag_mismatch": "is_current = (effective_to IS NOT NULL)",
    "empty_interval": "effective_to <= effective_from",
    "overlap": "next IS NOT NULL AND (effective_to IS NULL OR effective_to > next.effective_from)",
    "gap": "effective_to < next.effective_from",
    "no_change": "NOT differs",
}


def audit_dimension(dimension: DataFrame) -> DataFrame:
    """Return one row per version and failed integrity check, or no rows for a valid dimension."""
    invalid_current_counts = (
        dimension.groupBy("customer_id")
        .agg(F.count_if("is_current").alias("current_rows"))
        .filter("current_rows != 1")
    )
    timeline = CUSTOMER_SCD2.timeline("effective_from", "customer_sk")
    versions = timeline.neighbours(
        join_lookup(dimension, invalid_current_counts, ["customer_id"]),
        "effective_from",
        *CUSTOMER_SCD2.tracked
    ).withColumn("differs", CUSTOMER_SCD2.differs_from_previous())
    failed_checks = F.array(
        *(
            F.when(F.expr(condition), name)
            for name, condition in INTEGRITY_CHECKS.items()
        )
    )
    violations = versions.select(
        "customer_sk", "customer_id", F.explode(failed_checks).alias("problem")
    )
    return violations.filter("problem IS NOT NULL")


def reconcile(
    silver: DataFrame, dimension: DataFrame, watermark: datetime | None
) -> DataFrame:
    """Return customers whose current version differs from their latest update up to `watermark`.

    A mismatch means the update was lost or overwritten by a stale one. Each row holds the expected
    profile, and `change_type` indicates whether the current version is missing or different.
    """
    expected = stage(silver.filter(F.col("processed_timestamp") <= instant(watermark)))
    classified = CUSTOMER_SCD2.classify(expected, dimension.filter("is_current"))
    return classified.filter(F.col("change_type") != UNCHANGED)


def repaired(dimension: DataFrame) -> DataFrame:
    """Return the dimension with contiguous versions and one current version per customer.

    Versions are deduplicated by start time, and those with no attribute changes are dropped.
    """
    deduplicated = first_per_key(
        dimension, ["customer_id", "effective_from"], [F.desc("customer_sk")]
    )
    timeline = CUSTOMER_SCD2.timeline("effective_from")
    changes = CUSTOMER_SCD2.drop_repeats(timeline.sliced(deduplicated), timeline)
    return chain(changes, timeline).select(*dimension.columns)


def repair_dimension(lake: Lake) -> None:
    """Atomically overwrite the dimension table with the repaired versions."""
    lake.dimension.replace(
        repaired(lake.dimension.read()), make_rebuild_metadata(lake.dimension)
    )
