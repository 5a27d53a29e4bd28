"""Deduplicate rows and arrange them for silver's daily partitions with minimal shuffling."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from bankstrata.operators.bloom import split_duplicate_candidates
from bankstrata.schemas import DATE_PARTITION_COLUMNS

# Below this row count, shuffling twice is faster than finding duplicate candidates first.
FEW_ROWS = 200_000

# A day below this row count is cheap to shuffle and is always written to a single file.
SMALL_DAY = 50_000

# A larger day may span BASE_FILE_LIMIT files, plus one for every ROWS_PER_FILE rows.
BASE_FILE_LIMIT = 4
ROWS_PER_FILE = 250_000


def day_key() -> Column:
    """Return the row's partition date as a `y-m-d` string."""
    return F.concat_ws(
        "-", *(F.col(column).cast("string") for column in DATE_PARTITION_COLUMNS)
    )


def deduplicate_and_partition_by_day(
    df: DataFrame,
    keys: Sequence[str],
    deduplicate: Callable[[DataFrame], DataFrame],
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Apply `deduplicate` across all days and partition the result to write few files per day.

    `deduplicate` must handle each key independently and keep any row whose key is unique and not in
    `existing_df`. Such rows skip the shuffle by key, and are shuffled by day only if their day is
    small or spread across too many tasks.
    """
    day_stats = _collect_day_stats(df)
    if sum(day.size for day in day_stats) < FEW_ROWS:
        return deduplicate(df).hint("rebalance", *DATE_PARTITION_COLUMNS)
    unique_df, candidates_df = split_duplicate_candidates(df, keys, existing_df)
    is_clustered = day_key().isin(
        [day.name for day in day_stats if _is_well_clustered(day)]
    )
    to_rebalance_df = unique_df.filter(~is_clustered).unionByName(
        deduplicate(candidates_df)
    )
    return unique_df.filter(is_clustered).union(
        to_rebalance_df.hint("rebalance", *DATE_PARTITION_COLUMNS)
    )


def _collect_day_stats(df: DataFrame) -> list[Row]:
    """Collect each day's `name`, `size` in rows, and `files` without a shuffle (one per task)."""
    with_task_df = df.select(
        *DATE_PARTITION_COLUMNS, F.spark_partition_id().alias("task")
    )
    stats_df = with_task_df.groupBy(*DATE_PARTITION_COLUMNS).agg(
        F.count("*").alias("size"), F.count_distinct("task").alias("files")
    )
    return stats_df.select(day_key().alias("name"), "size", "files").collect()


def _is_well_clustered(day: Row) -> bool:
    return (
        day.size >= SMALL_DAY
        and day.files <= BASE_FILE_LIMIT + day.size / ROWS_PER_FILE
    )
