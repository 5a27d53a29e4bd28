"""Row numbering and exact percentiles for data too large to sort in one task.

Both range-partition the rows and offset each partition by the row count of the preceding ones. The
partitions are materialized first: their bounds come from a sample, so recomputing them could move
rows between partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankstrata.functions.text import any_of
from bankstrata.operators.joins import join_lookup
from bankstrata.sources.scratch import materialize


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers from `start`, sorted by `order_by`, which must not tie."""
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    # Collects only one row per shuffle partition to the driver, regardless of input size.
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    )
    first_numbers = accumulate((size for _, _, size in partition_stats), initial=start)
    offsets = {
        partition_id: first_number - min_id
        for (partition_id, min_id, _), first_number in zip(
            partition_stats, first_numbers
        )
    }
    partition_ids = range(max(offsets, default=0) + 1)
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L" for partition_id in partition_ids
    )
    return partitioned.withColumn(
        output_col, F.expr(f"_id + array({offsets_sql})[_range]")
    ).drop("_range", "_id")


def number_rows_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Assign row numbers from 1 within each non-null key, tolerating hot keys."""
    numbered = number_rows(df, [*keys, *order_by], output_col)
    first_numbers = numbered.groupBy(*keys).agg(F.min(output_col).alias("_first"))
    renumbered = join_lookup(numbered, first_numbers, keys).withColumn(
        output_col, F.expr(f"{output_col} - _first + 1")
    )
    return renumbered.select(*df.columns, output_col)


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return each key's row count `n` and a percentile column `p<percent>` for each of `percents`.

    Uses the nearest-rank method: the first value whose ascending rank is at least `percent` % of
    `n`. Null is treated like any other key. Only partitions containing a target rank are sorted.
    """
    value_counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("_rows"))
    partitioned = materialize(
        value_counts.repartitionByRange(*keys, value_col).withColumn(
            "_range", F.spark_partition_id()
        )
    ).withColumn("_key", F.struct(*keys))

    def reaches_percentile(rank_col: str, percent: int) -> Column:
        return F.expr(f"{rank_col} * 100 >= n * {percent}")

    def compute_percentile(percent: int) -> Column:
        return F.min(
            F.when(reaches_percentile("_position", percent), F.col(value_col))
        ).alias(f"p{percent}")

    key_window = Window.partitionBy("_key")
    target_ranges = (
        partitioned.groupBy("_key", "_range")
        .agg(F.sum("_rows").alias("_size"))
        .withColumn("n", F.sum("_size").over(key_window))
        .withColumn("_last", F.sum("_size").over(key_window.orderBy("_range")))
        .withColumn("_before", F.expr("_last - _size"))
        .filter(
            any_of(
                reaches_percentile("_last", p) & ~reaches_percentile("_before", p)
                for p in percents
            )
        )
    )
    range_window = Window.partitionBy("_key", "_range").orderBy(value_col)
    return (
        partitioned.join(target_ranges, ["_key", "_range"])
        .withColumn("_position", F.col("_before") + F.sum("_rows").over(range_window))
        .groupBy(*keys, "n")
        .agg(*map(compute_percentile, percents))
    )
