"""Skew-tolerant lag, lead and running aggregates per key.

A standard window puts all of a key's rows in one task. Here they are partitioned into slices of
consecutive rows, normally covering ten minutes. Each slice is processed independently, and only its
boundary rows are combined with those of the key's other slices. The largest window partition is
then one slice of a key, or two rows for each of its slices, however skewed the key is.

Time slicing cannot split a burst, such as a payroll run whose payments all share a timestamp. A key
with a burst is a hot key, and is sliced by range partitioning instead, at the cost of one shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bankstrata.functions.times import epoch_micros, floor_to_multiple, to_micros
from bankstrata.operators.joins import join_lookup
from bankstrata.sources.scratch import materialize

Transform = Callable[[DataFrame], DataFrame]

SLICE_DURATION = timedelta(minutes=10)
SLICE_ROWS = 50_000

# Rows sampled from a full slice when estimating slice sizes, for an error of about 5%.
SAMPLED_SLICE_ROWS = 500

# Windows hash-partition slices across tasks, so the load only balances if each task gets several.
RANGES_PER_TASK = 8


@dataclass(frozen=True)
class Measure:
    """An aggregate of `value` whose partial results can be merged. It is null for empty input."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]

    def of(self, column: str) -> "Measure":
        """Return the same aggregate over a column of partial results."""
        return Measure(F.col(column), self.aggregate, self.combine)


def sum_measure(value: Column) -> Measure:
    return Measure(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def row_count() -> Measure:
    return sum_measure(F.lit(1))


def max_measure(value: Column) -> Measure:
    return Measure(value, F.max, F.greatest)


@dataclass(frozen=True)
class Timeline:
    """Window operations over each key's rows in ascending `order`: a time, then its tie-breakers.

    `slice` must be non-decreasing in that order. A key is hot if any of its slices has more than
    `slice_rows` rows.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice: Column
    slice_rows: int = SLICE_ROWS

    @classmethod
    def by_time(
        cls, keys: Sequence[str], time_col: str, *tie_breakers: str
    ) -> "Timeline":
        time_bucket = floor_to_multiple(
            epoch_micros(time_col), to_micros(SLICE_DURATION)
        )
        return cls(keys, (time_col, *tie_breakers), time_bucket, SLICE_ROWS)

    @property
    def time(self) -> str:
        return self.order[0]

    @property
    def tie_breakers(self) -> Sequence[str]:
        return self.order[1:]

    def by_crowding(
        self, df: DataFrame, default_transform: Transform, skew_transform: Transform
    ) -> DataFrame:
        """Apply `skew_transform` to rows with hot keys and `default_transform` to all others.

        Both must give the same result, so a sampled estimate is enough to choose between them. Rows
        are sampled by a hash of the tie-breakers, or of the time if there are none. Spark pushes
        the sampling filter down to the scan, even below a deduplication.
        """
        if self.slice_rows == 0:
            return skew_transform(df)
        sample_fraction = min(SAMPLED_SLICE_ROWS / self.slice_rows, 1)
        sample = df.filter(
            F.xxhash64(*(self.tie_breakers or self.order)) / 2.0**64 + 0.5
            <= sample_fraction
        )
        slice_sizes = sample.groupBy(*self.keys, self.slice).count()
        oversized_slices = slice_sizes.filter(
            F.col("count") > self.slice_rows * sample_fraction
        )
        if oversized_slices.isEmpty():
            return default_transform(df)
        hot_keys = materialize(oversized_slices.select(*self.keys).distinct())
        non_skewed_df = join_lookup(df, hot_keys, self.keys, "anti").select(*df.columns)
        skewed_df = materialize(join_lookup(df, hot_keys, self.keys, "semi"))
        return default_transform(non_skewed_df).unionByName(skew_transform(skewed_df))

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add `_slice`. Window operations do this implicitly; call it first to share one result."""
        if "_slice" in df.columns:
            return df

        def slice_by_range(skewed_df: DataFrame) -> DataFrame:
            num_partitions = int(
                skewed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            partitioned = skewed_df.repartitionByRange(
                num_partitions * RANGES_PER_TASK, *self.keys, *self.order
            )
            return partitioned.withColumn("_slice", F.spark_partition_id()).coalesce(
                num_partitions
            )

        return self.by_crowding(
            df,
            lambda non_skewed_df: non_skewed_df.withColumn("_slice", self.slice),
            slice_by_range,
        )

    def neighbours(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add `previous` (lag) and `next` (lead) structs of `columns`, null at a key's boundaries.

        The sort order must have no ties.
        """
        row_struct = F.struct(*columns)
        slice_window = self._within_slice()
        with_local_neighbours = self.sliced(df).withColumns(
            {
                "previous": F.lag(row_struct).over(slice_window),
                "next": F.lead(row_struct).over(slice_window),
            }
        )
        boundary_window = self._across_slices(
            F.expr("previous IS NULL OR next IS NULL")
        )
        return with_local_neighbours.select(
            *df.columns,
            F.coalesce("previous", F.lag(row_struct).over(boundary_window)).alias(
                "previous"
            ),
            F.coalesce("next", F.lead(row_struct).over(boundary_window)).alias("next"),
        )

    def running(
        self,
        df: DataFrame,
        *,
        inclusive: bool = True,
        next_of: Sequence[str] = (),
        **measures: Measure,
    ) -> DataFrame:
        """Add each measure as a per-key running aggregate, with the current row if `inclusive`.

        With `next_of`, the same pass adds the struct `next` with those columns of the next row.
        """
        slice_window = self._within_slice()
        running_frame = slice_window.rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )
        inclusive_frame = slice_window.rowsBetween(Window.unboundedPreceding, 0)
        is_last_in_slice = F.lead(F.lit(True)).over(slice_window).isNull()
        local_cols = {"_closes": is_last_in_slice}
        for name, measure in measures.items():
            local_cols[f"_own_{name}"] = measure.aggregate(measure.value).over(
                running_frame
            )
            local_cols[name] = F.when(
                is_last_in_slice, measure.aggregate(measure.value).over(inclusive_frame)
            )

        # Window over each slice's last row to carry in the aggregate of all preceding slices.
        is_boundary = F.col("_closes")
        preceding_slices = self._across_slices(is_boundary).rowsBetween(
            Window.unboundedPreceding, -1
        )
        cross_slice_cols = {
            name: F.when(is_boundary, measure.aggregate(name).over(preceding_slices))
            for name, measure in measures.items()
        }
        if next_of:
            row_struct = F.struct(*next_of)
            local_cols |= {
                "next": F.lead(row_struct).over(slice_window),
                "_opener": F.first(row_struct).over(inclusive_frame),
            }
            next_slice_first_row = F.lead("_opener").over(
                self._across_slices(is_boundary)
            )
            cross_slice_cols["next"] = F.when(
                is_boundary, next_slice_first_row
            ).otherwise(F.col("next"))
        full_slice_window = Window.partitionBy(*self.keys, "_slice")
        combined_cols = {
            name: measure.combine(
                measure.aggregate(name).over(full_slice_window), F.col(f"_own_{name}")
            )
            for name, measure in measures.items()
        }
        return (
            self.sliced(df)
            .withColumns(local_cols)
            .withColumns(cross_slice_cols)
            .withColumns(combined_cols)
            .select(*df.columns, *cross_slice_cols)
        )

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)

    def _across_slices(self, is_boundary: Column) -> WindowSpec:
        """Return a window that groups each key's boundary rows and partitions the rest by slice."""
        interior_slice = F.when(~is_boundary, F.col("_slice"))
        return Window.partitionBy(*self.keys, interior_slice).orderBy(*self.order)


def join_as_of(
    df: DataFrame, changes: DataFrame, keys: Sequence[str], time_col: str, since: str
) -> DataFrame:
    """As-of join: add to each row the columns of its key's latest change with `since <= time_col`.

    The added columns are null if no change matches. To avoid join fan-out, both inputs are unioned
    into one timeline and the latest change is forward-filled onto the rows that follow it.
    """
    change_cols = [
        since,
        *(name for name in changes.columns if name not in (*keys, since)),
    ]
    change_events = changes.select(
        *keys, F.col(since).alias(time_col), F.struct(*change_cols).alias("_change")
    )
    # Changes have a null hash, so they sort before rows with the same timestamp.
    hashed = df.withColumn("_row_hash", F.xxhash64(*df.columns))
    unioned = materialize(hashed.unionByName(change_events, allowMissingColumns=True))
    timeline = Timeline.by_time(keys, time_col, "_row_hash")
    matched = timeline.running(unioned, _latest=max_measure(F.col("_change")))
    return matched.filter("_row_hash IS NOT NULL").select(*df.columns, "_latest.*")
