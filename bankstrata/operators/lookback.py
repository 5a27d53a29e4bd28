"""Short lookback features per key, in one shuffle and without sending a whole key to one task.

Each key's rows are partitioned into time blocks. Rows near the end of a block are replicated into
the next one, so standard window functions can process each block independently. A hot key's blocks
would be too large, so its features are computed one at a time using `Timeline`.
"""

from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bankstrata.functions.times import epoch_micros, floor_to_multiple, to_micros
from bankstrata.operators.timeline import Timeline, max_measure, row_count
from bankstrata.operators.trailing import add_trailing_aggregates
from bankstrata.sources.scratch import materialize

# Block length as a multiple of the longest span. At this value, a quarter of rows are replicated.
SPANS_PER_BLOCK = 4


@dataclass(frozen=True)
class TrailingCount:
    """The per-key row count in the inclusive window `[time - span, time]` for each row."""

    span: timedelta

    def in_block(self, block_window: WindowSpec, timeline: Timeline) -> Column:
        """Subtract two running counts, since a sliding frame would take quadratic time."""

        def count_up_to(offset: int) -> Column:
            frame = block_window.orderBy("_at").rangeBetween(
                Window.unboundedPreceding, offset
            )
            return F.count("*").over(frame)

        return count_up_to(0) - count_up_to(-to_micros(self.span) - 1)

    def add_to_crowd(
        self, df: DataFrame, timeline: Timeline, output_col: str
    ) -> DataFrame:
        return add_trailing_aggregates(
            df, timeline, self.span, **{output_col: row_count()}
        )


@dataclass(frozen=True)
class PreviousValue:
    """The last non-null `value` in the key's preceding rows, or null if none is within `span`."""

    value: Column
    span: timedelta

    def in_block(self, block_window: WindowSpec, timeline: Timeline) -> Column:
        ordered_window = block_window.orderBy("_at", *timeline.tie_breakers)
        preceding_frame = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        last_value_time = F.max(F.when(self.value.isNotNull(), F.col("_at"))).over(
            preceding_frame
        )
        within_span = last_value_time >= F.col("_at") - to_micros(self.span)
        return F.when(
            within_span, F.last(self.value, ignorenulls=True).over(preceding_frame)
        )

    def add_to_crowd(
        self, df: DataFrame, timeline: Timeline, output_col: str
    ) -> DataFrame:
        sortable_value = F.struct(*timeline.order, self.value.alias("_value"))
        last_non_null = max_measure(F.when(self.value.isNotNull(), sortable_value))
        within_span = F.col(timeline.time) - F.col(f"_last.{timeline.time}") <= F.lit(
            self.span
        )
        with_last_value = timeline.running(df, inclusive=False, _last=last_non_null)
        return with_last_value.withColumn(
            output_col, F.when(within_span, F.col("_last._value"))
        ).drop("_last")


def add_lookback_features(
    df: DataFrame, timeline: Timeline, **features: TrailingCount | PreviousValue
) -> DataFrame:
    """Add a column for each lookback feature. Timestamps must be non-null."""
    max_span_micros = max(to_micros(feature.span) for feature in features.values())
    if max_span_micros <= 0:
        raise ValueError("The span must be positive")

    def add_by_block(non_skewed_df: DataFrame) -> DataFrame:
        time_micros = F.col("_at")
        block_micros = max_span_micros * SPANS_PER_BLOCK
        current_block = floor_to_multiple(time_micros, block_micros)
        overlap_block = floor_to_multiple(time_micros + max_span_micros, block_micros)
        blocks = F.when(
            current_block == overlap_block, F.array(current_block)
        ).otherwise(F.array(current_block, overlap_block))
        block_window = Window.partitionBy(*timeline.keys, "_block")
        feature_cols = {
            name: feature.in_block(block_window, timeline)
            for name, feature in features.items()
        }
        return (
            non_skewed_df.withColumn("_at", epoch_micros(timeline.time))
            .withColumn("_block", F.explode(blocks))
            .withColumns(feature_cols)
            .filter(time_micros >= F.col("_block"))
            .drop("_at", "_block")
        )

    def add_sequentially(skewed_df: DataFrame) -> DataFrame:
        skewed_timeline = replace(timeline, slice_rows=0)
        for name, feature in features.items():
            skewed_df = materialize(
                feature.add_to_crowd(skewed_df, skewed_timeline, name)
            )
        return skewed_df

    return timeline.by_crowding(df, add_by_block, add_sequentially)
