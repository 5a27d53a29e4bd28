"""Trailing window aggregates in linear time, without processing each key in a single task.

Spark's sliding range frame recomputes the whole frame for every row, which is quadratic for a hot
key, and it does so in one task. This module splits time into fixed-size tiles instead. A row's
window then consists of

- the start of its own tile, up to the row,
- the end of the tile one window length earlier, and
- the full tiles in between.

Each row is copied and shifted forward by the window length, so the first two parts become running
aggregates within one tile. The third is the same problem over per-tile aggregates. Nothing is
subtracted, so one very large value cannot degrade the precision of later totals.
"""

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankstrata.functions.times import epoch_micros, floor_to_multiple, to_micros
from bankstrata.operators.joins import join_lookup
from bankstrata.operators.timeline import SLICE_DURATION, Measure, Timeline
from bankstrata.sources.scratch import materialize

# Hot keys are pre-aggregated per timestamp, so a tile of this size has at most a million rows.
DENSE_TILE_DURATION = timedelta(seconds=1)


def add_trailing_aggregates(
    df: DataFrame,
    timeline: Timeline,
    window_duration: timedelta,
    *,
    inclusive: bool = True,
    **measures: Measure,
) -> DataFrame:
    """Add each measure, aggregated per key over a trailing window of `window_duration`.

    The window includes its lower bound and ends at the row's timestamp. Rows at that timestamp are
    included only if `inclusive`. Keys and timestamps must not be null.
    """
    keys = timeline.keys
    window_micros = to_micros(window_duration)
    if window_micros <= 0:
        raise ValueError(f"The span must be positive, not {window_duration}")

    def aggregate_by_tile(
        input_df: DataFrame,
        tile_duration: timedelta,
        tile_measures: Mapping[str, Measure],
    ) -> DataFrame:
        tile_micros = math.gcd(window_micros, to_micros(tile_duration))
        timestamped_df = input_df.withColumn("_at", epoch_micros(timeline.time))
        result_df = _aggregate_boundary_tiles(
            timestamped_df, keys, window_micros, tile_micros, inclusive, tile_measures
        )
        if window_micros > tile_micros:
            full_tiles_df = _aggregate_full_tiles(
                timestamped_df, keys, window_micros, tile_micros, tile_measures
            )
            result_df = result_df.join(
                full_tiles_df, [*keys, "_tile"], "left"
            ).withColumns(
                {
                    name: measure.combine(F.col(name), F.col(f"_between_{name}"))
                    for name, measure in tile_measures.items()
                }
            )
        return result_df.select(*input_df.columns, *tile_measures)

    def aggregate_hot_keys(hot_df: DataFrame) -> DataFrame:
        group_keys = [*keys, timeline.time]
        partials_df = hot_df.groupBy(*group_keys).agg(
            F.struct(*_build_aggregate_exprs(measures)).alias("_parts")
        )
        partial_measures = {
            name: measure.of(f"_parts.{name}") for name, measure in measures.items()
        }
        totals_df = materialize(
            aggregate_by_tile(partials_df, DENSE_TILE_DURATION, partial_measures).drop(
                "_parts"
            )
        )
        return join_lookup(hot_df, totals_df, group_keys)

    return timeline.by_crowding(
        df,
        lambda regular_df: aggregate_by_tile(regular_df, SLICE_DURATION, measures),
        aggregate_hot_keys,
    )


def _aggregate_boundary_tiles(
    df: DataFrame,
    keys: Sequence[str],
    window_micros: int,
    tile_micros: int,
    inclusive: bool,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Aggregate each measure over the partial first and last tiles of each row's window."""
    row_struct = F.struct(*(name for name in df.columns if name not in keys))
    value_columns = (measure.value.alias(name) for name, measure in measures.items())
    values_df = df.select(*keys, *value_columns, row_struct.alias("_row"))
    exploded_df = values_df.withColumn("_echo", F.explode(F.lit([False, True])))
    is_shifted = F.col("_echo")
    position = F.col("_row._at") + F.when(is_shifted, window_micros).otherwise(0)
    tiled_df = exploded_df.withColumns(
        {
            "_position": position,
            "_tile": floor_to_multiple(position, tile_micros),
            "_row": F.when(~is_shifted, F.col("_row")),
        }
    )
    tile_window = Window.partitionBy(*keys, "_tile")
    suffix_window = tile_window.orderBy(F.desc("_position")).rangeBetween(
        Window.unboundedPreceding, 0
    )
    first_tile_aggs = {
        f"_first_{name}": measure.aggregate(F.when(is_shifted, F.col(name))).over(
            suffix_window
        )
        for name, measure in measures.items()
    }
    ascending_window = tile_window.orderBy("_position")
    prefix_window = ascending_window.rangeBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    combined_aggs = {
        name: measure.combine(
            measure.aggregate(name).over(prefix_window), F.col(f"_first_{name}")
        )
        for name, measure in measures.items()
    }
    return (
        tiled_df.withColumns(first_tile_aggs)
        .filter(~is_shifted)
        .withColumns(combined_aggs)
        .select(*keys, "_tile", "_row.*", *measures)
    )


def _aggregate_full_tiles(
    df: DataFrame,
    keys: Sequence[str],
    window_micros: int,
    tile_micros: int,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """For each key and tile, aggregate the earlier tiles fully covered by all its rows' windows."""
    tile_start = floor_to_multiple(F.col("_at"), tile_micros).alias("_at")
    tiles_df = df.groupBy(*keys, tile_start).agg(*_build_aggregate_exprs(measures))
    tile_measures = {
        f"_between_{name}": measure.of(name) for name, measure in measures.items()
    }
    lookback_micros = window_micros - tile_micros
    totals_df = _aggregate_boundary_tiles(
        tiles_df, keys, lookback_micros, lookback_micros, False, tile_measures
    )
    return totals_df.select(*keys, F.col("_at").alias("_tile"), *tile_measures)


def _build_aggregate_exprs(measures: Mapping[str, Measure]) -> list[Column]:
    return [
        measure.aggregate(measure.value).alias(name)
        for name, measure in measures.items()
    ]
