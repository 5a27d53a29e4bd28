"""Slowly changing dimension (SCD) Type 2: detecting changes, closing versions and opening new ones.

A version is a row with `effective_from`, `effective_to` (exclusive; null while open) and
`is_current`. Tracked attributes are strings and are compared exactly, except that null equals the
empty string.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.functions.text import (
    any_of,
    differs,
    concat_matching_names,
    null_to_empty,
)
from bankstrata.operators.joins import join_lookup
from bankstrata.operators.timeline import Timeline

NEW = "NEW"
CHANGED = "CHANGED"
UNCHANGED = "UNCHANGED"


@dataclass(frozen=True)
class Scd2Spec:
    """An SCD Type 2 dimension's business `key` and the attributes tracked for changes."""

    key: str
    tracked: Sequence[str]

    def timeline(self, time_col: str, *tie_breakers: str) -> Timeline:
        return Timeline.by_time([self.key], time_col, *tie_breakers)

    def current_of(self, dimension: DataFrame, updates: DataFrame) -> DataFrame:
        """Return the current versions of the keys in `updates`.

        Spark broadcasts these keys if there are few enough, which avoids shuffling the dimension.
        """
        return join_lookup(
            dimension.filter("is_current"), updates.select(self.key), [self.key], "semi"
        )

    def classify(self, updates: DataFrame, current: DataFrame) -> DataFrame:
        """Add `change_type` and `changed_columns` by comparing updates with the current versions.

        A corrupt dimension may have many current rows for a key, and an update is a change if it
        differs from any. Comparing with their min and max values detects this without join fan-out.
        """
        bounds = current.groupBy(self.key).agg(
            F.struct(
                *(F.min(null_to_empty(name)).alias(name) for name in self.tracked)
            ).alias("_low"),
            F.struct(
                *(F.max(null_to_empty(name)).alias(name) for name in self.tracked)
            ).alias("_high"),
        )
        is_new = F.col("_low").isNull()
        change_flags = {
            name: differs(name, f"_low.{name}") | differs(name, f"_high.{name}")
            for name in self.tracked
        }
        change_type = F.when(is_new, NEW).when(any_of(change_flags.values()), CHANGED)
        return join_lookup(updates, bounds, [self.key]).select(
            *updates.columns,
            change_type.otherwise(UNCHANGED).alias("change_type"),
            F.when(is_new, "")
            .otherwise(concat_matching_names(change_flags))
            .alias("changed_columns"),
        )

    def supersede(self, current: DataFrame, new_versions: DataFrame) -> DataFrame:
        """Append `new_versions` to `current`, closing the versions that they supersede."""
        start_times = new_versions.groupBy(self.key).agg(
            F.min("effective_from").alias("_closed_at")
        )
        existing_versions = join_lookup(current, start_times, [self.key]).withColumns(
            {
                "effective_to": F.coalesce("_closed_at", "effective_to"),
                "is_current": F.col("_closed_at").isNull(),
            }
        )
        return existing_versions.select(*current.columns).union(
            new_versions.select(*current.columns)
        )

    def differs_from_previous(self) -> Column:
        """Return whether any tracked attribute differs from `previous`; null if that is null."""
        has_changed = any_of(differs(name, f"previous.{name}") for name in self.tracked)
        return F.when(F.col("previous").isNotNull(), has_changed)

    def drop_repeats(self, df: DataFrame, timeline: Timeline) -> DataFrame:
        """Drop consecutive duplicates of the tracked attributes per key, keeping the first."""
        with_neighbours = timeline.neighbours(df, *self.tracked)
        starts_version = F.coalesce(self.differs_from_previous(), F.lit(True))
        return with_neighbours.filter(starts_version).select(*df.columns)


def chain(versions: DataFrame, timeline: Timeline) -> DataFrame:
    """Close each version at the start of its key's next version, and mark the latest as current."""
    return close_at_next_version(
        timeline.neighbours(versions, "effective_from").drop("previous")
    )


def close_at_next_version(versions: DataFrame) -> DataFrame:
    """Derive `effective_to` and `is_current` from the `next` version struct, then drop it."""
    return versions.withColumns(
        {
            "effective_to": F.col("next.effective_from"),
            "is_current": F.col("next").isNull(),
        }
    ).drop("next")
