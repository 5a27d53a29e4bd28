"""Point-in-time joins against an SCD type 2 dimension.

A version is valid from `effective_from` (inclusive) to `effective_to` (exclusive, null if
open-ended). Where versions overlap, the highest surrogate key takes precedence. This module avoids
a range join, which would compare every fact of a key with every version of that key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.operators.joins import join_lookup
from bankstrata.operators.ranking import number_rows
from bankstrata.operators.timeline import join_as_of
from bankstrata.sources.scratch import materialize

SHORT_HISTORY_THRESHOLD = 64


def is_valid_at(time: Column, start: Column, end: Column) -> Column:
    return (start <= time) & (end.isNull() | (time < end))


def join_dimension_version(
    facts_df: DataFrame,
    dimension_df: DataFrame,
    key: str,
    time_column: str,
    surrogate_key: str,
    columns: Sequence[str],
    short_history_threshold: int = SHORT_HISTORY_THRESHOLD,
) -> DataFrame:
    """Add `has_history` and the `version` struct valid at `time_column` to each fact.

    `version` contains the surrogate key and `columns`, and is null if no version is valid.
    `has_history` is true if the key exists in the dimension. Each fact is returned exactly once.

    Keys with at most `short_history_threshold` versions have them collected into a small array and
    need a single join. Longer histories use an as-of join instead, which has no size limit.
    """
    version = F.struct(surrogate_key, *columns).alias("version")
    versions_df = dimension_df.select(key, version, "effective_from", "effective_to")
    long_history_keys_df = (
        versions_df.groupBy(key)
        .count()
        .filter(F.col("count") > short_history_threshold)
        .select(key)
    )
    if long_history_keys_df.isEmpty():
        return _join_short_histories(facts_df, versions_df, key, time_column)

    long_history_keys_df = materialize(long_history_keys_df)
    short_facts_df, short_versions_df = (
        join_lookup(df, long_history_keys_df, [key], "left_anti")
        for df in (facts_df, versions_df)
    )
    long_facts_df, long_versions_df = (
        join_lookup(df, long_history_keys_df, [key], "left_semi")
        for df in (facts_df, versions_df)
    )
    matched_df = join_as_of(
        long_facts_df,
        _resolve_effective_versions(long_versions_df, key),
        [key],
        time_column,
        "_since",
    )
    return _join_short_histories(
        short_facts_df, short_versions_df, key, time_column
    ).unionByName(matched_df.drop("_since").withColumn("has_history", F.lit(True)))


def _join_short_histories(
    facts_df: DataFrame, versions_df: DataFrame, key: str, time_column: str
) -> DataFrame:
    histories_df = versions_df.groupBy(key).agg(
        F.collect_list(F.struct("version", "effective_from", "effective_to")).alias(
            "_history"
        )
    )
    valid_versions = F.filter(
        "_history",
        lambda row: is_valid_at(
            F.col(time_column), row["effective_from"], row["effective_to"]
        ),
    )
    return join_lookup(facts_df, histories_df, [key]).select(
        *facts_df.columns,
        F.array_max(valid_versions)["version"].alias("version"),
        F.col("_history").isNotNull().alias("has_history"),
    )


def _resolve_effective_versions(versions_df: DataFrame, key: str) -> DataFrame:
    """Return the `version` in effect from each timestamp `_since` where a version starts or ends.

    All boundaries are numbered in time order, so each version covers a range of positions. The
    range is split into aligned blocks of 1, 2, 4, ... positions, at most two of each size, and each
    position looks up the one block of each size that contains it. This produces O(n log n) rows
    even if all n versions overlap, and about n if none do.
    """
    boundaries_df = versions_df.filter(
        "effective_to IS NULL OR effective_from < effective_to"
    ).select(
        key,
        "version",
        F.explode(F.array("effective_from", "effective_to")).alias("_since"),
    )
    numbered_df = number_rows(
        boundaries_df, [key, F.asc_nulls_last("_since"), "version"], "position"
    )
    ranges_df = numbered_df.groupBy(key, "version").agg(
        F.min("position").alias("start"), F.max("position").alias("stop")
    )
    max_range_length = (
        ranges_df.agg(F.max(F.col("stop") - F.col("start"))).first()[0] or 1
    )
    block_sizes = F.explode(
        F.lit([2**level for level in range(max_range_length.bit_length())])
    ).alias("size")
    blocks_df = (
        ranges_df.select("*", block_sizes)
        .selectExpr(
            "*", "(start + size - 1) div size AS first", "stop div size - 1 AS last"
        )
        .filter("first <= last")
        .select("version", "size", F.explode(F.array("first", "last")).alias("block"))
        .groupBy("size", "block")
        .agg(F.max("version").alias("version"))
    )
    change_points_df = (
        numbered_df.filter("_since IS NOT NULL")
        .groupBy(key, "_since")
        .agg(F.max("position").alias("position"))
        .select("*", block_sizes)
        .withColumn("block", F.expr("position div size"))
    )
    matched_df = join_lookup(change_points_df, blocks_df, ["size", "block"])
    return matched_df.groupBy(key, "_since").agg(F.max("version").alias("version"))
