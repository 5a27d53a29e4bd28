"""Skew-tolerant equi-joins that avoid sending all rows of a hot key to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, allowing Spark to split hot keys.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle. A side that was just aggregated by the join keys needs no shuffle, so the hot key would
    stay in one task. Adding the key hash to the join keys forces a shuffle on both sides. Spark
    still broadcasts `lookup` when runtime statistics show it is small.
    """
    key_hash = F.xxhash64(*keys)
    left, right = (side.withColumn("_key_hash", key_hash) for side in (df, lookup))
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def exclude_known_keys(
    deduplicated: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a deduplicated table whose key does not occur in `existing`.

    The first key column must be non-null; the others use null-safe equality. The outer join is
    intentional: the optimizer would push an anti join below the deduplication, sending every
    duplicate of a hot key through the join.
    """
    first_key, *nullable_keys = keys
    existing_keys = existing.select(
        *(F.col(key).alias(f"_known_{key}") for key in keys)
    ).distinct()
    join_conditions = [
        f"{first_key} = _known_{first_key}",
        *(f"{key} <=> _known_{key}" for key in nullable_keys),
    ]
    joined = deduplicated.join(
        existing_keys, F.expr(" AND ".join(join_conditions)), "left"
    )
    return joined.filter(f"_known_{first_key} IS NULL").drop(*existing_keys.columns)
