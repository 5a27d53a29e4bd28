"""Deterministic deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return each key's first `n` rows by `order_by`, ranked in `rank_col`. Null keys are equal.

    Spark also applies a `row_number` limit before the shuffle, so each input partition shuffles at
    most `n` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each key's first row by `order_by`, which must break ties between distinct rows."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def earliest_per_key(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return each key's earliest row, breaking ties by the other columns ascending, nulls last."""
    tie_breakers = [name for name in df.columns if name not in (*keys, time_col)]
    return first_per_key(
        df, keys, [F.asc_nulls_last(name) for name in (time_col, *tie_breakers)]
    )
