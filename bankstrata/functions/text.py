"""String comparison and normalization for profile attributes, cities and risk ratings."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

RATINGS = ("LOW", "MEDIUM", "HIGH")
UNKNOWN_RATING = "UNKNOWN"


def null_to_empty(column: Column | str) -> Column:
    return F.coalesce(column, F.lit(""))


def differs(left: Column | str, right: Column | str) -> Column:
    """Check exact inequality, treating null as empty: producers use both for missing values."""
    return null_to_empty(left) != null_to_empty(right)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, preserving input order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def normalize_city(column: str) -> Column:
    """Trim and lowercase a city name, returning null if it is missing or blank."""
    return F.nullif(F.lower(F.trim(column)), F.lit(""))


def rating(column: str) -> Column:
    """Normalize a risk rating to one of `RATINGS`, falling back to `UNKNOWN_RATING`."""
    normalized = F.upper(F.trim(column))
    return F.when(normalized.isin(*RATINGS), normalized).otherwise(UNKNOWN_RATING)
