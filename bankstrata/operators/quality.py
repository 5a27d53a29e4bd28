"""Declarative validation: every row is either valid or rejected with all its failure reasons."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.functions.text import concat_matching_names


@dataclass(frozen=True)
class ValidationRule:
    """A SQL condition that valid rows satisfy, and the rejection reason if it is false or null."""

    reason: str
    condition: str


def not_null_rules(*columns: str) -> tuple[ValidationRule, ...]:
    return tuple(
        ValidationRule(f"{column}_null", f"{column} IS NOT NULL") for column in columns
    )


def max_length_rules(**max_lengths: int) -> tuple[ValidationRule, ...]:
    """Build rules that limit each column's length in code points. Nulls always pass."""
    return tuple(
        ValidationRule(
            f"{column}_too_wide",
            f"{column} IS NULL OR length({column}) <= {max_length}",
        )
        for column, max_length in max_lengths.items()
    )


def passes_rules(rules: Sequence[ValidationRule]) -> Column:
    """Return a predicate for valid rows, as a plain conjunction to allow Parquet pushdown."""
    return F.expr(" AND ".join(f"({rule.condition})" for rule in rules))


def rejected(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Return the invalid rows, with `reasons` listing every failed rule in order."""
    violations = {
        rule.reason: F.expr(f"({rule.condition}) IS NOT TRUE") for rule in rules
    }
    return df.filter(~passes_rules(rules).eqNullSafe(True)).withColumn(
        "reasons", concat_matching_names(violations)
    )
