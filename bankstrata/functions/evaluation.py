"""Helpers to prevent Spark from re-evaluating expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expression: Column) -> Column:
    """Wrap an expression so it is evaluated once per row. Use at most once per `select`.

    The optimizer inlines a regular column's expression into every downstream filter on it, which
    multiplies the cost of parsing. A generator acts as an optimization barrier.
    """
    return F.explode(F.array(expression))
