"""Exact arithmetic on monetary amounts, which are ingested as doubles.

Exact sums are independent of row order, so decisions based on them are deterministic. No decimal
type covers the range of a double, so an amount's minor units (hundredths) are split into
base-`BASE` digits, least significant first, and each digit is summed separately. Typical amounts
need only one digit.
"""

from collections.abc import Sequence
from math import ceil, frexp

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGIT_BITS = 56
BASE = 2**DIGIT_BITS

# A high-order value this large dominates all lower digits in a sum of up to 10**15 amounts.
SATURATION_LIMIT = 10**18


def get_max_amount(df: DataFrame) -> float:
    return df.agg(F.max("amount")).first()[0] or 0.0


def to_minor_unit_digits(column: str, max_amount: float) -> list[Column]:
    """Round a positive amount of at most `max_amount` to minor units and split it into digits."""
    amount = F.col(column)
    num_digits = max(1, ceil(frexp(max_amount)[1] / DIGIT_BITS))
    digits = [
        (amount / float(BASE**k) % float(BASE)).cast("long") * 100
        for k in range(num_digits)
    ]
    digits[0] += F.floor(amount % 1 * 100 + 0.5)
    return [digit.cast("decimal(28,0)") for digit in digits]


def is_positive(digits: Sequence[Column]) -> Column:
    """Check whether `digits` encode a positive number. They may be signed sums or differences."""
    value = digits[-1]
    for lower_digit in reversed(digits[:-1]):
        clamped = F.greatest(
            F.least(value, F.lit(SATURATION_LIMIT)), F.lit(-SATURATION_LIMIT)
        )
        value = clamped.cast("decimal(19,0)") * BASE + lower_digit
    return value > 0


def sort_key(digits: Sequence[Column]) -> Column:
    """Propagate carries through summed digits and return an array that sorts in numeric order."""

    def propagate_carry(acc: Column, digit: Column) -> Column:
        total = digit + acc[0]
        carry_and_digit = F.array(
            F.call_function("div", total, F.lit(BASE)), (total % BASE).cast("long")
        )
        return F.concat(carry_and_digit, F.slice(acc, 2, len(digits)))

    return F.aggregate(
        F.array(*digits), F.array(F.lit(0).cast("long")), propagate_carry
    )


def digits_to_amount(digits: Sequence[Column]) -> Column:
    """Convert minor-unit digits back to an amount of type double."""
    return sum(
        (digit / 100).cast("double") * float(BASE**k) for k, digit in enumerate(digits)
    )
