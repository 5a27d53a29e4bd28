"""Deduplicate and filter transactions for reports and fraud rules."""

from pyspark.sql import DataFrame

from bankstrata.functions.times import parse_timestamp
from bankstrata.operators.dedup import first_per_key

# NaN is ordered above infinity, so the upper bound excludes both.
USABLE_TRANSACTION_FILTER = (
    "amount > 0 AND amount < double('Infinity') AND event_time IS NOT NULL"
)


def with_event_time(transactions: DataFrame) -> DataFrame:
    return transactions.withColumn("event_time", parse_timestamp("event_timestamp"))


def clean_transactions(silver_df: DataFrame) -> DataFrame:
    """Add `event_time` and keep each transaction's first loaded row if amount and time are usable.

    Later duplicates are always dropped, even when the first row is unusable.
    """
    timestamped_df = with_event_time(silver_df)
    return first_per_key(
        timestamped_df, ["transaction_id"], ["processed_timestamp"]
    ).filter(USABLE_TRANSACTION_FILTER)
