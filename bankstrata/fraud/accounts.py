"""Account-level payment pattern rules, applied to the output of `transactions.clean_transactions`."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankstrata.fraud.rules import AMOUNT_LIMIT, EVENT_ORDER
from bankstrata.functions import money
from bankstrata.functions.times import date_of
from bankstrata.operators.lookback import PreviousValue, add_lookback_features
from bankstrata.operators.timeline import Timeline, max_measure, row_count, sum_measure
from bankstrata.operators.trailing import add_trailing_aggregates

SPLIT_PAYMENT_WINDOW = timedelta(hours=24)
RETRY_WINDOW = timedelta(minutes=10)
DORMANT_DAYS = 30

# A larger gap between event time and ingestion time indicates an unset clock (e.g. 1970 timestamps).
MAX_CLOCK_SKEW = timedelta(days=365)

PAYMENT_COLUMNS = ("transaction_id", "account_id", "event_time", "amount")


def split_payments(
    transactions: DataFrame,
    limit: int = AMOUNT_LIMIT,
    span: timedelta = SPLIT_PAYMENT_WINDOW,
) -> DataFrame:
    """Return payments of at most `limit` whose rolling total per account over `span` exceeds it.

    Splitting a payment (structuring) is a common way to evade a per-transaction limit. There is no
    minimum amount, so sort by `largest_part` to rank accounts with many small payments last.
    """
    within_limit = transactions.filter(F.col("amount") <= limit).select(
        *PAYMENT_COLUMNS
    )
    (minor_units,) = money.to_minor_unit_digits("amount", limit)
    rolling_totals = add_trailing_aggregates(
        within_limit,
        Timeline.by_time(["account_id"], *EVENT_ORDER),
        span,
        parts=row_count(),
        spent=sum_measure(minor_units),
        largest_part=max_measure(F.col("amount")),
    )
    return rolling_totals.filter(F.col("spent") > 100 * limit).select(
        *PAYMENT_COLUMNS,
        "parts",
        money.digits_to_amount([F.col("spent")]).alias("parts_amount"),
        "largest_part",
    )


def repeated_charges(
    transactions: DataFrame, span: timedelta = RETRY_WINDOW
) -> DataFrame:
    """Return charges matching a previous charge's account, merchant and amount within `span`.

    Deduplication misses retries sent with a new transaction ID, so the customer is charged twice.
    """
    charges = transactions.filter("merchant != ''").select(*PAYMENT_COLUMNS, "merchant")
    timeline = Timeline.by_time(["account_id", "merchant", "amount"], *EVENT_ORDER)
    return (
        add_lookback_features(
            charges, timeline, previous=PreviousValue(F.struct(*EVENT_ORDER), span)
        )
        .filter("previous IS NOT NULL")
        .selectExpr(
            *charges.columns,
            "previous.transaction_id AS previous_transaction_id",
            "previous.event_time AS previous_time",
        )
    )


def find_reactivations(
    transactions: DataFrame, dormant_days: int = DORMANT_DAYS
) -> DataFrame:
    """Return the dates on which an account was used after at least `dormant_days` inactive days.

    Dormant accounts are rarely monitored, so they are common targets for takeovers and money mules.
    Transactions whose clock skew exceeds `MAX_CLOCK_SKEW` fall back to their ingestion date.
    """
    has_clock_skew = F.abs(F.col("event_time") - F.col("ingestion_time")) > F.lit(
        MAX_CLOCK_SKEW
    )
    activity_date = F.when(has_clock_skew, date_of("ingestion_time")).otherwise(
        date_of("event_time")
    )
    daily_activity = transactions.groupBy(
        "account_id", activity_date.alias("event_date")
    ).agg(F.count("*").alias("transactions"), F.sum("amount").alias("total_amount"))
    # Each window partition has one row per date, even for high-volume accounts.
    previous_date = F.lag("event_date").over(
        Window.partitionBy("account_id").orderBy("event_date")
    )
    return (
        daily_activity.withColumn("last_used", previous_date)
        .withColumn("dormant_days", F.datediff("event_date", "last_used") - 1)
        .filter(F.col("dormant_days") >= dormant_days)
    )
