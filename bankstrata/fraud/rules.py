"""Transaction-level fraud rules. The input is the output of `transactions.clean_transactions`."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.dimension.views import build_change_log, with_version_as_of
from bankstrata.functions import money
from bankstrata.functions.text import normalize_city
from bankstrata.operators.dedup import first_per_key
from bankstrata.operators.lookback import (
    TrailingCount,
    PreviousValue,
    add_lookback_features,
)
from bankstrata.operators.timeline import Timeline, join_as_of, row_count, sum_measure
from bankstrata.operators.trailing import add_trailing_aggregates
from bankstrata.sources.scratch import materialize

AMOUNT_LIMIT = 100_000
HISTORY_WINDOW = timedelta(days=30)
MIN_HISTORY_TRANSACTIONS = 5
BASELINE_MULTIPLIER = 5
VELOCITY_WINDOW = timedelta(minutes=10)
VELOCITY_LIMIT = 5
MIN_TRAVEL_TIME = timedelta(minutes=30)
TAKEOVER_WINDOW = timedelta(hours=72)

RULE_NAMES = ("high_value", "velocity", "city")
EVENT_KEY_COLUMNS = ("transaction_id", "customer_id", "event_time")
EVENT_ORDER = ("event_time", "transaction_id")


def build_customer_timeline() -> Timeline:
    """Return a timeline partitioned by customer and ordered by event time and transaction ID."""
    return Timeline.by_time(["customer_id"], *EVENT_ORDER)


def high_value(
    transactions: DataFrame,
    limit: float = AMOUNT_LIMIT,
    multiple: int = BASELINE_MULTIPLIER,
    span: timedelta = HISTORY_WINDOW,
) -> DataFrame:
    """Flag amounts above `limit` or above `multiple` times the customer's trailing mean.

    The mean covers the preceding `span`. The comparison against it uses exact arithmetic on
    amounts of any magnitude, rounded to two decimal places.
    """
    amounts = materialize(transactions.select(*EVENT_KEY_COLUMNS, "amount"))
    amount_digits = money.to_minor_unit_digits("amount", money.get_max_amount(amounts))
    digit_columns = {
        f"spent_{index}": digit for index, digit in enumerate(amount_digits)
    }
    history = add_trailing_aggregates(
        amounts,
        build_customer_timeline(),
        span,
        inclusive=False,
        earlier=row_count(),
        spent=sum_measure(F.col("amount")),
        **{name: sum_measure(digit) for name, digit in digit_columns.items()},
    )
    amount = F.col("amount")
    history_count = F.col("earlier")
    history_total = F.col("spent")
    exceeds_baseline = money.is_positive(
        [
            digit * history_count - F.col(name) * multiple
            for name, digit in digit_columns.items()
        ]
    )
    return history.select(
        *EVENT_KEY_COLUMNS,
        "amount",
        F.coalesce(history_count, F.lit(0)).alias("history_count"),
        (history_total / history_count).alias("history_mean"),
        (amount > limit).alias("over_limit"),
        ((history_count >= MIN_HISTORY_TRANSACTIONS) & exceeds_baseline)
        .eqNullSafe(True)
        .alias("over_usual"),
    ).filter("over_limit OR over_usual")


def velocity(
    transactions: DataFrame,
    limit: int = VELOCITY_LIMIT,
    span: timedelta = VELOCITY_WINDOW,
) -> DataFrame:
    """Flag transactions where the customer's count over the trailing `span` is at least `limit`."""
    with_counts = add_trailing_aggregates(
        transactions.select(*EVENT_KEY_COLUMNS, "amount"),
        build_customer_timeline(),
        span,
        span_count=row_count(),
        span_amount=sum_measure(F.col("amount")),
    )
    return with_counts.filter(F.col("span_count") >= limit).drop("amount")


def with_rolling_count(
    transactions: DataFrame, span: timedelta = VELOCITY_WINDOW
) -> DataFrame:
    """Add `span_count`, the customer's transaction count over the `span` ending at each row."""
    return add_lookback_features(
        transactions, build_customer_timeline(), span_count=TrailingCount(span)
    )


def city_changes(
    transactions: DataFrame, travel_time: timedelta = MIN_TRAVEL_TIME
) -> DataFrame:
    """Flag transactions in a different city from the customer's previous one within `travel_time`."""
    locations = transactions.select(*EVENT_KEY_COLUMNS, "city")
    with_previous = add_lookback_features(
        locations,
        build_customer_timeline(),
        previous=_previous_with_known_city(travel_time),
    )
    return with_previous.filter(_has_city_changed()).selectExpr(
        *EVENT_KEY_COLUMNS,
        "city",
        "previous.transaction_id AS previous_transaction_id",
        "previous.event_time AS previous_time",
        "previous.city AS previous_city",
    )


def with_rule_hits(transactions: DataFrame) -> DataFrame:
    """Return transactions with a boolean `<rule>_hit` for each of `RULE_NAMES`, using one shuffle."""
    features = add_lookback_features(
        transactions.select(*EVENT_KEY_COLUMNS, "amount", "city"),
        build_customer_timeline(),
        previous=_previous_with_known_city(MIN_TRAVEL_TIME),
        span_count=TrailingCount(VELOCITY_WINDOW),
    )
    return features.select(
        *EVENT_KEY_COLUMNS,
        "amount",
        (F.col("amount") > AMOUNT_LIMIT).alias("high_value_hit"),
        (F.col("span_count") >= VELOCITY_LIMIT).alias("velocity_hit"),
        _has_city_changed().alias("city_hit"),
    )


def flag_away_from_home(transactions: DataFrame, dimension: DataFrame) -> DataFrame:
    """Flag a customer's first transaction in each city other than their home city at event time."""
    normalized = transactions.select(
        *EVENT_KEY_COLUMNS, "amount", "city", normalize_city("city").alias("place")
    )
    first_per_city = first_per_key(
        normalized.filter("place IS NOT NULL"), ["customer_id", "place"], EVENT_ORDER
    )
    return (
        with_version_as_of(first_per_city, dimension, "event_time", "city")
        .filter(F.col("place") != normalize_city("version.city"))
        .selectExpr(*EVENT_KEY_COLUMNS, "amount", "city", "version.city AS home_city")
    )


def flag_new_device_after_contact_change(
    transactions: DataFrame, dimension: DataFrame, span: timedelta = TAKEOVER_WINDOW
) -> DataFrame:
    """Flag a customer's first use of a device if it is within `span` after a phone or email change.

    Account takeovers often start with a contact change that redirects confirmation messages.
    """
    device_transactions = transactions.filter("device_id != ''").select(
        "transaction_id", "customer_id", "device_id", "event_time", "amount"
    )
    first_per_device = first_per_key(
        device_transactions, ["customer_id", "device_id"], EVENT_ORDER
    )
    contact_changes = build_change_log(dimension, ["phone", "email"]).select(
        "customer_id", "changed_at"
    )
    matched = join_as_of(
        first_per_device,
        contact_changes,
        ["customer_id"],
        "event_time",
        since="changed_at",
    )
    return matched.filter(F.col("event_time") <= F.col("changed_at") + F.lit(span))


def _previous_with_known_city(span: timedelta) -> PreviousValue:
    """Return a lookback feature for the customer's previous transaction with a known city."""
    return PreviousValue(
        F.when(normalize_city("city").isNotNull(), F.struct(*EVENT_ORDER, "city")), span
    )


def _has_city_changed() -> Column:
    return (normalize_city("city") != normalize_city("previous.city")).eqNullSafe(True)
