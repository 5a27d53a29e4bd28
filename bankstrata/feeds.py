"""Transaction and customer feeds. Ingestion, silver loads and monitoring are generic over `Feed`."""

from dataclasses import dataclass, replace

from pyspark.sql.types import StructType

from bankstrata import schemas
from bankstrata.operators.quality import ValidationRule, not_null_rules


@dataclass(frozen=True)
class Feed:
    """Configuration of an event feed: its schema, validation rules and deduplication key."""

    name: str
    topic: str
    load_job: str
    event: StructType
    time_field: str
    key: tuple[str, ...]
    rules: tuple[ValidationRule, ...]

    @property
    def bronze(self) -> StructType:
        return schemas.build_bronze_schema(self.event)

    @property
    def silver(self) -> StructType:
        return schemas.build_silver_schema(self.event)

    def with_rules(self, *extra_rules: ValidationRule) -> "Feed":
        """Return a copy of this feed with additional validation rules."""
        return replace(self, rules=(*self.rules, *extra_rules))


TRANSACTIONS = Feed(
    name="transactions",
    topic="banking_transactions",
    load_job="trans_bronze_to_silver",
    event=schemas.TRANSACTION_SCHEMA,
    time_field="event_timestamp",
    key=("transaction_id",),
    rules=(
        *not_null_rules("transaction_id", "customer_id", "account_id"),
        ValidationRule("amount_not_positive", "amount > 0"),
    ),
)

CUSTOMERS = Feed(
    name="customers",
    topic="customer_updates",
    load_job="cust_bronze_to_silver",
    event=schemas.CUSTOMER_UPDATE_SCHEMA,
    time_field="update_timestamp",
    key=("customer_id", "update_timestamp"),
    rules=not_null_rules("customer_id", "customer_name", "email"),
)

FEEDS = (TRANSACTIONS, CUSTOMERS)

# Spark orders NaN above infinity, so both pass `amount > 0` and both fail this rule.
FINITE_AMOUNT_RULE = ValidationRule(
    "amount_not_finite", "amount IS NULL OR amount < double('Infinity')"
)
