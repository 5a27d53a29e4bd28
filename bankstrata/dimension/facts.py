"""The transaction fact table and inferred members for late-arriving customers."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.control import DIMENSION_JOB
from bankstrata.dimension.load import as_open_versions
from bankstrata.dimension.views import with_version_as_of
from bankstrata.functions.times import instant
from bankstrata.gold.clean import CleanTransactions
from bankstrata.lake import Lake
from bankstrata.operators.joins import exclude_known_keys
from bankstrata.operators.ranking import number_rows
from bankstrata.plans.increments import get_next_increment, get_rebuild_count
from bankstrata.schemas import PROFILE_ATTRIBUTES, DIMENSION_SCHEMA
from bankstrata.sources.table import EMPTY_METADATA, Table

FACT_SOURCE_COLUMNS = ("transaction_id", "customer_id", "event_time", "amount")
FACT_SCHEMA = """transaction_id string, customer_id string, event_time timestamp_ntz, amount double,
    customer_sk bigint, home_city string, profile_risk string, match_status string,
    settled boolean"""


@dataclass(frozen=True)
class TransactionFacts:
    """Transaction fact table, refreshed incrementally to avoid rejoining all historical facts.

    A dimension load only opens and closes versions after its watermark, so a fact is final
    (`settled`) once it matches a version and its event time is at or before that watermark. Every
    refresh rejoins the remaining facts, so a transaction loaded before its customer's profile
    still gets the correct surrogate key.
    """

    lake: Lake

    @property
    def table(self) -> Table:
        return self.lake.dated_table(
            "gold/transaction_facts", FACT_SCHEMA, "event_time", "settled"
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("settled")

    def between(self, start_date: date, end_date: date) -> DataFrame:
        """Read the facts in an inclusive event date range, using partition pruning."""
        return self.table.read(F.col("event_date").between(start_date, end_date)).drop(
            "settled"
        )

    def refresh(self, before: datetime | None = None) -> None:
        """Add transactions loaded into silver since the last refresh.

        If `before` is set, only rows loaded before that time are added. A silver rebuild or a
        dimension repair triggers a full refresh.
        """
        # Read the watermark first so it is never ahead of the dimension snapshot.
        watermark = self.lake.control.progress(DIMENSION_JOB).watermark
        table, dimension = self.table, self.lake.dimension
        repair_count = get_rebuild_count(dimension)
        position = (
            table.notes()
            if table.notes().get("repairs") == repair_count
            else EMPTY_METADATA
        )
        increment = get_next_increment(self.lake, position, before)

        needs_refresh = ~F.col("settled")
        provisional_facts = table.read(needs_refresh).select(*FACT_SOURCE_COLUMNS)
        if increment is None:
            transactions = provisional_facts
        elif increment.after is None:
            transactions = increment.transactions
            needs_refresh = F.lit(True)
        else:
            transactions = provisional_facts.union(
                increment.transactions.select(*FACT_SOURCE_COLUMNS)
            )

        is_final = F.col("customer_sk").isNotNull() & (
            F.col("event_time") <= instant(watermark)
        )
        facts = transaction_facts(transactions, dimension.read())
        metadata = {
            **(increment.position if increment else position),
            "repairs": repair_count,
        }
        table.replace_where(
            needs_refresh,
            facts.withColumn("settled", is_final.eqNullSafe(True)),
            metadata,
        )


def transaction_facts(transactions: DataFrame, dimension: DataFrame) -> DataFrame:
    """Join each transaction to the customer version effective at its event time.

    Unmatched transactions are retained, with the reason in `match_status`.
    """
    facts = transactions.select(*FACT_SOURCE_COLUMNS)
    match_status = (
        F.when(F.col("version").isNotNull(), "matched")
        .when(F.col("has_history"), "no_version")
        .otherwise("unknown_customer")
    )
    return with_version_as_of(
        facts, dimension, "event_time", "city", "risk_rating"
    ).select(
        *facts.columns,
        "version.customer_sk",
        F.col("version.city").alias("home_city"),
        F.col("version.risk_rating").alias("profile_risk"),
        match_status.alias("match_status"),
    )


def add_missing_customers(lake: Lake, run_time: datetime) -> DataFrame:
    """Insert and return placeholder versions for customers with transactions but no dimension row.

    Each has null attributes and is effective from the customer's first transaction until their
    first real profile closes it.
    """
    transactions = CleanTransactions(lake).read()
    customers = transactions.groupBy("customer_id").agg(
        F.min("event_time").alias("first_seen")
    )
    missing_customers = exclude_known_keys(
        customers, lake.dimension.read(), ["customer_id"]
    )
    keyed_customers = number_rows(
        missing_customers, ["customer_id"], "customer_sk", lake.dimension.next_key()
    )
    null_profiles = keyed_customers.withColumns(
        dict.fromkeys(PROFILE_ATTRIBUTES, F.lit(None).cast("string"))
    )
    placeholders = as_open_versions(
        null_profiles, F.col("first_seen"), run_time
    ).select(*DIMENSION_SCHEMA.names)
    lake.dimension.append(placeholders)
    return placeholders
