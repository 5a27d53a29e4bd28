"""Materialized table of clean transactions.

Every report starts by deduplicating silver, which requires a full shuffle. With this table, each
transaction is deduplicated only once and reports start with a plain scan.
"""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bankstrata.feeds import TRANSACTIONS
from bankstrata.functions.times import date_of, instant
from bankstrata.lake import Lake
from bankstrata.plans.increments import get_next_increment
from bankstrata.schemas import TIMESTAMP_TYPE
from bankstrata.sources.table import Table
from bankstrata.transactions import clean_transactions, with_event_time


@dataclass(frozen=True)
class CleanTransactions:
    """Valid transactions, deduplicated to the first loaded record, with a parsed `event_time`."""

    lake: Lake

    @property
    def table(self) -> Table:
        schema = StructType(list(TRANSACTIONS.silver)).add("event_time", TIMESTAMP_TYPE)
        return self.lake.dated_table("gold/clean_transactions", schema, "event_time")

    def refresh(self, before: datetime | None = None) -> None:
        """Add silver transactions loaded since the last refresh and, if given, prior to `before`."""
        table = self.table
        pending = get_next_increment(self.lake, table.notes(), before)
        if pending is not None:
            write = table.replace if pending.after is None else table.append
            write(pending.transactions, pending.position)

    def read(self) -> DataFrame:
        """Return all clean transactions, reading any that are not yet materialized from silver."""
        return self._with_pending(None)

    def between(self, start_date: date, end_date: date) -> DataFrame:
        """Return transactions in an inclusive event date range, using partition pruning."""
        transactions = self._with_pending(
            F.col("event_date").between(start_date, end_date)
        )
        return transactions.filter(date_of("event_time").between(start_date, end_date))

    def ingested_from(self, start: datetime) -> DataFrame:
        """Return transactions ingested at or after `start`, including late-arriving ones.

        Their event dates are collected from recent silver data and used for partition pruning.
        """
        recent_silver = with_event_time(
            self.lake.silver(TRANSACTIONS).ingested_from(start)
        )
        event_days = (
            recent_silver.select(F.unix_date(date_of("event_time")))
            .distinct()
            .collect()
        )
        transactions = self._with_pending(
            F.unix_date("event_date").isin([day for (day,) in event_days])
        )
        return transactions.filter(F.col("ingestion_time") >= instant(start))

    def _with_pending(self, partition_filter: Column | None) -> DataFrame:
        table = self.table
        if not table.exists():
            return clean_transactions(self.lake.silver(TRANSACTIONS).read())
        pending = get_next_increment(self.lake, table.notes())
        if pending is None:
            return table.read(partition_filter)
        if pending.after is None:
            return pending.transactions
        return table.read(partition_filter).unionByName(pending.transactions)
