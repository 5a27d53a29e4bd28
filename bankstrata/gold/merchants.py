"""Incrementally refreshed gold table of daily merchant metrics."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.functions.times import date_of, instant, week_of
from bankstrata.lake import Lake
from bankstrata.plans.increments import get_next_increment
from bankstrata.sources.scratch import materialize, scratch_scope
from bankstrata.sources.table import CommitMetadata, Table

GRAIN = ("week_start", "event_date", "merchant")
METRICS_SCHEMA = """event_date date, merchant string, transactions bigint, customers bigint,
    total_amount double, last_refresh int, week_start date"""
VISITS_SCHEMA = """event_date date, merchant string, customer_id string, first_loaded timestamp_ntz,
    week_start date"""


@dataclass(frozen=True)
class MerchantMetrics:
    """Transaction count, distinct customers and total amount per event date and merchant.

    Distinct counts are not additive, so a second table tracks customer visits by merchant and
    date. Both tables are partitioned by week, and a refresh reads only the affected partitions.
    """

    lake: Lake

    @property
    def _figures(self) -> Table:
        return self.lake.table(
            "gold/merchant_days", METRICS_SCHEMA, ["week_start"], rebalance=True
        )

    @property
    def _visits(self) -> Table:
        return self.lake.table(
            "summaries/merchant_visits", VISITS_SCHEMA, ["week_start"], rebalance=True
        )

    def read(self) -> DataFrame:
        return self._figures.read().drop("week_start")

    def refresh(self, before: datetime | None = None) -> None:
        """Merge silver rows loaded since the last refresh and, if given, prior to `before`.

        The watermark is committed with the metrics, so a refresh is idempotent and safe to retry.
        """
        metrics_table = self._figures
        last_commit = metrics_table.notes()
        pending = get_next_increment(self.lake, last_commit, before)
        if pending is None:
            return
        metadata = {**pending.position, "refresh": last_commit.get("refresh", 0) + 1}
        with scratch_scope():
            new_visits = materialize(_aggregate_visits(pending.transactions))
            if pending.after is None:
                self._visits.replace(new_visits)
                metrics_table.replace(
                    _aggregate_metrics(
                        _visits_to_metrics(new_visits, metadata, F.lit(True))
                    ),
                    metadata,
                )
            else:
                self._merge(metrics_table, new_visits, pending.after, metadata)

    def _merge(
        self,
        metrics_table: Table,
        new_visits: DataFrame,
        watermark: datetime,
        metadata: CommitMetadata,
    ) -> None:
        affected_weeks = {
            week for (week,) in new_visits.select("week_start").distinct().collect()
        }
        partition_filter = F.col("week_start").isin(list(affected_weeks))
        # Exclude visits past the watermark: they were written by a refresh that never committed.
        is_committed = F.col("first_loaded") <= instant(watermark)
        committed_visits = self._visits.read().filter(partition_filter & is_committed)
        increments = (
            new_visits.unionByName(committed_visits, allowMissingColumns=True)
            .groupBy(*GRAIN, "customer_id")
            .agg(
                F.sum("transactions").alias("transactions"),
                F.sum("total_amount").alias("total_amount"),
                F.every(F.col("transactions").isNotNull()).alias("first_visit"),
            )
            .filter("transactions IS NOT NULL")
        )
        existing_metrics = metrics_table.read().filter(partition_filter)
        merged = _aggregate_metrics(
            _visits_to_metrics(increments, metadata, F.col("first_visit")).unionByName(
                existing_metrics
            )
        )
        self._visits.append(new_visits)
        metrics_table.replace_where(partition_filter, merged, metadata)


def _aggregate_visits(transactions: DataFrame) -> DataFrame:
    return transactions.groupBy(
        week_of("event_time").alias("week_start"),
        date_of("event_time").alias("event_date"),
        "merchant",
        "customer_id",
    ).agg(
        F.count("*").alias("transactions"),
        F.sum("amount").alias("total_amount"),
        F.min("processed_timestamp").alias("first_loaded"),
    )


def _visits_to_metrics(
    visits: DataFrame, metadata: CommitMetadata, is_first_visit: Column
) -> DataFrame:
    return visits.select(
        *GRAIN,
        "transactions",
        is_first_visit.cast("long").alias("customers"),
        "total_amount",
        F.lit(metadata["refresh"]).alias("last_refresh"),
    )


def _aggregate_metrics(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy(*GRAIN).agg(
        *(
            F.sum(name).alias(name)
            for name in ("transactions", "customers", "total_amount")
        ),
        F.max("last_refresh").alias("last_refresh"),
    )
