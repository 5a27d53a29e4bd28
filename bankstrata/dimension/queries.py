"""Dimension queries: loads that run against a snapshot, and views over a lake or a snapshot."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from bankstrata.control import DIMENSION_JOB
from bankstrata.dimension import facts, history, integrity, load, views
from bankstrata.inputs import FIRST_REFRESH_TIME, RUN_TIME, Snapshot, open_inputs
from bankstrata.lake import Lake

PERIOD_START = date(2025, 7, 1)
PERIOD_END = date(2025, 12, 31)


def customers_silver_to_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each customer's latest pending update and return the full dimension.

    A profile change closes the current version and opens a new one, so historical facts keep their
    original profile.
    """
    lake = _create_lake_with_backlog(spark, folder)
    load.load_dimension(lake, RUN_TIME)
    return lake.dimension.read()


def dimension_load_without_stale_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Run a load that rejects stale updates and return the full dimension.

    Without this check, a late-arriving update overwrites newer data if it is the customer's only
    update in the batch.
    """
    lake = _create_lake_with_backlog(spark, folder)
    load.load_dimension(lake, RUN_TIME, skip_stale=True)
    return lake.dimension.read()


def dimension_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all pending silver loads in chronological order and return the full dimension.

    After downtime, a regular load would apply only the latest profile and lose intermediate ones.
    """
    lake = _create_lake_with_backlog(spark, folder)
    load.catch_up_dimension(lake)
    return lake.dimension.read()


def detect_customer_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify pending customers as new, changed or unchanged, and list the changed attributes.

    This is a dry run of the next load, to catch a bad bulk update before it reaches the dimension.
    """
    return load.preview_changes(_create_lake_with_backlog(spark, folder))


def infer_missing_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Insert and return placeholder rows for customers who have transactions but no profile.

    These inferred members prevent their facts from being dropped in joins with the dimension.
    """
    lake = Snapshot(spark, folder).lake("silver_transactions", "customer_dim")
    return facts.add_missing_customers(lake, RUN_TIME)


def transactions_with_customer_version(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh and return the transaction facts with their point-in-time customer versions.

    Reports join on the surrogate key. Unmatched transactions are retained, with the reason in
    `match_status`.
    """
    lake = open_inputs(spark, folder).lake("silver_transactions", "customer_dim")
    fact_table = facts.TransactionFacts(lake)
    fact_table.refresh()
    return fact_table.read()


def transaction_facts_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table, add missing customers, then refresh and return the table.

    The refresh adds new transactions and backfills surrogate keys for previously unmatched facts.
    """
    lake = Snapshot(spark, folder).lake(
        "silver_transactions", "customer_dim", "job_watermarks"
    )
    fact_table = facts.TransactionFacts(lake)
    fact_table.refresh(before=FIRST_REFRESH_TIME)
    facts.add_missing_customers(lake, RUN_TIME)
    fact_table.refresh()
    return fact_table.read()


def dimension_by_update_time(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the customer history versioned by update time.

    The dimension records when a change was loaded (system time); this table records when it took
    effect (valid time).
    """
    inputs = open_inputs(spark, folder)
    versions = history.build_history_by_update_time(inputs.read("silver_customers"))
    return inputs.lake().publish("customer_history", versions)


def stale_customer_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Return updates that were loaded after a newer update for the same customer.

    A dimension load does not check for stale updates by default, so these can revert a change.
    """
    return history.find_stale_updates(
        open_inputs(spark, folder).read("silver_customers")
    )


def dimension_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return all SCD Type 2 integrity violations in the dimension.

    In joins, overlaps duplicate facts and gaps drop them. An empty result means all checks passed.
    """
    return integrity.audit_dimension(_read_dimension(spark, folder))


def reconcile_silver_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers whose current version does not match their latest processed update.

    A structurally valid dimension can still hold wrong values, so this checks it against silver.
    """
    inputs = open_inputs(spark, folder)
    silver = inputs.read("silver_customers")
    dimension = inputs.read("customer_dim")
    return integrity.reconcile(silver, dimension, inputs.watermark(DIMENSION_JOB))


def dimension_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair and return the dimension table.

    Each customer ends up with contiguous, non-redundant versions, with the latest marked current.
    """
    lake = Snapshot(spark, folder).lake("customer_dim")
    integrity.repair_dimension(lake)
    return lake.dimension.read()


def dimension_current_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's current profile.

    Intended for consumers that do not need history. Returns one row per customer even if the
    dimension has integrity violations.
    """
    return views.build_current_view(_read_dimension(spark, folder))


def shared_contact_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return current emails and phone numbers shared by multiple customers.

    These may indicate duplicate customer records or someone intercepting others' confirmations.
    """
    return views.find_shared_contacts(_read_dimension(spark, folder))


def dimension_as_of(
    spark: SparkSession,
    folder: str,
    first: date = PERIOD_START,
    last: date = PERIOD_END,
) -> DataFrame:
    """Return the dimension as of each month end from `first` to `last`.

    This makes month-end reports reproducible using the profiles in effect at the time.
    """
    months = range(first.year * 12 + first.month, last.year * 12 + last.month + 1)
    month_end_cutoffs = [datetime(month // 12, month % 12 + 1, 1) for month in months]
    return views.as_of(_read_dimension(spark, folder), month_end_cutoffs)


def dimension_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per attribute change, with the old and new values.

    Provides an audit trail of what changed and when, without comparing entire versions.
    """
    return views.build_change_log(_read_dimension(spark, folder))


def risk_rating_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return risk rating transitions and how long the previous rating was held.

    This migration matrix shows whether ratings are stable and in which direction they drift.
    """
    return views.compute_rating_transitions(_read_dimension(spark, folder))


def daily_customers_by_risk(
    spark: SparkSession,
    folder: str,
    first: date = PERIOD_START,
    last: date = PERIOD_END,
) -> DataFrame:
    """Count customers per risk rating for each date from `first` to `last`.

    Used to chart the risk distribution over time, so every date includes all ratings, with missing
    counts filled with 0.
    """
    return views.count_daily_customers_by_rating(
        _read_dimension(spark, folder), first, last
    )


def _read_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return open_inputs(spark, folder).read("customer_dim")


def _create_lake_with_backlog(spark: SparkSession, folder: str) -> Lake:
    return Snapshot(spark, folder).lake(
        "silver_customers", "customer_dim", "job_watermarks"
    )
