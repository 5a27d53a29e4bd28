"""Monitoring queries that run against a lake or a snapshot."""

from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.feeds import FEEDS, TRANSACTIONS, Feed
from bankstrata.functions.times import date_of
from bankstrata.inputs import RUN_TIME, open_inputs
from bankstrata.monitoring import bronze, jobs, topics


def daily_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the read, rejected, duplicate and written rows for a daily silver load of each feed.

    A rising reject rate or duplicate count is the first sign of a problem with a producer.
    """
    inputs = open_inputs(spark, folder)
    return _union_feed_reports(
        lambda feed: bronze.compute_daily_load_counts(inputs.bronze(feed), feed)
    )


def arrival_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Report how late events arrived in bronze, per feed and day.

    This shows how long to wait for late-arriving data before finalizing a day's metrics.
    """
    inputs = open_inputs(spark, folder)
    return _union_feed_reports(
        lambda feed: bronze.compute_arrival_lateness(inputs.bronze(feed), feed)
    )


def feed_volume_checks(
    spark: SparkSession, folder: str, report_date: date | None = None
) -> DataFrame:
    """Compare each feed's daily row count with the same weekday in previous weeks.

    This detects producer outages and volume spikes even when every load succeeds. Every feed is
    reported up to `report_date`, which defaults to the latest ingestion date across both feeds.
    """
    inputs = open_inputs(spark, folder)
    if report_date is None:
        ingestion_times = _union_feed_reports(
            lambda feed: inputs.bronze(feed).select("ingestion_time")
        )
        report_date = ingestion_times.agg(F.max(date_of("ingestion_time"))).first()[0]
    return _union_feed_reports(
        lambda feed: bronze.check_daily_volume(inputs.bronze(feed), report_date)
    )


def bronze_retention(
    spark: SparkSession, folder: str, report_date: date = RUN_TIME.date()
) -> DataFrame:
    """Report bronze dates past the 30-day retention on `report_date`, and which are safe to delete.

    Expiring by age alone would lose the rows that a stalled load has yet to read. The report
    deletes nothing.
    """
    inputs = open_inputs(spark, folder)
    cutoff_date = report_date - bronze.RETENTION_PERIOD

    def build_report(feed: Feed) -> DataFrame:
        return bronze.evaluate_retention(
            inputs.bronze(feed), inputs.watermark(feed.load_job), cutoff_date
        )

    return _union_feed_reports(build_report)


def bronze_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls, distinct values, blanks and lengths for every event field in both feeds.

    This shows what a stricter rule would reject and how wide a warehouse column has to be.
    """
    inputs = open_inputs(spark, folder)
    return _union_feed_reports(
        lambda feed: bronze.profile_columns(inputs.bronze(feed), feed)
    )


def conflicting_transaction_replays(spark: SparkSession, folder: str) -> DataFrame:
    """Find transaction IDs that arrived with conflicting payloads.

    Deduplication keeps only the first record, which is wrong if a later one was a correction.
    """
    return bronze.find_conflicting_replays(
        open_inputs(spark, folder).bronze(TRANSACTIONS)
    )


def reconcile_bronze_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Find transactions that past loads lost or duplicated, or that no longer have a bronze source.

    Run counts can match even when rows are wrong, so this compares the two layers by ID.
    """
    inputs = open_inputs(spark, folder)
    watermark = inputs.watermark(TRANSACTIONS.load_job)
    return bronze.reconcile(
        inputs.bronze(TRANSACTIONS), inputs.silver(TRANSACTIONS), watermark
    )


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find the customers, accounts, merchants and devices that dominate raw traffic.

    These are the hot keys in every join and often indicate a misbehaving producer. Sketches find
    them in a single pass.
    """
    return bronze.find_heavy_hitters(open_inputs(spark, folder).bronze(TRANSACTIONS))


def topic_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find offset gaps that indicate lost messages in both topics.

    A lost message never reaches bronze and shows up only as a missing offset. Each gap is reported
    with the timestamps of the adjacent messages.
    """
    inputs = open_inputs(spark, folder)
    return _union_feed_reports(
        lambda feed: topics.find_offset_gaps(inputs.messages(feed))
    )


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the fields and types in both topics, and when unknown fields or wrong types appeared.

    Decoding drops unknown fields, so a renamed field would otherwise silently become null.
    """
    inputs = open_inputs(spark, folder)
    return _union_feed_reports(
        lambda feed: topics.detect_schema_drift(inputs.messages(feed), feed)
    )


def run_history_newest_first(spark: SparkSession, folder: str) -> DataFrame:
    """Return all logged runs, newest first.

    This is the starting point for incident triage. Duplicate counts missing from older logs are
    derived from the other counts.
    """
    return jobs.get_run_history(open_inputs(spark, folder).read("job_runs"))


def job_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report each batch job's weekly failures, volume and run duration.

    The weekly trend shows a job getting slower or less reliable before it breaks.
    """
    return jobs.compute_weekly_health(open_inputs(spark, folder).read("job_runs"))


def job_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Report each streak of consecutive failed runs and when it ended.

    Repeated failures from one outage collapse into one row with the first error and recovery time.
    """
    return jobs.find_outages(open_inputs(spark, folder).read("job_runs"))


def job_status(spark: SparkSession, folder: str) -> DataFrame:
    """Report each job's watermark and the outcome of its latest run.

    A watermark is only stored on success, so by itself it never shows that a job is failing.
    """
    inputs = open_inputs(spark, folder)
    return jobs.get_job_status(inputs.read("job_watermarks"), inputs.read("job_runs"))


def silver_load_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Report bronze-to-silver latency per feed and load date.

    This latency is how far reports lag behind, and is the metric for a freshness SLA.
    """
    inputs = open_inputs(spark, folder)
    return _union_feed_reports(
        lambda feed: jobs.compute_load_latency(inputs.silver(feed))
    )


def job_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Report each batch job's backlog of pending rows.

    A job that never starts logs no failure, but its backlog grows.
    """
    source_tables = ("bronze_transactions", "bronze_customers", "silver_customers")
    return jobs.backlog(
        open_inputs(spark, folder).lake(*source_tables, "job_watermarks")
    )


def _union_feed_reports(build_report: Callable[[Feed], DataFrame]) -> DataFrame:
    reports = (
        build_report(feed).select(F.lit(feed.name).alias("feed"), "*") for feed in FEEDS
    )
    return reduce(DataFrame.union, reports)
