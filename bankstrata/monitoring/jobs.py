"""Batch job monitoring reports: run history and backlog."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.control import DIMENSION_JOB, SUCCESS
from bankstrata.feeds import CUSTOMERS, FEEDS
from bankstrata.functions.times import date_of, instant, seconds_between, week_of
from bankstrata.lake import Lake
from bankstrata.operators.ranking import number_rows
from bankstrata.operators.timeline import Timeline, sum_measure

SUCCEEDED = f"status = '{SUCCESS}'"


def get_run_history(runs: DataFrame) -> DataFrame:
    """Rank all runs newest first, adding durations and deriving missing duplicate counts."""
    duplicates_sql = "coalesce(records_duplicates, records_read - records_rejected - records_written)"
    return (
        number_rows(runs, [F.desc("start_time"), "run_id"], "run_rank")
        .select(
            "run_id",
            "run_rank",
            "job_name",
            "status",
            "start_time",
            _run_duration_seconds().alias("duration_seconds"),
            "records_read",
            "records_written",
            "records_rejected",
            F.expr(duplicates_sql).alias("records_duplicates"),
            "error_message",
        )
        .orderBy("run_rank")
    )


def compute_weekly_health(runs: DataFrame) -> DataFrame:
    """Aggregate failures, empty runs, volume, reject rate and duration per job and week."""

    def sum_successful(column: str) -> Column:
        return F.expr(f"sum(if({SUCCEEDED}, {column}, 0))")

    records_read = sum_successful("records_read")
    return runs.groupBy("job_name", week_of("start_time").alias("week_start")).agg(
        F.count("*").alias("runs"),
        F.count_if(~F.expr(SUCCEEDED)).alias("failed_runs"),
        F.count_if(F.expr(f"{SUCCEEDED} AND records_read = 0")).alias("empty_runs"),
        records_read.alias("records_read"),
        sum_successful("records_written").alias("records_written"),
        F.try_divide(sum_successful("records_rejected"), records_read).alias(
            "reject_rate"
        ),
        F.avg(_run_duration_seconds()).alias("mean_seconds"),
        F.max(_run_duration_seconds()).alias("max_seconds"),
    )


def find_outages(runs: DataFrame) -> DataFrame:
    """Return each job's streaks of consecutive failed runs, with their recovery times.

    Runs are grouped by the number of preceding successes, which is the same for every failure in a
    streak and for the successful run that ends it.
    """
    succeeded = F.expr(SUCCEEDED)
    with_success_count = Timeline.by_time(["job_name"], "start_time", "run_id").running(
        runs, successes=sum_measure(succeeded.cast("long"))
    )
    return (
        with_success_count.groupBy(
            "job_name", F.col("successes") - succeeded.cast("long")
        )
        .agg(
            F.min(F.struct("start_time", "run_id", "error_message")).alias("first"),
            F.count_if(~succeeded).alias("failed_runs"),
            F.max(F.when(succeeded, F.col("end_time"))).alias("recovered_at"),
        )
        .filter("failed_runs > 0")
        .selectExpr(
            "first.run_id AS first_run_id",
            "job_name",
            "first.start_time AS started_at",
            "failed_runs",
            "first.error_message AS first_error",
            "recovered_at",
        )
    )


def get_job_status(watermarks: DataFrame, runs: DataFrame) -> DataFrame:
    """Join each job's watermark to its latest outcome, which only the run history records."""
    latest_run = F.max(F.struct("start_time", "run_id", "status", "error_message"))
    outcomes = runs.groupBy("job_name").agg(
        latest_run["status"].alias("last_status"),
        latest_run["start_time"].alias("last_started"),
        latest_run["error_message"].alias("last_error"),
        F.max(F.when(F.expr(SUCCEEDED), F.col("end_time"))).alias("last_succeeded"),
    )
    progress = watermarks.selectExpr(
        "job_name", "last_processed_timestamp AS watermark"
    )
    return progress.join(outcomes, "job_name", "full")


def compute_load_latency(silver: DataFrame) -> DataFrame:
    """Aggregate load count, row count and bronze-to-silver latency per load date."""
    latency = seconds_between(
        F.col("ingestion_time"), F.col("processed_timestamp")
    ).cast("double")
    return silver.groupBy(date_of("processed_timestamp").alias("load_date")).agg(
        F.count_distinct("processed_timestamp").alias("loads"),
        F.count("*").alias("row_count"),
        F.avg(latency).alias("mean_wait_seconds"),
        F.max(latency).alias("max_wait_seconds"),
    )


def backlog(lake: Lake) -> DataFrame:
    """Return the count and time range of each batch job's pending rows, reading only those rows."""
    inputs = [
        (feed.load_job, partial(lake.bronze, feed), "ingestion_time") for feed in FEEDS
    ]
    inputs.append(
        (DIMENSION_JOB, lake.silver(CUSTOMERS).loaded_after, "processed_timestamp")
    )
    reports = []
    for job_name, read, time_col in inputs:
        watermark = lake.control.progress(job_name).watermark
        pending_stats = read(after=watermark).agg(
            F.lit(job_name).alias("job_name"),
            instant(watermark).alias("watermark"),
            F.count("*").alias("waiting_rows"),
            F.min(time_col).alias("oldest_waiting"),
            F.max(time_col).alias("newest_waiting"),
        )
        reports.append(pending_stats)
    return reduce(DataFrame.union, reports)


def _run_duration_seconds() -> Column:
    return seconds_between(F.col("start_time"), F.col("end_time")).cast("double")
