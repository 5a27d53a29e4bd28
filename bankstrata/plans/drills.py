"""Recovery drills: fail a load at critical points, restart it and report what readers saw.

The drills run against a copy of a lake on its real storage and show that a restart neither loses
nor duplicates rows. Every attempt reopens the lake, so it starts from persisted state only.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from dataclasses import fields
from datetime import datetime, timedelta
from typing import NoReturn

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.control import DIMENSION_JOB, ControlStore, Load, JobWatermark, JobRun
from bankstrata.dimension.load import load_dimension
from bankstrata.feeds import TRANSACTIONS, Feed
from bankstrata.lake import Lake
from bankstrata.plans.silver import load_silver
from bankstrata.plans.upkeep import compact_silver, rebuild_silver
from bankstrata.sources.files import Folder
from bankstrata.sources.literals import create_literal_df
from bankstrata.sources.table import Table

SILVER_REPORT_SCHEMA = """attempt int, status string, records_read bigint, records_written bigint,
    error_message string, watermark_after timestamp_ntz, silver_rows bigint"""
DIMENSION_REPORT_SCHEMA = """attempt int, status string, dimension_rows bigint, current_rows bigint,
    watermark_after timestamp_ntz"""
FOLDER_REPORT_SCHEMA = "stage string, row_count bigint, transaction_ids bigint"


class InjectedFailure(RuntimeError):
    """A failure raised deliberately by a recovery drill."""


class _FailingJobControl(ControlStore):
    def run_job(self, job_name: str, load: Callable[[JobWatermark], Load]) -> JobRun:
        def load_and_crash(progress: JobWatermark) -> Load:
            load(progress)
            raise InjectedFailure("Stopped after writing, before the watermark moved")

        return super().run_job(job_name, load_and_crash)


def crash_before_watermark(lake: Lake) -> None:
    """Make a load fail after publishing its rows but before advancing the watermark."""
    control = lake.control
    lake.control = _FailingJobControl(
        lake.spark, control.path, control.watermarks.starting_rows
    )


def crash_before_publishing(lake: Lake) -> None:
    """Make a load fail between writing and publishing its files, or at the end if it is empty."""

    def make_failing_table(table: Table) -> Table:
        class FailingTable(type(table)):
            def _publish(self, *_) -> NoReturn:
                raise InjectedFailure(
                    "Stopped after writing files, before they were published"
                )

        return FailingTable(*(getattr(table, field.name) for field in fields(table)))

    crash_before_watermark(lake)
    lake.dimension = make_failing_table(lake.dimension)
    lake.silver_tables = {
        name: make_failing_table(table) for name, table in lake.silver_tables.items()
    }


def undisturbed(lake: Lake) -> None:
    """Inject no failure, so the attempt runs to completion."""


def run_silver_restart_drill(lake: Lake, feed: Feed, run_time: datetime) -> DataFrame:
    """Crash a silver load before its watermark advances, restart it, then run it once more."""
    attempts = _run_attempts(
        lake,
        feed.load_job,
        [crash_before_watermark, undisturbed, undisturbed],
        run=lambda reopened_lake: load_silver(reopened_lake, feed, run_time),
        count=lambda: lake.silver(feed).read().agg(F.count("*").alias("silver_rows")),
    )
    return create_literal_df(lake.spark, attempts, SILVER_REPORT_SCHEMA)


def run_dimension_restart_drill(lake: Lake, run_time: datetime) -> DataFrame:
    """Crash a dimension load during its merge, then after its merge, then let it finish."""
    attempts = _run_attempts(
        lake,
        DIMENSION_JOB,
        [crash_before_publishing, crash_before_watermark, undisturbed],
        run=lambda reopened_lake: load_dimension(reopened_lake, run_time),
        count=lambda: lake.dimension.read().agg(
            F.count("*").alias("dimension_rows"),
            F.count_if("is_current").alias("current_rows"),
        ),
    )
    return create_literal_df(lake.spark, attempts, DIMENSION_REPORT_SCHEMA)


def run_external_reader_drill(lake: Lake, run_time: datetime) -> DataFrame:
    """Report an external reader's silver counts after a crash, retry, compaction and rebuild.

    The jobs start at `run_time`, or just after silver's last load if that is later.
    """
    silver = lake.silver(TRANSACTIONS)
    one_second = timedelta(seconds=1)
    last_load_time = (
        silver.read().agg(F.max("processed_timestamp")).first()[0] or datetime.min
    )
    start_time = max(run_time, last_load_time + one_second)

    def load(reopened_lake: Lake) -> JobRun:
        return load_silver(reopened_lake, TRANSACTIONS, start_time)

    def rebuild(reopened_lake: Lake) -> list[str]:
        return rebuild_silver(reopened_lake, TRANSACTIONS, start_time + one_second)

    report = []
    for stage, inject_fault, run in (
        ("crashed", crash_before_publishing, load),
        ("loaded", undisturbed, load),
        (
            "compacted",
            undisturbed,
            lambda reopened_lake: compact_silver(reopened_lake, TRANSACTIONS),
        ),
        ("rebuilt", undisturbed, rebuild),
    ):
        _run_attempt(lake, inject_fault, run)
        report.append({"stage": stage, **_read_raw_parquet_counts(lake, silver.path)})
    return create_literal_df(lake.spark, report, FOLDER_REPORT_SCHEMA)


def _read_raw_parquet_counts(lake: Lake, path: str) -> dict:
    if not Folder(lake.spark, path).glob("*=*/*=*/*=*"):
        return {"row_count": 0, "transaction_ids": 0}
    count_exprs = (
        "count(*) AS row_count",
        "count(DISTINCT transaction_id) AS transaction_ids",
    )
    return lake.spark.read.parquet(path).selectExpr(*count_exprs).first().asDict()


def _run_attempt(
    lake: Lake, inject_fault: Callable[[Lake], None], run: Callable[[Lake], object]
) -> None:
    reopened_lake = Lake(lake.spark, lake.base_path, lake.starting_rows)
    inject_fault(reopened_lake)
    with suppress(InjectedFailure):
        run(reopened_lake)


def _run_attempts(
    lake: Lake,
    job_name: str,
    fault_injectors: Sequence[Callable[[Lake], None]],
    run: Callable[[Lake], object],
    count: Callable[[], DataFrame],
) -> Iterator[dict]:
    """Run one attempt per fault injector and yield its run log entry, watermark and table counts.

    The counts are omitted when a write is committed but its watermark has not yet advanced.
    """
    for attempt, inject_fault in enumerate(fault_injectors, start=1):
        _run_attempt(lake, inject_fault, run)
        runs_df = lake.control.runs.read().filter(F.col("job_name") == job_name)
        report = runs_df.orderBy(F.desc("end_time")).first().asDict()
        report.update(
            attempt=attempt, watermark_after=lake.control.progress(job_name).watermark
        )
        if inject_fault is not crash_before_watermark:
            report.update(count().first().asDict())
        yield report
