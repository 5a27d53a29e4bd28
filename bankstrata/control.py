"""Control tables for batch job watermarks and the run audit log."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from bankstrata import schemas
from bankstrata.feeds import FEEDS
from bankstrata.functions.times import utc_now
from bankstrata.sources.literals import create_literal_df
from bankstrata.sources.scratch import scratch_scope
from bankstrata.sources.table import Table

logger = logging.getLogger(__name__)

SUCCESS = "SUCCESS"
FAILED = "FAILED"
DIMENSION_JOB = "cust_silver_to_wh"
BATCH_JOBS = (*(feed.load_job for feed in FEEDS), DIMENSION_JOB)
INITIAL_WATERMARK = datetime(1900, 1, 1)


@dataclass(frozen=True)
class JobWatermark:
    """A job's watermark (the latest timestamp processed) and when it was last updated."""

    watermark: datetime | None = None
    updated_at: datetime | None = None

    @property
    def token(self) -> str:
        """Version token that changes on every watermark write, even a reset to an earlier value."""
        return f"{self.watermark} stored {self.updated_at}"


@dataclass(frozen=True)
class Load:
    """Row counts for an incremental load; `through` is the latest timestamp read."""

    read: int = 0
    rejected: int = 0
    written: int = 0
    through: datetime | None = None

    @property
    def duplicates(self) -> int:
        return self.read - self.rejected - self.written

    def followed_by(self, next_load: "Load") -> "Load":
        return Load(
            self.read + next_load.read,
            self.rejected + next_load.rejected,
            self.written + next_load.written,
            next_load.through or self.through,
        )


@dataclass(frozen=True)
class JobRun:
    """One row of the audit log."""

    run_id: str
    job_name: str
    records_read: int
    records_written: int
    records_rejected: int
    records_duplicates: int
    start_time: datetime
    end_time: datetime
    status: str
    error_message: str | None


class ControlStore:
    """The watermark and run history tables under `path`, shared by all batch jobs of a lake.

    The watermark table is partitioned by job, so jobs can run concurrently.
    """

    def __init__(
        self, spark: SparkSession, path: str, starting_watermarks: str | None = None
    ):
        self.spark = spark
        self.path = path
        self.watermarks = Table(
            spark,
            f"{path}/watermarks",
            schemas.WATERMARK_SCHEMA,
            ["job_key"],
            derived={"job_key": "md5(job_name)"},
            starting_rows=starting_watermarks,
        )
        self.runs = Table(spark, f"{path}/runs", schemas.JOB_RUN_SCHEMA)

    def initialize(self, run_time: datetime) -> None:
        """Create both tables if absent and set an initial watermark for batch jobs without one."""
        existing_jobs = self.watermarks.read(_matches_jobs(*BATCH_JOBS)).select(
            "job_name"
        )
        missing_jobs = sorted(
            set(BATCH_JOBS) - {row.job_name for row in existing_jobs.collect()}
        )
        if missing_jobs:
            self._store_watermarks(missing_jobs, INITIAL_WATERMARK, run_time)
        self.watermarks.create()
        self.runs.create()

    def progress(self, job: str) -> JobWatermark:
        """Return a job's stored watermark. Read errors propagate rather than trigger a reload."""
        rows = self.watermarks.read(_matches_jobs(job)).collect()
        if not rows:
            return JobWatermark()
        return JobWatermark(rows[0].last_processed_timestamp, rows[0].updated_at)

    def set_watermark(self, job: str, watermark: datetime | None) -> None:
        """Upsert a job's watermark."""
        self._store_watermarks([job], watermark, utc_now())

    def run_job(self, job: str, load_fn: Callable[[JobWatermark], Load]) -> JobRun:
        """Run an incremental load, advance its watermark, and log its success or failure.

        The watermark is unchanged if the load reads no rows or fails. Failures are logged with
        zero counts and re-raised.
        """
        start_time = utc_now()
        try:
            with scratch_scope():
                result = load_fn(self.progress(job))
            if result.through is not None:
                self.set_watermark(job, result.through)
        except Exception as error:
            self._log(
                job, start_time, Load(), FAILED, str(error) or type(error).__name__
            )
            raise
        return self._log(job, start_time, result, SUCCESS, None)

    def _log(
        self,
        job: str,
        start_time: datetime,
        result: Load,
        status: str,
        error: str | None,
    ) -> JobRun:
        run = JobRun(
            run_id=str(uuid4()),
            job_name=job,
            records_read=result.read,
            records_written=result.written,
            records_rejected=result.rejected,
            records_duplicates=result.duplicates,
            start_time=start_time,
            end_time=utc_now(),
            status=status,
            error_message=error,
        )
        logger.log(logging.INFO if status == SUCCESS else logging.ERROR, "%s", run)
        self.runs.append(
            create_literal_df(self.spark, [asdict(run)], schemas.JOB_RUN_SCHEMA)
        )
        return run

    def _store_watermarks(
        self, jobs: list[str], watermark: datetime | None, updated_at: datetime
    ) -> None:
        state = {
            "last_processed_timestamp": watermark,
            "last_run_status": SUCCESS,
            "updated_at": updated_at,
        }
        records = ({"job_name": job, **state} for job in jobs)
        df = create_literal_df(self.spark, records, schemas.WATERMARK_SCHEMA)
        self.watermarks.replace_where(_matches_jobs(*jobs), df)


def _matches_jobs(*jobs: str) -> Column:
    return F.col("job_key").isin(*(F.md5(F.lit(job)) for job in jobs))
