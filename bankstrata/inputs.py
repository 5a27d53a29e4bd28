"""Read a query's input tables by name from a lake or a lake snapshot.

Each package has a `queries` module whose functions take a session and a folder. A snapshot is a
read-only folder of `<table>.parquet` exports. Jobs run on a scratch lake seeded from the snapshot,
so they can be tested against production data without modifying it. Reports also accept the base
path of a lake, in which case they write their gold tables to that lake.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bankstrata import schemas
from bankstrata.feeds import CUSTOMERS, TRANSACTIONS, Feed
from bankstrata.gold.clean import CleanTransactions
from bankstrata.lake import Lake
from bankstrata.sources.scratch import create_scratch_folder
from bankstrata.sources.table import Table
from bankstrata.sources.topics import FolderTopic
from bankstrata.transactions import clean_transactions

# Processing timestamp written by jobs on a snapshot, fixed to keep results reproducible.
RUN_TIME = datetime(2026, 2, 23)

# The initial build of an incremental table uses the snapshot's silver loads before this cutoff.
FIRST_REFRESH_TIME = datetime(2025, 12, 1, 15)

SCHEMAS = {
    "transaction_messages": schemas.MESSAGE_SCHEMA,
    "customer_messages": schemas.MESSAGE_SCHEMA,
    "bronze_transactions": TRANSACTIONS.bronze,
    "bronze_customers": CUSTOMERS.bronze,
    "silver_transactions": TRANSACTIONS.silver,
    "silver_customers": CUSTOMERS.silver,
    "customer_dim": schemas.DIMENSION_SCHEMA,
    "fraud_labels": schemas.FRAUD_LABEL_SCHEMA,
    "job_watermarks": schemas.WATERMARK_SCHEMA,
    "job_runs": schemas.JOB_RUN_SCHEMA,
}
MESSAGE_TABLES = {
    TRANSACTIONS.name: "transaction_messages",
    CUSTOMERS.name: "customer_messages",
}


@dataclass(frozen=True)
class Inputs(ABC):
    """Interface for accessing a report's input tables in a folder."""

    spark: SparkSession
    folder: str

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read a silver, dimension, label or control table."""

    @abstractmethod
    def bronze(self, feed: Feed) -> DataFrame:
        """Read all of a feed's bronze rows."""

    @abstractmethod
    def topic(self, feed: Feed) -> FolderTopic:
        """Return the archive of a feed's raw messages."""

    @abstractmethod
    def lake(self, *tables: str) -> Lake:
        """Return a writable lake containing at least the named tables."""

    def messages(self, feed: Feed) -> DataFrame:
        return self.topic(feed).read(self.spark)

    def silver(self, feed: Feed) -> DataFrame:
        return self.read(f"silver_{feed.name}")

    def transactions(self) -> DataFrame:
        return clean_transactions(self.silver(TRANSACTIONS))

    def watermark(self, job: str) -> datetime | None:
        return self.lake("job_watermarks").control.progress(job).watermark


class Snapshot(Inputs):
    """A read-only folder of `<table>.parquet` files or folders."""

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self._path(table))

    def bronze(self, feed: Feed) -> DataFrame:
        return self.read(f"bronze_{feed.name}")

    def topic(self, feed: Feed) -> FolderTopic:
        return FolderTopic(self._path(MESSAGE_TABLES[feed.name]))

    def lake(self, *tables: str) -> Lake:
        """Create a scratch lake seeded with only the named tables, without copying their data."""
        seed_paths = {name: self._path(name) for name in tables}
        return Lake(
            self.spark, create_scratch_folder(self.spark, "lake").path, seed_paths
        )

    def _path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"


class LakeInputs(Inputs):
    """Inputs backed by the lake whose base path is `folder`."""

    def read(self, table: str) -> DataFrame:
        return _get_lake_tables(self.lake())[table].read()

    def bronze(self, feed: Feed) -> DataFrame:
        return self.lake().bronze(feed)

    def topic(self, feed: Feed) -> FolderTopic:
        return FolderTopic(self.lake().topic_archive(feed))

    def lake(self, *tables: str) -> Lake:
        return Lake(self.spark, self.folder)

    def transactions(self) -> DataFrame:
        return CleanTransactions(self.lake()).read()


def open_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Open `folder` as a lake if it has control tables, otherwise as a snapshot."""
    is_lake = Lake(spark, folder).control.watermarks.exists()
    return LakeInputs(spark, folder) if is_lake else Snapshot(spark, folder)


def _get_lake_tables(lake: Lake) -> dict[str, Table]:
    return {
        "silver_transactions": lake.silver(TRANSACTIONS),
        "silver_customers": lake.silver(CUSTOMERS),
        "customer_dim": lake.dimension,
        "fraud_labels": lake.labels,
        "job_watermarks": lake.control.watermarks,
        "job_runs": lake.control.runs,
    }
