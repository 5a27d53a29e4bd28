"""Plain Parquet tables with atomic writes.

Data is staged next to the table and then committed by renaming, so the table folder only ever
contains committed rows and works with any Parquet reader:

    <area>/<table>/[year=.../month=.../day=.../]*.parquet
    <area>/<table>/_receipt.json              commit metadata stored with the data
    <area>/_work/<table>/<write>/staged       data awaiting commit
    <area>/_work/<table>/<write>/replaced     data replaced by the commit
    <area>/_work/<table>/publishing.json      manifest of the commit in progress

A job that fails before `publishing.json` exists leaves the table unchanged. If it fails later, the
next job to open the table completes the commit. Replaced data from earlier runs is archived, never
deleted; `unused_folders` lists its locations for use by a retention policy.
"""

import json
import re
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import timedelta
from functools import cached_property
from itertools import islice
from types import MappingProxyType
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bankstrata.sources.files import Folder, ManagedFolder
from bankstrata.sources.literals import create_literal_df, create_empty_df

CommitMetadata = Mapping[str, Any]
CommitMetadataProvider = CommitMetadata | Callable[["Write"], CommitMetadata]

EMPTY_METADATA: CommitMetadata = MappingProxyType({})

RECEIPT = "_receipt.json"
PUBLISHING = "publishing.json"

# If a commit has been in progress this long, its writer is assumed to have failed.
ABANDONED_AFTER = timedelta(minutes=5)


class Write(NamedTuple):
    """Metrics for one write: the row count and the values of the table's `measures`."""

    rows: int
    figures: Mapping[str, Any]


@dataclass(frozen=True)
class Table:
    """A table at `path`. Only one job at a time may replace a partition or write commit metadata.

    If `schema` is omitted, it is inferred from the files. `derived` maps partition columns stored
    only in folder names to their SQL expressions. `rebalance` writes each partition as a few large
    files; Spark splits a partition that is too large for one task. `measures` are aggregates
    observed on every write, from which its commit metadata may be computed. Until its first write,
    the table reads from the Parquet seed data at `starting_rows`, which is never modified.
    `compression` is the Parquet codec and defaults to the session's.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    partition_by: Sequence[str] = ()
    derived: Mapping[str, str] = field(default_factory=dict)
    rebalance: bool = False
    measures: Sequence[str] = ()
    starting_rows: str | None = None
    compression: str | None = None
    _own_jobs: set[str] = field(default_factory=set, repr=False, compare=False)

    def exists(self) -> bool:
        return self._settled().exists()

    def notes(self) -> CommitMetadata:
        """Return the commit metadata stored with the data, such as the last micro-batch."""
        folder = self._settled()
        return (
            json.loads(folder.read_text(RECEIPT))
            if folder.exists(RECEIPT)
            else EMPTY_METADATA
        )

    def read(self, condition: Column | None = None) -> DataFrame:
        """Read the table with an optional filter, which may reference derived partition columns.

        The DataFrame is valid until its partitions are replaced; evaluating it after that fails.
        """
        reader = self.spark.read
        if self.exists():
            table_reader = reader.schema(self._stored_schema) if self.schema else reader
            df = table_reader.parquet(self.path)
        elif self.starting_rows:
            df = self._with_derived(
                reader.schema(self.schema).parquet(self.starting_rows)
            )
        elif self.schema:
            df = create_empty_df(self.spark, self._stored_schema)
        else:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        df = df if condition is None else df.filter(condition)
        return df.selectExpr(*self.schema.names) if self.schema else df

    def create(self) -> None:
        """Create the table if it does not exist, populating it with any seed data."""
        if not self.exists():
            work_dir, _ = self._stage(self.read())
            self._publish(work_dir, [], EMPTY_METADATA)

    def append(
        self, df: DataFrame, metadata: CommitMetadataProvider = EMPTY_METADATA
    ) -> Write:
        """Append `df` to the table."""
        if self.starting_rows:
            self.create()
        return self._write(df, [], metadata)

    def replace(
        self, df: DataFrame, metadata: CommitMetadataProvider = EMPTY_METADATA
    ) -> Write:
        """Overwrite the table. `df` may be computed from the table itself."""
        return self._write(df, self._settled().entries(), metadata)

    def replace_where(
        self,
        outdated: Column,
        df: DataFrame,
        metadata: CommitMetadataProvider = EMPTY_METADATA,
    ) -> Write:
        """Drop the partitions matching the `outdated` predicate and append `df` in one commit."""
        if self.starting_rows and not self.exists():
            retained_df = self.read(~outdated.eqNullSafe(True))
            df = retained_df.union(df.select(*retained_df.columns))
        return self._write(df, self._partitions(outdated), metadata)

    def without_rebalance(self) -> "Table":
        """Return a copy without rebalancing, for pre-partitioned data. Writes seed data first."""
        if self.starting_rows:
            self.create()
        return replace(self, rebalance=False)

    def unused_folders(self) -> list[str]:
        """List the folders holding replaced data and failed or in-progress writes."""
        self._settled()
        return [f"{self._work.path}/{name}" for name in self._work.entries()]

    def _standing_notes(self, write: Write) -> CommitMetadata:
        """Return the metadata to record on every write by any job. Subclasses override this."""
        return EMPTY_METADATA

    def _write(
        self, df: DataFrame, outdated: list[str], metadata: CommitMetadataProvider
    ) -> Write:
        work_dir, write = self._stage(df)
        if not write.rows and not outdated and self.exists():
            work_dir.discard()
        caller_metadata = metadata(write) if callable(metadata) else metadata
        self._publish(
            work_dir, outdated, {**self._standing_notes(write), **caller_metadata}
        )
        return write

    def _stage(self, df: DataFrame) -> tuple[ManagedFolder, Write]:
        if self.schema:
            df = self._with_derived(df.selectExpr(*self.schema.names).to(self.schema))
        if self.rebalance:
            df = df.hint("rebalance", *self.partition_by)
        work_dir = ManagedFolder(self.spark, self._work.path, "write")
        observation = Observation()
        observed_df = df.observe(
            observation, *map(F.expr, ("count(*) AS rows", *self.measures))
        )
        observed_df.write.parquet(
            f"{work_dir.path}/staged",
            partitionBy=list(self.partition_by),
            compression=self.compression,
        )
        metrics = observation.get
        return work_dir, Write(metrics["rows"], metrics)

    def _publish(
        self, work_dir: ManagedFolder, outdated: list[str], metadata: CommitMetadata
    ) -> None:
        self._own_jobs.update(
            islice(
                filter(None, map(_parse_write_job_id, work_dir.files_in("staged"))), 1
            )
        )
        merged_metadata = {**self.notes(), **metadata} if metadata else None
        manifest = {
            "write": work_dir.name,
            "outdated": outdated,
            "receipt": merged_metadata,
        }
        while not self._work.create_text(PUBLISHING, json.dumps(manifest)):
            self._settled()
        self._rename(**manifest)
        # A stream replaces its own files in every micro-batch; delete them so they don't accumulate.
        if all(
            _parse_write_job_id(name) in self._own_jobs
            for name in work_dir.files_in("replaced")
        ):
            work_dir.discard()

    def _rename(
        self, write: str, outdated: list[str], receipt: CommitMetadata | None
    ) -> None:
        """Apply a commit manifest. Safe to retry after an interruption at any point."""
        work_dir = self._work.subfolder(write)
        if outdated and not work_dir.exists("cleared"):
            self._folder.move(outdated, work_dir.subfolder("replaced"))
            work_dir.subfolder("cleared").make()
        staging_dir = work_dir.subfolder("staged")
        staging_dir.move(staging_dir.entries(), self._folder)
        if receipt:
            self._folder.write_text(RECEIPT, json.dumps(receipt))
        self._work.move([PUBLISHING], work_dir)

    def _settled(self) -> Folder:
        """Wait for any pending commit, completing it if abandoned, and return the table folder."""
        while (age := self._work.age(PUBLISHING)) is not None:
            if age < ABANDONED_AFTER:
                time.sleep(0.05)
            else:
                self._rename(**json.loads(self._work.read_text(PUBLISHING)))
        return self._folder

    def _partitions(self, condition: Column) -> list[str]:
        paths = self._settled().glob("/".join("*=*" for _ in self.partition_by))
        if not paths:
            return []
        partition_spec = F.str_to_map("_path", F.lit("/"), F.lit("="))
        schema = self._stored_schema
        partition_columns = {
            name: partition_spec[name].try_cast(schema[name].dataType)
            for name in self.partition_by
        }
        paths_df = create_literal_df(
            self.spark, ({"_path": path} for path in paths), "_path string"
        )
        return [
            row["_path"]
            for row in paths_df.withColumns(partition_columns)
            .filter(condition)
            .collect()
        ]

    def _with_derived(self, df: DataFrame) -> DataFrame:
        derived_exprs = [f"{sql} AS {name}" for name, sql in self.derived.items()]
        return df.selectExpr("*", *derived_exprs) if derived_exprs else df

    @cached_property
    def _stored_schema(self) -> StructType:
        if not self.derived:
            return self.schema
        return self._with_derived(create_empty_df(self.spark, self.schema)).schema

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @cached_property
    def _work(self) -> Folder:
        parent, _, name = self.path.rpartition("/")
        return Folder(self.spark, f"{parent}/_work/{name}")


def _parse_write_job_id(file_name: str) -> str | None:
    """Extract the job ID that Spark includes in the name of every part file of a write."""
    match = re.match(r"part-\d+-([0-9a-f-]{36})", file_name)
    return match and match[1]
