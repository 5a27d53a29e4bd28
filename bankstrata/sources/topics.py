"""Topics as streams of `schemas.MESSAGE_SCHEMA` rows, backed by Kafka or Parquet files."""

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.functions.times import from_epoch_micros, instant
from bankstrata.schemas import MESSAGE_SCHEMA
from bankstrata.sources.files import Folder

START_POSITION_FILE = "start-position.json"

# Topics have few partitions, so split a large backlog into tasks of at most this many messages.
MESSAGES_PER_TASK = 500_000


class Topic(Protocol):
    """A source of messages.

    By default a consumer starts at the earliest offset and fails if it detects that unread messages
    have expired. With `live=True` it starts after the latest offset and tolerates data loss.
    """

    def stream(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Return the message stream for the consumer that stores its offsets in `checkpoint`."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, which receives `settings` as options."""

    servers: str
    name: str
    live: bool = False
    messages_per_batch: int | None = None
    settings: Mapping[str, str] = field(default_factory=dict)

    def read_options(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "latest" if self.live else "earliest",
            "failOnDataLoss": str(not self.live).lower(),
            "maxRecordsPerPartition": str(MESSAGES_PER_TASK),
        }
        if self.messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        return {**options, **self.settings}

    def stream(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        return from_kafka_records(
            spark.readStream.load(format="kafka", **self.read_options())
        )

    def send(self, messages_df: DataFrame) -> None:
        """Publish the `value` column; the broker assigns offsets and timestamps."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.settings,
        }
        messages_df.select("value").write.save(format="kafka", **options)


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    return records_df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("long").alias("msg_partition"),
        from_epoch_micros(F.unix_micros("timestamp")).alias("msg_timestamp"),
        "value",
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic archived as Parquet: either a single file or a folder that receives new files.

    A consumer cannot detect files added and removed while it was stopped; `find_offset_gaps` can.
    """

    path: str
    live: bool = False
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        reader = spark.readStream.schema(MESSAGE_SCHEMA).option(
            "ignoreMissingFiles", self.live
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        messages_df = reader.parquet(_to_literal_glob(self.path))
        return (
            messages_df.filter(self._is_past_start(spark, checkpoint))
            if self.live
            else messages_df
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the currently available messages as a batch DataFrame."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def send(self, messages_df: DataFrame) -> None:
        """Append messages to the folder, including their partitions, offsets and timestamps."""
        messages_df.select(*MESSAGE_SCHEMA.names).write.mode("append").parquet(
            self.path
        )

    def attach(
        self, spark: SparkSession, checkpoint: str, start_time: datetime | None = None
    ) -> None:
        """Save the offsets a live consumer starts after: the latest now, or before `start_time`.

        An existing start position is left unchanged.
        """
        checkpoint_dir = Folder(spark, checkpoint)
        if not checkpoint_dir.exists(START_POSITION_FILE):
            messages_df = self.read(spark)
            skipped_df = (
                messages_df
                if start_time is None
                else messages_df.filter(F.col("msg_timestamp") < instant(start_time))
            )
            latest_offsets = (
                skipped_df.groupBy("msg_partition").agg(F.max("msg_offset")).collect()
            )
            checkpoint_dir.create_text(
                START_POSITION_FILE, json.dumps(dict(map(tuple, latest_offsets)))
            )

    def _is_past_start(self, spark: SparkSession, checkpoint: str) -> Column:
        """Return a predicate matching messages after the consumer's saved start position."""
        self.attach(spark, checkpoint)
        checkpoint_dir = Folder(spark, checkpoint)
        start_offsets = F.from_json(
            F.lit(checkpoint_dir.read_text(START_POSITION_FILE)), "map<string,bigint>"
        )
        last_skipped_offset = F.try_element_at(
            start_offsets, F.col("msg_partition").cast("string")
        )
        return last_skipped_offset.isNull() | (
            F.col("msg_offset") > last_skipped_offset
        )


def _to_literal_glob(path: str) -> str:
    """Return a glob matching only `path`, as file streams accept a single file only as a glob."""
    return re.sub(r"([^/]+)/*$", r"{\1}", path)
