"""Streaming sinks that apply each micro-batch exactly once.

Each job takes `every`: a trigger interval such as '30 seconds' to run until stopped, or None to
process the available data and terminate.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bankstrata.sources.scratch import scratch_scope
from bankstrata.sources.table import CommitMetadata, Table

MergeFunction = Callable[[DataFrame, CommitMetadata], object]

# Deduplication state outgrows the heap, so store it on disk unless the session overrides this.
# These settings are briefly applied to the shared session, so they must not affect batch jobs.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamingTable:
    """A table and the running queries that keep it up to date."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Return the table once all queries terminate. If one fails, stop the rest and raise."""
        try:
            active_queries = list(self.queries)
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()
        return self.read()

    def catch_up(self) -> None:
        """Block until all available data is written to the table; the queries keep running."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def write_stream_to_folder(
    stream_df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    checkpoint: str,
    every: str | None,
) -> StreamingTable:
    """Append a stream to a Parquet folder. Spark readers see only committed files."""
    writer = (
        stream_df.writeStream.format("parquet")
        .option("path", path)
        .outputMode("append")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return StreamingTable(
        [_start_query(stream_df.sparkSession, writer, checkpoint, every)],
        lambda: stream_df.sparkSession.read.schema(stream_df.schema)
        .parquet(path)
        .select(*stream_df.columns),
    )


def write_stream_to_table(
    stream_df: DataFrame,
    table: Table,
    merge_fn: MergeFunction,
    checkpoint: str,
    every: str | None,
) -> StreamingTable:
    """Call `merge_fn(batch_df, commit_metadata)` for each micro-batch.

    `merge_fn` must commit the metadata to `table`. Spark replays the last micro-batch after a
    crash; the batch is skipped if the table's commit metadata already records it.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = table.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        merge_batch_idempotently(
            batch_df, table, merge_fn, {"query_id": query_id, "batch_id": batch_id}
        )

    writer = stream_df.writeStream.foreachBatch(process_batch).outputMode("update")
    return StreamingTable(
        [_start_query(stream_df.sparkSession, writer, checkpoint, every)], table.read
    )


def merge_batch_idempotently(
    batch_df: DataFrame,
    table: Table,
    merge_fn: MergeFunction,
    commit_metadata: CommitMetadata,
) -> None:
    """Merge a micro-batch unless the table's commit metadata shows it was already applied."""
    last_commit = table.notes()
    if (
        last_commit.get("query_id", commit_metadata["query_id"])
        != commit_metadata["query_id"]
    ):
        raise RuntimeError(
            f"{table.path} was written from another checkpoint; going on would repeat messages"
        )
    if commit_metadata["batch_id"] > last_commit.get("batch_id", -1):
        with scratch_scope():
            merge_fn(batch_df, commit_metadata)
    else:
        # A stateful query commits its state only when the batch is fully consumed.
        batch_df.write.format("noop").mode("append").save()


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _QUERY_START_LOCK, _temporary_conf_defaults(spark, STATE_STORE_CONF):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings` to unset config keys. A stream copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
