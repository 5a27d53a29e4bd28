"""The incremental load from bronze to silver."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.control import Load, JobWatermark, JobRun
from bankstrata.feeds import Feed
from bankstrata.functions.times import from_iso_string, instant, to_iso_string
from bankstrata.lake import Lake
from bankstrata.operators.bloom import prefilter_by_keys
from bankstrata.operators.dedup import earliest_per_key
from bankstrata.operators.joins import exclude_known_keys
from bankstrata.operators.quality import passes_rules
from bankstrata.plans.days import deduplicate_and_partition_by_day
from bankstrata.sources.scratch import scratch_scope
from bankstrata.sources.table import CommitMetadata

SOURCE_LAYER = "bronze"

# Each task writes one file per day. Repartitioning by day only pays off for a longer backlog.
LONG_BACKLOG_THRESHOLD = timedelta(days=2)


def validate_and_deduplicate(bronze_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the earliest ingested valid record for each event, regardless of input order."""
    return earliest_per_key(
        bronze_df.filter(passes_rules(feed.rules)), feed.key, "ingestion_time"
    )


def with_lineage(
    df: DataFrame, run_time: datetime, source: str = SOURCE_LAYER
) -> DataFrame:
    return df.withColumns(
        {"processed_timestamp": instant(run_time), "source_layer": F.lit(source)}
    )


def load_silver(
    lake: Lake, feed: Feed, run_time: datetime, only_unseen: bool = False
) -> JobRun:
    """Append the valid, deduplicated bronze rows past the feed's watermark to silver.

    The watermark advances to the latest row read, rejected or not, so nothing is read twice. An
    event from an earlier run is loaded again unless `only_unseen`, which counts it as a duplicate.

    The rows are committed together with load metadata. If a run fails before its watermark
    advances, the next run recovers the counts from that metadata and loads only newer rows. A run
    with rows to append fails unless `run_time` is later than that of every previous load.
    """

    def load_increment(progress: JobWatermark) -> Load:
        silver = lake.silver(feed)
        interrupted_load = _recover_interrupted_load(silver.notes(), progress)
        increment_df = lake.bronze(
            feed, after=interrupted_load.through or progress.watermark
        )
        read_count, valid_count, min_ingestion_time, max_ingestion_time = (
            increment_df.agg(
                F.count("*"),
                F.count_if(passes_rules(feed.rules)),
                F.min("ingestion_time"),
                F.max("ingestion_time"),
            ).first()
        )

        def build_load_result(written_count: int) -> Load:
            return interrupted_load.followed_by(
                Load(
                    read_count,
                    read_count - valid_count,
                    written_count,
                    max_ingestion_time,
                )
            )

        if not valid_count:
            return build_load_result(0)
        silver.require_new(run_time)
        existing_df = (
            prefilter_by_keys(silver.read(), increment_df, feed.key, read_count)
            if only_unseen
            else None
        )

        def select_rows_to_load(incoming_df: DataFrame) -> DataFrame:
            deduplicated_df = validate_and_deduplicate(incoming_df, feed)
            return (
                exclude_known_keys(deduplicated_df, existing_df, feed.key)
                if only_unseen
                else deduplicated_df
            )

        with scratch_scope():
            if max_ingestion_time - min_ingestion_time > LONG_BACKLOG_THRESHOLD:
                backlog_df = increment_df.filter(passes_rules(feed.rules))
                output_df = deduplicate_and_partition_by_day(
                    backlog_df, feed.key, select_rows_to_load, existing_df
                )
            else:
                output_df = select_rows_to_load(increment_df)
            write_result = silver.without_rebalance().append(
                with_lineage(output_df, run_time),
                lambda result: _receipt(progress, build_load_result(result.rows)),
            )
        return build_load_result(write_result.rows)

    return lake.control.run_job(feed.load_job, load_increment)


def _receipt(start_progress: JobWatermark, load_result: Load) -> CommitMetadata:
    counts = {
        "read": load_result.read,
        "rejected": load_result.rejected,
        "written": load_result.written,
    }
    return {
        "last_load": {
            "start": start_progress.token,
            "through": to_iso_string(load_result.through),
            **counts,
        }
    }


def _recover_interrupted_load(metadata: CommitMetadata, progress: JobWatermark) -> Load:
    """Return the last committed load if it started from the current progress, else an empty one."""
    last_load = metadata.get("last_load")
    if last_load is None or last_load["start"] != progress.token:
        return Load()
    watermark = from_iso_string(last_load["through"])
    return Load(
        last_load["read"], last_load["rejected"], last_load["written"], watermark
    )
