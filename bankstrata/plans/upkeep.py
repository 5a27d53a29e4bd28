"""Silver maintenance jobs. Readers see the existing data until the rewrite is complete."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.feeds import Feed
from bankstrata.lake import Lake
from bankstrata.operators.dedup import first_per_key
from bankstrata.operators.joins import exclude_known_keys
from bankstrata.operators.quality import passes_rules
from bankstrata.plans.days import day_key, deduplicate_and_partition_by_day
from bankstrata.plans.increments import make_rebuild_metadata
from bankstrata.plans.silver import validate_and_deduplicate, with_lineage
from bankstrata.schemas import DATE_PARTITION_COLUMNS
from bankstrata.sources.scratch import scratch_scope


def compact_silver(lake: Lake, feed: Feed) -> None:
    """Compact silver into fewer files, keeping only the earliest loaded record for each event."""
    silver = lake.silver(feed)

    def keep_earliest_load(df: DataFrame) -> DataFrame:
        return first_per_key(df, feed.key, ["processed_timestamp"])

    with scratch_scope():
        compacted_df = deduplicate_and_partition_by_day(
            silver.read(), feed.key, keep_earliest_load
        )
        silver.without_rebalance().replace(compacted_df)


def rebuild_silver(lake: Lake, feed: Feed, run_time: datetime) -> list[str]:
    """Overwrite the silver partitions for all dates still in bronze and return them as `y-m-d`.

    Other partitions are unchanged, and events already in them are not reloaded. The feed's
    watermark advances to the latest bronze row so the next load does not reprocess the backlog.
    Like a load, a rebuild fails unless `run_time` is later than that of every previous load.
    """
    bronze_df = lake.bronze(feed)
    silver = lake.silver(feed)
    max_ingestion_by_day = dict(
        bronze_df.groupBy(day_key()).agg(F.max("ingestion_time")).collect()
    )
    if not max_ingestion_by_day:
        return []
    silver.require_new(run_time)
    days = sorted(max_ingestion_by_day)
    is_bronze_day = day_key().isin(days)
    retained_df = silver.read(~is_bronze_day)

    def select_new_events(df: DataFrame) -> DataFrame:
        return exclude_known_keys(
            validate_and_deduplicate(df, feed), retained_df, feed.key
        )

    with scratch_scope():
        valid_df = bronze_df.filter(passes_rules(feed.rules))
        rebuilt_df = with_lineage(
            deduplicate_and_partition_by_day(
                valid_df, feed.key, select_new_events, retained_df
            ),
            run_time,
        )
        silver.without_rebalance().replace_where(
            is_bronze_day, rebuilt_df, make_rebuild_metadata(silver)
        )
    watermark = lake.control.progress(feed.load_job).watermark or datetime.min
    lake.control.set_watermark(
        feed.load_job, max(watermark, *max_ingestion_by_day.values())
    )
    return days


def compute_daily_totals(
    transactions_df: DataFrame, rebuilt_days: list[str]
) -> DataFrame:
    """Count rows and sum finite amounts per silver date partition, to reconcile a rebuild."""
    finite_amount = F.expr("if(abs(amount) < double('Infinity'), amount, 0)")
    return transactions_df.groupBy(*DATE_PARTITION_COLUMNS).agg(
        day_key().isin(rebuilt_days).alias("rebuilt"),
        F.count("*").alias("row_count"),
        F.sum(finite_amount).alias("total_amount"),
    )
