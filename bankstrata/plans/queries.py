"""Queries that run the batch jobs on a snapshot and return what each job stored."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.feeds import CUSTOMERS, FEEDS, TRANSACTIONS, Feed
from bankstrata.functions.times import instant
from bankstrata.inputs import RUN_TIME, Snapshot
from bankstrata.lake import Lake
from bankstrata.plans import drills, paths, quarantine, readmission, replays, upkeep
from bankstrata.plans.silver import load_silver
from bankstrata.sources.literals import create_literal_df

TRANSACTION_RUN_TIMES = (datetime(2026, 2, 16), RUN_TIME)
CUSTOMER_RUN_TIMES = (datetime(2026, 2, 14), datetime(2026, 2, 19), RUN_TIME)

PASS_REPORT_SCHEMA = """pass_no int, job_name string, status string, records_read bigint,
    records_rejected bigint, records_duplicates bigint, records_written bigint,
    watermark_after timestamp_ntz"""


def init_control_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize an existing and an empty control store and return their watermarks.

    Initialization runs on every deployment, so it only adds missing entries and never resets a job.
    """
    snapshot = Snapshot(spark, folder)

    def initialize_store(name: str, lake: Lake) -> DataFrame:
        lake.control.initialize(RUN_TIME)
        return lake.control.watermarks.read().select(F.lit(name).alias("store"), "*")

    existing_df = initialize_store("existing", snapshot.lake("job_watermarks"))
    return existing_df.union(initialize_store("empty", snapshot.lake()))


def transactions_bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transactions that the next load appends to silver.

    Downstream jobs rely on silver rows having all three ids and a positive amount, and on each
    transaction appearing once per load. The load also advances its watermark and logs its counts.
    """
    lake = Snapshot(spark, folder).lake("bronze_transactions", "job_watermarks")
    load_silver(lake, TRANSACTIONS, RUN_TIME)
    return lake.silver(TRANSACTIONS).read()


def customers_bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer updates that the next load appends to silver.

    These feed the dimension: updates with an id, a name and an email, deduplicated by customer and
    event time. The load also advances its watermark and logs its counts.
    """
    lake = Snapshot(spark, folder).lake("bronze_customers", "job_watermarks")
    load_silver(lake, CUSTOMERS, RUN_TIME)
    return lake.silver(CUSTOMERS).read()


def load_transactions_unseen_in_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transactions added by an insert-only load, which skips ids already in silver.

    This requires a scan of silver's ids, but ensures that replaying a topic or resetting a
    watermark cannot create duplicates.
    """
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lake("bronze_transactions", "silver_transactions", "job_watermarks")
    load_silver(lake, TRANSACTIONS, RUN_TIME, only_unseen=True)
    is_current_run = F.col("processed_timestamp") == instant(RUN_TIME)
    existing_df = snapshot.silver(TRANSACTIONS).filter(is_current_run)
    return (
        lake.silver(TRANSACTIONS)
        .read(is_current_run)
        .join(existing_df, "transaction_id", "anti")
    )


def run_batch_jobs_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Run all batch jobs twice and return the counts and watermarks of each pass.

    The first pass is one scheduled cycle. The second shows that it processed the whole backlog.
    """
    source_tables = ("bronze_transactions", "bronze_customers", "silver_customers")
    lake = Snapshot(spark, folder).lake(
        *source_tables, "customer_dim", "job_watermarks"
    )
    report = []
    for pass_no in (1, 2):
        for run in paths.run_batch_jobs(lake, RUN_TIME):
            watermark = lake.control.progress(run.job_name).watermark
            report.append(
                {**asdict(run), "pass_no": pass_no, "watermark_after": watermark}
            )
    return create_literal_df(spark, report, PASS_REPORT_SCHEMA)


def transactions_topic_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver after two scheduled runs of the full transaction pipeline on an empty lake.

    The stream is stopped in between, so the second run relies on the checkpoint and the watermark.
    """
    lake = _build_backfilled_lake(
        Snapshot(spark, folder), TRANSACTIONS, TRANSACTION_RUN_TIMES
    )
    return lake.silver(TRANSACTIONS).read()


def customers_topic_to_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dimension after three scheduled runs of the customer pipeline on an empty lake.

    Each run resumes the stream, loads silver and merges, so a customer gets at most one version per
    run.
    """
    return _build_backfilled_lake(
        Snapshot(spark, folder), CUSTOMERS, CUSTOMER_RUN_TIMES
    ).dimension.read()


def topics_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Process all backlogs of a paused lake in one run and return the stored daily metrics.

    Both topics are loaded into bronze, bronze into silver and silver into the dimension, so any
    customers still counted as unknown have never sent a profile.
    """
    snapshot = Snapshot(spark, folder)
    layer_tables = (
        f"{layer}_{feed.name}" for layer in ("bronze", "silver") for feed in FEEDS
    )
    lake = snapshot.lake(*layer_tables, "customer_dim", "job_watermarks")
    return paths.catch_up_lake(
        lake, *map(snapshot.topic, FEEDS), RUN_TIME, broker_time=True
    )


def silver_plain_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Report a plain Parquet reader's silver counts after a crash, load, compaction and rebuild.

    Shows on real storage that the folder never contains data from a failed or replaced write.
    """
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lake("bronze_transactions", "silver_transactions", "job_watermarks")
    lake.silver(TRANSACTIONS).create()
    return drills.run_external_reader_drill(lake, RUN_TIME)


def silver_load_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Crash and restart a transaction load, reporting each attempt's run log and silver row count.

    Shows on real storage that a crash between the write and the watermark update duplicates no rows.
    """
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lake("bronze_transactions", "silver_transactions", "job_watermarks")
    return drills.run_silver_restart_drill(lake, TRANSACTIONS, RUN_TIME)


def dimension_load_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Crash and restart a dimension load twice, reporting each attempt's run log and row counts.

    Shows on real storage that readers never see a version closed without its successor.
    """
    lake = Snapshot(spark, folder).lake(
        "silver_customers", "customer_dim", "job_watermarks"
    )
    lake.dimension.create()
    return drills.run_dimension_restart_drill(lake, RUN_TIME)


def quarantine_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return every invalid bronze transaction with its rejection reasons.

    The silver load only counts rejected rows. This job keeps them for follow-up with the producer.
    """
    lake = Snapshot(spark, folder).lake("bronze_transactions")
    return quarantine.quarantine_bronze(lake, TRANSACTIONS)


def quarantine_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return every invalid bronze customer update with its rejection reasons and `superseded` flag.

    Only updates not followed by a valid one leave a profile stale and need repair.
    """
    lake = Snapshot(spark, folder).lake("bronze_customers")
    quarantined_df = quarantine.quarantine_bronze(lake, CUSTOMERS)
    return quarantine.mark_superseded(quarantined_df, lake.bronze(CUSTOMERS))


def readmit_quarantined_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Reprocess transactions rejected only for a missing customer id and return their outcomes.

    If silver has exactly one holder for the account, the transaction is loaded under that customer.
    """
    lake = Snapshot(spark, folder).lake("bronze_transactions", "silver_transactions")
    return readmission.readmit_transactions(lake, RUN_TIME)


def rebuild_silver_days(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the days still retained in bronze and return silver's daily row counts and amounts.

    A rebuild restores missing rows and removes duplicates. Days no longer in bronze cannot be
    rebuilt and are left unchanged.
    """
    lake = Snapshot(spark, folder).lake("bronze_transactions", "silver_transactions")
    lake.silver(TRANSACTIONS).create()
    rebuilt_days = upkeep.rebuild_silver(lake, TRANSACTIONS, RUN_TIME)
    return upkeep.compute_daily_totals(lake.silver(TRANSACTIONS).read(), rebuilt_days)


def compact_silver_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the silver transactions after compaction and deduplication across loads.

    Appends accumulate small files and replayed events. Only the first load of each id is kept.
    """
    lake = Snapshot(spark, folder).lake("silver_transactions")
    lake.silver(TRANSACTIONS).create()
    upkeep.compact_silver(lake, TRANSACTIONS)
    return lake.silver(TRANSACTIONS).read()


def encode_transaction_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every bronze transaction as a JSON message for replay.

    Bronze has longer retention than the topic, so it can backfill a new or restored consumer.
    """
    return replays.encode_replay_messages(
        Snapshot(spark, folder).bronze(TRANSACTIONS), TRANSACTIONS
    )


def approx_replay_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pending bronze transaction ids, flagging those that may already be in silver.

    A stored Bloom filter rules out nearly all new ids without reading silver, and has no false
    negatives.
    """
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lake("bronze_transactions", "silver_transactions", "job_watermarks")
    bloom_filter = replays.ReplayBloomFilter(lake)
    bloom_filter.refresh()
    watermark = lake.control.progress(TRANSACTIONS.load_job).watermark
    return bloom_filter.check(lake.bronze(TRANSACTIONS, after=watermark))


def _build_backfilled_lake(
    snapshot: Snapshot, feed: Feed, run_times: Sequence[datetime]
) -> Lake:
    lake = snapshot.lake()
    paths.backfill_feed(lake, feed, snapshot.messages(feed), run_times)
    return lake
