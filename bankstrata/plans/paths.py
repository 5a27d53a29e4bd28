"""Run jobs in dependency order. A failure raises, so downstream jobs do not start."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.control import JobRun
from bankstrata.dimension.load import load_dimension
from bankstrata.feeds import CUSTOMERS, FEEDS, TRANSACTIONS, Feed
from bankstrata.functions.times import instant
from bankstrata.gold.clean import CleanTransactions
from bankstrata.gold.summaries import daily_activity
from bankstrata.lake import Lake
from bankstrata.plans.silver import load_silver
from bankstrata.sources.files import Folder
from bankstrata.sources.topics import FolderTopic, Topic
from bankstrata.streaming.ingest import ingest_into_lake


def run_batch_jobs(lake: Lake, run_time: datetime) -> list[JobRun]:
    """Load both feeds into silver, then the new customer updates into the dimension."""
    silver_runs = [load_silver(lake, feed, run_time) for feed in FEEDS]
    return [*silver_runs, load_dimension(lake, run_time)]


def run_feed(
    lake: Lake, feed: Feed, topic: Topic, run_time: datetime, broker_time: bool = False
) -> list[JobRun]:
    """Load a topic's pending messages into bronze, silver and, for customers, the dimension."""
    lake.control.initialize(run_time)
    ingest_into_lake(lake, feed, topic, broker_time=broker_time).wait()
    runs = [load_silver(lake, feed, run_time)]
    if feed.name == CUSTOMERS.name:
        runs.append(load_dimension(lake, run_time))
    return runs


def catch_up_lake(
    lake: Lake,
    transactions_topic: Topic,
    customers_topic: Topic,
    run_time: datetime,
    broker_time: bool = False,
) -> DataFrame:
    """Process all backlogs from both topics through to gold and return the stored daily metrics.

    Each stage tracks its own progress, so repeating the call after a failure resumes from there.
    """
    for feed, topic in (
        (TRANSACTIONS, transactions_topic),
        (CUSTOMERS, customers_topic),
    ):
        ingest_into_lake(lake, feed, topic, broker_time=broker_time).wait()
    run_batch_jobs(lake, run_time)
    metrics_df = daily_activity(CleanTransactions(lake).read(), lake.dimension.read())
    return lake.publish("daily_activity", metrics_df)


def backfill_feed(
    lake: Lake, feed: Feed, messages_df: DataFrame, run_times: Sequence[datetime]
) -> list[JobRun]:
    """Backfill a new feed from past messages, as if its pipeline had run at each of `run_times`.

    Each run reads the messages sent before its run time from the lake's topic archive, and the last
    reads all the rest. This preserves the loads and customer versions a single run would merge.
    """
    archive = FolderTopic(lake.topic_archive(feed))
    if any(
        Folder(lake.spark, path).exists()
        for path in (archive.path, lake.bronze_path(feed))
    ):
        raise FileExistsError(
            f"The lake already has {feed.name}; a backfill would repeat them"
        )
    runs = []
    for run_time in sorted(set(run_times)):
        is_due = (F.col("msg_timestamp") < instant(run_time)) | F.lit(
            run_time == max(run_times)
        )
        archive.send(messages_df.filter(is_due))
        messages_df = messages_df.filter(~is_due)
        runs += run_feed(lake, feed, archive, run_time, broker_time=True)
    return runs
