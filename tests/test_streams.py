"""Tests for streaming jobs across micro-batches, restarts and crashes."""

import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from bankstrata.feeds import CUSTOMERS, FEEDS, TRANSACTIONS
from bankstrata.functions.times import instant, utc_now
from bankstrata.inputs import Snapshot
from bankstrata.lake import Lake
from bankstrata.plain_sql import expand_fragments, load_sql
from bankstrata.schemas import ARRIVAL_ORDER, MESSAGE_SCHEMA
from bankstrata.sources.topics import FolderTopic, KafkaTopic, from_kafka_records
from bankstrata.streaming import alerts, customers, ingest, transactions
from bankstrata.streaming.sinks import write_stream_to_table
from tests.build import at, messages, payment, update
from tests.compare import assert_same_rows, run_duckdb_query, collect_sorted_rows

# Maps each reference SQL query name to the job that must match it and the job's input feeds.
JOBS = {
    "dead_letter_messages": (ingest.dead_letters, FEEDS),
    "stream_silver_transactions": (transactions.live_silver, [TRANSACTIONS]),
    "stream_hourly_totals": (transactions.hourly_totals, [TRANSACTIONS]),
    "stream_customer_sessions": (transactions.customer_sessions, [TRANSACTIONS]),
    "stream_customer_dimension": (customers.live_dimension, [CUSTOMERS]),
    "stream_latest_customer": (customers.latest_profiles, [CUSTOMERS]),
    "stream_high_value_alerts": (alerts.high_value_alerts, [TRANSACTIONS]),
    "stream_velocity_alerts": (alerts.velocity_alerts, [TRANSACTIONS]),
    "stream_city_change_alerts": (alerts.city_change_alerts, [TRANSACTIONS]),
    "stream_transactions_after_update": (alerts.after_update_alerts, FEEDS),
}

# Cumulative fraction of each topic available at each job start. The feeds advance at different rates.
ARRIVAL_FRACTIONS = {
    TRANSACTIONS.name: (0, 0.25, 0.4, 0.41, 1),
    CUSTOMERS.name: (0, 0.1, 0.7, 0.9, 1),
}


def delete_last_checkpoint_commits(checkpoint_root: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash between a batch's write and commit."""
    for commits_dir in checkpoint_root.glob("*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def run_with_restarts(snapshot: Snapshot, job, feeds):
    """Run a job four times on growing topics, simulating a crash after the second run."""
    lake = snapshot.lake("customer_dim")
    topics = [FolderTopic(lake.topic_archive(feed)) for feed in feeds]
    for step in range(4):
        for feed, topic in zip(feeds, topics):
            records = pq.read_table(snapshot.topic(feed).path)
            records = records.sort_by([(name, "ascending") for name in ARRIVAL_ORDER])
            start, end = (
                int(len(records) * fraction)
                for fraction in ARRIVAL_FRACTIONS[feed.name][step : step + 2]
            )
            Path(topic.path).mkdir(parents=True, exist_ok=True)
            pq.write_table(records[start:end], f"{topic.path}/{step}.parquet")
        result_df = job(lake, *topics).wait()
        if step == 1:
            delete_last_checkpoint_commits(Path(lake.path("checkpoints")))
    return result_df


@pytest.fixture(scope="module")
def interrupted(spark, awkward, side_by_side):
    def run_job(name: str):
        return run_with_restarts(Snapshot(spark, awkward), *JOBS[name]).toArrow()

    return side_by_side("interrupted", run_job)


@pytest.mark.parametrize("name", JOBS)
def test_restarts_and_crashes_do_not_change_result(interrupted, awkward, name):
    assert_same_rows(
        interrupted(name=name), run_duckdb_query(awkward, load_sql("streaming", name))
    )


@pytest.mark.parametrize(
    "feed, decoded",
    [(TRANSACTIONS, "decoded_transactions"), (CUSTOMERS, "decoded_updates")],
)
def test_ingestion_keeps_one_row_per_message(spark, awkward, feed, decoded):
    def start_ingestion(lake, topic):
        return ingest.ingest_into_lake(lake, feed, topic)

    start_time = utc_now() - timedelta(seconds=1)
    bronze_df = run_with_restarts(Snapshot(spark, awkward), start_ingestion, [feed])
    expected = run_duckdb_query(awkward, expand_fragments("{{%s}}" % decoded)).select(
        feed.event.names
    )
    assert_same_rows(bronze_df.select(*feed.event.names), expected)

    batch_times = collect_sorted_rows(
        bronze_df.select("ingestion_time", "year", "month", "day").distinct()
    )
    assert len(batch_times) == 4
    for time, *date_parts in batch_times:
        assert start_time <= time <= utc_now() and date_parts == [
            time.year,
            time.month,
            time.day,
        ]


@pytest.fixture
def topic(lake) -> FolderTopic:
    return FolderTopic(lake.topic_archive(TRANSACTIONS))


def test_bronze_read_ignores_uncommitted_files(spark, lake, topic):
    topic.send(messages(spark, 0, payment("T1")))
    ingest.ingest_into_lake(lake, TRANSACTIONS, topic).wait()
    (file,) = Path(lake.bronze_path(TRANSACTIONS)).rglob("*.parquet")
    shutil.copy(file, file.with_name("part-of-a-lost-task.parquet"))
    assert lake.bronze(TRANSACTIONS, after=at(-1000)).count() == 1


def test_live_consumer_skips_backlog_only_on_first_start_and_runs_until_stopped(
    spark, lake, topic
):
    live_topic = FolderTopic(topic.path, live=True)
    topic.send(messages(spark, 0, payment("BEFORE")))
    job = ingest.ingest_into_lake(lake, TRANSACTIONS, live_topic, every="0 seconds")
    topic.send(messages(spark, 1, payment("WHILE_RUNNING")))
    job.catch_up()
    assert all(query.isActive for query in job.queries)
    job.stop()

    topic.send(messages(spark, 7, payment("AFTER_A_GAP")))
    bronze_df = ingest.ingest_into_lake(lake, TRANSACTIONS, live_topic).wait()
    assert collect_sorted_rows(bronze_df, "transaction_id") == [
        ("AFTER_A_GAP",),
        ("WHILE_RUNNING",),
    ]


@pytest.mark.parametrize("live", [True, False])
def test_only_live_consumer_ignores_files_deleted_after_listing(
    spark, lake, topic, live
):
    topic.send(messages(spark, 0, payment("EXPIRES")))
    (expiring_file,) = Path(topic.path).glob("*.parquet")
    topic.send(messages(spark, 1, payment("STAYS")))
    consumer = FolderTopic(topic.path, live)
    checkpoint = lake.checkpoint("copy")
    consumer.attach(spark, checkpoint, at(-1))
    table = lake.table("copy")

    def delete_file_then_append(batch_df, commit_metadata):
        expiring_file.unlink()
        table.append(batch_df, commit_metadata)

    bronze_df = ingest.to_bronze(consumer.stream(spark, checkpoint), TRANSACTIONS)
    job = write_stream_to_table(
        bronze_df, table, delete_file_then_append, checkpoint, None
    )
    if live:
        assert collect_sorted_rows(job.wait(), "transaction_id") == [("STAYS",)]
    else:
        with pytest.raises(StreamingQueryException, match="FILE_NOT_EXIST"):
            job.wait()


@pytest.fixture(scope="module")
def lagging(spark, side_by_side, tmp_path_factory):
    """Count a job's output rows after the same burst arrives on two partitions, one lagging five days."""

    def run_job(name: str, rows_per_burst: int):
        job, feeds = JOBS[name]
        lake = Lake(spark, f"{base_dir}/{name}")
        topics = [FolderTopic(lake.topic_archive(feed)) for feed in feeds]
        for partition, day in ((0, 5), (0, 5), (1, 0)):
            indexed_cities = enumerate(["Pune"] * 4 + ["Agra"])
            burst = [
                payment(f"T{day}-{n}", at(day, minutes=n), city=city)
                for n, city in indexed_cities
            ]
            metadata_cols = {
                "msg_partition": F.expr(f"{partition}L"),
                "msg_timestamp": instant(at(day)),
            }
            for topic, events in zip(topics, (burst, [update("C1", at(day))])):
                topic.send(messages(spark, 0, *events).withColumns(metadata_cols))
            result_df = job(lake, *topics).wait()
        return result_df.count()

    base_dir = tmp_path_factory.mktemp("lagging")
    return side_by_side("lagging", run_job)


@pytest.mark.parametrize(
    "name, rows_per_burst",
    [
        ("stream_velocity_alerts", 2),
        ("stream_city_change_alerts", 1),
        ("stream_customer_sessions", 1),
        ("stream_transactions_after_update", 5),
    ],
)
def test_partition_lagging_by_days_causes_no_data_loss(lagging, name, rows_per_burst):
    assert lagging(name=name, rows_per_burst=rows_per_burst) == 2 * rows_per_burst


def test_late_event_retracts_one_alert_and_raises_another(spark, lake, topic):
    def send_and_collect_alerts(offset: int, *minute_city_pairs: tuple[int, str]):
        events = (
            payment(f"T{minute}", at(minutes=minute), city=city)
            for minute, city in minute_city_pairs
        )
        topic.send(messages(spark, offset, *events))
        return collect_sorted_rows(
            alerts.city_change_alerts(lake, topic).wait(), "transaction_id"
        )

    assert send_and_collect_alerts(0, (0, "Pune"), (20, "Agra")) == [("T20",)]
    assert send_and_collect_alerts(2, (10, "Agra")) == [("T10",)]


def test_late_events_merge_sessions_and_move_start_earlier(spark, lake, topic):
    def send_and_collect_sessions(offset: int, *minutes: int):
        topic.send(
            messages(spark, offset, *(payment(f"T{n}", at(minutes=n)) for n in minutes))
        )
        sessions_df = transactions.customer_sessions(lake, topic).wait()
        return collect_sorted_rows(sessions_df, "session_start", "transactions")

    assert send_and_collect_sessions(0, -20, 40) == [
        (at(minutes=-20), 1),
        (at(minutes=40), 1),
    ]
    assert send_and_collect_sessions(2, 10) == [(at(minutes=-20), 3)]
    assert send_and_collect_sessions(3, -50, 71) == [
        (at(minutes=-50), 4),
        (at(minutes=71), 1),
    ]


def test_live_silver_reads_topic_once_and_keeps_only_ids_in_state_store(
    spark, lake, topic
):
    topic.send(messages(spark, 0, payment("T1", amount=-1.0), payment("T1"), None))
    job = transactions.live_silver(lake, topic)
    assert collect_sorted_rows(job.wait(), "transaction_id", "amount") == [("T1", 10.0)]
    quarantine_df = spark.read.parquet(lake.path("quarantine/live_transactions"))
    assert collect_sorted_rows(quarantine_df, "msg_offset") == [(0,), (2,)]
    assert collect_sorted_rows(
        lake.silver(TRANSACTIONS).read(), "day", "source_layer"
    ) == [(1, "topic")]
    assert sum(progress.numInputRows for progress in job.queries[0].recentProgress) == 3
    state_df = spark.read.format("statestore").load(
        lake.checkpoint("live_transactions")
    )
    assert state_df.select("key.*").columns == ["transaction_id"]
    assert {dtype for _, dtype in state_df.select("value.*").dtypes} == {"timestamp"}
    assert (
        "rocksdbGetCount" in job.queries[0].lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_starting_stream_changes_only_streaming_configs(
    spark, lake, topic, monkeypatch
):
    original_start = DataStreamWriter.start
    conf_at_start = {}

    def capture_conf_and_start(writer):
        conf_at_start.update(session.conf.getAll)
        return original_start(writer)

    session = spark.newSession()
    session.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    monkeypatch.setattr(DataStreamWriter, "start", capture_conf_and_start)
    topic.send(messages(spark, 0, payment("T1")))
    ingest.ingest_into_lake(Lake(session, lake.base_path), TRANSACTIONS, topic).wait()
    changed_conf = dict(conf_at_start.items() - session.conf.getAll.items())
    assert changed_conf and all(
        key.startswith("spark.sql.streaming.") for key in changed_conf
    )


def test_upsert_rewrites_only_affected_buckets(spark, lake):
    topic = FolderTopic(lake.topic_archive(CUSTOMERS))
    topic.send(messages(spark, 0, *(update(f"C{n}") for n in range(50))))
    files_before = set(customers.latest_profiles(lake, topic).wait().inputFiles())

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3)
    topic.send(messages(spark, 50, update("C7", at(1), city="Agra")))
    customers.latest_profiles(Lake(session, lake.base_path), topic).wait()
    profiles_df = spark.read.parquet(lake.path("warehouse/latest_profiles"))
    assert (
        len(files_before) > 3 and len(files_before - set(profiles_df.inputFiles())) == 1
    )
    assert collect_sorted_rows(profiles_df.groupBy("city").count()) == [
        ("Agra", 1),
        ("Pune", 49),
    ]


def test_missing_checkpoint_fails_job_without_double_counting(spark, lake, topic):
    topic.send(messages(spark, 0, payment("T1")))
    job = transactions.hourly_totals(lake, topic)
    job.wait()
    shutil.rmtree(lake.checkpoint("hourly_totals"))
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        transactions.hourly_totals(lake, topic).wait()
    assert collect_sorted_rows(job.read(), "transactions") == [(1,)]


def test_kafka_reads_from_earliest_and_fails_on_data_loss_unless_live():
    strict_options = KafkaTopic(
        "broker:9092", "events", messages_per_batch=5
    ).read_options()
    live_options = KafkaTopic("broker:9092", "events", live=True).read_options()
    assert (strict_options["startingOffsets"], strict_options["failOnDataLoss"]) == (
        "earliest",
        "true",
    )
    assert (live_options["startingOffsets"], live_options["failOnDataLoss"]) == (
        "latest",
        "false",
    )
    assert (strict_options["subscribe"], strict_options["maxOffsetsPerTrigger"]) == (
        "events",
        "5",
    )


def test_kafka_records_are_converted_to_message_schema(spark):
    records_df = spark.sql(
        "SELECT X'7B7D' AS value, 2 AS partition, 9L AS offset, 'events' AS topic"
    ).withColumn("timestamp", F.expr("TIMESTAMP '2026-03-01 05:30:00+05:30'"))
    messages_df = from_kafka_records(records_df)
    assert messages_df.schema.simpleString() == MESSAGE_SCHEMA.simpleString()
    assert collect_sorted_rows(messages_df) == [(9, 2, at(), b"{}")]
