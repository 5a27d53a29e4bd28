"""Run the lake's jobs and reports. A failed job ends the process with a non-zero exit code."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from bankstrata.catalog import get_all_queries, format_catalog
from bankstrata.control import DIMENSION_JOB
from bankstrata.dimension import facts, integrity, load, staging
from bankstrata.feeds import CUSTOMERS, FEEDS, FINITE_AMOUNT_RULE, TRANSACTIONS, Feed
from bankstrata.fraud import classifier
from bankstrata.functions.times import parse_utc, utc_now
from bankstrata.gold import estimates, segments
from bankstrata.gold.clean import CleanTransactions
from bankstrata.gold.merchants import MerchantMetrics
from bankstrata.lake import Lake
from bankstrata.plans import paths, quarantine, readmission, replays, silver, upkeep
from bankstrata.plans.warehouse import TABLE_NAMES, Warehouse
from bankstrata.schemas import FRAUD_LABEL_SCHEMA
from bankstrata.session import build_session
from bankstrata.sources.topics import FolderTopic, KafkaTopic, Topic
from bankstrata.streaming import alerts, customers, ingest, transactions

Arguments = argparse.Namespace

FEED_BY_NAME = {feed.name: feed for feed in FEEDS}

# Each live job with the feeds whose topics it takes.
STREAMING_JOBS = {
    "dead-letters": (ingest.dead_letters, FEEDS),
    "silver": (transactions.live_silver, [TRANSACTIONS]),
    "hourly-totals": (transactions.hourly_totals, [TRANSACTIONS]),
    "sessions": (transactions.customer_sessions, [TRANSACTIONS]),
    "dimension": (customers.live_dimension, [CUSTOMERS]),
    "latest-profiles": (customers.latest_profiles, [CUSTOMERS]),
    "high-value-alerts": (alerts.high_value_alerts, [TRANSACTIONS]),
    "velocity-alerts": (alerts.velocity_alerts, [TRANSACTIONS]),
    "city-change-alerts": (alerts.city_change_alerts, [TRANSACTIONS]),
    "after-update-alerts": (alerts.after_update_alerts, FEEDS),
}

# Warehouse credentials come from these variables, to keep them out of the process list.
CREDENTIAL_ENV_VARS = {
    "user": "BANKSTRATA_JDBC_USER",
    "password": "BANKSTRATA_JDBC_PASSWORD",
}


def init(lake: Lake, args: Arguments) -> None:
    """Create the control tables and give each batch job a starting watermark."""
    lake.control.initialize(args.run_time)


def ingest_topic(lake: Lake, args: Arguments) -> None:
    """Stream a feed's topic into bronze."""
    feed = FEED_BY_NAME[args.feed]
    output = args.output or lake.bronze_path(feed)
    checkpoint = args.checkpoint or lake.checkpoint(feed.topic)
    ingest.ingest(
        lake.spark, feed, _build_topic(feed, args), output, checkpoint, args.every
    ).wait()


def load_silver(lake: Lake, args: Arguments) -> None:
    """Load a feed's new bronze rows into silver."""
    feed = _resolve_feed(args)
    if args.bronze:
        lake = Lake(lake.spark, lake.base_path, {f"bronze_{feed.name}": args.bronze})
    silver.load_silver(lake, feed, args.run_time, args.only_unseen)


def load_dimension(lake: Lake, args: Arguments) -> None:
    """Merge the new silver customer updates into the dimension."""
    load.load_dimension(lake, args.run_time, args.skip_stale)


def catch_up_dimension(lake: Lake, args: Arguments) -> None:
    """Merge a backlog into the dimension, keeping the versions in between."""
    load.catch_up_dimension(lake)


def run_batch(lake: Lake, args: Arguments) -> None:
    """Run both silver loads and then the dimension load."""
    paths.run_batch_jobs(lake, args.run_time)


def run_feed(lake: Lake, args: Arguments) -> None:
    """Take a topic's waiting messages to bronze, silver and, for customers, the dimension."""
    feed = FEED_BY_NAME[args.feed]
    paths.run_feed(lake, feed, _build_topic(feed, args), args.run_time)


def catch_up_lake(lake: Lake, args: Arguments) -> None:
    """Work off every backlog, from both topics to the dimension and the daily gold figures."""
    paths.catch_up_lake(
        lake, *(_build_topic(feed, args) for feed in FEEDS), args.run_time
    )


def backfill_feed(lake: Lake, args: Arguments) -> None:
    """Start a feed from a Parquet export of its messages, as if it had run at the given times."""
    messages = FolderTopic(args.path).read(lake.spark)
    paths.backfill_feed(lake, FEED_BY_NAME[args.feed], messages, args.run_times)


def stream(lake: Lake, args: Arguments) -> None:
    """Keep a live table up to date."""
    job, feeds = STREAMING_JOBS[args.job]
    job(lake, *(_build_topic(feed, args) for feed in feeds), every=args.every).wait()


def quarantine_bronze(lake: Lake, args: Arguments) -> None:
    """Set a feed's invalid bronze rows aside with their reasons."""
    quarantine.quarantine_bronze(lake, _resolve_feed(args))


def readmit_transactions(lake: Lake, args: Arguments) -> None:
    """Load rejected transactions that lack only a customer under their account's sole holder."""
    outcomes = readmission.readmit_transactions(
        lake, args.run_time, _resolve_feed(args)
    )
    lake.table("quarantine/readmissions").replace(outcomes)


def compact_silver(lake: Lake, args: Arguments) -> None:
    """Rewrite a feed's silver table into few files and without repeats."""
    upkeep.compact_silver(lake, FEED_BY_NAME[args.feed])


def rebuild_silver(lake: Lake, args: Arguments) -> None:
    """Rebuild the silver days that bronze still holds."""
    upkeep.rebuild_silver(lake, _resolve_feed(args), args.run_time)


def replay_bronze(lake: Lake, args: Arguments) -> None:
    """Send a feed's bronze rows to Kafka again."""
    feed = FEED_BY_NAME[args.feed]
    messages = replays.encode_replay_messages(lake.bronze(feed, args.after), feed)
    KafkaTopic(args.kafka, args.topic or feed.topic).send(messages)


def repair_dimension(lake: Lake, args: Arguments) -> None:
    """Make every customer's versions contiguous, with exactly one current."""
    integrity.repair_dimension(lake)


def add_missing_customers(lake: Lake, args: Arguments) -> None:
    """Add placeholder versions for customers who transact without a profile."""
    facts.add_missing_customers(lake, args.run_time)


def refresh_gold(lake: Lake, args: Arguments) -> None:
    """Merge the new silver transactions into the gold tables that are kept incrementally."""
    CleanTransactions(lake).refresh()
    facts.TransactionFacts(lake).refresh()
    MerchantMetrics(lake).refresh()
    estimates.refresh_customer_sketches(lake)


def add_verdicts(lake: Lake, args: Arguments) -> None:
    """Append a Parquet export of review verdicts to the lake's labels."""
    lake.labels.append(lake.spark.read.schema(FRAUD_LABEL_SCHEMA).parquet(args.path))


def train_fraud_model(lake: Lake, args: Arguments) -> None:
    """Fit and store the fraud model on the transactions and verdicts known before the run time."""
    known = classifier.prepare_model_inputs(CleanTransactions(lake).read())
    classifier.train(lake, known, lake.labels.read(), args.run_time)


def score_transactions(lake: Lake, args: Arguments) -> None:
    """Replace the fraud scores by those of the stored model."""
    recent = CleanTransactions(lake).ingested_from(
        classifier.get_lookback_start(args.since)
    )
    classifier.score(lake, recent, args.since)


def segment_customers(lake: Lake, args: Arguments) -> None:
    """Store each customer's segment."""
    rows = segments.segment_customers(
        lake, CleanTransactions(lake).read(), args.keep_model
    )
    lake.publish("customer_segments", rows)


def publish_staging(lake: Lake, args: Arguments) -> None:
    """Replace a warehouse's staging table by the pending customer updates."""
    staging.publish_staging(
        lake, _build_warehouse(lake, args).staging() if args.jdbc_url else None
    )


def merge_warehouse(lake: Lake, args: Arguments) -> None:
    """Merge the new silver customer updates into a warehouse's dimension, in one transaction."""
    warehouse = _build_warehouse(lake, args)
    if args.first_fill:
        warehouse.fill_dimension(lake.dimension.read())
        lake.control.set_watermark(
            args.job, lake.control.progress(DIMENSION_JOB).watermark
        )
    warehouse.merge_dimension(args.run_time, args.job)


def export_table(lake: Lake, args: Arguments) -> None:
    """Replace a warehouse's copy of the dimension or of a control table."""
    _build_warehouse(lake, args).export_table(args.table)


def import_table(lake: Lake, args: Arguments) -> None:
    """Take over the dimension or a control table from a warehouse."""
    _build_warehouse(lake, args).import_table(args.table, args.overwrite)


def adopt_silver(lake: Lake, args: Arguments) -> None:
    """Start a feed's silver table with a copy of an existing Parquet folder."""
    table = lake.silver(FEED_BY_NAME[args.feed])
    if not table.read().isEmpty():
        raise FileExistsError(f"{table.path} already has rows")
    table.append(lake.spark.read.schema(table.schema).parquet(args.path))


def unused_folders(lake: Lake, args: Arguments) -> None:
    """List the folders of a table that only replaced, failed or still running writes used."""
    for folder in lake.table(args.table).unused_folders():
        print(folder)


def query(lake: Lake, args: Arguments) -> None:
    """Run a report on a lake, or any query on a snapshot."""
    chosen = get_all_queries()[args.name]
    parameters = inspect.signature(chosen).parameters
    dates = {
        name: (
            parse_utc if parameters[name].annotation is datetime else date.fromisoformat
        )(text)
        for name, text in args.date
    }
    result = chosen(lake.spark, lake.base_path, **dates)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="bankstrata", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Lake, Arguments], None], *options
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        sub.add_argument("lake", help="the lake's base path or URI")
        for add_option in options:
            add_option(sub)
        return sub

    command(init, _run_time_option)

    sub = command(ingest_topic, _feed_option, _source_options, _every_option)
    sub.add_argument("--output", help="bronze folder, if not the lake's own")
    sub.add_argument("--checkpoint", help="checkpoint folder, if not the lake's own")

    sub = command(load_silver, _feed_option, _rules_option, _run_time_option)
    sub.add_argument(
        "--only-unseen", action="store_true", help="skip events already in silver"
    )
    sub.add_argument("--bronze", help="a bronze folder to read besides the lake's own")

    sub = command(load_dimension, _run_time_option)
    sub.add_argument(
        "--skip-stale", action="store_true", help="never roll a profile back"
    )

    command(catch_up_dimension)
    command(run_batch, _run_time_option)
    command(run_feed, _feed_option, _source_options, _run_time_option)
    command(catch_up_lake, _source_options, _run_time_option)

    sub = command(backfill_feed, _feed_option)
    sub.add_argument("path")
    sub.add_argument("run_times", type=parse_utc, nargs="+", metavar="run-time")

    command(stream, _source_options, _every_option).add_argument(
        "job", choices=STREAMING_JOBS
    )
    command(quarantine_bronze, _feed_option, _rules_option)
    command(readmit_transactions, _rules_option, _run_time_option).set_defaults(
        feed=TRANSACTIONS.name
    )
    command(compact_silver, _feed_option)
    command(rebuild_silver, _feed_option, _rules_option, _run_time_option)

    sub = command(replay_bronze, _feed_option)
    sub.add_argument("--kafka", required=True, metavar="SERVERS")
    sub.add_argument("--topic", help="topic to send to, if not the feed's own")
    sub.add_argument("--after", type=parse_utc, help="only rows ingested later")

    command(repair_dimension)
    command(add_missing_customers, _run_time_option)
    command(refresh_gold)
    command(add_verdicts).add_argument("path")
    command(train_fraud_model, _run_time_option)

    sub = command(score_transactions)
    sub.add_argument(
        "--since", type=parse_utc, required=True, help="first ingestion time to score"
    )

    sub = command(segment_customers)
    sub.add_argument(
        "--keep-model", action="store_true", help="use the segments learned before"
    )

    command(publish_staging).add_argument(
        "--jdbc-url", help="else a table in the lake is used"
    )
    command(export_table, _warehouse_options)

    sub = command(merge_warehouse, _run_time_option)
    sub.add_argument("--jdbc-url", required=True)
    sub.add_argument(
        "--first-fill", action="store_true", help="start from the lake's dimension"
    )
    sub.add_argument(
        "--job", default=DIMENSION_JOB, help="another name keeps both dimensions"
    )

    sub = command(import_table, _warehouse_options)
    sub.add_argument(
        "--overwrite", action="store_true", help="replace rows already in the lake"
    )

    command(adopt_silver, _feed_option).add_argument("path")
    command(unused_folders).add_argument("table", help="such as warehouse/customer_dim")

    sub = command(query)
    sub.epilog, sub.formatter_class = (
        format_catalog(),
        argparse.RawDescriptionHelpFormatter,
    )
    sub.add_argument(
        "name", choices=sorted(get_all_queries()), metavar="name", help="see below"
    )
    sub.add_argument(
        "--output", help="new Parquet folder for the result; else its start is shown"
    )
    sub.add_argument(
        "--date", nargs=2, action="append", default=[], metavar=("PARAMETER", "VALUE")
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("bankstrata").setLevel(logging.INFO)
    args.run(
        Lake(spark or build_session(f"bankstrata {args.run.__name__}"), args.lake), args
    )


def _resolve_feed(args: Arguments) -> Feed:
    feed = FEED_BY_NAME[args.feed]
    return (
        feed.with_rules(FINITE_AMOUNT_RULE)
        if args.finite_amounts and feed is TRANSACTIONS
        else feed
    )


def _build_topic(feed: Feed, args: Arguments) -> Topic:
    if args.kafka:
        return KafkaTopic(args.kafka, feed.topic, args.live, args.batch_size)
    return FolderTopic(f"{args.folder}/{feed.topic}", args.live, args.batch_size)


def _build_warehouse(lake: Lake, args: Arguments) -> Warehouse:
    credentials = {
        name: os.environ[variable]
        for name, variable in CREDENTIAL_ENV_VARS.items()
        if variable in os.environ
    }
    return Warehouse(lake, args.jdbc_url, credentials)


def _warehouse_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("table", choices=TABLE_NAMES)
    parser.add_argument("--jdbc-url", required=True)


def _feed_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("feed", choices=FEED_BY_NAME)


def _rules_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--finite-amounts", action="store_true", help="reject NaN and infinity"
    )


def _run_time_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--run-time", type=parse_utc, default=utc_now(), help="UTC; default: now"
    )


def _every_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--every", help="run until stopped at this interval, such as '30 seconds'"
    )


def _source_options(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", metavar="SERVERS", help="bootstrap servers")
    source.add_argument(
        "--folder", help="holds a folder of Parquet messages for each topic"
    )
    parser.add_argument(
        "--live", action="store_true", help="start at the newest message"
    )
    parser.add_argument(
        "--batch-size", type=int, help="most messages (or files) per micro-batch"
    )
