"""Repair transactions that were rejected only for a missing customer id."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.feeds import TRANSACTIONS, Feed
from bankstrata.lake import Lake
from bankstrata.operators.bloom import prefilter_by_keys
from bankstrata.operators.dedup import earliest_per_key
from bankstrata.operators.joins import join_lookup
from bankstrata.operators.quality import not_null_rules, passes_rules
from bankstrata.plans.silver import with_lineage
from bankstrata.sources.scratch import materialize

READMITTED = "readmitted"
REPORT_COLUMNS = (
    "transaction_id",
    "account_id",
    "amount",
    "ingestion_time",
    "outcome",
    "customer_id",
)


def readmit_transactions(
    lake: Lake, run_time: datetime, feed: Feed = TRANSACTIONS
) -> DataFrame:
    """Load transactions with no customer id under their account holder, if silver has exactly one.

    Returns the earliest record of each transaction with its `outcome`: 'superseded' if a valid copy
    exists, 'no_holder', 'several_holders' or 'readmitted'. Readmitted transactions count as
    superseded on later runs, so a rerun appends nothing.
    """
    silver = lake.silver(feed)
    other_rules = [
        rule for rule in feed.rules if rule not in not_null_rules("customer_id")
    ]
    eligible_df = lake.bronze(feed).filter(passes_rules(other_rules))
    missing_customer_df = materialize(
        earliest_per_key(
            eligible_df.filter("customer_id IS NULL"), feed.key, "ingestion_time"
        )
    )
    valid_keys_df = eligible_df.filter("customer_id IS NOT NULL").select(*feed.key)
    known_keys_df = valid_keys_df.union(silver.read().select(*feed.key))
    candidates_df = prefilter_by_keys(
        known_keys_df, missing_customer_df, feed.key, missing_customer_df.count()
    ).distinct()
    account_holders_df = (
        silver.read()
        .filter("account_id != '' AND customer_id != ''")
        .groupBy("account_id")
        .agg(
            F.min("customer_id").alias("holder"),
            F.max("customer_id").alias("last_holder"),
        )
    )
    outcome = (
        F.when(F.col("has_copy"), "superseded")
        .when(F.col("holder").isNull(), "no_holder")
        .when(F.col("holder") != F.col("last_holder"), "several_holders")
        .otherwise(READMITTED)
    )
    is_readmitted = F.col("outcome") == READMITTED
    flagged_df = missing_customer_df.join(
        candidates_df.withColumn("has_copy", F.lit(True)), list(feed.key), "left"
    )
    classified_df = materialize(
        join_lookup(flagged_df, account_holders_df, ["account_id"])
        .withColumn("outcome", outcome)
        .withColumn("customer_id", F.when(is_readmitted, F.col("holder")))
    )
    if not classified_df.filter(is_readmitted).isEmpty():
        silver.require_new(run_time)
        silver.append(with_lineage(classified_df.filter(is_readmitted), run_time))
    return classified_df.select(*REPORT_COLUMNS)
