"""Quarantine rejected bronze rows with their rejection reasons for inspection and repair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.feeds import CUSTOMERS, Feed
from bankstrata.functions.times import from_iso_string, to_iso_string
from bankstrata.lake import Lake
from bankstrata.operators.joins import join_lookup
from bankstrata.operators.quality import passes_rules, rejected


def quarantine_bronze(lake: Lake, feed: Feed) -> DataFrame:
    """Append newly rejected bronze rows to the feed's quarantine table and return the full table.

    The table tracks its own watermark, so the job is idempotent and runs independently of the
    silver load.
    """
    table = lake.table(
        f"quarantine/{feed.name}", measures=["max(ingestion_time) AS newest"]
    )
    pending_df = lake.bronze(feed, after=from_iso_string(table.notes().get("through")))
    table.append(
        rejected(pending_df, feed.rules),
        lambda write_result: (
            {"through": to_iso_string(write_result.figures["newest"])}
            if write_result.rows
            else {}
        ),
    )
    return table.read()


def mark_superseded(quarantined_df: DataFrame, bronze_df: DataFrame) -> DataFrame:
    """Flag rejected updates as `superseded` if a later valid update makes a repair unnecessary."""
    latest_valid_df = (
        bronze_df.filter(passes_rules(CUSTOMERS.rules))
        .groupBy("customer_id")
        .agg(F.max("ingestion_time").alias("newest_valid"))
    )
    return join_lookup(quarantined_df, latest_valid_df, ["customer_id"]).selectExpr(
        *quarantined_df.columns, "(newest_valid > ingestion_time) IS TRUE AS superseded"
    )
