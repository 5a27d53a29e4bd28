"""Fraud review labels: latest verdicts, turnaround times and point-of-compromise analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.functions.times import date_of, seconds_between, week_of
from bankstrata.operators.joins import join_lookup
from bankstrata.sources.scratch import materialize

SECONDS_PER_HOUR = 3_600

# Assume stolen details are used within this many days of the start of the week of compromise.
EXPOSURE_DAYS = 35

LATEST_LABEL_EXPR = "max(struct(labeled_at, is_fraud)).is_fraud"


def verdicts(labels: DataFrame) -> DataFrame:
    """Return the latest `is_fraud` label for each labelled transaction; ties resolve to fraud."""
    return labels.groupBy("transaction_id").agg(
        F.expr(LATEST_LABEL_EXPR).alias("is_fraud")
    )


def compute_label_turnaround(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute label coverage, label latency and conflicting label counts per ingestion week.

    A week's labels are only suitable for training once the typical labelling delay has passed.
    `disputed` counts transactions with conflicting labels and indicates label noise.
    """
    reviews = labels.groupBy("transaction_id").agg(
        F.expr(LATEST_LABEL_EXPR).alias("is_fraud"),
        (F.min("is_fraud") != F.max("is_fraud")).alias("is_disputed"),
        F.min("labeled_at").alias("first_verdict"),
    )
    latency_seconds = seconds_between(
        F.col("ingestion_time"), F.col("first_verdict")
    ).cast("double")
    return (
        transactions.join(reviews, "transaction_id", "left")
        .groupBy(week_of("ingestion_time").alias("week_start"))
        .agg(
            F.count("*").alias("transactions"),
            F.count("is_fraud").alias("reviewed"),
            F.count_if("is_fraud").alias("frauds"),
            F.count_if("is_disputed").alias("disputed"),
            (F.avg(latency_seconds) / SECONDS_PER_HOUR).alias("mean_hours"),
            (F.max(latency_seconds) / SECONDS_PER_HOUR).alias("max_hours"),
        )
    )


def find_points_of_compromise(
    transactions: DataFrame, labels: DataFrame, exposure_days: int = EXPOSURE_DAYS
) -> DataFrame:
    """Find merchant-week pairs whose customers had their first confirmed fraud soon afterwards.

    Payment details are stolen at one merchant and used elsewhere, so a breach shows up as a
    merchant common to the victims. A customer is a victim if their first fraud occurs within
    `exposure_days` of the week's start. Every pair with more than one victim is returned. Rank
    them by `lift`, the pair's victim rate divided by the rate across all visits that week.
    """
    transactions = materialize(
        transactions.select("transaction_id", "customer_id", "event_time", "merchant")
    )
    first_frauds = (
        transactions.join(verdicts(labels).filter("is_fraud"), "transaction_id")
        .groupBy("customer_id")
        .agg(F.min("event_time").alias("first_fraud"))
    )
    visits = (
        transactions.filter("merchant != ''")
        .groupBy(week_of("event_time").alias("week_start"), "merchant", "customer_id")
        .agg(F.min("event_time").alias("visited"))
    )
    is_victim = F.datediff(date_of("first_fraud"), "week_start") < exposure_days
    merchant_counts = materialize(
        join_lookup(visits, first_frauds, ["customer_id"])
        .filter("first_fraud IS NULL OR visited < first_fraud")
        .groupBy("week_start", "merchant")
        .agg(F.count("*").alias("customers"), F.count_if(is_victim).alias("victims"))
    )
    baseline_rate = (F.sum("victims") / F.sum("customers")).alias("usual_share")
    weekly_baselines = merchant_counts.groupBy("week_start").agg(baseline_rate)
    candidates = join_lookup(
        merchant_counts.filter("victims > 1"), weekly_baselines, ["week_start"]
    )
    return candidates.selectExpr(
        *merchant_counts.columns, "victims / customers / usual_share AS lift"
    )
