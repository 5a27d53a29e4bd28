"""Customer-level and cohort-level metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.functions import money
from bankstrata.functions.times import date_of, epoch_micros, month_of, week_of
from bankstrata.operators.ranking import exact_percentiles
from bankstrata.sources.scratch import materialize

QUINTILES = (20, 40, 60, 80)


def compute_customer_kpis(transactions: DataFrame, report_date: date) -> DataFrame:
    """Compute volume, spend, recency, active days, account count and top channel per customer.

    Grouping sets aggregate transactions by day, account and channel in a single pass, so all
    metrics come from two aggregations and no join.
    """
    dimensions = ("event_date", "account_id", "channel")
    dimension_totals = (
        transactions.withColumn("event_date", date_of("event_time"))
        .groupingSets(
            [["customer_id", dimension] for dimension in dimensions],
            "customer_id",
            *dimensions,
        )
        .agg(
            F.count("*").alias("rows"),
            F.sum("amount").alias("spent"),
            F.max("amount").alias("max_amount"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )
    transaction_count = F.expr("sum(rows) FILTER (WHERE event_date IS NOT NULL)")
    total_amount = F.expr("sum(spent) FILTER (WHERE event_date IS NOT NULL)")
    top_channel = F.expr(
        "min(struct(-rows, channel)) FILTER (WHERE channel IS NOT NULL)"
    )
    return dimension_totals.groupBy("customer_id").agg(
        transaction_count.alias("transactions"),
        total_amount.alias("total_amount"),
        (total_amount / transaction_count).alias("mean_amount"),
        F.max("max_amount").alias("max_amount"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.count("event_date").alias("active_days"),
        F.count("account_id").alias("accounts"),
        F.datediff(F.lit(report_date), F.max("event_date")).alias("recency_days"),
        top_channel["channel"].alias("top_channel"),
    )


def compute_cohort_retention(
    transactions: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Compute the share of each monthly cohort that is active in each week.

    A customer's cohort is the month in which they first appear in the dimension.
    """
    cohorts = (
        dimension.groupBy("customer_id")
        .agg(F.min("effective_from").alias("entered"))
        .select("customer_id", month_of("entered").alias("cohort_month"))
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    active_weeks = transactions.select(
        "customer_id", week_of("event_time").alias("week_start")
    ).distinct()
    return (
        active_weeks.join(cohorts, "customer_id")
        .groupBy("cohort_month", "week_start")
        .agg(F.count("*").alias("active_customers"))
        .join(cohort_sizes, "cohort_month")
        .selectExpr(
            "cohort_month",
            "week_start",
            "cohort_size",
            "active_customers",
            "active_customers / cohort_size AS active_share",
        )
    )


def compute_rfm_scores(transactions: DataFrame) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and spend; ties get the same score.

    A score is one plus the number of quintile boundaries that the value exceeds. This needs only
    twelve exact boundaries and avoids a global ranking of customers.
    """
    amounts = materialize(transactions.select("customer_id", "event_time", "amount"))
    digit_sums = [
        F.sum(digit)
        for digit in money.to_minor_unit_digits("amount", money.get_max_amount(amounts))
    ]
    customers = materialize(
        amounts.groupBy("customer_id").agg(
            F.max("event_time").alias("last_time"),
            F.count("*").alias("transactions"),
            money.digits_to_amount(digit_sums).alias("total_amount"),
            money.sort_key(digit_sums).alias("exact_total"),
        )
    )
    metrics = {
        "recency_score": F.array(epoch_micros("last_time")),
        "frequency_score": F.array("transactions"),
        "spend_score": F.col("exact_total"),
    }
    metric_values = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "value"
    )
    percentile_rows = exact_percentiles(
        metric_values, ["score"], "value", QUINTILES
    ).collect()
    bounds = {
        row.score: [row[f"p{percentile}"] for percentile in QUINTILES]
        for row in percentile_rows
    }

    def compute_score(name: str) -> Column:
        thresholds = (
            F.lit(bound).cast("array<long>") for bound in bounds.get(name, [])
        )
        return sum(
            ((metrics[name] > threshold).cast("int") for threshold in thresholds),
            F.lit(1),
        ).alias(name)

    return customers.select(
        "customer_id",
        "last_time",
        "transactions",
        "total_amount",
        *map(compute_score, metrics),
    )
