"""Transaction aggregates by time, city, channel and merchant."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.dimension.views import with_version_as_of
from bankstrata.functions.text import UNKNOWN_RATING, rating
from bankstrata.functions.times import date_of, month_of
from bankstrata.operators.dedup import top_n_per_key
from bankstrata.operators.ranking import exact_percentiles
from bankstrata.operators.timeline import Timeline, row_count, sum_measure


def volume_aggregates() -> list[Column]:
    """Return the shared aggregates: transaction count, distinct customers and total amount."""
    return [
        F.count("*").alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("amount").alias("total_amount"),
    ]


def daily_summary(transactions: DataFrame) -> DataFrame:
    """Aggregate transactions by event date, city, channel and type.

    Late-arriving rows count towards their event date.
    """
    event_date = date_of("event_time").alias("event_date")
    return transactions.groupBy(event_date, "city", "channel", "transaction_type").agg(
        *volume_aggregates(),
        F.avg("amount").alias("mean_amount"),
        F.max("amount").alias("max_amount"),
    )


def daily_activity(transactions: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute volume metrics and count customers missing from the dimension, per event date."""
    customer_daily_totals = transactions.groupBy(
        date_of("event_time").alias("event_date"), "customer_id"
    ).agg(F.count("*").alias("transactions"), F.sum("amount").alias("total_amount"))
    known_customers = (
        dimension.select("customer_id").distinct().withColumn("known", F.lit(True))
    )
    return (
        customer_daily_totals.join(known_customers, "customer_id", "left")
        .groupBy("event_date")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.count("*").alias("customers"),
            F.sum("total_amount").alias("total_amount"),
            F.count_if(F.col("known").isNull()).alias("unknown_customers"),
        )
    )


def monthly_subtotals(transactions: DataFrame) -> DataFrame:
    """Roll up volume metrics from month, city and channel (`depth` 3) to a grand total (0)."""
    rollup_cols = ("month_start", "city", "channel")
    # Pre-aggregate per customer, since the rollup replicates its input once per grouping set.
    customer_totals = (
        transactions.withColumn("month_start", month_of("event_time"))
        .groupBy(*rollup_cols, "customer_id")
        .agg(F.count("*").alias("transactions"), F.sum("amount").alias("total_amount"))
    )
    # A rollup over empty input has no grand total, so add a zero-valued placeholder row.
    placeholder_df = transactions.sparkSession.sql(
        "SELECT 0L AS transactions, 0D AS total_amount"
    )
    depth = len(rollup_cols) - F.bit_count(F.grouping_id())
    return (
        customer_totals.unionByName(placeholder_df, allowMissingColumns=True)
        .rollup(*rollup_cols)
        .agg(
            depth.alias("depth"),
            F.sum("transactions").alias("transactions"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("total_amount").alias("total_amount"),
        )
        .select("depth", *rollup_cols, "transactions", "customers", "total_amount")
        .filter("transactions > 0 OR depth = 0")
    )


def risk_mart(transactions: DataFrame, dimension: DataFrame) -> DataFrame:
    """Aggregate monthly metrics by customer risk rating and home city as of the event time.

    `rating_conflicts` counts transactions whose source rating differs from the profile rating,
    where both are known.
    """
    projected_df = transactions.select(
        "customer_id",
        "event_time",
        "amount",
        rating("risk_rating").alias("sent_rating"),
    )
    sent_rating = F.col("sent_rating")
    profile_rating = F.col("profile_rating")
    is_conflict = (
        (sent_rating != profile_rating)
        & (sent_rating != UNKNOWN_RATING)
        & (profile_rating != UNKNOWN_RATING)
    )
    return (
        with_version_as_of(projected_df, dimension, "event_time", "city", "risk_rating")
        .withColumn("profile_rating", rating("version.risk_rating"))
        .groupBy(
            month_of("event_time").alias("month_start"),
            "profile_rating",
            F.col("version.city").alias("home_city"),
        )
        .agg(*volume_aggregates(), F.count_if(is_conflict).alias("rating_conflicts"))
    )


def rank_top_merchants(transactions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` merchants by transaction count per month and city, with market share."""
    market_keys = ["month_start", "city"]
    merchant_totals = (
        transactions.filter("city != '' AND merchant != ''")
        .groupBy(month_of("event_time").alias("month_start"), "city", "merchant")
        .agg(F.count("*").alias("transactions"), F.sum("amount").alias("total_amount"))
    )
    market_sizes = merchant_totals.groupBy(*market_keys).agg(
        F.sum("transactions").alias("market_size")
    )
    order_by = [F.desc("transactions"), "merchant"]
    top_merchants = top_n_per_key(
        merchant_totals, market_keys, order_by, top_n, "merchant_rank"
    )
    return top_merchants.join(market_sizes, market_keys).selectExpr(
        *market_keys,
        "merchant_rank",
        "merchant",
        "transactions",
        "total_amount",
        "transactions / market_size AS share",
    )


def compute_amount_percentiles(
    transactions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact amount percentiles per transaction type, without interpolation."""
    percentiles_df = exact_percentiles(
        transactions, ["transaction_type"], "amount", percentiles
    )
    return percentiles_df.withColumnRenamed("n", "transactions")


def build_account_statements(transactions: DataFrame) -> DataFrame:
    """Build monthly account statements with a line number and running total per transaction."""
    month_start = month_of("event_time").alias("month_start")
    lines = transactions.select(
        "transaction_id", "account_id", month_start, "event_time", "amount"
    )
    timeline = Timeline.by_time(
        ["account_id", "month_start"], "event_time", "transaction_id"
    )
    numbered_lines = timeline.running(
        lines, line_no=row_count(), running_amount=sum_measure(F.col("amount"))
    )
    return numbered_lines.select(
        "transaction_id",
        "account_id",
        "month_start",
        "line_no",
        "event_time",
        "amount",
        "running_amount",
    )
