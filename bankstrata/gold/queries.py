"""Queries that build gold tables and reports from a lake or a snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bankstrata.gold import customers, estimates, segments, summaries, trends
from bankstrata.gold.clean import CleanTransactions
from bankstrata.gold.merchants import MerchantMetrics
from bankstrata.inputs import FIRST_REFRESH_TIME, Snapshot, open_inputs

REPORT_DATE = date(2025, 12, 23)


def clean_transactions_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the clean transactions table after an initial load and one incremental refresh.

    When this table exists, reports scan it instead of each deduplicating all of silver.
    """
    clean = CleanTransactions(Snapshot(spark, input_dir).lake("silver_transactions"))
    clean.refresh(before=FIRST_REFRESH_TIME)
    clean.refresh()
    return clean.table.read()


def gold_daily_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish daily metrics by city, channel and transaction type.

    Dashboards read this table instead of silver. Each run overwrites it, so late-arriving rows
    are attributed to their event date.
    """
    inputs = open_inputs(spark, input_dir)
    return inputs.lake().publish(
        "daily_summary", summaries.daily_summary(inputs.transactions())
    )


def gold_monthly_subtotals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish totals by month, city and channel, with subtotals and a grand total.

    Distinct customer counts are not additive, so each drill-down level is stored separately.
    """
    inputs = open_inputs(spark, input_dir)
    subtotals = summaries.monthly_subtotals(inputs.transactions())
    return inputs.lake().publish("monthly_subtotals", subtotals)


def gold_merchant_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the daily merchant metrics table after an initial load and one incremental refresh.

    A refresh overwrites only the weekly partitions with new rows and matches a full rebuild.
    """
    metrics = MerchantMetrics(Snapshot(spark, input_dir).lake("silver_transactions"))
    metrics.refresh(before=FIRST_REFRESH_TIME)
    metrics.refresh()
    return metrics.read()


def customer_kpis(
    spark: SparkSession, input_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Publish customer KPIs, with recency measured as of `report_date`.

    The table has one row per customer and is the starting point for customer service and campaigns.
    """
    inputs = open_inputs(spark, input_dir)
    kpis = customers.compute_customer_kpis(inputs.transactions(), report_date)
    return inputs.lake().publish("customer_kpis", kpis)


def customer_risk_mart(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish monthly spend by the customer's risk rating and city as of each transaction.

    With point-in-time attributes, a later rating change never reclassifies historical spend.
    """
    inputs = open_inputs(spark, input_dir)
    mart = summaries.risk_mart(inputs.transactions(), inputs.read("customer_dim"))
    return inputs.lake().publish("risk_mart", mart)


def top_merchants_by_city(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top ten merchants by transaction volume for each city and month.

    Their shares show how concentrated a city's business is among a few merchants.
    """
    return summaries.rank_top_merchants(open_inputs(spark, input_dir).transactions())


def amount_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact median and tail percentiles of the amount per transaction type.

    These are used to set amount limits, so each is an observed value rather than an interpolation.
    """
    return summaries.compute_amount_percentiles(
        open_inputs(spark, input_dir).transactions()
    )


def account_running_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build monthly account statements with a running total of spend.

    Lines follow event time, including late-arriving events; the last line holds the monthly total.
    """
    return summaries.build_account_statements(
        open_inputs(spark, input_dir).transactions()
    )


def customer_cohort_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the share of each monthly cohort that transacts in each week.

    This shows whether newer cohorts stay as active as older ones.
    """
    inputs = open_inputs(spark, input_dir)
    return customers.compute_cohort_retention(
        inputs.transactions(), inputs.read("customer_dim")
    )


def customer_value_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and monetary (RFM) scores.

    Scores are quintiles across all customers, with 5 the best, and are used for campaign targeting.
    """
    return customers.compute_rfm_scores(open_inputs(spark, input_dir).transactions())


def customer_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each customer's behavioural features and the segment assigned by the model.

    The model is persisted so that new customers can be assigned without changing the segments.
    """
    inputs = open_inputs(spark, input_dir)
    return segments.segment_customers(inputs.lake(), inputs.transactions())


def city_daily_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute daily spend per city with a seven-day moving average and week-over-week change.

    Dates without transactions are zero-filled, so charts have no gaps and weekly seasonality
    averages out.
    """
    inputs = open_inputs(spark, input_dir)
    calendar = trends.Calendar.of_ingestion(inputs.read("silver_transactions"))
    return trends.compute_city_trend(inputs.transactions(), calendar)


def daily_volume_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forecast daily transaction counts per type for the next two weeks.

    A linear trend with day-of-week seasonality is easy to verify and enough for capacity planning.
    """
    inputs = open_inputs(spark, input_dir)
    calendar = trends.Calendar.of_ingestion(inputs.read("silver_transactions"))
    return trends.forecast_volume(inputs.transactions(), calendar)


def approx_active_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active customers from stored daily HLL sketches.

    Sketches are mergeable, so any other date range can be queried without rescanning silver.
    """
    lake = open_inputs(spark, input_dir).lake("silver_transactions")
    return estimates.active_customers(estimates.refresh_customer_sketches(lake))


def approx_amount_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of the amount per week and channel.

    The estimates are accurate enough for charts and, unlike exact percentiles, need no sort.
    """
    return estimates.estimate_weekly_amount_quantiles(
        open_inputs(spark, input_dir).transactions()
    )
