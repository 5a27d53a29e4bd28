"""Gap-filled daily time series: trends per city and forecasts per transaction type."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankstrata.functions.times import date_of

FORECAST_TYPES = ("UPI", "CARD", "ATM", "NETBANKING")
FORECAST_DAYS = 14

# Two observations per weekday are enough to determine the slope and every weekday's intercept.
MIN_HISTORY_DAYS = 14


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range from `first` to `last`. Both are None if the range is empty."""

    first: date | None
    last: date | None

    @classmethod
    def of_ingestion(cls, silver_df: DataFrame) -> "Calendar":
        """Return silver's ingestion date range. Event times are unsuitable: a few are years off."""
        ingestion_date = date_of("ingestion_time")
        return cls(*silver_df.agg(F.min(ingestion_date), F.max(ingestion_date)).first())

    def bounds(self) -> tuple[Column, Column]:
        return F.lit(self.first).cast("date"), F.lit(self.last).cast("date")


def compute_city_trend(transactions: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute daily spend per city with its 7-day moving average and week-over-week ratio."""
    start_date, end_date = calendar.bounds()
    daily_totals = (
        transactions.filter("city IS NOT NULL")
        .groupBy("city", date_of("event_time").alias("event_date"))
        .agg(F.count("*").alias("transactions"), F.sum("amount").alias("total_amount"))
    )
    # There is one row per city and date, so the date range bounds each window partition's size.
    city_window = Window.partitionBy("city").orderBy("event_date")
    prev_week_amount = F.lag("total_amount", 7).over(city_window)
    return (
        _fill_missing_dates(daily_totals, "city", F.date_sub(start_date, 7), end_date)
        .withColumn(
            "mean_7d", F.sum("total_amount").over(city_window.rowsBetween(-6, 0)) / 7
        )
        .withColumn("week_ratio", F.try_divide("total_amount", prev_week_amount))
        .filter(F.col("event_date") >= start_date)
    )


def forecast_volume(
    transactions: DataFrame, calendar: Calendar, horizon_days: int = FORECAST_DAYS
) -> DataFrame:
    """Forecast daily counts per type by least squares, with weekday intercepts and a shared slope.

    The calendar's last date is incomplete, so the forecast starts there. The fit has a closed
    form: the slope is pooled across weekdays, and each weekday's line passes through its mean.
    """
    start_date, end_date = calendar.bounds()
    daily_counts = (
        transactions.filter(F.col("transaction_type").isin(*FORECAST_TYPES))
        .filter(F.datediff(end_date, start_date) >= MIN_HISTORY_DAYS)
        .groupBy("transaction_type", date_of("event_time").alias("event_date"))
        .count()
    )
    history = _fill_missing_dates(
        daily_counts, "transaction_type", start_date, F.date_sub(end_date, 1)
    )
    day_offset = F.datediff("event_date", end_date)
    weekday_stats = history.groupBy(
        "transaction_type", F.pmod(day_offset, F.lit(7)).alias("weekday")
    ).agg(
        F.avg(day_offset).alias("mean_day"),
        F.avg("count").alias("mean_count"),
        F.regr_sxy("count", day_offset).alias("covariation"),
        F.regr_sxx("count", day_offset).alias("variation"),
    )
    type_window = Window.partitionBy("transaction_type")
    slope = F.sum("covariation").over(type_window) / F.sum("variation").over(
        type_window
    )
    return (
        weekday_stats.withColumn("slope", slope)
        .filter(F.col("weekday") < horizon_days)
        .withColumn(
            "day", F.explode(F.sequence("weekday", F.lit(horizon_days - 1), F.lit(7)))
        )
        .select(
            "transaction_type",
            F.date_add(end_date, "day").alias("forecast_date"),
            F.expr("mean_count + slope * (day - mean_day)").alias("forecast"),
        )
    )


def _fill_missing_dates(
    daily_df: DataFrame, key: str, start_date: Column, end_date: Column
) -> DataFrame:
    """Return one row per key and date in the inclusive range, filling missing metrics with 0."""
    metric_cols = [name for name in daily_df.columns if name not in (key, "event_date")]
    entry = F.struct("event_date", F.struct(*metric_cols))
    entry_in_range = F.when(F.col("event_date").between(start_date, end_date), entry)
    return (
        daily_df.groupBy(key)
        .agg(F.map_from_entries(F.collect_list(entry_in_range)).alias("by_date"))
        .select("*", F.explode(F.sequence(start_date, end_date)).alias("event_date"))
        .selectExpr(
            key,
            "event_date",
            *(
                f"coalesce(by_date[event_date].`{name}`, 0) AS `{name}`"
                for name in metric_cols
            ),
        )
    )
