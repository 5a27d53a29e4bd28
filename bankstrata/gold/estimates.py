"""Approximate aggregates based on sketches, whose size is independent of the row count."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.feeds import TRANSACTIONS
from bankstrata.functions.times import date_of, week_of
from bankstrata.lake import Lake
from bankstrata.plans.increments import get_pending_loads
from bankstrata.transactions import with_event_time

# 2^14 registers: at most 16 kB per date and a standard error of about 0.8 %.
HLL_LOG_REGISTERS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def daily_customer_sketches(silver: DataFrame) -> DataFrame:
    """Build a HyperLogLog (HLL) sketch of active customers for each event date.

    Duplicates do not affect a sketch, so the input is not deduplicated.
    """
    # Hash the ID first: HLL sketches ignore the empty string, which is a valid customer ID.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), HLL_LOG_REGISTERS)
    by_date = with_event_time(silver).groupBy(date_of("event_time").alias("event_date"))
    return by_date.agg(sketch.alias("customers")).filter("event_date IS NOT NULL")


def refresh_customer_sketches(lake: Lake) -> DataFrame:
    """Merge new silver rows into the stored daily sketches and return all sketches."""
    table = lake.table("gold/daily_customer_sketches")
    pending = get_pending_loads(lake.silver(TRANSACTIONS), table.notes())
    if pending is not None:
        sketches = daily_customer_sketches(pending.transactions)
        if pending.after is not None:
            by_date = sketches.union(table.read()).groupBy("event_date")
            sketches = by_date.agg(F.hll_union_agg("customers").alias("customers"))
        table.replace(sketches, pending.position)
    return table.read()


def estimate_active_customers(
    sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate the distinct customer count for an inclusive date range from the stored sketches."""
    in_range = sketches.filter(F.col("event_date").between(start_date, end_date))
    return in_range.agg(F.hll_sketch_estimate(F.hll_union_agg("customers"))).first()[0]


def active_customers(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate `active_<n>d`, the rolling `n`-day distinct customers, for each date with a sketch."""

    def build_estimate_expr(days: int) -> str:
        return f"hll_sketch_estimate(hll_union_agg(if(age < {days}, customers, NULL)))"

    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("event_date", "age").alias("event_date"))
        .agg(
            F.min("age").alias("youngest"),
            *(
                F.expr(build_estimate_expr(days)).alias(f"active_{days}d")
                for days in window_days
            ),
        )
        .filter("youngest = 0")
        .drop("youngest")
    )


def estimate_weekly_amount_quantiles(
    transactions: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute approximate amount percentiles per week and channel."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        transactions.groupBy(week_of("event_time").alias("week_start"), "channel")
        .agg(
            F.count("*").alias("transactions"),
            F.percentile_approx("amount", fractions, QUANTILE_ACCURACY).alias("found"),
        )
        .withColumns(
            {
                f"p{percentile}": F.col("found")[index]
                for index, percentile in enumerate(percentiles)
            }
        )
        .drop("found")
    )
