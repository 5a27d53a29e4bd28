"""Graph analysis of customers linked by shared devices."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankstrata.fraud.verdicts import verdicts
from bankstrata.functions.times import (
    epoch_micros,
    floor_to_multiple,
    from_epoch_micros,
    to_micros,
)
from bankstrata.operators.components import connected_components
from bankstrata.operators.joins import join_lookup
from bankstrata.operators.timeline import Timeline
from bankstrata.sources.scratch import materialize

PEAK_WINDOW = timedelta(hours=24)

# Devices with more customers than this are treated as public (e.g. ATMs) and excluded from the graph.
PUBLIC_DEVICE_CUSTOMER_THRESHOLD = 20

PROPAGATION_STEPS = 10

# Steps between score checkpoints, which limit recomputation after an executor is lost.
CHECKPOINT_INTERVAL = 4


def find_shared_devices(
    transactions: DataFrame, span: timedelta = PEAK_WINDOW
) -> DataFrame:
    """Return devices with multiple customers, and each one's peak customer count within any `span`.

    Uses a sweep line: a customer is active for `span` after each use, the interval boundaries
    become +1/-1 deltas, and the peak is the maximum running sum of those deltas.
    """
    span_micros = to_micros(span)
    # Collapse a customer's uses of a device within each span-sized time bucket into one interval.
    intervals = (
        transactions.filter("device_id != ''")
        .groupBy(
            "device_id",
            "customer_id",
            floor_to_multiple(epoch_micros("event_time"), span_micros),
        )
        .agg(
            F.count("*").alias("transactions"),
            F.min("event_time").alias("first_used"),
            F.max("event_time").alias("last_used"),
        )
        .select("device_id", "customer_id", "transactions", "first_used", "last_used")
    )
    intervals = materialize(intervals)
    shared_devices = (
        intervals.groupBy("device_id")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.sum("transactions").alias("transactions"),
            F.min("first_used").alias("first_used"),
            F.max("last_used").alias("last_used"),
        )
        .filter("customers > 1")
    )
    shared_devices = materialize(shared_devices)
    shared_intervals = join_lookup(
        intervals, shared_devices.select("device_id"), ["device_id"], "inner"
    )
    return shared_devices.join(
        _count_peak_customers(shared_intervals, span_micros), "device_id"
    ).select(
        "device_id",
        "customers",
        "transactions",
        "peak_customers",
        "first_used",
        "last_used",
    )


def _count_peak_customers(intervals: DataFrame, span_micros: int) -> DataFrame:
    interval_window = Window.partitionBy("device_id", "customer_id").orderBy("enters")
    deltas = (
        intervals.withColumn("enters", epoch_micros("first_used"))
        .withColumn("leaves", epoch_micros("last_used") + span_micros + 1)
        .withColumn("leaves", F.least("leaves", F.lead("enters").over(interval_window)))
        .selectExpr("device_id", "stack(2, enters, 1, leaves, -1) AS (moment, step)")
        .groupBy("device_id", from_epoch_micros(F.col("moment")).alias("moment"))
        .agg(F.sum("step").alias("step"))
    )
    # Compute the running sum per slice first, so a burst on one device is not skewed onto one task.
    slice_window = Window.partitionBy("device_id", "_slice").orderBy("moment")
    device_window = Window.partitionBy("device_id").orderBy("_slice")
    return (
        Timeline.by_time(["device_id"], "moment")
        .sliced(materialize(deltas))
        .withColumn("rise", F.sum("step").over(slice_window))
        .groupBy("device_id", "_slice")
        .agg(F.sum("step").alias("net"), F.max("rise").alias("rise"))
        .withColumn(
            "peak", F.sum("net").over(device_window) - F.col("net") + F.col("rise")
        )
        .groupBy("device_id")
        .agg(F.max("peak").alias("peak_customers"))
    )


def device_links(
    silver: DataFrame, max_customers: int = PUBLIC_DEVICE_CUSTOMER_THRESHOLD
) -> DataFrame:
    """Return distinct customer-device pairs, excluding public devices.

    Each row includes the device's customer count (`users`) and lowest customer ID (`first_user`).
    """
    with_ids = silver.filter("customer_id != '' AND device_id != ''")
    links = with_ids.select("customer_id", "device_id").distinct()
    private_devices = (
        links.groupBy("device_id")
        .agg(F.count("*").alias("users"), F.min("customer_id").alias("first_user"))
        .filter(F.col("users") <= max_customers)
    )
    return join_lookup(links, private_devices, ["device_id"], "inner")


def confirmed_customers(silver: DataFrame, labels: DataFrame) -> DataFrame:
    """Return customers with a transaction labeled as fraud, flagged as `confirmed`."""
    fraud_labels = verdicts(labels).filter("is_fraud")
    transactions = silver.select("transaction_id", "customer_id")
    fraud_transactions = join_lookup(
        transactions, fraud_labels, ["transaction_id"], "inner"
    )
    return (
        fraud_transactions.select("customer_id")
        .distinct()
        .withColumn("confirmed", F.lit(True))
    )


def find_fraud_rings(silver: DataFrame, labels: DataFrame) -> DataFrame:
    """Group customers into connected components by shared device, with size and confirmed count."""
    # Linking a device's users to one representative connects them without generating every pair.
    edges = device_links(silver).select("customer_id", "first_user")
    members = connected_components(edges).toDF("customer_id", "ring_id")
    ring_stats = (
        members.join(confirmed_customers(silver, labels), "customer_id", "left")
        .groupBy("ring_id")
        .agg(
            F.count("*").alias("ring_size"),
            F.count("confirmed").alias("fraud_customers"),
        )
    )
    return join_lookup(members, ring_stats, ["ring_id"]).select(
        "customer_id", "ring_id", "ring_size", "fraud_customers"
    )


def propagate_risk(
    silver: DataFrame, labels: DataFrame, num_steps: int = PROPAGATION_STEPS
) -> DataFrame:
    """Compute each customer's `risk_score` by propagating confirmed fraud across shared devices.

    In each step, a device's score is the mean of its customers' scores. A customer's new score is
    the average of their base score (1 if confirmed, else 0) and their mean device score. Customers
    with no shared devices keep their base score, so only links to shared devices are iterated over.
    """
    customers = materialize(
        silver.filter("customer_id != ''")
        .select("customer_id")
        .distinct()
        .join(confirmed_customers(silver, labels), "customer_id", "left")
        .selectExpr("customer_id", "confirmed IS NOT NULL AS confirmed")
    ).withColumn("base", F.col("confirmed").cast("double"))
    links = device_links(silver)
    degrees = links.groupBy("customer_id").agg(F.count("*").alias("devices"))
    shared_links = materialize(
        join_lookup(
            links.filter("users > 1"),
            degrees.join(customers, "customer_id"),
            ["customer_id"],
        ).select("customer_id", "device_id", "devices", "base")
    )

    scores = customers.selectExpr("customer_id", "base AS score")
    for step in range(1, num_steps + 1):
        scores = _run_propagation_step(shared_links, scores)
        if step % CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    return customers.join(scores, "customer_id", "left").selectExpr(
        "customer_id", "confirmed", "coalesce(score, base) AS risk_score"
    )


def _run_propagation_step(shared_links: DataFrame, scores: DataFrame) -> DataFrame:
    # Excluding public devices keeps window partitions small. Unshared devices take their user's score.
    device_score = F.avg("score").over(Window.partitionBy("device_id"))
    device_score_sum = F.sum("device_score") + (
        F.col("devices") - F.count("*")
    ) * F.col("score")
    return (
        join_lookup(shared_links, scores, ["customer_id"], "inner")
        .withColumn("device_score", device_score)
        .groupBy("customer_id", "devices", "base", "score")
        .agg(
            ((F.col("base") + device_score_sum / F.col("devices")) / 2).alias(
                "next_score"
            )
        )
        .selectExpr("customer_id", "next_score AS score")
    )
