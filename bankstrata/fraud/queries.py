"""Entry points that run the fraud rules and models against a lake or a snapshot."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bankstrata.fraud import (
    accounts,
    cases,
    classifier,
    devices,
    habits,
    rules,
    verdicts,
)
from bankstrata.inputs import open_inputs

TRAINING_CUTOFF = datetime(2025, 12, 1)


def fraud_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions above a fixed limit or far above the customer's recent mean.

    A fixed limit alone misses fraud that is large only relative to the customer's usual spending.
    """
    return rules.high_value(open_inputs(spark, data_dir).transactions())


def fraud_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that reach the velocity threshold of five per customer in ten minutes.

    Stolen credentials are typically used in a burst before they are blocked.
    """
    return rules.velocity(open_inputs(spark, data_dir).transactions())


def fraud_city_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose city implies impossible travel since the previous transaction.

    Two cities within half an hour suggest that two people are using the same credentials.
    """
    return rules.city_changes(open_inputs(spark, data_dir).transactions())


def fraud_away_from_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a customer's first transaction in each city other than their home city at the time.

    Only the first is flagged, to avoid repeated alerts for commuters and travelers.
    """
    inputs = open_inputs(spark, data_dir)
    return rules.flag_away_from_home(inputs.transactions(), inputs.read("customer_dim"))


def fraud_new_device_after_contact_change(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return first uses of a device shortly after the customer's phone or email changed.

    This is a typical account takeover pattern: redirect the confirmations, then spend.
    """
    inputs = open_inputs(spark, data_dir)
    dimension = inputs.read("customer_dim")
    return rules.flag_new_device_after_contact_change(inputs.transactions(), dimension)


def fraud_split_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments within the amount limit whose rolling 24-hour total per account exceeds it.

    Splitting a payment (structuring) is a common way to evade a per-transaction limit.
    """
    return accounts.split_payments(open_inputs(spark, data_dir).transactions())


def repeated_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return charges matching a previous charge's account, merchant and amount within minutes.

    Deduplication misses them because their IDs differ, but the customer has probably paid twice.
    """
    return accounts.repeated_charges(open_inputs(spark, data_dir).transactions())


def dormant_account_reactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which accounts were used again after at least 30 days of inactivity.

    Dormant accounts are rarely monitored, so they are common targets for misuse.
    """
    return accounts.find_reactivations(open_inputs(spark, data_dir).transactions())


def fraud_case_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the daily queue of flagged customers, ranked by review priority.

    Analysts cannot review every alert, so cases that trigger several rules rank first. Also writes
    the flagged transactions to the alerts table.
    """
    inputs = open_inputs(spark, data_dir)
    return cases.refresh_case_queue(inputs.lake(), inputs.transactions())


def fraud_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for candidate amount and velocity thresholds.

    Shows the trade-off between alert volume and fraud detected as a threshold is lowered.
    """
    inputs = open_inputs(spark, data_dir)
    return cases.backtest_thresholds(inputs.transactions(), inputs.read("fraud_labels"))


def fraud_verdict_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute label coverage and turnaround time for each week's transactions.

    Measures review team performance and how long labels take to become reliable for training.
    """
    inputs = open_inputs(spark, data_dir)
    return verdicts.compute_label_turnaround(
        inputs.transactions(), inputs.read("fraud_labels")
    )


def fraud_points_of_compromise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merchant-week pairs with two or more customers who were defrauded within 35 days.

    A high lift suggests a breach at the merchant, putting that week's other customers at risk too.
    """
    inputs = open_inputs(spark, data_dir)
    return verdicts.find_points_of_compromise(
        inputs.transactions(), inputs.read("fraud_labels")
    )


def fraud_shared_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return devices used by multiple customers, with their peak customer count in any 24 hours.

    The peak distinguishes a household device from one cycling through stolen accounts.
    """
    return devices.find_shared_devices(open_inputs(spark, data_dir).transactions())


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rings of customers connected through shared devices.

    Confirmed fraud on one member warrants reviewing the whole ring. Public devices are excluded.
    """
    inputs = open_inputs(spark, data_dir)
    return devices.find_fraud_rings(
        inputs.read("silver_transactions"), inputs.read("fraud_labels")
    )


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's risk by proximity to confirmed fraud in the device graph.

    Unlike ring membership, the score decays with distance, so it can be used to prioritize reviews.
    """
    inputs = open_inputs(spark, data_dir)
    silver = inputs.read("silver_transactions")
    return devices.propagate_risk(silver, inputs.read("fraud_labels"))


def fraud_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on data before `cutoff`, then publish and return scores for the remaining transactions.

    Training uses only labels assigned before the cutoff, which prevents label leakage.
    """
    inputs = open_inputs(spark, data_dir)
    lake = inputs.lake()
    transactions = classifier.prepare_model_inputs(inputs.transactions())
    classifier.train(lake, transactions, inputs.read("fraud_labels"), cutoff)
    return classifier.score(lake, transactions, cutoff)


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transaction against its customer's baseline for amount, hour, city and device.

    Scoring is unsupervised, so it can surface fraud patterns that have not been labeled yet.
    """
    return habits.compute_anomaly_scores(open_inputs(spark, data_dir).transactions())
