"""Build a ranked case queue from rule hits, and backtest rule thresholds against fraud labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.fraud.rules import (
    EVENT_KEY_COLUMNS,
    RULE_NAMES,
    with_rule_hits,
    with_rolling_count,
)
from bankstrata.fraud.verdicts import verdicts
from bankstrata.functions.times import date_of
from bankstrata.lake import Lake
from bankstrata.operators.ranking import number_rows_per_key

# Thresholds to backtest, and the SQL predicate template for each rule.
CANDIDATE_THRESHOLDS = {
    "amount": (5_000, 10_000, 25_000, 50_000, 100_000),
    "velocity": (2, 3, 4, 5, 8),
}
THRESHOLD_PREDICATES = {"amount": "amount > {}", "velocity": "span_count >= {}"}


def build_alerts(transactions: DataFrame) -> DataFrame:
    """Return transactions flagged by any rule, with a boolean `<rule>_hit` column per rule."""
    return with_rule_hits(transactions).filter(
        " OR ".join(f"{rule}_hit" for rule in RULE_NAMES)
    )


def build_cases(alerts: DataFrame) -> DataFrame:
    """Build one case per date and flagged customer, ranked by distinct rules hit, then alert count."""
    daily_cases = alerts.groupBy(
        date_of("event_time").alias("event_date"), "customer_id"
    ).agg(
        *(F.count_if(f"{rule}_hit").alias(f"{rule}_hits") for rule in RULE_NAMES),
        F.count("*").alias("flagged"),
        F.sum("amount").alias("flagged_amount"),
    )
    rules_hit = F.expr(" + ".join(f"int({rule}_hits > 0)" for rule in RULE_NAMES))
    priority_order = [rules_hit.desc(), F.desc("flagged"), "customer_id"]
    return number_rows_per_key(daily_cases, ["event_date"], priority_order, "case_rank")


def refresh_case_queue(lake: Lake, transactions: DataFrame) -> DataFrame:
    """Overwrite the alerts table, then rebuild, publish and return the case queue."""
    alerts_table = lake.table("alerts/flagged_transactions")
    alerts_table.replace(build_alerts(transactions))
    return lake.publish("fraud_cases", build_cases(alerts_table.read()))


def backtest_thresholds(
    transactions: DataFrame,
    labels: DataFrame,
    candidates: Mapping[str, Sequence[int]] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Compute precision and recall for every candidate threshold in a single pass."""
    projected = transactions.select(*EVENT_KEY_COLUMNS, "amount")
    with_labels = with_rolling_count(
        projected.join(verdicts(labels), "transaction_id", "left")
    )

    def build_metrics_sql(rule: str, threshold: int) -> str:
        predicate = THRESHOLD_PREDICATES[rule].format(threshold)
        return f"""named_struct(
            'rule_name', '{rule}', 'threshold', {threshold},
            'flagged', count_if({predicate}),
            'reviewed', count_if({predicate} AND is_fraud IS NOT NULL),
            'caught', count_if({predicate} AND is_fraud))"""

    metrics_sql = ", ".join(
        build_metrics_sql(rule, t)
        for rule, thresholds in candidates.items()
        for t in thresholds
    )
    return (
        with_labels.selectExpr(
            "count_if(is_fraud) AS frauds", f"array({metrics_sql}) AS outcomes"
        )
        .select(F.inline("outcomes"), "frauds")
        .withColumn("precision_rate", F.try_divide("caught", "reviewed"))
        .withColumn("recall_rate", F.try_divide("caught", "frauds"))
        .drop("frauds")
    )
