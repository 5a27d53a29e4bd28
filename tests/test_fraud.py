"""Tests for fraud rule boundary conditions and for scores that have no SQL equivalent."""

import math
from collections import defaultdict
from datetime import datetime
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from bankstrata.fraud import accounts, classifier, queries, rules, verdicts
from bankstrata.fraud.habits import compute_anomaly_scores
from bankstrata.functions.times import instant
from bankstrata.inputs import Snapshot
from bankstrata.plain_sql import expand_fragments
from tests.build import LABELS_SCHEMA, at, make_df, payment, transactions
from tests.compare import (
    assert_same_rows,
    run_duckdb_query,
    fetch_sql_rows,
    collect_sorted_rows,
)


def flagged(rule, spark, *events: dict) -> list[str]:
    return [
        txn_id
        for (txn_id,) in collect_sorted_rows(
            rule(transactions(spark, *events)), "transaction_id"
        )
    ]


def compute_roc_auc(scores: dict[str, float], folder: str) -> float:
    """Return the ROC AUC: the fraction of (fraudulent, legitimate) pairs ranked correctly."""
    labels_pdf = run_duckdb_query(folder, expand_fragments("{{verdicts}}")).to_pandas()
    labels_pdf = labels_pdf.assign(score=labels_pdf.transaction_id.map(scores)).dropna()
    fraud_scores, legit_scores = (
        labels_pdf.score[labels_pdf.is_fraud == label].to_numpy()
        for label in (True, False)
    )
    assert min(len(fraud_scores), len(legit_scores)) >= 200
    return (np.sign(fraud_scores[:, None] - legit_scores).mean() + 1) / 2


def test_high_value_threshold_is_exact_at_five_times_mean(spark):
    history = [payment(f"H{n}", at(n), amount=0.07) for n in range(5)]
    candidates = [
        payment("EQUAL", at(9), amount=0.35),
        payment("ABOVE", at(9), amount=0.36),
    ]
    assert flagged(rules.high_value, spark, *history, *candidates) == ["ABOVE"]


def test_high_value_handles_amounts_beyond_decimal_range(spark):
    history = [payment(f"H{n}", at(n), amount=1e300) for n in range(5)]
    candidates = [
        payment("USUAL", at(9), amount=2e300),
        payment("FAR", at(9), amount=6e300),
    ]
    flagged_df = rules.high_value(transactions(spark, *history, *candidates)).where(
        "over_usual"
    )
    assert collect_sorted_rows(flagged_df, "transaction_id") == [("FAR",)]


@pytest.mark.parametrize("usual", [1e20, 2.0**56, 2.0**900])
def test_high_value_detects_one_ulp_difference_in_large_historical_amounts(
    spark, usual
):
    events = []
    for customer_id, last_amount in {
        "EVEN": usual,
        "SHORT": math.nextafter(usual, 0),
    }.items():
        for day, amount in enumerate([*[usual] * 4, last_amount, 5 * usual]):
            events.append(
                payment(
                    f"{customer_id}{day}",
                    at(day),
                    customer_id=customer_id,
                    amount=amount,
                )
            )
    flagged_df = rules.high_value(transactions(spark, *events)).where("over_usual")
    assert collect_sorted_rows(flagged_df, "transaction_id") == [("SHORT5",)]


def test_velocity_window_is_inclusive_and_ignores_duplicates(spark):
    burst = [
        payment(f"T{n}", at(minutes=minutes))
        for n, minutes in enumerate([0, 1, 2, 3, 10])
    ]
    outside_window = payment("LATE", at(minutes=11, microseconds=1))
    assert flagged(rules.velocity, spark, *burst, burst[0], outside_window) == ["T4"]


def test_city_changes_skips_unknown_cities_and_normalizes_names(spark):
    route = [(0, "Pune"), (1, " PUNE"), (2, ""), (31, "Agra"), (62, "Pune")]
    events = [
        payment(f"T{minutes}", at(minutes=minutes), city=city)
        for minutes, city in route
    ]
    assert flagged(rules.city_changes, spark, *events) == ["T31"]


def test_split_payments_counts_all_payments_within_limit(spark):
    amounts = {"A": 60_000.0, "B": 40_000.0, "C": 150_000.0, "D": 0.01}
    events = [
        payment(txn_id, at(hours=n), amount=amounts[txn_id])
        for n, txn_id in enumerate(amounts)
    ]
    flagged_df = accounts.split_payments(transactions(spark, *events))
    assert collect_sorted_rows(flagged_df) == [
        ("D", "A1", at(hours=3), 0.01, 3, 100_000.01, 60_000.0)
    ]


def test_split_payments_are_flagged_once_running_total_exceeds_limit(spark):
    events = [payment(f"T{n:02}", at(minutes=n), amount=9_999.0) for n in range(50)]
    assert flagged(accounts.split_payments, spark, *events) == [
        f"T{n}" for n in range(10, 50)
    ]


def test_epoch_timestamp_does_not_affect_dormancy_detection(spark):
    events = [
        payment("UNSET", datetime(1970, 1, 1)),
        payment("A", at(-20)),
        payment("B", at(20)),
    ]
    assert accounts.find_reactivations(transactions(spark, *events)).collect() == []


def test_account_is_dormant_after_thirty_inactive_days(spark):
    events = [payment(f"T{day}", at(day)) for day in (0, 30, 61)]
    reactivations_df = accounts.find_reactivations(transactions(spark, *events))
    assert collect_sorted_rows(reactivations_df, "event_date", "dormant_days") == [
        (at(61).date(), 30)
    ]


def test_point_of_compromise_counts_only_visits_shortly_before_first_fraud(spark):
    first_fraud_days = {"SOON": 10, "JUST_IN_TIME": 35.9, "TOO_LATE": 36, "ALREADY": 0}
    fraud_events = [
        payment(customer, at(day), customer_id=customer)
        for customer, day in first_fraud_days.items()
    ]
    merchant_by_customer = {
        **dict.fromkeys(first_fraud_days, "Leaky"),
        "A": "Safe",
        "B": "Safe",
        "C": "Safe",
    }
    visits = [
        payment(f"V{customer}", at(1), customer_id=customer, merchant=merchant)
        for customer, merchant in merchant_by_customer.items()
    ]
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(txn_id, True, at(50)) for txn_id in first_fraud_days]
    )
    transactions_df = transactions(spark, *fraud_events, *visits)
    result_df = verdicts.find_points_of_compromise(transactions_df, labels_df)
    assert collect_sorted_rows(result_df) == [(at(1).date(), "Leaky", 3, 2, 2.0)]


@pytest.mark.parametrize("snapshot", ["awkward", "sample"])
def test_risk_propagation_matches_reference_implementation(spark, snapshots, snapshot):
    folder = snapshots[snapshot]
    confirmed_customers = {
        customer for (customer,) in fetch_sql_rows(folder, "{{confirmed_customers}}")
    }
    customer_rows = fetch_sql_rows(
        folder, "SELECT customer_id FROM silver_transactions WHERE customer_id != ''"
    )
    users = defaultdict(list)
    devices = defaultdict(list)
    for customer, device in fetch_sql_rows(folder, "{{device_links}}"):
        users[device].append(customer)
        devices[customer].append(device)

    base_scores = scores = {
        customer: float(customer in confirmed_customers)
        for (customer,) in customer_rows
    }
    for _ in range(10):
        device_scores = {
            device: fmean(scores[user] for user in users[device]) for device in users
        }
        scores = {
            customer: (
                base_score
                + fmean(
                    [device_scores[device] for device in devices[customer]]
                    or [base_score]
                )
            )
            / 2
            for customer, base_score in base_scores.items()
        }
    result_df = queries.fraud_risk_propagation(spark, folder)
    assert dict(
        collect_sorted_rows(result_df, "customer_id", "risk_score")
    ) == pytest.approx(scores)
    assert (
        dict(collect_sorted_rows(result_df, "customer_id", "confirmed")) == base_scores
    )


def test_classifier_meets_auc_threshold_on_out_of_time_data(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    scores = dict(
        collect_sorted_rows(
            queries.fraud_classifier(spark, folder), "transaction_id", "fraud_score"
        )
    )
    holdout_sql = expand_fragments(
        "FROM ({{clean_transactions}}) WHERE ingestion_time >= '2025-12-01'"
    )
    assert scores.keys() == set(
        run_duckdb_query(folder, holdout_sql)["transaction_id"].to_pylist()
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert compute_roc_auc(scores, folder) >= 0.85


def test_labels_after_cutoff_do_not_leak_into_stored_model(spark, awkward, lake):
    snapshot = Snapshot(spark, awkward)
    cutoff = queries.TRAINING_CUTOFF
    inputs_df = classifier.prepare_model_inputs(snapshot.transactions())
    labels_df = snapshot.read("fraud_labels")
    is_after_cutoff = F.col("labeled_at") >= instant(cutoff)
    flipped_labels_df = labels_df.withColumn(
        "is_fraud", F.col("is_fraud") != is_after_cutoff
    )
    model = classifier.train(lake, inputs_df, labels_df, cutoff)
    assert classifier.FraudModel.load(lake) == model and len(model.weights) > 1
    assert classifier.train(
        lake, inputs_df, flipped_labels_df, cutoff
    ).weights == pytest.approx(model.weights)


def test_scoring_does_not_require_transactions_before_lookback_window(
    spark, awkward, lake
):
    snapshot = Snapshot(spark, awkward)
    cutoff = queries.TRAINING_CUTOFF
    inputs_df = classifier.prepare_model_inputs(snapshot.transactions())
    classifier.train(lake, inputs_df, snapshot.read("fraud_labels"), cutoff)
    full_history_scores = classifier.score(lake, inputs_df, cutoff).toArrow()
    recent_df = inputs_df.where(
        F.col("ingestion_time") >= instant(cutoff - rules.VELOCITY_WINDOW)
    )
    assert_same_rows(classifier.score(lake, recent_df, cutoff), full_history_scores)


def test_fraud_score_defaults_to_half_without_labels(spark, lake):
    transactions_df = transactions(spark, payment("T1"))
    labels_df = make_df(spark, LABELS_SCHEMA, [])
    classifier.train(lake, transactions_df, labels_df, at(1))
    assert collect_sorted_rows(classifier.score(lake, transactions_df, at())) == [
        ("T1", "C1", 0.5)
    ]


def test_baseline_deviations_rank_highest_with_matching_reason(spark):
    baseline = {
        "time": at(hours=12),
        "amount": 100.0,
        "city": "Pune",
        "device_id": "D1",
    }
    daily_overrides = (
        {"amount": 90.0 + day, "time": at(day, hours=12)} for day in range(30)
    )
    history = [
        payment(f"T{day}", **baseline | overrides)
        for day, overrides in enumerate(daily_overrides)
    ]
    deviations = {
        "amount": {"amount": 90_000.0},
        "city": {"city": "Agra"},
        "device": {"device_id": "D2"},
        "hour": {"time": at(hours=3)},
    }
    anomalies = [
        payment(reason, **baseline | overrides)
        for reason, overrides in deviations.items()
    ]
    incomplete_event = payment("UNKNOWN", **baseline | {"city": None, "device_id": ""})
    scores_df = compute_anomaly_scores(
        transactions(spark, *history, *anomalies, incomplete_event)
    )
    top_df = scores_df.orderBy(F.desc("anomaly_score")).limit(len(deviations))
    assert collect_sorted_rows(top_df, "transaction_id", "main_reason") == [
        (reason, reason) for reason in deviations
    ]
    assert dict(collect_sorted_rows(scores_df, "transaction_id", "city_surprise"))[
        "city"
    ] == math.log(30)


def test_burst_on_new_device_does_not_lower_device_surprise(spark):
    history = [payment(f"T{day}", at(day), device_id="OWN") for day in range(9)]
    burst = [payment(f"B{n}", at(9, minutes=n), device_id="OTHER") for n in range(50)]
    scores_df = compute_anomaly_scores(transactions(spark, *history, *burst))
    assert dict(collect_sorted_rows(scores_df, "transaction_id", "device_surprise"))[
        "B0"
    ] == math.log(10)


def test_unsupervised_anomaly_scores_meet_auc_threshold(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    scores_df = queries.transaction_anomaly_scores(spark, folder)
    assert (
        compute_roc_auc(
            dict(collect_sorted_rows(scores_df, "transaction_id", "anomaly_score")),
            folder,
        )
        >= 0.7
    )
