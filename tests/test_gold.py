"""Tests for incremental gold tables, and for estimates and models with no SQL equivalent."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from bankstrata.feeds import TRANSACTIONS
from bankstrata.gold import estimates, queries
from bankstrata.gold.clean import CleanTransactions
from bankstrata.gold.customers import compute_rfm_scores
from bankstrata.gold.merchants import MerchantMetrics
from bankstrata.gold.segments import (
    FEATURES,
    Segmentation,
    build_customer_features,
    segment_customers,
)
from bankstrata.gold.trends import Calendar, forecast_volume
from bankstrata.inputs import Snapshot
from bankstrata.monitoring.bronze import TRAFFIC_FIELDS, find_heavy_hitters
from bankstrata.plans.drills import InjectedFailure
from bankstrata.plans.upkeep import rebuild_silver
from bankstrata.sources.table import Table
from tests.build import add_bronze, add_silver, at, payment, transactions
from tests.compare import run_duckdb_query, fetch_sql_rows, collect_sorted_rows

METRIC_COLUMNS = ("transactions", "customers", "total_amount", "last_refresh")


@pytest.fixture(scope="module")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.1")


def test_refresh_merges_late_rows_ignores_replays_and_is_idempotent(lake):
    metrics = MerchantMetrics(lake)
    add_silver(lake, TRANSACTIONS, at(1), payment("T1"), payment("T2", at(-30)))
    metrics.refresh()
    late_events = [payment("T3"), payment("T4", customer_id="C2")]
    add_silver(lake, TRANSACTIONS, at(2), payment("T2", at(-30)), *late_events)
    metrics.refresh()
    metrics.refresh()
    assert collect_sorted_rows(metrics.read(), *METRIC_COLUMNS) == [
        (1, 1, 10.0, 1),
        (3, 2, 30.0, 2),
    ]


def test_refresh_retry_after_failed_commit_does_not_double_count(lake, monkeypatch):
    def inject_failure(*_):
        raise InjectedFailure

    metrics = MerchantMetrics(lake)
    add_silver(lake, TRANSACTIONS, at(1), payment("T1"))
    metrics.refresh()
    add_silver(lake, TRANSACTIONS, at(2), payment("T2", customer_id="C2"))
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(Table, "replace_where", inject_failure)
        metrics.refresh()
    metrics.refresh()
    assert collect_sorted_rows(metrics.read(), *METRIC_COLUMNS) == [(2, 2, 20.0, 2)]


def test_derived_tables_are_recomputed_after_silver_rebuild(lake):
    metrics = MerchantMetrics(lake)
    clean_transactions = CleanTransactions(lake)
    add_silver(
        lake, TRANSACTIONS, at(1), payment("KEPT"), payment("GONE", customer_id="C2")
    )
    metrics.refresh()
    clean_transactions.refresh()
    add_bronze(lake, TRANSACTIONS, at(1), payment("KEPT"))
    rebuild_silver(lake, TRANSACTIONS, at(2))
    assert collect_sorted_rows(clean_transactions.read(), "transaction_id") == [
        ("KEPT",)
    ]
    metrics.refresh()
    clean_transactions.refresh()
    assert collect_sorted_rows(metrics.read(), *METRIC_COLUMNS) == [(1, 1, 10.0, 2)]
    assert collect_sorted_rows(clean_transactions.table.read(), "transaction_id") == [
        ("KEPT",)
    ]


def test_clean_transactions_include_rows_loaded_since_last_refresh(lake):
    clean_transactions = CleanTransactions(lake)
    add_silver(
        lake, TRANSACTIONS, at(1), payment("T1"), payment("BAD", event_timestamp="soon")
    )
    clean_transactions.refresh()
    assert all("/gold/" in file for file in clean_transactions.read().inputFiles())
    add_silver(lake, TRANSACTIONS, at(2), payment("T1"), payment("BAD"), payment("T2"))
    assert collect_sorted_rows(clean_transactions.read(), "transaction_id") == [
        ("T1",),
        ("T2",),
    ]
    assert collect_sorted_rows(
        clean_transactions.ingested_from(at(2)), "transaction_id"
    ) == [("T2",)]


def test_spend_ranking_is_exact_for_very_large_amounts(spark):
    amounts_by_customer = {
        "A": [1e20],
        "B": [1e20, 500.0],
        "C": [5e19, 5e19, 500.0],
        "D": [1e300],
        "E": [1e300, 0.01],
    }
    events = [
        payment(f"{customer_id}{i}", customer_id=customer_id, amount=amount)
        for customer_id, amounts in amounts_by_customer.items()
        for i, amount in enumerate(amounts)
    ]
    actual = collect_sorted_rows(
        compute_rfm_scores(transactions(spark, *events)), "spend_score", "total_amount"
    )
    assert actual == [(1, 1e20), (2, 1e20), (2, 1e20), (4, 1e300), (5, 1e300)]


def test_stored_sketches_reflect_new_loads_and_silver_rebuilds(lake):
    def refresh_active_customers() -> list[tuple]:
        return collect_sorted_rows(
            estimates.active_customers(estimates.refresh_customer_sketches(lake), [1])
        )

    add_silver(
        lake, TRANSACTIONS, at(1), payment("T1"), payment("T2", customer_id="C2")
    )
    assert refresh_active_customers() == [(at().date(), 2)]
    add_silver(lake, TRANSACTIONS, at(2), payment("T3"), payment("T4", customer_id=""))
    assert (
        refresh_active_customers() == refresh_active_customers() == [(at().date(), 3)]
    )
    add_bronze(lake, TRANSACTIONS, at(2), payment("T3"))
    rebuild_silver(lake, TRANSACTIONS, at(3))
    assert refresh_active_customers() == [(at().date(), 2)]


def test_active_customer_estimates_are_within_five_percent(spark, sample, lake):
    activity_sql = """SELECT {{parsed_time event_timestamp}}::DATE AS event_date, customer_id
        FROM silver_transactions WHERE event_date IS NOT NULL"""
    customers_by_date = defaultdict(set)
    for day, customer_id in fetch_sql_rows(sample, activity_sql):
        customers_by_date[day].add(customer_id)

    def count_distinct_customers(end_date, days: int) -> int:
        return len(
            set().union(
                *(
                    customers_by_date.get(end_date - timedelta(offset), ())
                    for offset in range(days)
                )
            )
        )

    actual = collect_sorted_rows(queries.approx_active_customers(spark, sample))
    assert [day for day, *_ in actual] == sorted(customers_by_date)
    for day, *approx_counts in actual:
        assert approx_counts == pytest.approx(
            [count_distinct_customers(day, n) for n in (1, 7, 30)], rel=0.05, abs=2
        )

    silver_df = Snapshot(spark, sample).read("silver_transactions")
    stored_sketches = lake.publish(
        "sketches", estimates.daily_customer_sketches(silver_df)
    )
    latest_date = max(customers_by_date)
    range_estimate = estimates.estimate_active_customers(
        stored_sketches, latest_date - timedelta(44), latest_date
    )
    assert range_estimate == pytest.approx(
        count_distinct_customers(latest_date, 45), rel=0.05
    )


def test_amount_quantiles_are_within_rank_error(spark, sample):
    amounts_sql = """SELECT date_trunc('week', event_time)::DATE, channel, list(amount)
        FROM ({{clean_transactions}}) GROUP BY ALL"""
    amounts_by_group = {
        (week, channel): values
        for week, channel, values in fetch_sql_rows(sample, amounts_sql)
    }
    actual = collect_sorted_rows(queries.approx_amount_quantiles(spark, sample))
    assert len(actual) == len(amounts_by_group)
    for week, channel, count, *quantiles in actual:
        amounts = np.array(amounts_by_group[week, channel])
        assert count == len(amounts) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.95, 0.99), quantiles):
            assert (amounts < quantile).sum() <= (probability + 0.005) * count + 1
            assert (amounts <= quantile).sum() >= (probability - 0.005) * count - 1


@pytest.mark.parametrize("tasks", [1, 40])
def test_finds_all_heavy_hitters_with_bounded_count_error(spark, sample, tasks):
    bronze_df = Snapshot(spark, sample).bronze(TRANSACTIONS)
    columns = run_duckdb_query(sample, "FROM bronze_transactions").to_pydict()
    exact_counts = Counter(
        (field, value) for field in TRAFFIC_FIELDS for value in columns[field]
    )
    threshold = len(columns["amount"]) / 100
    heavy_hitters = collect_sorted_rows(
        find_heavy_hitters(bronze_df.repartition(tasks))
    )
    approx_counts = {
        (field, value): estimate for field, value, estimate in heavy_hitters
    }
    assert {
        key for key, n in exact_counts.items() if n >= threshold and key[1] is not None
    } <= approx_counts.keys()
    for key, estimate in approx_counts.items():
        assert key[1] is not None and exact_counts[key] >= threshold / 2
        assert abs(estimate - exact_counts[key]) <= threshold / 2


def test_forecast_matches_least_squares_fit(spark):
    counts = np.random.default_rng(1).integers(0, 6, size=24)
    events = [
        payment(f"T{day}-{i}", at(day), transaction_type="UPI")
        for day, count in enumerate([*counts, 9])
        for i in range(count)
    ]
    excluded_events = [
        payment("EARLY", at(-3), transaction_type="UPI"),
        payment("X", transaction_type="upi"),
    ]
    transactions_df = transactions(spark, *events, *excluded_events)

    days = np.arange(len(counts) + 14)
    design_matrix = np.column_stack(
        [days, *(days % 7 == weekday for weekday in range(7))]
    )
    coefficients = np.linalg.lstsq(design_matrix[: len(counts)], counts, rcond=None)[0]
    actual = collect_sorted_rows(
        forecast_volume(transactions_df, Calendar(at().date(), at(len(counts)).date()))
    )
    assert [row[:2] for row in actual] == [
        ("UPI", at(int(day)).date()) for day in days[-14:]
    ]
    assert [row[2] for row in actual] == pytest.approx(
        design_matrix[-14:] @ coefficients
    )
    assert forecast_volume(
        transactions_df, Calendar(at().date(), at(13).date())
    ).isEmpty()


def compute_best_kmeans_inertia(points: np.ndarray, num_clusters: int) -> float:
    """Return the lowest inertia (sum of squared distances) across random k-means restarts."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(40):
        centroids = rng.choice(points, num_clusters, replace=False)
        for _ in range(40):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        inertias.append(squared_distances.min(axis=1).sum())
    return min(inertias)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_near_optimal_and_reproducible_from_saved_model(
    spark, data_dir, lake, scale
):
    transactions_df = Snapshot(spark, str(data_dir / scale)).transactions()
    segments_df = segment_customers(lake, transactions_df)
    segments_pdf = segments_df.toPandas()
    points = segments_pdf[list(FEATURES)].to_numpy() / segments_pdf[
        list(FEATURES)
    ].to_numpy().std(axis=0)
    labels = segments_pdf.segment.to_numpy()
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert squared_distances[
        np.arange(len(labels)), labels
    ].sum() <= 1.2 * compute_best_kmeans_inertia(points, 4)

    assigned_df = Segmentation.load(lake).assign(
        build_customer_features(transactions_df)
    )
    assert collect_sorted_rows(assigned_df.drop(*FEATURES)) == collect_sorted_rows(
        segments_df.drop(*FEATURES)
    )


def test_customers_with_identical_features_share_a_segment(spark, lake):
    transactions_df = transactions(
        spark, payment("T1"), payment("T2", customer_id="C2")
    )
    assert collect_sorted_rows(segment_customers(lake, transactions_df), "segment") == [
        (0,),
        (0,),
    ]
