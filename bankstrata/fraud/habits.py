"""Unsupervised anomaly scoring of transactions against per-customer behavioral baselines."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.fraud.rules import EVENT_KEY_COLUMNS
from bankstrata.functions.text import normalize_city, null_to_empty
from bankstrata.functions.times import date_of
from bankstrata.operators.joins import join_lookup
from bankstrata.sources.scratch import materialize

HOURS_PER_BUCKET = 3
HOUR_BUCKET_COLUMNS = tuple(
    f"_band_{bucket}" for bucket in range(24 // HOURS_PER_BUCKET)
)
CATEGORICAL_FEATURES = ("hour", "city", "device")
CONTEXT_KEYS = ("customer_id", "_city", "_device")
AGGREGATE_COLUMNS = ("_rows", "_sum", "_squares")

# Pseudo-count of the population prior. With more transactions, a customer's own amounts dominate.
PRIOR_TRANSACTIONS = 3

# Variance floor that keeps scores finite when all amounts are identical.
MIN_LOG_VARIANCE = 0.01


@dataclass(frozen=True)
class Habits:
    """Customer baselines: active days per hour bucket, city and device, plus log-amount statistics.

    Counting days prevents a burst of transactions from dominating the baseline. `counts` holds the
    full state: one row per customer, per customer-city pair and per customer-device pair.
    """

    counts: DataFrame

    @classmethod
    def learn(
        cls, transactions: DataFrame, existing: "Habits | None" = None
    ) -> "Habits":
        """Compute baselines from the transactions and merge them with `existing`, if given.

        A customer's active date is counted twice if it appears in both inputs.
        """
        grouping_sets = [
            ["customer_id", "_date", *extra_keys]
            for extra_keys in ([], ["_city"], ["_device"])
        ]
        daily_stats = (
            _with_context_keys(transactions)
            .withColumn("_date", date_of("event_time"))
            .groupingSets(grouping_sets, *CONTEXT_KEYS, "_date")
            .agg(
                F.lit(1).alias("_days"),
                F.count("*").alias("_rows"),
                F.sum(F.log("amount")).alias("_sum"),
                F.sum(F.log("amount") ** 2).alias("_squares"),
                *(
                    F.max((_hour_bucket() == i).cast("int")).alias(name)
                    for i, name in enumerate(HOUR_BUCKET_COLUMNS)
                ),
            )
            .drop("_date")
        )
        combined = daily_stats.unionByName(existing.counts) if existing else daily_stats
        totals = (
            F.sum(name).alias(name)
            for name in ("_days", *AGGREGATE_COLUMNS, *HOUR_BUCKET_COLUMNS)
        )
        return cls(materialize(combined.groupBy(*CONTEXT_KEYS).agg(*totals)))

    def with_surprises(self, transactions: DataFrame) -> DataFrame:
        """Add `amount_surprise` and a `<feature>_surprise` column per categorical feature.

        The transactions must already be included in the baselines. Each score is a negative
        log-likelihood, where 0 means typical behavior or a missing city or device. Also adds
        `amount_deviation` (the log amount's z-score) and `device_users` (customers per device).
        """
        keyed = _with_context_keys(transactions)
        joined = join_lookup(
            keyed,
            self._per_setting(keyed.select(*CONTEXT_KEYS).distinct()),
            CONTEXT_KEYS,
        )
        z_score = self._amount_deviation()
        return joined.withColumn(
            "_hour_days", F.get(F.array(*HOUR_BUCKET_COLUMNS), _hour_bucket())
        ).select(
            *transactions.columns,
            "device_users",
            z_score.alias("amount_deviation"),
            (z_score * z_score / 2).alias("amount_surprise"),
            *(
                F.expr(f"coalesce(ln(_days / _{feature}_days), 0)").alias(
                    f"{feature}_surprise"
                )
                for feature in CATEGORICAL_FEATURES
            ),
        )

    def _customers(self) -> DataFrame:
        return self.counts.filter("_city IS NULL AND _device IS NULL").drop(
            "_city", "_device"
        )

    def _per_setting(self, contexts: DataFrame) -> DataFrame:
        """Build a lookup of all counts per (customer, city, device), so transactions join only once."""
        city_days, device_days = (
            self.counts.filter(f"{key} != ''").selectExpr(
                "customer_id", key, f"_days AS {key}_days"
            )
            for key in ("_city", "_device")
        )
        device_users = device_days.groupBy("_device").agg(
            F.count("*").alias("device_users")
        )
        lookup = join_lookup(contexts, self._customers(), ["customer_id"])
        for counts in (city_days, device_days, device_users):
            lookup = join_lookup(lookup, counts, counts.columns[:-1])
        return lookup

    def _amount_deviation(self) -> Column:
        """Return the log amount's leave-one-out z-score, smoothed with the population prior."""
        moments = (
            f"coalesce(sum({name}) / sum(_rows), 0)" for name in ("_sum", "_squares")
        )
        log_mean, mean_square = self._customers().selectExpr(*moments).first()
        log_variance = max(mean_square - log_mean**2, MIN_LOG_VARIANCE)
        log_amount = F.log("amount")
        prior_sum = PRIOR_TRANSACTIONS * log_mean
        prior_squares = PRIOR_TRANSACTIONS * (log_variance + log_mean**2)
        weight = F.col("_rows") - 1 + PRIOR_TRANSACTIONS
        mean = (F.col("_sum") - log_amount + prior_sum) / weight
        variance = (
            F.col("_squares") - log_amount * log_amount + prior_squares
        ) / weight - mean * mean
        return (log_amount - mean) / F.sqrt(
            F.greatest(variance, F.lit(MIN_LOG_VARIANCE))
        )


def compute_anomaly_scores(transactions: DataFrame) -> DataFrame:
    """Return each transaction's `anomaly_score`, its components and the largest as `main_reason`."""
    projected = materialize(
        transactions.select(*EVENT_KEY_COLUMNS, "amount", "city", "device_id")
    )
    score_columns = {
        feature: f"{feature}_surprise" for feature in ("amount", *CATEGORICAL_FEATURES)
    }
    top_component = F.greatest(
        *(
            F.struct(F.col(column).alias("size"), F.lit(feature).alias("aspect"))
            for feature, column in score_columns.items()
        )
    )
    enriched = Habits.learn(projected).with_surprises(projected)
    return enriched.select(
        *EVENT_KEY_COLUMNS,
        "amount",
        *score_columns.values(),
        F.expr(" + ".join(score_columns.values())).alias("anomaly_score"),
        top_component["aspect"].alias("main_reason"),
    )


def _with_context_keys(transactions: DataFrame) -> DataFrame:
    return transactions.withColumns(
        {
            "_city": null_to_empty(normalize_city("city")),
            "_device": null_to_empty("device_id"),
        }
    )


def _hour_bucket() -> Column:
    return (F.hour("event_time") / HOURS_PER_BUCKET).cast("int")
