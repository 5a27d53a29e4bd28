"""A fraud classifier trained on review labels.

The model is a logistic regression stored as a table of weights, so scoring is a single column
expression and analysts can see which features contributed to a high score.
"""

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.fraud.devices import PUBLIC_DEVICE_CUSTOMER_THRESHOLD
from bankstrata.fraud.habits import Habits
from bankstrata.fraud.rules import (
    EVENT_KEY_COLUMNS,
    VELOCITY_WINDOW,
    with_rolling_count,
)
from bankstrata.fraud.verdicts import verdicts
from bankstrata.functions.times import from_iso_string, instant, to_iso_string
from bankstrata.lake import Lake
from bankstrata.sources.literals import create_literal_df
from bankstrata.sources.scratch import materialize, scratch_scope
from bankstrata.sources.table import Table

INPUT_COLUMNS = (
    *EVENT_KEY_COLUMNS,
    "ingestion_time",
    "amount",
    "city",
    "device_id",
    "channel",
    "transaction_type",
)

# SQL expression for each feature, over transactions enriched with velocity and surprise scores.
# Nulls are imputed as 0, so no rows are dropped.
FEATURES = {
    "log_amount": "least(ln(amount), 15)",
    "amount_deviation": "greatest(least(amount_deviation, 5), -5)",
    "amount_surprise": "ln(1 + amount_surprise)",
    "hour_surprise": "hour_surprise",
    "city_surprise": "least(city_surprise, 3)",
    "device_surprise": "least(device_surprise, 3)",
    "log_velocity": "ln(least(span_count, 10))",
    "at_night": "hour(event_time) < 6",
    "device_of_two": "device_users = 2",
    "device_of_a_group": f"device_users BETWEEN 3 AND {PUBLIC_DEVICE_CUSTOMER_THRESHOLD}",
    "public_device": f"device_users > {PUBLIC_DEVICE_CUSTOMER_THRESHOLD}",
    "no_device": "device_users IS NULL",
    **{
        f"channel_{value.lower()}": f"upper(trim(channel)) = '{value}'"
        for value in ("MOBILE", "WEB", "POS", "ATM")
    },
    **{
        f"type_{value.lower()}": f"upper(trim(transaction_type)) = '{value}'"
        for value in ("UPI", "CARD", "ATM", "NETBANKING")
    },
}
INTERCEPT = "intercept"
REGULARIZATION = 0.01


@dataclass(frozen=True)
class FraudModel:
    """Logistic regression: the log-odds of fraud are the intercept plus the weighted features."""

    weights: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame) -> "FraudModel":
        """Fit on enriched transactions with `is_fraud`. A single class gives an intercept-only model."""
        feature_array = F.array(*map(_feature_column, FEATURES)).alias("values")
        labeled = examples.select(
            feature_array, F.col("is_fraud").cast("double").alias("label")
        )
        with scratch_scope():
            training_df = materialize(labeled)
            fraud_count, legit_count = training_df.selectExpr(
                "count_if(label = 1)", "count_if(label = 0)"
            ).first()
            if not fraud_count or not legit_count:
                return cls({INTERCEPT: math.log((fraud_count + 1) / (legit_count + 1))})
            estimator = LogisticRegression(regParam=REGULARIZATION, tol=1e-4)
            model = estimator.fit(
                training_df.withColumn("features", array_to_vector("values"))
            )
        weights = dict(zip(FEATURES, model.coefficients.toArray().tolist()))
        return cls({INTERCEPT: model.intercept, **weights})

    @classmethod
    def load(cls, lake: Lake) -> "FraudModel":
        return cls(dict(_get_model_table(lake).read().collect()))

    def save(self, lake: Lake) -> None:
        records = (
            {"feature": name, "weight": weight} for name, weight in self.weights.items()
        )
        weights_df = create_literal_df(
            lake.spark, records, "feature string, weight double"
        )
        _get_model_table(lake).replace(weights_df.coalesce(1))

    def probability(self) -> Column:
        terms = (
            _feature_column(name) * w
            for name, w in self.weights.items()
            if name != INTERCEPT
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.weights[INTERCEPT]))))


def prepare_model_inputs(transactions: DataFrame) -> DataFrame:
    """Materialize the model's input columns, since training and scoring read them repeatedly."""
    return materialize(transactions.select(*INPUT_COLUMNS))


def train(
    lake: Lake, transactions: DataFrame, labels: DataFrame, cutoff: datetime
) -> FraudModel:
    """Fit and save the model and customer baselines using the data available before `cutoff`.

    Unlabeled transactions contribute to features only, as they cannot be assumed to be legitimate.
    """
    history = transactions.filter(~_is_ingested_since(cutoff))
    training_labels = verdicts(labels.filter(F.col("labeled_at") < instant(cutoff)))
    with scratch_scope():
        baselines = Habits.learn(history)
        examples = materialize(
            with_rolling_count(history).join(training_labels, "transaction_id")
        )
        model = FraudModel.fit(baselines.with_surprises(examples))
        _get_baselines_table(lake).replace(
            baselines.counts, {"cut": to_iso_string(cutoff)}
        )
    model.save(lake)
    return model


def score(lake: Lake, transactions: DataFrame, since: datetime) -> DataFrame:
    """Publish and return the saved model's scores for transactions ingested at or after `since`.

    History comes from the saved baselines, plus a short lookback for velocity. Older transactions
    are filtered out in the scan, so the cost scales with the number of transactions to score.
    """
    baselines_table = _get_baselines_table(lake)
    fraud_score = FraudModel.load(lake).probability().alias("fraud_score")
    with_lookback = transactions.filter(
        _is_ingested_since(get_lookback_start(since))
    ).select(*INPUT_COLUMNS)
    with scratch_scope():
        scoring_df = materialize(
            with_rolling_count(with_lookback).filter(_is_ingested_since(since))
        )
        since_cutoff = scoring_df.filter(
            _is_ingested_since(from_iso_string(baselines_table.notes()["cut"]))
        )
        enriched = Habits.learn(
            since_cutoff, Habits(baselines_table.read())
        ).with_surprises(scoring_df)
        scores = enriched.select("transaction_id", "customer_id", fraud_score)
        return lake.publish("fraud_scores", scores)


def get_lookback_start(since: datetime) -> datetime:
    """Return the earliest ingestion time that `score` needs to read."""
    return since - VELOCITY_WINDOW


def _is_ingested_since(start: datetime) -> Column:
    return F.col("ingestion_time") >= instant(start)


def _feature_column(name: str) -> Column:
    return F.expr(f"coalesce(double({FEATURES[name]}), 0)")


def _get_model_table(lake: Lake) -> Table:
    return lake.table("models/fraud")


def _get_baselines_table(lake: Lake) -> Table:
    return lake.table("models/fraud_habits")
