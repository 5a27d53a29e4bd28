"""Read-only views of the customer dimension: current state, point-in-time and change history."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankstrata.dimension.load import CUSTOMER_SCD2
from bankstrata.functions.text import RATINGS, UNKNOWN_RATING, differs, rating
from bankstrata.functions.times import instant, seconds_between
from bankstrata.operators.dedup import first_per_key
from bankstrata.operators.joins import join_lookup
from bankstrata.operators.scd2 import Scd2Spec
from bankstrata.operators.validity import is_valid_at, join_dimension_version
from bankstrata.schemas import PROFILE_ATTRIBUTES, PROFILE_SCHEMA

SECONDS_PER_DAY = 86_400


def get_current_versions(dimension: DataFrame) -> DataFrame:
    """Return each customer's current row, breaking ties by the highest surrogate key."""
    return first_per_key(
        dimension.filter("is_current"), ["customer_id"], [F.desc("customer_sk")]
    )


def build_current_view(dimension: DataFrame) -> DataFrame:
    """Return each customer's current profile, version count and earliest effective time."""
    output_columns = [*PROFILE_ATTRIBUTES, "customer_sk", "effective_from"]
    version = F.struct("customer_sk", *PROFILE_ATTRIBUTES, "effective_from")
    return (
        dimension.groupBy("customer_id")
        .agg(
            F.max(F.when(F.col("is_current"), version)).alias("latest"),
            F.count("*").alias("versions"),
            F.min("effective_from").alias("customer_since"),
        )
        .filter("latest IS NOT NULL")
        .select(
            "customer_id",
            *(f"latest.{name}" for name in output_columns),
            "versions",
            "customer_since",
        )
    )


def find_shared_contacts(dimension: DataFrame) -> DataFrame:
    """Return one row per customer and shared current email or phone, with its customer count.

    A shared contact suggests one person with several IDs, or someone intercepting confirmations.
    Emails are trimmed and lowercased for comparison; phone numbers are compared by digits only.
    """
    normalized = get_current_versions(dimension).select(
        "customer_id",
        F.lower(F.trim("email")).alias("email"),
        F.regexp_replace("phone", "[^0-9]", "").alias("phone"),
    )
    contacts = normalized.unpivot("customer_id", None, "kind", "contact").filter(
        "contact != ''"
    )
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(
            F.count("*").alias("customers"),
            F.min("customer_id").alias("first_customer_id"),
        )
        .filter("customers > 1")
    )
    matched = join_lookup(contacts, shared_contacts, ["kind", "contact"], "inner")
    return matched.select(*contacts.columns, "customers", "first_customer_id")


def as_of(dimension: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Return each customer's version as of each timestamp. Intended for a few timestamps."""
    as_of_column = F.explode(F.array(*map(instant, timestamps))).alias("as_of")
    valid_versions = dimension.select(
        as_of_column,
        *PROFILE_SCHEMA.names,
        "customer_sk",
        "effective_from",
        "effective_to",
    ).filter(
        is_valid_at(F.col("as_of"), F.col("effective_from"), F.col("effective_to"))
    )
    return first_per_key(
        valid_versions, ["as_of", "customer_id"], [F.desc("customer_sk")]
    )


def with_version_as_of(
    df: DataFrame, dimension: DataFrame, time_column: str, *columns: str
) -> DataFrame:
    """Add `has_history` and `version` (surrogate key and `columns`) with a point-in-time join."""
    return join_dimension_version(
        df, dimension, "customer_id", time_column, "customer_sk", columns
    )


def build_change_log(
    dimension: DataFrame, attributes: Sequence[str] = PROFILE_ATTRIBUTES
) -> DataFrame:
    """Return one row per version and attribute that changed from the previous version."""
    with_previous = CUSTOMER_SCD2.timeline("effective_from", "customer_sk").neighbours(
        dimension, *attributes
    )
    change_structs = (
        F.struct(
            F.lit(name).alias("attribute"),
            F.col(f"previous.{name}").alias("old_value"),
            F.col(name).alias("new_value"),
        )
        for name in attributes
    )
    return (
        with_previous.filter("previous IS NOT NULL")
        .select("*", F.inline(F.array(*change_structs)))
        .filter(differs("old_value", "new_value"))
        .withColumnRenamed("effective_from", "changed_at")
        .select(
            "customer_sk",
            "attribute",
            "customer_id",
            "changed_at",
            "old_value",
            "new_value",
        )
    )


def compute_rating_transitions(dimension: DataFrame) -> DataFrame:
    """Compute the frequency of each rating transition and the mean days in the prior rating."""
    timeline = CUSTOMER_SCD2.timeline("effective_from", "customer_sk")
    ratings = dimension.select(
        "customer_id", *timeline.order, rating("risk_rating").alias("rating")
    )
    rating_periods = Scd2Spec("customer_id", ["rating"]).drop_repeats(
        timeline.sliced(ratings), timeline
    )
    seconds_held = seconds_between(
        F.col("previous.effective_from"), F.col("effective_from")
    )
    from_rating_total = F.sum("transitions").over(Window.partitionBy("from_rating"))
    return (
        timeline.neighbours(rating_periods, "rating", "effective_from")
        .filter("previous IS NOT NULL")
        .groupBy(
            F.col("previous.rating").alias("from_rating"),
            F.col("rating").alias("to_rating"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("customer_id").alias("customers"),
            F.avg(seconds_held.cast("double") / SECONDS_PER_DAY).alias(
                "mean_days_held"
            ),
        )
        .withColumn("share", F.col("transitions") / from_rating_total)
        .select(
            "from_rating",
            "to_rating",
            "transitions",
            "customers",
            "share",
            "mean_days_held",
        )
    )


def count_daily_customers_by_rating(
    dimension: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count customers per rating at the start of each day from `start_date` through `end_date`.

    A customer is evaluated only on the first snapshot date at or after each version boundary.
    Counts are running sums of the resulting deltas, which avoids a customer-by-date cross join.
    """
    version_boundary = F.explode(F.array("effective_from", "effective_to")).alias(
        "bound"
    )
    next_midnight = F.expr("date_add(date(bound - INTERVAL 1 MICROSECOND), 1)")
    change_dates = (
        dimension.select("customer_id", version_boundary)
        .filter("bound IS NOT NULL")
        .select(
            "customer_id",
            F.greatest(next_midnight, F.lit(start_date)).alias("snapshot_date"),
        )
        .filter(F.col("snapshot_date") <= end_date)
        .distinct()
        .withColumn("midnight", F.col("snapshot_date").cast("timestamp_ntz"))
    )
    # Each window partition has at most one row per date in the range.
    customer_window = Window.partitionBy("customer_id").orderBy("snapshot_date")
    deltas = (
        with_version_as_of(change_dates, dimension, "midnight", "risk_rating")
        .withColumn(
            "entered",
            F.when(F.col("version").isNotNull(), rating("version.risk_rating")),
        )
        .withColumn("left", F.lag("entered").over(customer_window))
        .selectExpr(
            "snapshot_date", "stack(2, entered, 1, left, -1) AS (rating, change)"
        )
        .filter("rating IS NOT NULL")
    )
    date_rating_spine = (
        dimension.sparkSession.range(1, numPartitions=1)
        .select(
            F.explode(F.sequence(F.lit(start_date), F.lit(end_date))).alias(
                "snapshot_date"
            )
        )
        .select("*", F.explode(F.lit([*RATINGS, UNKNOWN_RATING])), F.lit(0))
    )
    cumulative_window = Window.partitionBy("rating").orderBy("snapshot_date")
    return (
        deltas.union(date_rating_spine)
        .groupBy("snapshot_date", "rating")
        .agg(F.sum(F.sum("change")).over(cumulative_window).alias("customers"))
    )
