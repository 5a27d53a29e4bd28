"""Bronze monitoring (quality, lateness, replays, heavy hitters) and reconciliation with silver."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankstrata.feeds import TRANSACTIONS, Feed
from bankstrata.functions.text import concat_matching_names
from bankstrata.functions.times import date_of, instant, parse_timestamp
from bankstrata.operators.joins import join_lookup
from bankstrata.operators.quality import passes_rules
from bankstrata.schemas import DATE_PARTITION_COLUMNS, STRING_TYPE
from bankstrata.sources.literals import create_literal_df

# Exclusive upper bound on the delay for each lateness bucket.
LATENESS_BUCKETS = {
    "future": timedelta(0),
    "under_1m": timedelta(minutes=1),
    "under_1h": timedelta(hours=1),
    "under_1d": timedelta(days=1),
}

# Daily volume is anomalous if it differs from the prior weeks' baseline by more than this factor.
VOLUME_FACTOR = 2
VOLUME_BASELINE_WEEKS = 4

RETENTION_PERIOD = timedelta(days=30)

TRAFFIC_FIELDS = ("customer_id", "account_id", "merchant", "device_id")

# Partial sketches are merged in this many groups first, so that no task receives all of them.
SKETCH_GROUPS = 256


def compute_daily_load_counts(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Count the read, rejected, duplicate and written rows of a silver load per ingestion date."""
    is_valid = passes_rules(feed.rules).eqNullSafe(True)
    events = bronze.groupBy(
        date_of("ingestion_time").alias("ingestion_date"),
        is_valid.alias("valid"),
        *feed.key,
    ).agg(F.count("*").alias("copies"), F.max("ingestion_time").alias("newest"))
    read_count = F.sum("copies")
    rejected_count = F.expr("sum(if(valid, 0, copies))")
    return events.groupBy("ingestion_date").agg(
        read_count.alias("records_read"),
        rejected_count.alias("records_rejected"),
        (read_count - rejected_count - F.count_if("valid")).alias("records_duplicates"),
        F.count_if("valid").alias("records_written"),
        (rejected_count / read_count).alias("reject_rate"),
        F.max("newest").alias("watermark_after"),
    )


def compute_arrival_lateness(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Count rows per ingestion date, bucketed by the delay from event time to ingestion time."""
    delay = F.col("ingestion_time") - parse_timestamp(feed.time_field)
    lateness = F.when(F.col("delay").isNull(), "unreadable")
    for name, bound in LATENESS_BUCKETS.items():
        lateness = lateness.when(F.col("delay") < F.lit(bound), name)
    daily_total = F.sum("row_count").over(Window.partitionBy("ingestion_date"))
    return (
        bronze.select(
            date_of("ingestion_time").alias("ingestion_date"), delay.alias("delay")
        )
        .groupBy("ingestion_date", lateness.otherwise("later").alias("lateness"))
        .agg(F.count("*").alias("row_count"))
        .withColumn("share", F.col("row_count") / daily_total)
    )


def evaluate_retention(
    bronze: DataFrame, watermark: datetime | None, cutoff_date: date
) -> DataFrame:
    """Return each date partition's row count, rows past the silver `watermark`, and `verdict`.

    Partitions on or after `cutoff_date` are marked `keep`. Older ones are marked `expire`, or
    `hold` while they have unread rows that would otherwise never reach silver. Without a
    watermark, all rows are unread.
    """
    is_read = (F.col("ingestion_time") <= instant(watermark)).eqNullSafe(True)
    cutoff = F.struct(
        *(
            F.lit(getattr(cutoff_date, part)).alias(part)
            for part in DATE_PARTITION_COLUMNS
        )
    )
    verdict = (
        F.when(F.struct(*DATE_PARTITION_COLUMNS) >= cutoff, "keep")
        .when(F.col("unread_rows") > 0, "hold")
        .otherwise("expire")
    )
    return (
        bronze.groupBy(*DATE_PARTITION_COLUMNS)
        .agg(F.count("*").alias("row_count"), F.count_if(~is_read).alias("unread_rows"))
        .withColumn("verdict", verdict)
    )


def check_daily_volume(
    bronze: DataFrame,
    report_date: date | None,
    factor: float = VOLUME_FACTOR,
    baseline_weeks: int = VOLUME_BASELINE_WEEKS,
) -> DataFrame:
    """Compare daily row counts through `report_date` with the trailing median for that weekday.

    A producer that stops or resends data fails no rule or load, so only volume reveals it.
    Dates without rows count as 0, and the first occurrence of each weekday has no baseline.
    """
    ingestion_date = date_of("ingestion_time")
    end_date = F.lit(report_date).cast("date")
    daily_counts = (
        bronze.filter(ingestion_date <= end_date)
        .groupBy(ingestion_date.alias("ingestion_date"))
        .count()
    )
    date_spine = daily_counts.agg(
        F.sequence(F.coalesce(F.min("ingestion_date"), end_date), end_date).alias(
            "dates"
        )
    )
    baseline_window = (
        Window.partitionBy(F.weekday("ingestion_date"))
        .orderBy("ingestion_date")
        .rowsBetween(-baseline_weeks, -1)
    )
    median = "(get(earlier, (size(earlier) - 1) div 2) + get(earlier, size(earlier) div 2)) / 2"
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    verdict = (
        F.when(row_count == 0, "silent")
        .when(baseline.isNull(), "no_history")
        .when(row_count * factor < baseline, "low")
        .when(row_count > baseline * factor, "high")
        .otherwise("usual")
    )
    return (
        daily_counts.union(date_spine.select(F.explode("dates"), F.lit(0)))
        .groupBy("ingestion_date")
        .agg(F.sum("count").alias("row_count"))
        .withColumn(
            "earlier", F.sort_array(F.collect_list(row_count).over(baseline_window))
        )
        .selectExpr("ingestion_date", "row_count", f"{median} AS usual_rows")
        .withColumn("verdict", verdict)
    )


def profile_columns(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Profile each event field: null and exact distinct counts, plus blanks and lengths for text."""
    text_fields = [field.name for field in feed.event if field.dataType == STRING_TYPE]
    # Adding 0 normalizes -0.0 to 0.0, so they count as one value.
    numeric_fields = [name for name in feed.event.names if name not in text_fields]
    as_text = bronze.selectExpr(
        *text_fields, *(f"string({n} + 0) AS {n}" for n in numeric_fields)
    )
    value_counts = (
        as_text.unpivot([], None, "field_name", "value")
        .groupBy("field_name", "value")
        .count()
    )
    zero_counts = create_literal_df(
        bronze.sparkSession,
        ({"field_name": name, "count": 0} for name in feed.event.names),
        "field_name string, value string, count bigint",
    )

    def count_where(condition: str) -> Column:
        return F.expr(f"sum(if({condition}, count, 0))")

    def restrict_to_text(metric: Column) -> Column:
        return F.when(F.col("field_name").isin(text_fields), metric)

    return (
        value_counts.union(zero_counts)
        .groupBy("field_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_where("value IS NULL").alias("null_count"),
            F.count("value").alias("distinct_count"),
            restrict_to_text(count_where("trim(value) = ''")).alias("blank_count"),
            restrict_to_text(count_where("trim(value) NOT IN ('', value)")).alias(
                "padded_count"
            ),
            restrict_to_text(F.max(F.length("value"))).alias("max_length"),
        )
    )


def find_conflicting_replays(bronze: DataFrame) -> DataFrame:
    """Find transaction ids ingested with conflicting payloads; deduplication keeps only one."""
    payload_fields = [
        name for name in TRANSACTIONS.event.names if name != "transaction_id"
    ]
    # Prefilter to duplicate ids: they are rare, and finding them scans only the id column.
    duplicate_ids = (
        bronze.groupBy("transaction_id").count().filter("count > 1").drop("count")
    )
    variants = (
        join_lookup(bronze, duplicate_ids, ["transaction_id"], "semi")
        .groupBy("transaction_id", *payload_fields)
        .agg(
            F.count("*").alias("arrivals"),
            F.min("ingestion_time").alias("first_ingested"),
            F.max("ingestion_time").alias("last_ingested"),
        )
    )
    field_differs = {
        name: F.expr(
            f"min({name}) != max({name}) OR count({name}) NOT IN (0, count(*))"
        )
        for name in payload_fields
    }
    return (
        variants.groupBy("transaction_id")
        .agg(
            F.sum("arrivals").alias("arrivals"),
            F.count("*").alias("variants"),
            concat_matching_names(field_differs).alias("differing_fields"),
            F.min("first_ingested").alias("first_ingested"),
            F.max("last_ingested").alias("last_ingested"),
        )
        .filter("variants > 1")
    )


def reconcile(
    bronze: DataFrame, silver: DataFrame, watermark: datetime | None
) -> DataFrame:
    """Find transactions that are missing from silver, duplicated in silver or missing from bronze.

    Checks the time range where both layers should agree: bronze's oldest row to the load watermark.
    """
    start_time = bronze.agg(F.min("ingestion_time")).first()[0]
    in_range = F.col("ingestion_time").between(
        instant(start_time), instant(watermark or datetime.max)
    )
    bronze_ids = bronze.filter(passes_rules(TRANSACTIONS.rules) & in_range).selectExpr(
        "transaction_id", "false AS in_silver", "true AS in_span"
    )
    silver_ids = silver.select("transaction_id", F.lit(True), in_range)
    discrepancy = (
        F.when(F.col("silver_rows") == 0, "missing_in_silver")
        .when(F.col("bronze_rows") == 0, "missing_in_bronze")
        .when(F.col("silver_rows") > 1, "repeated_in_silver")
    )
    return (
        bronze_ids.union(silver_ids)
        .groupBy("transaction_id")
        .agg(
            F.count_if(~F.col("in_silver")).alias("bronze_rows"),
            F.count_if("in_silver").alias("silver_rows"),
            F.bool_or("in_span").alias("checked"),
        )
        .filter(F.col("checked") & discrepancy.isNotNull())
        .select(
            "transaction_id", discrepancy.alias("problem"), "bronze_rows", "silver_rows"
        )
    )


def find_heavy_hitters(
    bronze: DataFrame, fields: Sequence[str] = TRAFFIC_FIELDS, min_support: float = 0.01
) -> DataFrame:
    """Return all values with a relative frequency of at least `min_support`, and none below half that.

    A single pass builds a frequent-items sketch per field, so the raw values are never shuffled.
    With `m` counters the error is at most `3.5 / m` of the rows, here under `min_support / 5`.
    """
    num_counters = int(20 / min_support)
    top_k = int(2 / min_support)
    partial_sketches = (
        bronze.select(*fields)
        .withColumn("group", F.spark_partition_id() % SKETCH_GROUPS)
        .unpivot("group", list(fields), "field_name", "value")
        .groupBy("field_name", "group")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {num_counters})").alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k})"
    )
    return (
        partial_sketches.groupBy("field_name")
        .agg(F.expr(top_k_expr).alias("top"), F.sum("rows").alias("rows"))
        .select("field_name", "rows", F.inline("top"))
        .filter(f"item IS NOT NULL AND count >= rows * {0.75 * min_support}")
        .selectExpr("field_name", "item AS field_value", "count AS estimated_rows")
    )
