"""Schemas for events and stored tables. All timestamps are timezone-naive and represent UTC."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING_TYPE = StringType()
TIMESTAMP_TYPE = TimestampNTZType()


def _build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


MESSAGE_SCHEMA = _build_schema(
    msg_offset=LongType(),
    msg_partition=LongType(),
    msg_timestamp=TIMESTAMP_TYPE,
    value=BinaryType(),
)
ARRIVAL_ORDER = ("msg_timestamp", "msg_partition", "msg_offset")

# Payload fields that producers publish to the two topics.
TRANSACTION_SCHEMA = _build_schema(
    transaction_id=STRING_TYPE,
    customer_id=STRING_TYPE,
    account_id=STRING_TYPE,
    transaction_type=STRING_TYPE,
    merchant=STRING_TYPE,
    amount=DoubleType(),
    city=STRING_TYPE,
    risk_rating=STRING_TYPE,
    device_id=STRING_TYPE,
    channel=STRING_TYPE,
    event_timestamp=STRING_TYPE,
)
PROFILE_SCHEMA = _build_schema(
    customer_id=STRING_TYPE,
    customer_name=STRING_TYPE,
    email=STRING_TYPE,
    phone=STRING_TYPE,
    city=STRING_TYPE,
    risk_rating=STRING_TYPE,
)
CUSTOMER_UPDATE_SCHEMA = _build_schema(*PROFILE_SCHEMA, update_timestamp=STRING_TYPE)

# SCD2 tracked attributes: a change to any of these creates a new customer version.
PROFILE_ATTRIBUTES = ("customer_name", "email", "phone", "city", "risk_rating")

# Maximum lengths of the warehouse's string columns, in code points.
WAREHOUSE_COLUMN_WIDTHS = {
    "customer_id": 50,
    "customer_name": 255,
    "email": 255,
    "phone": 30,
    "city": 100,
    "risk_rating": 20,
}

DATE_PARTITION_COLUMNS = ("year", "month", "day")

STAGED_CUSTOMER_SCHEMA = _build_schema(*PROFILE_SCHEMA, update_timestamp=TIMESTAMP_TYPE)
DIMENSION_SCHEMA = _build_schema(
    StructField("customer_sk", LongType()),
    *PROFILE_SCHEMA,
    effective_from=TIMESTAMP_TYPE,
    effective_to=TIMESTAMP_TYPE,
    is_current=BooleanType(),
    created_at=TIMESTAMP_TYPE,
)
FRAUD_LABEL_SCHEMA = _build_schema(
    transaction_id=STRING_TYPE, is_fraud=BooleanType(), labeled_at=TIMESTAMP_TYPE
)
WATERMARK_SCHEMA = _build_schema(
    job_name=STRING_TYPE,
    last_processed_timestamp=TIMESTAMP_TYPE,
    last_run_status=STRING_TYPE,
    updated_at=TIMESTAMP_TYPE,
)
JOB_RUN_SCHEMA = _build_schema(
    run_id=STRING_TYPE,
    job_name=STRING_TYPE,
    records_read=LongType(),
    records_written=LongType(),
    records_rejected=LongType(),
    records_duplicates=LongType(),
    start_time=TIMESTAMP_TYPE,
    end_time=TIMESTAMP_TYPE,
    status=STRING_TYPE,
    error_message=STRING_TYPE,
)


def build_bronze_schema(event_schema: StructType) -> StructType:
    """Extend an event schema with the ingestion timestamp and date partition columns."""
    return _build_schema(
        *event_schema,
        ingestion_time=TIMESTAMP_TYPE,
        **dict.fromkeys(DATE_PARTITION_COLUMNS, IntegerType()),
    )


def build_silver_schema(event_schema: StructType) -> StructType:
    """Extend the bronze schema with lineage columns for the load time and source layer."""
    return _build_schema(
        *build_bronze_schema(event_schema),
        processed_timestamp=TIMESTAMP_TYPE,
        source_layer=STRING_TYPE,
    )
