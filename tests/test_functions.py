"""Tests for column expressions. The malformed payloads and timestamps are synthetic."""

import json
import math
from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bankstrata.feeds import TRANSACTIONS
from bankstrata.functions import times
from bankstrata.functions.payloads import (
    infer_field_types,
    classify_payload_error,
    with_event_fields,
)
from bankstrata.functions.text import normalize_city, differs, rating
from bankstrata.plans.replays import encode_replay_messages
from bankstrata.schemas import TRANSACTION_SCHEMA
from bankstrata.sources.literals import create_literal_df
from tests.build import at, make_df
from tests.compare import collect_sorted_rows
from tests.snapshots import BAD_PAYLOADS, with_ingestion_fields


def evaluate(spark, data_type: str, values, expression) -> list:
    """Load the values into a `value` column and return the expression's result for each row."""
    result_df = make_df(spark, f"value {data_type}", zip(values)).select(expression)
    return [result for (result,) in result_df.collect()]


def decoded(spark, *payloads: bytes | None) -> list[dict]:
    """Decode each payload as a transaction event and return its non-null fields."""
    events_df = with_event_fields(
        make_df(spark, "value binary", zip(payloads)), TRANSACTION_SCHEMA
    ).drop("value")
    return [
        {k: v for k, v in row.asDict().items() if v is not None}
        for row in events_df.collect()
    ]


def test_decoding_requires_exactly_one_json_object(spark):
    assert decoded(spark, *BAD_PAYLOADS) == [{}] * len(BAD_PAYLOADS)


def test_fields_match_by_exact_name_and_numbers_are_cast_to_string(spark):
    payload = b'{"extra": {"city": "x"}, "City": "x", "customer_id": 7, "amount": 2, "channel": ""}'
    assert decoded(spark, payload) == [
        {"customer_id": "7", "amount": 2.0, "channel": ""}
    ]


@pytest.mark.parametrize(
    "amount", ['"12"', '"+INF"', '"Infinity"', '"NaN"', "true", "[1]", '{"a": 1}', '""']
)
def test_non_numeric_amount_is_null_and_other_fields_are_preserved(spark, amount):
    payload = f'{{"customer_id": "C1", "amount": {amount}, "city": "Pune"}}'.encode()
    assert decoded(spark, payload) == [{"customer_id": "C1", "city": "Pune"}]


@pytest.mark.parametrize(
    "number", ["98765432.10", "1.50", "-0", "1E+2", "0.12345678901234567890"]
)
def test_number_in_string_field_keeps_original_formatting(spark, number):
    merchant = f', "city": {number},'
    payload = (
        f'{{"merchant": {json.dumps(merchant)}, "city" : {number} , "amount": 1.50}}'
    )
    (event,) = decoded(spark, payload.encode())
    assert event == {"merchant": merchant, "city": number, "amount": 1.5}


@pytest.mark.parametrize(
    "payload",
    [b'{"city": "x"},{"_end":true}] junk', b'{"amount": +INF}', b'{"city": 01}'],
)
def test_invalid_json_is_classified_as_malformed_and_not_decoded(spark, payload):
    assert decoded(spark, payload) == [{}]
    assert evaluate(spark, "binary", [payload], classify_payload_error()) == [
        "malformed"
    ]


def test_unquoted_nan_and_infinity_are_parsed_as_amounts(spark):
    nan_event, infinite_event = decoded(
        spark, b'{"amount": NaN}', b'{"amount": -Infinity}'
    )
    assert math.isnan(nan_event["amount"]) and infinite_event["amount"] == -math.inf


def test_payload_errors_are_classified(spark):
    expected = {
        None: "empty",
        b" \r\n": "empty",
        b"null": "not_object",
        b"[{}]": "not_object",
        b'"text"': "not_object",
        b"NaN": "not_object",
        b"1, 2": "malformed",
        b"{} x": "malformed",
        b'{"a": "\xff"}': "malformed",
        b' {"amount": "wrong type"} ': None,
        b"{}": None,
    }
    actual = evaluate(spark, "binary", expected, classify_payload_error())
    assert dict(zip(expected, actual)) == expected


def test_type_inference_distinguishes_strings_from_numbers_and_uses_last_duplicate_key(
    spark,
):
    payload = rb'{"a": "1", "b": 1, "c": null, "d": [], "e": {"x": 1}, "f\"": "true", "a": false}'
    fields_df = infer_field_types(
        make_df(spark, "value binary", zip([payload, *BAD_PAYLOADS]))
    )
    assert collect_sorted_rows(fields_df, "field_name", "json_type") == [
        ("a", "boolean"),
        ("b", "number"),
        ("c", "null"),
        ("d", "array"),
        ("e", "object"),
        ('f"', "string"),
    ]


EVENT_STRATEGY = st.fixed_dictionaries(
    dict.fromkeys(TRANSACTION_SCHEMA.names, st.none() | st.text())
    | {"amount": st.none() | st.floats()}
)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(st.lists(EVENT_STRATEGY, min_size=5, max_size=20))
def test_encode_decode_round_trip(spark, events):
    bronze_df = create_literal_df(
        spark,
        (with_ingestion_fields(event, at()) for event in events),
        TRANSACTIONS.bronze,
    )
    encoded_df = encode_replay_messages(bronze_df, TRANSACTIONS)
    rows = with_event_fields(encoded_df.select("value"), TRANSACTION_SCHEMA).collect()
    for event, row in zip(events, rows, strict=True):
        assert list(json.loads(row.value)) == TRANSACTION_SCHEMA.names
        assert repr(row[1:]) == repr(
            tuple(event[name] for name in TRANSACTION_SCHEMA.names)
        )


def test_timestamps_are_parsed_strictly_as_utc(spark):
    expected = {
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
        "2026-03-01T00:00:00.5Z": datetime(2026, 3, 1, 0, 0, 0, 500_000),
        "2026-03-01T00:00:00+05:30": datetime(2026, 2, 28, 18, 30),
        "1969-12-31T23:00:00.000001-08:00": datetime(1970, 1, 1, 7, 0, 0, 1),
        "2026-02-30T00:00:00": None,
        "2026-03-01T24:00:00": None,
        "2026-03-01T00:00:00+99:00": None,
        "2026-03-01 00:00:00": None,
        "2026-03-01T00:00:00\n": None,
        "2026-03-01": None,
        "1772323200": None,
        "": None,
        None: None,
    }
    actual = evaluate(spark, "string", expected, times.parse_timestamp("value"))
    assert dict(zip(expected, actual)) == expected


@settings(max_examples=8, deadline=None, derandomize=True)
@given(st.lists(st.datetimes(datetime(1600, 1, 1)), min_size=5, max_size=50))
def test_epoch_arithmetic_is_exact_in_any_session_timezone(spark, timestamps):
    micros = times.epoch_micros("value")
    hour = times.truncate_timestamp("value", timedelta(hours=1))
    conversions = F.struct(micros, times.from_epoch_micros(micros), hour)
    assert list(
        map(tuple, evaluate(spark, "timestamp_ntz", timestamps, conversions))
    ) == [
        (
            times.to_micros(ts - times.EPOCH),
            ts,
            ts.replace(minute=0, second=0, microsecond=0),
        )
        for ts in timestamps
    ]


def test_timezone_aware_datetime_is_converted_to_utc(spark):
    ist_time = datetime(
        2026, 3, 1, 5, 30, tzinfo=timezone(timedelta(hours=5, minutes=30))
    )
    assert evaluate(spark, "int", [0], times.instant(ist_time)) == [at()]


def test_differs_treats_only_null_as_equivalent_to_empty_string(spark):
    actual = evaluate(
        spark, "string", [None, "", " ", "a"], differs("value", F.lit(""))
    )
    assert actual == [False, False, True, True]


def test_cities_and_ratings_ignore_case_and_surrounding_spaces(spark):
    values = [" High ", "\thigh", "  ", None]
    assert evaluate(spark, "string", values, normalize_city("value")) == [
        "high",
        "\thigh",
        None,
        None,
    ]
    assert evaluate(spark, "string", values, rating("value")) == [
        "HIGH",
        *["UNKNOWN"] * 3,
    ]
