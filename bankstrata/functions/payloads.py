"""Parsing, serialization and error classification for JSON payloads in the binary `value` column."""

from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from bankstrata.functions.evaluation import evaluate_once

# The field name is random so that a producer cannot spoof the end marker in a payload.
_END_MARKER_FIELD = f"_end_{token_hex(12)}"
_END_MARKER = f'{{"{_END_MARKER_FIELD}":true}}'
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER_TOKEN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*[,}])"

# Infinity literals that Spark's parser accepts as numbers besides `Infinity` and `-Infinity`.
_NONSTANDARD_INFINITY_PATTERN = r"[+-]INF|\+Infinity"


def with_event_fields(messages: DataFrame, schema: StructType) -> DataFrame:
    """Add the fields of `schema`; all are null unless the payload is a single UTF-8 JSON object.

    Field names must match exactly. Missing fields and type mismatches become null, extra fields
    are dropped, and a number in a string field is kept verbatim as a string.
    """
    json_text = _prevent_type_coercion(_decode_payload(), schema)
    items = _parse_with_end_marker(
        json_text, StructType(list(schema)).add(_END_MARKER_FIELD, BooleanType())
    )
    event_expr = f"if(size(_items) = 2 AND get(_items, 1).{_END_MARKER_FIELD}, get(_items, 0), NULL)"
    return (
        messages.withColumn("_items", evaluate_once(items))
        .withColumn("_event", F.expr(event_expr))
        .selectExpr(*messages.columns, *(f"_event.{name}" for name in schema.names))
    )


def encode_event(schema: StructType) -> Column:
    """Serialize the event columns as a UTF-8 encoded JSON object, including null fields.

    NaN and infinite values are written unquoted so they are not read back as strings.
    """
    json_text = F.to_json(F.struct(*schema.names), {"ignoreNullFields": "false"})
    quoted_value_pattern = (
        f'({_build_field_prefix_pattern(schema, is_text=False)})"([^"]*)"'
    )
    return F.regexp_replace(json_text, quoted_value_pattern, "$1$2").cast("binary")


def classify_payload_error() -> Column:
    """Classify a payload as 'empty', 'malformed' or 'not_object'; return null for a JSON object."""
    trailing_items = F.slice(
        _parse_with_end_marker(_decode_payload(), StringType()), 2, 2
    )
    raw_text = F.col("value").cast("string")
    return (
        F.when(raw_text.isNull() | raw_text.rlike(r"^\s*\z"), "empty")
        .when(~trailing_items.eqNullSafe(F.array(F.lit(_END_MARKER))), "malformed")
        .when(~raw_text.rlike(r"^\s*\{"), "not_object")
    )


def infer_field_types(messages: DataFrame) -> DataFrame:
    """Return one row per top-level field of each JSON object, with `field_name` and `json_type`.

    For duplicate keys, the last occurrence is used. Spark returns every value as a string, so JSON
    strings are prefixed with 's' before parsing; the first character then distinguishes "1" from 1.
    """
    tagged_json = F.regexp_replace(_decode_payload(), _STRING_TOKEN, '"s$1"')
    items = _parse_with_end_marker(tagged_json, MapType(StringType(), StringType()))
    return (
        messages.withColumn("_items", evaluate_once(items))
        .filter(
            f"size(_items) = 2 AND map_contains_key(get(_items, 1), '{_END_MARKER_FIELD}')"
        )
        .selectExpr("*", "map_keys(_items[0]) AS _names")
        .selectExpr("*", "posexplode(_items[0]) AS (_at, _name, _value)")
        .filter("NOT array_contains(slice(_names, _at + 2, size(_names)), _name)")
        .select(
            *messages.columns,
            F.substr("_name", F.lit(2)).alias("field_name"),
            _infer_json_type(F.col("_value")).alias("json_type"),
        )
    )


def _decode_payload() -> Column:
    """Decode the payload to a string.

    Return null for invalid UTF-8 or nonstandard infinity literals, which the parser would accept.
    """
    text = F.col("value").cast("string")
    may_contain_infinity = text.contains("INF") | text.contains("+Inf")
    has_nonstandard_infinity = may_contain_infinity & F.regexp_replace(
        text, _STRING_TOKEN, ""
    ).rlike(_NONSTANDARD_INFINITY_PATTERN)
    return F.when(~has_nonstandard_infinity, F.try_validate_utf8(text))


def _prevent_type_coercion(json_text: Column, schema: StructType) -> Column:
    """Prevent the parser from coercing between numbers and strings in the schema's fields.

    Numbers in string fields are quoted so the parser does not reformat them. Strings in numeric
    fields are prefixed with '?' so that values such as "+INF" are not parsed as amounts.
    """
    unquoted_number_pattern = (
        f"({_build_field_prefix_pattern(schema, is_text=True)})({_NUMBER_TOKEN})"
    )
    quoted = F.regexp_replace(json_text, unquoted_number_pattern, '$1"$2"')
    return F.regexp_replace(
        quoted, _build_field_prefix_pattern(schema, is_text=False) + '"', "$0?"
    )


def _build_field_prefix_pattern(schema: StructType, is_text: bool) -> str:
    """Build a regex that matches a field's key up to the start of its value.

    `is_text` selects string or non-string fields. The regex cannot match inside a JSON string,
    where quotes are escaped.
    """
    field_names = "|".join(
        field.name for field in schema if (field.dataType == StringType()) == is_text
    )
    return rf'[{{,]\s*+"(?:{field_names})"\s*+:\s*+'


def _parse_with_end_marker(json_text: Column, element_type: DataType) -> Column:
    """Parse `json_text` as the first element of an array whose second element is an end marker.

    `from_json` stops after the first value and ignores the rest. Inside an array, trailing garbage
    fails the parse and a second value shifts the marker, so both cases can be detected.
    """
    json_array = F.concat(F.lit("["), json_text, F.lit(f",{_END_MARKER}]"))
    return F.from_json(
        json_array, ArrayType(element_type), {"allowSingleQuotes": "false"}
    )


def _infer_json_type(tagged_value: Column) -> Column:
    first_char = F.substring(tagged_value, 1, 1)
    return (
        F.when(tagged_value.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
