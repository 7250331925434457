"""Expressions for parsing the ``payload`` column of raw records. They accept arbitrary bytes without raising.

Payloads are parsed as strict JSON, except that Spark ignores trailing text after a complete value. Only top-level
fields are read, and their names are case-sensitive.

Nearly every published record has the same layout: two unescaped strings, then an integer ``timestamp``.
A *fast path* matches that layout and splits it on quotes, which is much cheaper than JSON parsing. All other
payloads fall back to the JSON parser. Both paths give the same result.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    lit,
    ltrim,
    make_valid_utf8,
    map_entries,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from lullwatch.functions.clock import as_column

HEARTBEAT = "heartbeat"
ERROR = "error"

# String fields of event and alert payloads, in serialization order.
EVENT_STRING_FIELDS = ("type", "message")
ALERT_STRING_FIELDS = ("key", "alert")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def decode_payload(payload: Column | str = "payload") -> Column:
    """Decode the payload as UTF-8, replacing each malformed sequence with U+FFFD."""
    return make_valid_utf8(as_column(payload).cast("string"))


def encode_json_payload(*fields: Column | str) -> Column:
    """Serialize ``fields`` to a compact JSON object in UTF-8 bytes, preserving field order and nulls."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"}).cast("binary")


def parse_payload(string_fields: Sequence[str] = ()) -> Column:
    """Parse ``timestamp`` and, if given, ``EVENT_STRING_FIELDS`` or ``ALERT_STRING_FIELDS`` into a struct.

    Each field holds its string value, the JSON text of a non-string value, or null if it is missing or null. The
    fields are only valid if :func:`is_json_object` is true for the result.
    """
    fast_path_struct = struct(
        *(
            _extract_quoted_string(2 * position).alias(name)
            for position, name in enumerate(string_fields, 1)
        ),
        ltrim(
            substring_index(substring_index(_raw_payload_string(), ":", -1), "}", 1)
        ).alias("timestamp"),
        lit(None).cast("string").alias("malformed"),
    )
    parsed_struct = _parse_strict_json(
        ", ".join(
            f"{name} string" for name in (*string_fields, "timestamp", "malformed")
        )
    )
    return when(_matches_fast_path(string_fields), fast_path_struct).otherwise(
        parsed_struct
    )


def is_json_object(document: Column) -> Column:
    """Check whether the document was parsed from a JSON object. Never returns null."""
    return document.isNotNull() & document["malformed"].isNull()


def get_string_field(document: Column, name: str) -> Column:
    """Return a field of the parsed document if it is a JSON string in the payload, otherwise null."""
    text = document[name]
    may_be_non_string = text.rlike(r'\A(?:[-0-9"{\[]|true\z|false\z)')
    return when(
        is_json_object(document)
        & (
            ~may_be_non_string
            | (schema_of_variant(_get_variant_field(name)) == "STRING")
        ),
        text,
    )


def extract_timestamp(document: Column, *, digits_only: bool = False) -> Column:
    """Read ``timestamp`` from a number (truncated toward zero) or an integer string; null on 64-bit overflow.

    With ``digits_only``, integers with a sign or surrounding whitespace are rejected.
    """
    text = document["timestamp"]
    integer_text = when(text.rlike(r"\A[0-9]+\z"), text) if digits_only else text
    # 12.9 and "12.9" parse to the same text, so re-parse the rare fractional values as variants to get their type.
    truncated_value = when(
        text.rlike("[0-9][.eE]"), _get_variant_field("timestamp").try_cast("long")
    )
    return when(
        is_json_object(document),
        coalesce(integer_text.try_cast("long"), truncated_value),
    )


def coerce_to_integer(field: str) -> Column:
    """Cast a field to long: truncate numbers toward zero, parse integer strings, and map true/false to 1/0."""
    return when(_may_contain(field), _get_variant_field(field).try_cast("long"))


def has_type(event_type: str) -> Column:
    """Check whether the payload is a JSON object whose ``type`` is exactly ``event_type``. Never returns null."""
    expected_struct = struct(
        lit(event_type).alias("type"), lit(None).cast("string").alias("malformed")
    )
    matches = when(
        _matches_fast_path(EVENT_STRING_FIELDS), _extract_quoted_string(2) == event_type
    ).otherwise(
        _parse_strict_json("type string, malformed string").eqNullSafe(expected_struct)
    )
    return _may_contain(event_type) & matches


def infer_field_types() -> Column:
    """Return an array of each field's name (``field``) and JSON type (``kind``), or null for a non-object payload."""
    fast_path_types = array(
        _build_field_type_struct(_extract_quoted_string(1), lit("string")),
        _build_field_type_struct(_extract_quoted_string(3), lit("string")),
        _build_field_type_struct(lit("timestamp"), lit("number")),
    )
    parsed_types = transform(
        map_entries(_parse_variant_map()),
        lambda entry: _build_field_type_struct(
            entry["key"], _infer_json_type(entry["value"])
        ),
    )
    return when(_matches_fast_path(), fast_path_types).otherwise(parsed_types)


def _build_field_type_struct(field: Column, json_type: Column) -> Column:
    return struct(field.alias("field"), json_type.alias("kind"))


def _infer_json_type(value: Column) -> Column:
    schema = schema_of_variant(value)
    return (
        when(schema == "STRING", "string")
        .when(schema.rlike(r"\A(?:BIGINT|DECIMAL|DOUBLE)"), "number")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema.startswith("OBJECT"), "object")
        .otherwise("null")
    )


def _raw_payload_string() -> Column:
    return col("payload").cast("string")


def _parse_strict_json(schema: str) -> Column:
    return from_json(decode_payload(), schema, _STRICT_JSON_OPTIONS)


def _parse_variant_map() -> Column:
    return try_variant_get(
        try_parse_json(decode_payload()), "$", "map<string, variant>"
    )


def _get_variant_field(field: str) -> Column:
    return try_variant_get(try_parse_json(decode_payload()), f'$["{field}"]', "variant")


def _matches_fast_path(string_fields: Sequence[str] = ()) -> Column:
    """Check for the fast-path layout with the given field names, or any two lowercase names if none are given."""
    first_field, second_field = string_fields or ("[a-z]++", "[a-z]++")
    string_pattern = r'"[^"\\\x00-\x1f]*+"'
    return _raw_payload_string().rlike(
        rf'\A\{{"{first_field}": ?{string_pattern}, ?"{second_field}": ?{string_pattern}, ?"timestamp": ?[1-9][0-9]{{0,17}}\}}\z'
    )


def _extract_quoted_string(position: int) -> Column:
    """Extract the quoted string at the 1-based ``position`` from a fast-path payload."""
    return decode_payload(
        substring_index(
            substring_index(_raw_payload_string(), '"', 2 * position), '"', -1
        )
    )


def _may_contain(value: str) -> Column:
    """Prefilter by substring to avoid parsing most payloads. A JSON string appears either literally or with escapes."""
    raw = coalesce(_raw_payload_string(), lit(""))
    return raw.contains(f'"{value}"') | raw.contains("\\u" if value.isalnum() else "\\")
