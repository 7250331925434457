"""Convert between raw topic records and typed rows. Every function accepts a batch or streaming DataFrame."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    explode,
    from_json,
    inline,
    is_valid_utf8,
    lit,
    octet_length,
    struct,
    to_json,
    try_parse_json,
    unix_millis,
    when,
)

from lullwatch.functions.alerts import parse_alert_count
from lullwatch.functions.clock import (
    EARLIEST_MS,
    LATEST_MS,
    arrival_ms,
    is_valid_epoch_ms,
)
from lullwatch.functions.delivery import build_incident_fields, build_incident_summary
from lullwatch.functions.payloads import (
    ALERT_STRING_FIELDS,
    EVENT_STRING_FIELDS,
    parse_payload,
    is_json_object,
    encode_json_payload,
    coerce_to_integer,
    decode_payload,
    extract_timestamp,
)

# Defaults for missing or null event fields.
MISSING_TEXT = ""
MISSING_TIME = -1


def with_parsed_json(records: DataFrame, texts: Sequence[str] = ()) -> DataFrame:
    """Add a ``document`` struct with the payload's ``timestamp`` and the string fields named in ``texts``."""
    return _with_column_no_pushdown(records, "document", parse_payload(texts))


def _with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated only once per row.

    Exploding a one-element array keeps later filters from being pushed down with a copy of the expression.
    """
    return df.withColumn(name, value).withColumn(name, explode(array(name)))


def with_defect(records: DataFrame, texts: Sequence[str] = ()) -> DataFrame:
    """Add ``document`` and ``defect``: the reason the payload is not a JSON object, or null if it is valid."""
    payload = col("payload")
    defect = (
        when(is_json_object(col("document")), None)
        .when(payload.isNull(), "null_payload")
        .when(octet_length(payload) == 0, "empty")
        .when(~is_valid_utf8(payload.cast("string")), "bad_utf8")
        .when(try_parse_json(decode_payload()).isNull(), "not_json")
        .otherwise("not_object")
    )
    return with_parsed_json(records, texts).withColumn("defect", defect)


def with_send_time(records: DataFrame) -> DataFrame:
    """Add ``send_ms``, the sender-reported timestamp, unless the column already exists.

    It is the payload's ``timestamp``, given as a number (truncated) or a digit string, if in range; otherwise null.
    """
    if "send_ms" in records.columns:
        return records
    parsed = _with_column_no_pushdown(
        with_parsed_json(records),
        "send_ms",
        extract_timestamp(col("document"), digits_only=True),
    )
    return parsed.withColumn(
        "send_ms", when(is_valid_epoch_ms("send_ms"), col("send_ms"))
    ).drop("document")


def with_event_time(records: DataFrame, field: str = "ts") -> DataFrame:
    """Add ``event_ms``: the timestamp in ``field`` if it is within the years 1 to 9999, otherwise the arrival time.

    ``used_fallback`` flags the records that use the arrival time. No record is dropped.
    """
    declared_ms = col("_declared")
    is_valid = coalesce(declared_ms.between(EARLIEST_MS, LATEST_MS), lit(False))
    return (
        _with_column_no_pushdown(records, "_declared", coerce_to_integer(field))
        .withColumns(
            {
                "event_ms": when(is_valid, declared_ms).otherwise(arrival_ms()),
                "used_fallback": ~is_valid,
            }
        )
        .drop("_declared")
    )


def parse_events(records: DataFrame) -> DataFrame:
    """Add an event's ``type``, ``message`` and ``timestamp``, with defaults where missing, and its ``defect``."""
    document = col("document")
    fields = {
        name: coalesce(document[name], lit(MISSING_TEXT))
        for name in EVENT_STRING_FIELDS
    }
    fields["timestamp"] = coalesce(extract_timestamp(document), lit(MISSING_TIME))
    return (
        with_defect(records, EVENT_STRING_FIELDS).withColumns(fields).drop("document")
    )


def parse_alerts(records: DataFrame) -> DataFrame:
    """Add an alert's ``key``, ``alert``, ``timestamp`` and ``event_count``, null where missing, and its ``defect``."""
    document = col("document")
    fields = {
        "key": document["key"],
        "alert": document["alert"],
        "timestamp": extract_timestamp(document),
        "event_count": parse_alert_count(document["alert"]),
    }
    return (
        with_defect(records, ALERT_STRING_FIELDS).withColumns(fields).drop("document")
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize ``(sender, event_type, message, created_at)`` to ``(sender, payload)``.

    The current timestamp is used if there is no ``created_at`` column.
    """
    created_at = (
        col("created_at") if "created_at" in events.columns else current_timestamp()
    )
    payload = encode_json_payload(
        coalesce("event_type", lit(MISSING_TEXT)).alias("type"),
        coalesce("message", lit(MISSING_TEXT)).alias("message"),
        unix_millis(created_at).alias("timestamp"),
    )
    return events.select("sender", payload.alias("payload"))


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Replace ``key``, ``alert`` and ``timestamp`` with a JSON ``payload``, passing other columns through."""
    fields = ["key", "alert", "timestamp"]
    return alerts.withColumn("payload", encode_json_payload(*fields)).drop(*fields)


def encode_rows(df: DataFrame) -> DataFrame:
    """Serialize all columns of each row to a JSON object in ``payload``."""
    return df.select(encode_json_payload(*df.columns).alias("payload"))


def decode_rows(records: DataFrame, schema: str) -> DataFrame:
    """Deserialize JSON records that are known to match ``schema``, such as those published by these jobs."""
    return records.select(
        inline(array(from_json(col("payload").cast("string"), schema)))
    )


def decode_alerts(records: DataFrame, *extra_cols: Column) -> DataFrame:
    """Deserialize ``key``, ``alert`` and ``timestamp`` from records produced by :func:`encode_alerts`."""
    documents = records.withColumn("document", parse_payload(ALERT_STRING_FIELDS))
    timestamp = col("document.timestamp").cast("long").alias("timestamp")
    return documents.select("document.key", "document.alert", timestamp, *extra_cols)


def build_incident_requests(alerts: DataFrame, routing_key: str) -> DataFrame:
    """Build each raw alert's incident request, as nested columns and as the JSON ``body`` to post."""
    if not routing_key:
        raise ValueError("an incident request needs a routing key")
    requests = alerts.select(
        "record_id",
        lit(routing_key).alias("routing_key"),
        *build_incident_fields(build_incident_summary())
    )
    return requests.withColumn(
        "body", to_json(struct("routing_key", "event_action", "payload"))
    )


def clear_valid_payloads(parsed: DataFrame) -> DataFrame:
    """Set ``payload`` to null for records without a ``defect``, which halves the data a job has to cache."""
    return parsed.withColumn("payload", when(col("defect").isNotNull(), col("payload")))


def get_rejected_records(parsed: DataFrame, topic: str) -> DataFrame:
    """Return the parsed records that have a ``defect``, as rows for a quarantine table."""
    return parsed.filter("defect IS NOT NULL").withColumns(
        {"topic": lit(topic), "reason": col("defect")}
    )
