"""Column expressions for building incident requests and classifying delivery outcomes."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, struct, when

from lullwatch.functions.clock import as_column
from lullwatch.functions.payloads import decode_payload

# The fixed fields of every incident request.
EVENT_ACTION = "trigger"
INCIDENT_SOURCE = "kafka-alert-service"
INCIDENT_SEVERITY = "critical"

SENT = "sent"
HTTP_ERROR = "http_error"
TRANSPORT_ERROR = "transport_error"
NOT_CONFIGURED = "not_configured"

MIN_HTTP_ERROR_STATUS = 300


def build_incident_summary(payload: Column | str = "payload") -> Column:
    """Return the full decoded alert payload as the incident summary, or an empty string if it is null."""
    return coalesce(decode_payload(payload), lit(""))


def build_incident_fields(summary: Column | str) -> list[Column]:
    """Build the incident request fields that follow the routing key."""
    details = struct(
        as_column(summary).alias("summary"),
        lit(INCIDENT_SOURCE).alias("source"),
        lit(INCIDENT_SEVERITY).alias("severity"),
    )
    return [lit(EVENT_ACTION).alias("event_action"), details.alias("payload")]


def classify_call_outcome() -> Column:
    """Classify a call by its ``has_routing_key``, ``error_text`` and ``http_status``."""
    status = col("http_status")
    return (
        when(~col("has_routing_key"), NOT_CONFIGURED)
        .when(col("error_text").isNotNull() | status.isNull(), TRANSPORT_ERROR)
        .when(status >= MIN_HTTP_ERROR_STATUS, HTTP_ERROR)
        .otherwise(SENT)
    )


def call_succeeded() -> Column:
    """Check whether the endpoint accepted the call. Never returns null."""
    return classify_call_outcome() == SENT
