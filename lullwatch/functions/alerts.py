"""Column expressions for alert keys and alert text."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, regexp_extract

from lullwatch.functions.clock import as_column

# Wire format values that consumers of the alerts topic rely on.
SHARED_KEY = "all"
ALERT_TEXT_PREFIX = "missing_event, count: "


def key_or_shared(key: Column | str = "sender") -> Column:
    """Return the alert key as a string, falling back to ``SHARED_KEY`` if it is null."""
    return coalesce(as_column(key).cast("string"), lit(SHARED_KEY))


def format_alert_text(record_count: Column | str) -> Column:
    """Format the text of an alert raised after ``record_count`` records."""
    return concat(lit(ALERT_TEXT_PREFIX), as_column(record_count).cast("string"))


def parse_alert_count(alert: Column | str = "alert") -> Column:
    """Extract the record count from alert text, or return null if the text does not match the format."""
    return regexp_extract(
        alert, rf"\A{ALERT_TEXT_PREFIX}([0-9]{{1,12}})\z", 1
    ).try_cast("long")
