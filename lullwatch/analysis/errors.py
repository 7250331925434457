"""Analysis of sender errors: bursts, their correlation with later alerts, and recurring messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_distinct,
    expr,
    lit,
    regexp_replace,
    substring_index,
    trim,
    when,
)

from lullwatch.analysis.senders import ascii_lower
from lullwatch.functions.alerts import key_or_shared
from lullwatch.functions.clock import HOUR_MS, MINUTE_MS, is_valid_epoch_ms
from lullwatch.functions.payloads import (
    ERROR,
    EVENT_STRING_FIELDS,
    has_type,
    get_string_field,
)
from lullwatch.operators.measures import min_measure, sum_measure
from lullwatch.operators.records import with_parsed_json
from lullwatch.operators.runs import find_runs
from lullwatch.operators.scans import aggregate_following, with_fixed_slices
from lullwatch.operators.trailing import trailing_sum
from lullwatch.session import checkpointed

BURST_MIN_ERRORS = 5
BURST_WINDOW_MS = 5 * MINUTE_MS


def error_burst(
    events: DataFrame,
    min_errors: int = BURST_MIN_ERRORS,
    window_ms: int = BURST_WINDOW_MS,
) -> DataFrame:
    """Return each stored error whose key has at least ``min_errors`` errors in the trailing ``window_ms``."""
    errors = _filter_timestamped_errors(events).select(
        key_or_shared().alias("key"), "ms", "message"
    )
    bursts = _count_errors_in_window(errors, "key", window_ms).filter(
        col("errors_in_window") >= min_errors
    )
    return errors.join(bursts, ["key", "ms"]).selectExpr(
        "key", "ms AS timestamp", "message", "errors_in_window"
    )


def burst_then_silence(
    events: DataFrame,
    alerts: DataFrame,
    min_errors: int = BURST_MIN_ERRORS,
    window_ms: int = BURST_WINDOW_MS,
    horizon_ms: int = HOUR_MS,
) -> DataFrame:
    """Find error episodes with a burst, and the first alert from the burst to ``horizon_ms`` after the episode.

    An episode is a run of errors at most ``window_ms`` apart; ``warning_ms`` is the lead time from burst to alert.
    """
    error_counts = _count_errors_in_window(
        _filter_timestamped_errors(events).filter("sender IS NOT NULL"),
        "sender",
        window_ms,
    )
    burst_ms = when(col("errors_in_window") >= min_errors, col("ms"))
    episodes = (
        find_runs(
            error_counts,
            ["sender"],
            window_ms,
            errors=sum_measure("errors"),
            ms=min_measure(burst_ms),
        )
        .filter("ms IS NOT NULL")
        .withColumn("is_alert", lit(False))
    )
    alert_rows = (
        alerts.filter("key IS NOT NULL AND timestamp >= 0")
        .selectExpr("key AS sender", "timestamp AS ms", "TRUE AS is_alert")
        .distinct()
    )
    timeline = with_fixed_slices(
        episodes.unionByName(alert_rows, allowMissingColumns=True)
    )
    return (
        aggregate_following(
            timeline,
            ["sender"],
            ["ms", "is_alert"],
            next_ms=min_measure(expr("IF(is_alert, ms, NULL)")),
        )
        .filter("NOT is_alert")
        .withColumn(
            "alert_ms", expr(f"IF(next_ms <= last_ms + {horizon_ms}, next_ms, NULL)")
        )
        .selectExpr(
            "sender",
            "first_ms AS start_ms",
            "last_ms AS end_ms",
            "errors",
            "ms AS burst_ms",
            "alert_ms",
            "alert_ms - ms AS warning_ms",
        )
    )


def normalize_message(message: Column | str) -> Column:
    """Lowercase a message's first line, mask numbers and collapse whitespace so reports of the same fault match."""
    first_line = ascii_lower(substring_index(message, "\n", 1))
    return trim(
        regexp_replace(regexp_replace(first_line, "[0-9]+", "#"), "[ \t\r]+", " ")
    )


def error_templates(events: DataFrame) -> DataFrame:
    """Group stored errors by message template to show which faults are widespread."""
    error_counts = (
        events.filter(col("type") == ERROR)
        .groupBy("sender", "message")
        .agg(count("*").alias("errors"))
    )
    return error_counts.groupBy(normalize_message("message").alias("template")).agg(
        F.sum("errors").alias("errors"),
        count_distinct("sender").alias("senders"),
        count_distinct("message").alias("variants"),
        F.min("message").alias("example"),
    )


def find_frequent_errors(records: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Find the messages that make up at least ``min_share`` of a topic's errors.

    A fixed-size frequent-items sketch selects the candidates, and a second pass counts only those. Memory usage
    therefore does not grow with message cardinality, and each ``estimate`` is an exact count.
    """
    errors = with_parsed_json(records.filter(has_type(ERROR)), EVENT_STRING_FIELDS)
    messages = checkpointed(
        errors.select(
            get_string_field(col("document"), "message").alias("message")
        ).dropna()
    )
    candidates = messages.freqItems(["message"], min_share / 2).scalar()
    counts = (
        messages.select(
            when(array_contains(candidates, col("message")), col("message")).alias(
                "message"
            )
        )
        .groupBy("message")
        .agg(count("*").alias("estimate"))
    )
    return counts.withColumn("total", messages.agg(count("*")).scalar()).filter(
        col("message").isNotNull() & (col("estimate") >= col("total") * min_share)
    )


def _filter_timestamped_errors(events: DataFrame) -> DataFrame:
    return events.filter(
        (col("type") == ERROR) & is_valid_epoch_ms("timestamp")
    ).withColumnRenamed("timestamp", "ms")


def _count_errors_in_window(
    errors: DataFrame, key_col: str, window_ms: int
) -> DataFrame:
    error_counts = errors.groupBy(key_col, "ms").agg(count("*").alias("errors"))
    return trailing_sum(
        error_counts, [key_col], "errors", window_ms, "errors_in_window"
    )
