"""Streaming jobs that detect outages and recoveries, error bursts and undelivered alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    session_window,
    size,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from lullwatch.analysis.errors import BURST_MIN_ERRORS, BURST_WINDOW_MS
from lullwatch.analysis.silences import SilenceRule
from lullwatch.functions.alerts import key_or_shared
from lullwatch.functions.clock import MINUTE_MS, arrival_ms
from lullwatch.functions.delivery import call_succeeded
from lullwatch.functions.payloads import ERROR, has_type
from lullwatch.operators.gaps import explode_gaps, build_timestamp_arrays
from lullwatch.operators.records import encode_rows
from lullwatch.operators.runs import session_gap_interval
from lullwatch.operators.trailing import trailing_sum
from lullwatch.sources.topics import Topic, is_tick
from lullwatch.streaming.ordered import StateSpec, Step, start_ordered_stream
from lullwatch.streaming.runtime import RunOptions, start_publishing, with_watermark

TRANSITION_SCHEMA = "key string, incident_ms long, action string, at_ms long"
BURST_SCHEMA = "record_id long, key string, arrival_ms long, errors_in_window long"
UNDELIVERED_SCHEMA = "record_id long, deadline_ms long, failed_calls long"


def start_outage_transitions(
    records: DataFrame, target: Topic, rule: SilenceRule, options: RunOptions
) -> StreamingQuery:
    """Publish a ``trigger`` when a key goes silent and a ``resolve`` for the same incident when it recovers.

    The state holds each key's last arrival time and its open incident or pending deadline. A step updates only keys
    with new records or an expired deadline.
    """

    def process_step(step: Step) -> DataFrame:
        timestamp_arrays = build_timestamp_arrays(
            step.records.unionByName(step.state.select("key", "ms")), ["key"]
        )
        is_incident = (
            f"coalesce(to_ms - 1, {step.horizon_ms}) - from_ms >= threshold_ms"
        )
        gaps = step.cache(
            explode_gaps(rule.with_threshold(timestamp_arrays, salt_by="hour_ms"))
            .selectExpr(
                "key",
                "from_ms",
                "to_ms",
                f"IF({is_incident}, from_ms + threshold_ms, NULL) AS incident_ms",
                f"IF({is_incident}, NULL, from_ms + threshold_ms) AS deadline_ms",
            )
            .filter("incident_ms IS NOT NULL OR to_ms IS NULL")
        )
        incidents = gaps.filter("incident_ms IS NOT NULL")
        new_incidents = incidents.join(step.state, ["key", "incident_ms"], "left_anti")
        triggers = new_incidents.selectExpr(
            "key", "incident_ms", "'trigger' AS action", "incident_ms AS at_ms"
        )
        resolves = incidents.filter("to_ms IS NOT NULL").selectExpr(
            "key", "incident_ms", "'resolve'", "to_ms"
        )
        target.publish(encode_rows(triggers.union(resolves)), step.name)
        return gaps.filter("to_ms IS NULL").selectExpr(
            "key", "from_ms AS ms", "incident_ms", "deadline_ms"
        )

    state_spec = StateSpec(
        "key string, ms long, incident_ms long, deadline_ms long",
        due="deadline_ms",
        by_key=True,
    )
    return start_ordered_stream(
        records, [rule.key_column()], process_step, state_spec, options
    )


def start_error_bursts(
    records: DataFrame,
    target: Topic,
    options: RunOptions,
    min_errors: int = BURST_MIN_ERRORS,
    span_ms: int = BURST_WINDOW_MS,
) -> StreamingQuery:
    """Publish each error whose trailing ``span_ms`` window has at least ``min_errors`` errors from the same sender.

    The state holds the error counts within the latest window.
    """

    def process_step(step: Step) -> DataFrame:
        error_counts = step.cache(
            step.records.selectExpr("key", "ms", "1L AS errors")
            .union(step.state)
            .groupBy("key", "ms")
            .agg(F.sum("errors").alias("errors"))
        )
        window_counts = trailing_sum(
            error_counts, ["key"], "errors", span_ms, "errors_in_window"
        )
        matches = step.records.join(
            window_counts.filter(col("errors_in_window") >= min_errors), ["key", "ms"]
        )
        target.publish(
            encode_rows(
                matches.selectExpr(
                    "record_id", "key", "ms AS arrival_ms", "errors_in_window"
                )
            ),
            step.name,
        )
        return error_counts.filter(col("ms") > step.horizon_ms - span_ms)

    columns = ["record_id", key_or_shared().alias("key")]
    state_spec = StateSpec("key string, ms long, errors long")
    return start_ordered_stream(
        records, columns, process_step, state_spec, options, keep=has_type(ERROR)
    )


def start_undelivered_watch(
    alerts: DataFrame,
    calls: DataFrame,
    target: Topic,
    options: RunOptions,
    patience_ms: int = MINUTE_MS,
) -> StreamingQuery:
    """Publish each alert that the webhook did not accept within ``patience_ms`` of its arrival.

    Each alert opens a session window of that length, keyed by ``record_id``, which captures its on-time calls. A call's
    own session gap is too short to reach the next millisecond. This needs one state store, whereas a join needs four.
    """

    def session_length(ms: float) -> Column:
        return when(is_tick(), 0).otherwise(ms).alias("length_ms")

    alerts = options.clocked(alerts)
    calls = options.clocked(calls, "called_at")
    alert_events = with_watermark(alerts, arrival_ms(), options.disorder_ms).select(
        "record_id",
        "at",
        session_length(patience_ms),
        (col("ms") + patience_ms).alias("deadline_ms"),
    )
    call_events = with_watermark(
        calls, unix_millis("called_at"), options.disorder_ms
    ).select(
        "record_id",
        "at",
        session_length(0.5),
        "attempt",
        call_succeeded().alias("succeeded"),
    )
    undelivered = (
        alert_events.unionByName(call_events, allowMissingColumns=True)
        .groupBy(
            "record_id", session_window("at", session_gap_interval(col("length_ms")))
        )
        .agg(
            F.max("deadline_ms").alias("deadline_ms"),
            count_if("succeeded").alias("successes"),
            size(collect_set("attempt")).alias("failed_calls"),
        )
        .filter("deadline_ms IS NOT NULL AND successes = 0")
    )
    return start_publishing(
        encode_rows(undelivered.select("record_id", "deadline_ms", "failed_calls")),
        target,
        options,
    )
