"""Streaming queries that complement the detector, each run on a replay of the recorded topics."""

from pyspark.sql import DataFrame, SparkSession

from lullwatch.functions.clock import arrival_ms
from lullwatch.operators.records import decode_rows
from lullwatch.plans import sql_parts as sql
from lullwatch.plans.inputs import Workspace, event_columns, sender_rule
from lullwatch.sources.datasets import load
from lullwatch.sources.replay import Replay
from lullwatch.sources.topics import header
from lullwatch.streaming import filters, metrics, patterns


def sender_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a status table with each sender's record count and latest record, and return its final state."""
    workspace = Workspace(spark, "status")
    status = metrics.status_table(spark, workspace.path("status"))
    with Replay(
        event_columns(spark, data_dir, "sender", "payload"), close=False
    ) as replay:
        replay.play(
            metrics.start_sender_status(
                replay.topic.stream(), status, workspace.options
            )
        )
    return status.read()


SENDER_STATUS_STREAM_SQL = f"""
SELECT key, count(*) AS records, min(ms) AS first_seen_ms, max(ms) AS last_seen_ms,
       last(record_id ORDER BY arrived_at, record_id) AS last_record_id,
       last(text ORDER BY arrived_at, record_id) AS last_value
FROM {sql.RECORDS} GROUP BY key"""


def outage_transitions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a ``trigger`` action when a sender goes silent and a ``resolve`` action when it recovers."""
    workspace = Workspace(spark, "transitions")
    sink = workspace.topic("actions")
    rule = sender_rule(spark, data_dir)
    with Replay(event_columns(spark, data_dir, "sender")) as replay:
        replay.play(
            patterns.start_outage_transitions(
                replay.topic.stream(), sink, rule, workspace.options
            )
        )
    return decode_rows(sink.read(), patterns.TRANSITION_SCHEMA)


OUTAGE_TRANSITIONS_STREAM_SQL = f"""
WITH runs AS {sql.runs(sql.RECORDS)}
SELECT key, deadline AS incident_ms, 'trigger' AS action, deadline AS at_ms FROM runs
UNION ALL SELECT key, lag(deadline) OVER (PARTITION BY key ORDER BY first_ms) AS opened, 'resolve', first_ms
FROM runs QUALIFY opened IS NOT NULL"""


def error_burst_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect error bursts: return each error that is at least the fifth from its sender within five minutes."""
    workspace = Workspace(spark, "bursts")
    sink = workspace.topic("alerts")
    with Replay(event_columns(spark, data_dir, "sender", "payload")) as replay:
        replay.play(
            patterns.start_error_bursts(replay.topic.stream(), sink, workspace.options)
        )
    return decode_rows(sink.read(), patterns.BURST_SCHEMA)


ERROR_BURST_STREAM_SQL = f"""
SELECT record_id, key, ms AS arrival_ms,
       count(*) OVER (PARTITION BY key ORDER BY ms RANGE 300000 PRECEDING) AS errors_in_window
FROM {sql.RECORDS} WHERE type = 'error' QUALIFY errors_in_window >= 5"""


def dedup_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records with the same sender and payload that arrive within a minute of each other."""
    workspace = Workspace(spark, "dedup")
    sink = workspace.topic("events")
    with Replay(event_columns(spark, data_dir, "sender", "payload")) as replay:
        replay.play(filters.start_dedup(replay.topic.stream(), sink, workspace.options))
    return sink.read().select("record_id", "sender", arrival_ms().alias("arrival_ms"))


DEDUP_EVENTS_STREAM_SQL = f"""
SELECT record_id, sender, ms AS arrival_ms FROM {sql.RECORDS}
QUALIFY coalesce(ms - lag(ms) OVER (PARTITION BY sender, payload ORDER BY arrived_at, record_id) > 60000, TRUE)"""


def error_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's error rate in five-minute windows sliding every minute, up to the final watermark."""
    workspace = Workspace(spark, "error-rates")
    senders = load(spark, data_dir, "senders")
    sink = workspace.topic("rates")
    with Replay(
        event_columns(spark, data_dir, "sender", "payload"), close=False
    ) as replay:
        replay.play(
            metrics.start_error_rates(
                replay.topic.stream(), senders, sink, workspace.options
            )
        )
    return decode_rows(sink.read(), metrics.ERROR_RATE_SCHEMA)


ERROR_RATE_STREAM_SQL = f"""
SELECT service, window_start_ms, count(*) AS records, count(*) FILTER (type = 'error') AS errors,
       errors / records AS error_share
FROM (SELECT coalesce(service, 'unknown') AS service, type, (ms // 60000 - unnest(range(5))) * 60000 AS window_start_ms
      FROM {sql.RECORDS})
WHERE window_start_ms + 300000 <= {sql.NOW} - 5000 GROUP BY service, window_start_ms HAVING errors > 0"""


def alert_throttle_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle alerts to at most one per key every five minutes, each with the number suppressed before it."""
    workspace = Workspace(spark, "throttle")
    sink = workspace.topic("alerts")
    with Replay(
        load(spark, data_dir, "alert_topic").select(
            "record_id", "arrived_at", "payload"
        )
    ) as replay:
        replay.play(
            filters.start_throttle(replay.topic.stream(), sink, workspace.options)
        )
    return sink.read().select(
        "record_id",
        header("key").alias("key"),
        arrival_ms().alias("arrival_ms"),
        header("suppressed_before").cast("long").alias("suppressed_before"),
    )


ALERT_THROTTLE_STREAM_SQL = f"""
WITH RECURSIVE keyed AS MATERIALIZED (
    SELECT record_id, ms, CASE WHEN json_type(doc, '$.key') = 'VARCHAR' THEN doc ->> '$.key' ELSE 'all' END AS key,
           row_number() OVER (PARTITION BY key ORDER BY arrived_at, record_id) AS place
    FROM {sql.decoded("alert_topic")}),
linked AS MATERIALIZED (
    SELECT *, min(place) OVER (PARTITION BY key ORDER BY ms
                               RANGE BETWEEN 300000 FOLLOWING AND UNBOUNDED FOLLOWING) AS next
    FROM keyed),
passed AS (SELECT *, 0::BIGINT AS suppressed_before FROM linked WHERE place = 1
           UNION ALL
           SELECT l.*, l.place - p.place - 1 FROM passed p JOIN linked l ON l.key = p.key AND l.place = p.next)
SELECT record_id, key, ms AS arrival_ms, suppressed_before FROM passed"""


def undelivered_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the alert and webhook call streams to find alerts that were not delivered within a minute."""
    workspace = Workspace(spark, "undelivered")
    sink = workspace.topic("undelivered")
    with (
        Replay(
            load(spark, data_dir, "alert_topic").select("record_id", "arrived_at")
        ) as alerts,
        Replay(
            load(spark, data_dir, "webhook_calls"),
            cuts=alerts.cuts,
            time_column="called_at",
        ) as calls,
    ):
        streams = alerts.topic.stream(), calls.topic.stream()
        alerts.play(
            patterns.start_undelivered_watch(*streams, sink, workspace.options),
            alongside=calls,
        )
    return decode_rows(sink.read(), patterns.UNDELIVERED_SCHEMA)


UNDELIVERED_ALERTS_STREAM_SQL = f"""
SELECT a.record_id, ms + 60000 AS deadline_ms, count(attempt) AS failed_calls
FROM {sql.decoded("alert_topic")} a
LEFT JOIN {sql.CALLS} c ON c.record_id = a.record_id AND called_ms BETWEEN ms AND ms + 60000
GROUP BY ALL HAVING count(*) FILTER (outcome = 'sent') = 0"""


def delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate hourly percentiles of send-to-arrival latency."""
    workspace = Workspace(spark, "delays")
    sink = workspace.topic("delays")
    with Replay(event_columns(spark, data_dir, "payload")) as replay:
        replay.play(
            metrics.start_delay_quantiles(
                replay.topic.stream(), sink, workspace.options
            )
        )
    return decode_rows(sink.read(), metrics.DELAY_SCHEMA)
