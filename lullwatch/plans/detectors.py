"""The streaming detectors, run on a replay of the events topic."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull

from lullwatch.analysis.silences import SilenceRule
from lullwatch.functions.alerts import key_or_shared, parse_alert_count
from lullwatch.functions.clock import MAX_OUT_OF_ORDER_MS, SECOND_MS, date_to_epoch_ms
from lullwatch.operators.records import decode_alerts, with_send_time
from lullwatch.plans import sql_parts as sql
from lullwatch.plans.inputs import Workspace, event_columns, sender_rule
from lullwatch.sources.datasets import load, load_stream
from lullwatch.sources.replay import Replay, compute_batch_boundaries
from lullwatch.sources.topics import FolderTopic, header
from lullwatch.streaming import detectors
from lullwatch.streaming.filters import start_late_record_filter
from lullwatch.streaming.runtime import RunOptions, stop_gracefully

RESTART_AT_MS = date_to_epoch_ms(date(2025, 3, 5))


def silence_detector_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert each time the whole events stream goes silent, and return the published alerts."""
    workspace = Workspace(spark, "detect")
    alerts = workspace.topic("alerts")
    with Replay(event_columns(spark, data_dir)) as replay:
        replay.play(
            detectors.start_arrival_detector(
                replay.topic.stream(), alerts, SilenceRule(), workspace.options
            )
        )
    return decode_alerts(alerts.read())


SILENCE_DETECTOR_JOB_SQL = f"""
SELECT {sql.ALERT_COLUMNS} FROM {sql.runs(f"(SELECT 'all' AS key, ms FROM {sql.RECORDS})", gap="30")}"""


def detector_restart(
    spark: SparkSession, data_dir: str, stop_ms: int = RESTART_AT_MS
) -> DataFrame:
    """Restart the per-sender detector mid-stream, and flag alerts whose session spans the restart."""
    workspace = Workspace(spark, "restart")
    rule = sender_rule(spark, data_dir)
    alerts = workspace.topic("alerts")
    with Replay(event_columns(spark, data_dir, "sender"), cuts=[stop_ms]) as replay:
        while replay.remaining:
            replay.play(
                detectors.start_arrival_detector(
                    replay.topic.stream(), alerts, rule, workspace.options
                ),
                1,
            )
    spans_stop = (header("first_ms").cast("long") < stop_ms) & (
        header("last_ms").cast("long") >= stop_ms
    )
    return decode_alerts(alerts.read(), spans_stop.alias("spans_stop"))


DETECTOR_RESTART_SQL = f"""
SELECT {sql.ALERT_COLUMNS}, first_ms < {RESTART_AT_MS} AND last_ms >= {RESTART_AT_MS} AS spans_stop
FROM {sql.runs(sql.RECORDS)}"""


def missing_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each sender's silences by send time, and return the alerts up to the final watermark."""
    workspace = Workspace(spark, "send-time")
    records = load(spark, data_dir, "event_topic")
    alerts = workspace.topic("alerts")
    rule = sender_rule(spark, data_dir)
    with Replay(
        _extract_send_times(records),
        detectors.sender_clock_ms(),
        compute_batch_boundaries(records),
        close=False,
    ) as replay:
        replay.play(
            detectors.start_send_time_detector(
                replay.topic.stream(), alerts, rule, workspace.options
            )
        )
    return decode_alerts(alerts.read())


MISSING_EVENTS_STREAM_SQL = f"""
WITH clocked AS (SELECT key, t, coalesce(send_ms, ms) AS ms FROM {sql.RECORDS})
SELECT {sql.ALERT_COLUMNS} FROM {sql.runs("clocked")} WHERE deadline <= (SELECT max(ms) - 5000 FROM clocked)"""


def missing_events_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect silences by send time in actual arrival order, dropping late records, and return counts per key.

    Every record is included in either ``dropped_records`` or, via an alert's event count, ``counted_records``.
    """
    workspace = Workspace(spark, "late-drop")
    rule = sender_rule(spark, data_dir)
    records = load(spark, data_dir, "event_topic")
    late_topic = workspace.topic("late")
    alerts = workspace.topic("alerts")
    on_time_topic = FolderTopic(
        spark, workspace.path("topics/on-time"), batch_files=None
    )
    on_time_stream = on_time_topic.stream().withColumn(
        "send_ms", header("send_ms").cast("long")
    )
    # The late-record filter keeps records exactly at its watermark, so the detector's watermark delay is 1 ms longer.
    options = RunOptions(
        workspace.path("detector"), disorder_ms=MAX_OUT_OF_ORDER_MS + 1
    )
    query = detectors.start_send_time_detector(
        on_time_stream, alerts, rule, options, max_lead_ms=MAX_OUT_OF_ORDER_MS
    )
    try:
        with Replay(
            _extract_send_times(records), cuts=compute_batch_boundaries(records)
        ) as replay:
            replay.play(
                start_late_record_filter(
                    replay.topic.stream(), on_time_topic, late_topic, workspace.options
                )
            )
        on_time_topic.close()
        query.processAllAvailable()
    finally:
        query.stop()
    dropped = late_topic.read().select(key_or_shared().alias("key"))
    return (
        decode_alerts(alerts.read())
        .unionByName(dropped, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            count("alert").alias("alerts"),
            F.sum(zeroifnull(parse_alert_count())).alias("counted_records"),
            count_if(col("alert").isNull()).alias("dropped_records"),
            F.max("timestamp").alias("last_alert_ms"),
        )
    )


MISSING_EVENTS_LATE_DROP_SQL = f"""
WITH judged AS (
    SELECT key, t, coalesce(send_ms, ms) AS clock,
           (clock < max(clock) FILTER (clock <= ms + 5000)
                    OVER (ORDER BY ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000) IS TRUE AS late
    FROM {sql.RECORDS})
SELECT key, count(n) AS alerts, coalesce(sum(n), 0)::BIGINT AS counted_records, count(late) AS dropped_records,
       max(deadline) AS last_alert_ms
FROM (SELECT * FROM {sql.runs("(SELECT key, t, clock AS ms FROM judged WHERE NOT late)")}
      UNION ALL BY NAME SELECT key, late FROM judged WHERE late)
GROUP BY key"""


def missing_events_live(
    spark: SparkSession, data_dir: str, threshold_ms: int = SECOND_MS
) -> DataFrame:
    """Run the wall-clock detector until its input is exhausted and every sender has alerted; return totals per key."""
    workspace = Workspace(spark, "live")
    rule = SilenceRule("sender", threshold_ms)
    stream = load_stream(spark, data_dir, "event_topic")
    alerts = workspace.topic("alerts")
    query = detectors.start_wall_clock_detector(stream, alerts, rule, workspace.options)
    try:
        detectors.await_silence(query, threshold_ms)
    finally:
        stop_gracefully(query)
    alerts_by_key = decode_alerts(alerts.read()).groupBy("key")
    return alerts_by_key.agg(
        F.sum(parse_alert_count()).alias("records"), count("*").alias("alerts")
    )


RECORDS_BY_KEY_SQL = "SELECT coalesce(sender, 'all') AS key, count(*) AS records FROM event_topic GROUP BY key"


def _extract_send_times(records: DataFrame) -> DataFrame:
    """Parse each payload once to extract the send time, then drop the payload."""
    return with_send_time(records).select(
        "record_id", "arrived_at", "sender", "send_ms"
    )
