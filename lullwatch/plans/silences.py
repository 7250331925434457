"""Batch silence detection on historical records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lullwatch.analysis import senders, silences
from lullwatch.analysis.silences import SilenceRule
from lullwatch.functions.clock import DAY_MS, arrival_ms, epoch_ms_to_date
from lullwatch.jobs import backfill
from lullwatch.plans import sql_parts as sql
from lullwatch.plans.inputs import Workspace, records_and_senders, sender_rule
from lullwatch.sources.datasets import load

# 2025-03-10 12:00 UTC.
AS_OF_MS = 1_741_608_000_000


def missing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert each time a sender is silent for longer than its threshold."""
    return silences.missing_events(
        load(spark, data_dir, "event_topic"), sender_rule(spark, data_dir)
    )


MISSING_EVENTS_SQL = f"SELECT {sql.ALERT_COLUMNS} FROM {sql.runs(sql.RECORDS)}"


def missing_events_as_of(
    spark: SparkSession, data_dir: str, as_of_ms: int = AS_OF_MS
) -> DataFrame:
    """Return the alerts that a detector with a single shared key had raised by ``as_of_ms``."""
    return silences.missing_events(
        load(spark, data_dir, "event_topic"), SilenceRule(), as_of_ms=as_of_ms
    )


MISSING_EVENTS_AS_OF_SQL = f"""
SELECT {sql.ALERT_COLUMNS}
FROM {sql.runs(f"(SELECT 'all' AS key, ms FROM {sql.RECORDS} WHERE ms <= {AS_OF_MS})", gap="30")}
WHERE deadline <= {AS_OF_MS}"""


def user_inactivity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect 24-hour inactivity per user in a generic activity table, with the count of preceding events."""
    rule = SilenceRule(key="user_id", threshold_ms=DAY_MS)
    return silences.missing_events(load(spark, data_dir, "events"), rule, clock="ts")


USER_INACTIVITY_ALERTS_SQL = f"""
WITH activity AS (SELECT coalesce(user_id::VARCHAR, 'all') AS key, epoch_us(ts) // 1000 AS ms
                  FROM events WHERE ts IS NOT NULL)
SELECT {sql.ALERT_COLUMNS} FROM {sql.runs("activity", gap="86400000")}"""


def key_and_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's detector key, arrival time and resulting deadline."""
    rule = sender_rule(spark, data_dir)
    arrivals = load(spark, data_dir, "event_topic").select(
        "record_id", rule.key_column(), arrival_ms().alias("ms")
    )
    return rule.with_threshold(arrivals).selectExpr(
        "record_id", "key", "ms AS arrival_ms", "ms + threshold_ms AS deadline_ms"
    )


KEY_AND_STAMP_SQL = (
    f"SELECT record_id, key, ms AS arrival_ms, ms + t AS deadline_ms FROM {sql.RECORDS}"
)


def last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's last-seen time and whether it is overdue."""
    return silences.get_last_seen(
        load(spark, data_dir, "event_topic"), sender_rule(spark, data_dir)
    )


LAST_SEEN_SQL = f"""
SELECT key, max(ms) AS last_seen_ms, max(ms + t) AS deadline_ms,
       {sql.NOW} - max(ms) AS silent_ms, {sql.NOW} >= max(ms + t) AS overdue
FROM {sql.RECORDS} GROUP BY key"""


def count_since_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record with the running record count since its key's last alert."""
    return silences.add_count_since_alert(
        load(spark, data_dir, "event_topic"), sender_rule(spark, data_dir)
    )


COUNT_SINCE_ALERT_SQL = f"""
WITH marked AS (SELECT *, coalesce(ms - lag(ms) OVER (PARTITION BY key ORDER BY ms, record_id) > t, TRUE) AS starts
                FROM {sql.RECORDS}),
numbered AS (SELECT *, count_if(starts) OVER (PARTITION BY key ORDER BY ms, record_id)::BIGINT AS run_no FROM marked)
SELECT record_id, key, ms AS arrival_ms, run_no,
       row_number() OVER (PARTITION BY key, run_no ORDER BY ms, record_id) AS running_count
FROM numbered"""


def missing_heartbeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for senders whose heartbeats stop, even if they keep sending other records."""
    return silences.missing_heartbeats(
        load(spark, data_dir, "event_topic"), sender_rule(spark, data_dir)
    )


MISSING_HEARTBEATS_SQL = f"""
WITH records AS (SELECT key, ms, t, type IS NOT DISTINCT FROM 'heartbeat' AS beat FROM {sql.RECORDS})
SELECT r.key, deadline AS timestamp, n AS heartbeats, count(o.ms) AS other_records
FROM {sql.runs("(SELECT * FROM records WHERE beat)")} r
LEFT JOIN (SELECT * FROM records WHERE NOT beat) o ON o.key = r.key AND o.ms > last_ms AND o.ms <= deadline
GROUP BY ALL"""


def masked_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the silences per sender that a detector with a single shared key would miss."""
    return silences.masked_silences(*records_and_senders(spark, data_dir))


MASKED_SILENCES_SQL = f"""
SELECT r.sender, count(*) AS silences, count(*) FILTER (o.ms <= deadline) AS masked,
       min(deadline) FILTER (o.ms <= deadline) AS first_masked_ms
FROM {sql.SENDER_RUNS} r ASOF LEFT JOIN {sql.RECORDS} o ON r.last_ms < o.ms
GROUP BY r.sender"""


def sender_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile observed senders with the senders table, flagging never-seen and unlisted senders."""
    return senders.sender_coverage(*records_and_senders(spark, data_dir))


_SPELLING = "translate(trim({}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
SENDER_COVERAGE_SQL = f"""
SELECT sender,
       CASE WHEN s.sender IS NULL THEN 'unlisted' WHEN n IS NULL THEN 'never_seen' ELSE 'monitored' END AS status,
       service, coalesce(n, 0) AS records, first_ms, last_ms,
       (SELECT min(l.sender) FROM senders l
        WHERE s.sender IS NULL AND {_SPELLING.format("l.sender")} = {_SPELLING.format("r.sender")}) AS likely_sender
FROM (SELECT sender, count(*) AS n, min(ms) AS first_ms, max(ms) AS last_ms FROM {sql.NAMED} GROUP BY sender) r
FULL JOIN senders s USING (sender)"""


def daily_silence_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill detection day by day, carrying open runs across midnight; return alerts whose deadline passed."""
    records = load(spark, data_dir, "event_topic")
    table = backfill.silences_table(
        spark, Workspace(spark, "backfill").path("silences")
    )
    first_ms, last_ms = records.agg(F.min(arrival_ms()), F.max(arrival_ms())).first()
    if first_ms is not None:
        backfill.detect_days(
            records,
            sender_rule(spark, data_dir),
            table,
            epoch_ms_to_date(first_ms),
            epoch_ms_to_date(last_ms),
        )
    return backfill.read_daily_alerts(table)


DAILY_SILENCE_BACKFILL_SQL = f"""
SELECT *, {sql.day("timestamp")} AS day FROM ({MISSING_EVENTS_SQL}) WHERE day <= {sql.day(sql.NOW)}"""
