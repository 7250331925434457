"""Incident grouping, pattern detection and enrichment queries over the stored alerts."""

from pyspark.sql import DataFrame, SparkSession

from lullwatch.analysis import alerts, correlation
from lullwatch.functions.clock import DAY_MS
from lullwatch.jobs.upkeep import EVENT_RETENTION_DAYS
from lullwatch.plans import sql_parts as sql
from lullwatch.plans.inputs import STORE_AS_OF_MS, stored_alerts, stored_events
from lullwatch.sources.datasets import load

_EVENTS_SINCE_MS = STORE_AS_OF_MS - EVENT_RETENTION_DAYS * DAY_MS


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each key's alerts into incidents."""
    return alerts.alert_incidents(stored_alerts(spark, data_dir))


ALERT_INCIDENTS_SQL = f"""
SELECT key, first_ms AS opened_ms, last_ms, n AS alerts, events,
       first_ms - lag(last_ms) OVER (PARTITION BY key ORDER BY first_ms) AS quiet_before_ms
FROM {sql.runs(sql.DISTINCT_ALERTS, gap="300000", also=", coalesce(sum(stated), 0)::BIGINT AS events")}"""


def flapping_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders that repeatedly recover for only a few heartbeats before alerting again."""
    return alerts.flapping_keys(stored_alerts(spark, data_dir))


FLAPPING_KEYS_SQL = f"""
SELECT key, min(ms) AS start_ms, max(ms) AS end_ms, count(*) AS alerts, sum(stated)::BIGINT AS events
FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY ms)
              - row_number() OVER (PARTITION BY key, stated <= 3 ORDER BY ms) AS streak
      FROM {sql.DISTINCT_ALERTS})
WHERE stated <= 3 GROUP BY key, streak HAVING count(*) >= 5"""


def noisiest_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten keys by alert count for each day."""
    return alerts.noisiest_keys(
        stored_alerts(spark, data_dir), load(spark, data_dir, "senders")
    )


NOISIEST_KEYS_SQL = f"""
WITH daily AS (SELECT {sql.day("ms")} AS day, key, count(*) AS alerts FROM {sql.DISTINCT_ALERTS} GROUP BY ALL)
SELECT d.day, row_number() OVER (PARTITION BY d.day ORDER BY d.alerts DESC, d.key)::INT AS place, d.key, service,
       d.alerts, d.alerts / sum(d.alerts) OVER (PARTITION BY d.day) AS share, coalesce(p.alerts, 0) AS previous_alerts
FROM daily d LEFT JOIN daily p ON p.key = d.key AND p.day = d.day - 1 LEFT JOIN senders ON sender = d.key
QUALIFY place <= 10"""


def alert_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect minutes in which the number of alerting keys far exceeds the previous hour's baseline."""
    return alerts.alert_storms(stored_alerts(spark, data_dir))


ALERT_STORMS_SQL = f"""
SELECT minute_ms, breadth, alerts, before / 60 AS baseline
FROM (SELECT *, coalesce(sum(breadth) OVER (ORDER BY minute_ms RANGE BETWEEN 3600000 PRECEDING AND 1 PRECEDING), 0)
                AS before
      FROM (SELECT ms // 60000 * 60000 AS minute_ms, count(DISTINCT key) AS breadth, count(*) AS alerts
            FROM {sql.DISTINCT_ALERTS} GROUP BY ALL))
WHERE breadth >= 3 AND 6 * breadth > before"""


def alert_count_audit(
    spark: SparkSession, data_dir: str, since_ms: int = _EVENTS_SINCE_MS
) -> DataFrame:
    """Reconcile each alert's reported count with the events stored since its key's previous alert."""
    return alerts.alert_count_audit(
        stored_alerts(spark, data_dir), stored_events(spark, data_dir), since_ms
    )


ALERT_COUNT_AUDIT_SQL = f"""
WITH spans AS (SELECT *, lag(ms) OVER (PARTITION BY key ORDER BY ms) AS previous_ms FROM {sql.DISTINCT_ALERTS}),
keyed AS (SELECT sender, timestamp_ms FROM event_store WHERE sender <> 'all'
          UNION ALL SELECT 'all', timestamp_ms FROM event_store)
SELECT key, ms AS timestamp, previous_ms, stated, count(sender) AS found,
       CASE WHEN stated IS NULL THEN 'no_count' WHEN found = stated THEN 'match'
            WHEN found < stated THEN 'events_missing' ELSE 'events_extra' END AS verdict
FROM spans LEFT JOIN keyed ON sender = key AND timestamp_ms > previous_ms AND timestamp_ms <= ms
WHERE previous_ms >= {_EVENTS_SINCE_MS} GROUP BY key, ms, previous_ms, stated"""


def alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with its sender's latest event and latest error as of the alert time."""
    return alerts.alert_context(
        stored_alerts(spark, data_dir), stored_events(spark, data_dir)
    )


_LATEST = "ORDER BY timestamp_ms DESC, event_type DESC, message DESC"
ALERT_CONTEXT_SQL = f"""
SELECT key, ms AS timestamp, max(timestamp_ms) AS last_event_ms, first(event_type {_LATEST}) AS last_type,
       first(message {_LATEST}) AS last_message, max(timestamp_ms) FILTER (event_type = 'error') AS last_error_ms,
       first(message {_LATEST}) FILTER (event_type = 'error') AS last_error
FROM {sql.DISTINCT_ALERTS} LEFT JOIN event_store ON sender = key AND timestamp_ms BETWEEN ms - 86400000 AND ms
GROUP BY key, ms"""


def coalert_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group senders that repeatedly go silent at the same time."""
    return correlation.group_correlated_senders(stored_alerts(spark, data_dir))


_ONSETS = f"(SELECT key, first_ms AS ms FROM {sql.runs(sql.DISTINCT_ALERTS, gap='300000')} WHERE key <> 'all')"
COALERT_GROUPS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.key, b.key AS other FROM {_ONSETS} a JOIN {_ONSETS} b ON b.ms BETWEEN a.ms - 1000 AND a.ms + 1000
    WHERE a.key <> b.key GROUP BY ALL HAVING count(*) >= 3),
reach AS (SELECT key, other FROM links UNION SELECT r.key, l.other FROM reach r JOIN links l ON l.key = r.other)
SELECT key, min(other) AS group_key, count(*) AS group_size,
       (SELECT count(*) FROM links l WHERE l.key = reach.key) AS links
FROM reach GROUP BY key"""


def root_cause_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank senders as likely root causes of other senders' silences."""
    return correlation.rank_root_causes(stored_alerts(spark, data_dir))


FOLLOWER_EDGES_SQL = f"""
SELECT b.key AS source, a.key AS target, count(*) AS weight
FROM {_ONSETS} a JOIN {_ONSETS} b ON b.ms BETWEEN a.ms + 1 AND a.ms + 1000
GROUP BY ALL HAVING count(*) >= 3"""
