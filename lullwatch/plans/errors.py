"""Error burst detection and error message analysis."""

from pyspark.sql import DataFrame, SparkSession

from lullwatch.analysis import errors
from lullwatch.plans import sql_parts as sql
from lullwatch.plans.inputs import stored_alerts, stored_events
from lullwatch.sources.datasets import load


def _error_counts_sql(key: str) -> str:
    return f"""(
        SELECT {key} AS key, timestamp_ms AS ms, message,
               count(*) OVER (PARTITION BY key ORDER BY timestamp_ms RANGE 300000 PRECEDING) AS errors_in_window
        FROM event_store WHERE event_type = 'error' AND timestamp_ms {sql.VALID_TIME_RANGE})"""


def error_burst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored errors whose sender has at least five errors in the trailing five-minute window."""
    return errors.error_burst(stored_events(spark, data_dir))


ERROR_BURST_SQL = f"""
SELECT key, ms AS timestamp, message, errors_in_window
FROM {_error_counts_sql("coalesce(sender, 'all')")} WHERE errors_in_window >= 5"""


def burst_then_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error bursts with the lead time to the silence alert that followed, if any."""
    return errors.burst_then_silence(
        stored_events(spark, data_dir), stored_alerts(spark, data_dir)
    )


BURST_THEN_SILENCE_SQL = f"""
SELECT key AS sender, first_ms AS start_ms, last_ms AS end_ms, n AS errors, burst_ms,
       min(timestamp_ms) AS alert_ms, min(timestamp_ms - burst_ms) AS warning_ms
FROM {sql.runs(_error_counts_sql("sender"), gap="300000", also=", min(ms) FILTER (errors_in_window >= 5) AS burst_ms")}
LEFT JOIN alert_store ON alert_key = key AND timestamp_ms BETWEEN burst_ms AND last_ms + 3600000
WHERE key IS NOT NULL AND burst_ms IS NOT NULL GROUP BY ALL"""


def error_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored errors by message template, normalizing numbers, case and whitespace."""
    return errors.error_templates(stored_events(spark, data_dir))


ERROR_TEMPLATES_SQL = r"""
SELECT trim(regexp_replace(regexp_replace(
           translate(split_part(message, chr(10), 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[0-9]+', '#', 'g'), '[ \t\r]+', ' ', 'g'), ' ') AS template,
       count(*) AS errors, count(DISTINCT sender) AS senders, count(DISTINCT message) AS variants,
       min(message) AS example
FROM event_store WHERE event_type = 'error' GROUP BY template"""


def frequent_errors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent error messages in the events topic, with approximate counts."""
    return errors.find_frequent_errors(load(spark, data_dir, "event_topic"))


FREQUENT_ERRORS_APPROX_SQL = f"""
SELECT doc ->> '$.message' AS message, count(*) AS estimate, sum(count(*)) OVER ()::BIGINT AS total
FROM {sql.RECORDS} WHERE type = 'error' AND json_type(doc, '$.message') = 'VARCHAR'
GROUP BY message QUALIFY estimate >= 0.0075 * total"""
