"""Alert delivery to the incident webhook, and delivery metrics. Requests go to a dry-run endpoint."""

from pyspark.sql import DataFrame, SparkSession

from lullwatch.analysis import delivery
from lullwatch.functions.delivery import classify_call_outcome, build_incident_summary
from lullwatch.jobs.redelivery import redeliver
from lullwatch.operators.records import build_incident_requests
from lullwatch.plans import sql_parts as sql
from lullwatch.plans.inputs import DUMMY_ROUTING_KEY, Workspace
from lullwatch.sources.datasets import load, load_stream
from lullwatch.sources.tables import outcomes_table
from lullwatch.sources.webhook import Webhook, dry_run_endpoint
from lullwatch.streaming.relays import start_forwarder

_DRY_RUN = Webhook(dry_run_endpoint, DUMMY_ROUTING_KEY)
_SUMMARIES = f"(SELECT record_id, ms, coalesce(text, '') AS summary FROM {sql.decoded('alert_topic')})"


def incident_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the incident request for each raw alert."""
    return build_incident_requests(
        load(spark, data_dir, "alert_topic"), DUMMY_ROUTING_KEY
    )


def delivery_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each logged delivery attempt as sent or by failure type."""
    return delivery.classify_delivery_attempts(load(spark, data_dir, "webhook_calls"))


DELIVERY_OUTCOME_SQL = (
    f"SELECT record_id, attempt, outcome, outcome <> 'sent' AS failed FROM {sql.CALLS}"
)


def webhook_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post a table of alerts in one batch, with up to three attempts each, and return every attempt."""
    outcomes = outcomes_table(spark, Workspace(spark, "webhook").path("outcomes"))
    alerts = _with_logged_responses(
        load(spark, data_dir, "alert_topic"), load(spark, data_dir, "webhook_calls")
    )
    outcomes.append(
        Webhook(dry_run_endpoint, DUMMY_ROUTING_KEY, attempts=3, backoff_s=0).post(
            alerts
        )
    )
    return outcomes.read().select("record_id", "attempt", "http_status", "outcome")


def forward_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward the alerts stream to an endpoint that replays logged first-attempt responses, and return the outcomes."""
    workspace = Workspace(spark, "forward")
    outcomes = outcomes_table(spark, workspace.path("outcomes"))
    alerts = _with_logged_responses(
        load_stream(spark, data_dir, "alert_topic"),
        load(spark, data_dir, "webhook_calls"),
    )
    start_forwarder(alerts, _DRY_RUN, outcomes, workspace.once).awaitTermination()
    return outcomes.read().select("record_id", "summary", "http_status", "outcome")


def _with_logged_responses(alerts: DataFrame, calls: DataFrame) -> DataFrame:
    responses = calls.filter("attempt = 1 AND error_text IS NULL").selectExpr(
        "record_id", "http_status AS dry_run_status"
    )
    return alerts.join(responses.distinct(), "record_id", "left")


FORWARD_ALERTS_SQL = f"""
SELECT record_id, summary, http_status,
       CASE WHEN http_status IS NULL THEN 'transport_error' WHEN http_status >= 300 THEN 'http_error' ELSE 'sent' END
       AS outcome
FROM {_SUMMARIES} LEFT JOIN (SELECT * FROM {sql.CALLS} WHERE attempt = 1 AND error_text IS NULL) USING (record_id)"""

WEBHOOK_SINK_SQL = f"""
SELECT record_id, unnest(CASE WHEN outcome = 'sent' THEN [1] ELSE [1, 2, 3] END) AS attempt, http_status, outcome
FROM ({FORWARD_ALERTS_SQL})"""


def redeliver_failed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redeliver alerts with no successful logged call, and return them with their delivery history."""
    outcomes = outcomes_table(spark, Workspace(spark, "redeliver").path("outcomes"))
    outcomes.append(
        load(spark, data_dir, "webhook_calls").withColumn(
            "outcome", classify_call_outcome()
        )
    )
    redelivered = redeliver(load(spark, data_dir, "alert_topic"), outcomes, _DRY_RUN)
    return redelivered.select(
        "record_id",
        build_incident_summary().alias("summary"),
        "attempts",
        "last_outcome",
    )


REDELIVER_FAILED_ALERTS_SQL = f"""
SELECT record_id, summary, count(attempt) AS attempts,
       coalesce(arg_max(outcome, attempt), 'never_tried') AS last_outcome
FROM {_SUMMARIES} LEFT JOIN {sql.CALLS} USING (record_id)
GROUP BY ALL HAVING count(*) FILTER (outcome = 'sent') = 0"""


def delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize webhook delivery counts and latency per hour."""
    return delivery.delivery_health(
        load(spark, data_dir, "alert_topic"), load(spark, data_dir, "webhook_calls")
    )


DELIVERY_HEALTH_SQL = f"""
SELECT ms // 3600000 * 3600000 AS hour_ms, count(*) AS alerts, sum(n)::BIGINT AS calls,
       count(*) FILTER (n = 0) AS untried, count(wait) AS delivered, count(*) FILTER (at_once) AS first_try,
       {sql.quantile("wait", 50)} AS p50_wait_ms, {sql.quantile("wait", 95)} AS p95_wait_ms
FROM (SELECT record_id, ms, count(attempt) AS n, bool_or(attempt = 1 AND outcome = 'sent') AS at_once,
             min(called_ms + coalesce(latency_ms, 0) - ms) FILTER (outcome = 'sent') AS wait
      FROM {_SUMMARIES} LEFT JOIN {sql.CALLS} USING (record_id) GROUP BY ALL)
GROUP BY hour_ms"""


def duplicate_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts that the webhook accepted more than once, causing duplicate pages."""
    return delivery.find_duplicate_pages(
        load(spark, data_dir, "alert_topic"), load(spark, data_dir, "webhook_calls")
    )


DUPLICATE_PAGES_SQL = f"""
SELECT key, timestamp, count(DISTINCT record_id) AS records, count(*) AS pages,
       min(called_ms) AS first_page_ms, max(called_ms) AS last_page_ms
FROM {sql.PARSED_ALERTS} JOIN {sql.CALLS} USING (record_id)
WHERE outcome = 'sent' AND key IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL HAVING pages > 1"""


def detection_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the latency from alert deadline to publication per hour."""
    return delivery.compute_detection_latency(load(spark, data_dir, "alert_topic"))


DETECTION_DELAYS_SQL = f"""
SELECT ms // 3600000 * 3600000 AS hour_ms, count(*) AS alerts, max(ms - timestamp) AS max_delay_ms,
       {sql.quantile("ms - timestamp", 50)} AS p50_delay_ms, {sql.quantile("ms - timestamp", 95)} AS p95_delay_ms
FROM (SELECT epoch_us(arrived_at) // 1000 AS ms, timestamp FROM {sql.PARSED_ALERTS})
WHERE timestamp {sql.VALID_TIME_RANGE} GROUP BY hour_ms"""


def webhook_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive webhook failures."""
    return delivery.webhook_outages(load(spark, data_dir, "webhook_calls"))


WEBHOOK_OUTAGES_SQL = f"""
SELECT arg_min(record_id, place) AS first_record_id, arg_min(attempt, place) AS first_attempt,
       min(called_ms) AS start_ms, max(called_ms) AS end_ms, count(*) AS calls, count(DISTINCT record_id) AS alerts,
       last(next_ms ORDER BY place) AS recovered_ms
FROM (SELECT *, row_number() OVER log AS place, count(*) FILTER (outcome = 'sent') OVER log AS streak,
             lead(called_ms) OVER log AS next_ms
      FROM {sql.CALLS} WHERE has_routing_key WINDOW log AS (ORDER BY called_at, record_id, attempt))
WHERE outcome <> 'sent' GROUP BY streak HAVING count(*) >= 5"""
