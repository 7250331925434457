"""Alert suppression during maintenance windows, and incident lifecycle tracking."""

from pyspark.sql import DataFrame, SparkSession

from lullwatch.analysis.incidents import get_state_periods, compute_response_times
from lullwatch.analysis.maintenance import MaintenancePlan, with_key_and_time
from lullwatch.plans import sql_parts as sql
from lullwatch.plans.inputs import Workspace
from lullwatch.sources.datasets import load
from lullwatch.sources.replay import Replay
from lullwatch.streaming import incidents

_KEYED_ALERTS = f"""(
    SELECT *, CASE WHEN json_type(doc, '$.key') = 'VARCHAR' THEN doc ->> '$.key' END AS key,
           {sql.json_integer("timestamp")} AS stated
    FROM {sql.decoded("alert_topic")})"""
_OPENED = f"(SELECT record_id, min(called_ms) AS opened_ms FROM {sql.CALLS} WHERE outcome = 'sent' GROUP BY record_id)"
_ACTIONS = f"""(
    SELECT record_id, action, epoch_us(acted_at) // 1000 AS ms, ms - opened_ms AS wait
    FROM incident_actions JOIN {_OPENED} USING (record_id) WHERE wait >= 0)"""


def maintenance_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppress alerts that fall within a maintenance window, forward the rest, and return both sets."""
    workspace = Workspace(spark, "maintenance")
    plan = MaintenancePlan(
        load(spark, data_dir, "maintenance_windows"), load(spark, data_dir, "senders")
    )
    forwarded = workspace.topic("alerts")
    suppressed = incidents.suppressed_alerts_table(spark, workspace.path("held_back"))
    alerts = load(spark, data_dir, "alert_topic").select(
        "record_id", "arrived_at", "payload"
    )
    with Replay(alerts, close=False) as replay:
        replay.play(
            incidents.start_suppression(
                replay.topic.stream(), plan, forwarded, suppressed, workspace.options
            )
        )
    all_alerts = with_key_and_time(forwarded.read()).unionByName(
        suppressed.read(), allowMissingColumns=True
    )
    return all_alerts.selectExpr(
        "record_id",
        "key",
        "alert_ms",
        "window_id IS NOT NULL AS suppressed",
        "window_id",
    )


MAINTENANCE_SUPPRESSION_SQL = f"""
SELECT record_id, a.key, alert_ms, count(window_id) > 0 AS suppressed, min(window_id) AS window_id
FROM (SELECT record_id, key, coalesce({sql.SEND_TIME}, ms) AS alert_ms FROM {_KEYED_ALERTS}) a
LEFT JOIN (SELECT w.*, coalesce(w.sender, s.sender) AS key
           FROM maintenance_windows w LEFT JOIN senders s ON w.sender IS NULL AND s.service = w.service) w
    ON w.key = a.key AND start_ms <= alert_ms AND (end_ms IS NULL OR alert_ms < end_ms)
GROUP BY ALL"""


def incident_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a history table of incident states (open, acknowledged, resolved), and return the final periods."""
    workspace = Workspace(spark, "incidents")
    history = incidents.history_table(spark, workspace.path("history"))
    actions = load(spark, data_dir, "incident_actions").drop("responder")
    calls = load(spark, data_dir, "webhook_calls")
    with (
        Replay(actions, close=False, time_column="logged_at") as action_replay,
        Replay(
            calls, cuts=action_replay.cuts, close=False, time_column="called_at"
        ) as call_replay,
    ):
        streams = action_replay.topic.stream(), call_replay.topic.stream()
        action_replay.play(
            incidents.start_incident_history(*streams, history, workspace.options),
            alongside=call_replay,
        )
    return get_state_periods(history.read())


INCIDENT_STATE_HISTORY_SQL = f"""
WITH moments AS (
    SELECT record_id, ms, max(rank) AS rank
    FROM (SELECT record_id, ms, list_position(['reopen', 'acknowledge', 'resolve'], action) AS rank FROM {_ACTIONS}
          UNION ALL SELECT record_id, opened_ms, 1 FROM {_OPENED})
    WHERE rank > 0 GROUP BY ALL)
SELECT record_id, ms AS from_ms, lead(ms) OVER (PARTITION BY record_id ORDER BY ms) AS to_ms,
       ['open', 'acknowledged', 'resolved'][rank] AS state
FROM (SELECT * FROM moments QUALIFY rank IS DISTINCT FROM lag(rank) OVER (PARTITION BY record_id ORDER BY ms))"""


def incident_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incident time to acknowledge and time to resolve per service and day."""
    dataset_names = ("alert_topic", "webhook_calls", "incident_actions", "senders")
    return compute_response_times(
        *(load(spark, data_dir, name) for name in dataset_names)
    )


INCIDENT_RESPONSE_TIMES_SQL = f"""
WITH waits AS (
    SELECT record_id, min(wait) FILTER (action = 'resolve') AS resolve,
           min(wait) FILTER (action = 'acknowledge') AS seen,
           CASE WHEN resolve IS NULL OR seen <= resolve THEN seen END AS ack
    FROM {_ACTIONS} GROUP BY record_id)
SELECT coalesce(service, 'unknown') AS service, {sql.day("opened_ms")} AS day, count(*) AS incidents,
       count(ack) AS acknowledged, count(resolve) AS resolved, avg(ack) AS mean_ack_ms,
       {sql.quantile("ack", 90)} AS p90_ack_ms, avg(resolve) AS mean_resolve_ms,
       {sql.quantile("resolve", 90)} AS p90_resolve_ms
FROM {_KEYED_ALERTS} JOIN {_OPENED} USING (record_id)
LEFT JOIN waits USING (record_id) LEFT JOIN senders ON sender = key
GROUP BY 1, 2"""
