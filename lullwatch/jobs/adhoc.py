"""Ad-hoc SQL over the stored events and alerts."""

from pyspark.sql import DataFrame

from lullwatch.functions.clock import format_day

DAILY_OVERVIEW_SQL = """
SELECT day,
       coalesce(events, 0) AS events,
       coalesce(heartbeats, 0) AS heartbeats,
       coalesce(errors, 0) AS errors,
       coalesce(alerts, 0) AS alerts,
       coalesce(alert_keys, 0) AS alert_keys
FROM (SELECT day, count(*) AS events, count_if(type = 'heartbeat') AS heartbeats, count_if(type = 'error') AS errors
      FROM events GROUP BY day)
FULL JOIN (SELECT day, count(*) AS alerts, count(DISTINCT key) AS alert_keys FROM alerts GROUP BY day) USING (day)
"""


def register_views(events: DataFrame, alerts: DataFrame) -> None:
    """Register the ``events`` and ``alerts`` temp views, each with a ``day`` column derived from its timestamp.

    For DataFrames read from a table, filtering on ``day`` enables partition pruning.
    """
    for name, df in {"events": events, "alerts": alerts}.items():
        view_df = (
            df if "day" in df.columns else df.withColumn("day", format_day("timestamp"))
        )
        view_df.createOrReplaceTempView(name)


def run_sql(events: DataFrame, alerts: DataFrame, query: str) -> DataFrame:
    """Run a Spark SQL query against the ``events`` and ``alerts`` views."""
    register_views(events, alerts)
    return events.sparkSession.sql(query)
