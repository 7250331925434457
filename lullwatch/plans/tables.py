"""Ingestion, merges, retention, compaction, rollups and ad hoc SQL for the warehouse tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, pmod, struct

from lullwatch.jobs import adhoc, merges, rollups, upkeep
from lullwatch.plans import sql_parts as sql
from lullwatch.plans.inputs import (
    STORE_AS_OF_MS,
    Workspace,
    stored_alerts,
    stored_events,
)
from lullwatch.sources.datasets import load, load_stream
from lullwatch.sources.tables import Table, Warehouse
from lullwatch.streaming.loaders import ALERT_FEED, EVENT_FEED, load_backlog


def events_table_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the events stream into a table partitioned by day, and return the table."""
    workspace = Workspace(spark, "load-events")
    tables = Warehouse(spark, workspace.root)
    stream = load_stream(spark, data_dir, "event_topic")
    load_backlog(
        stream, EVENT_FEED, tables.events, tables.rejected_events, workspace.once
    )
    return tables.events.read().select(
        "record_id", "sender", "type", "message", "timestamp"
    )


EVENTS_TABLE_INGEST_SQL = f"SELECT * FROM {sql.PARSED_EVENTS}"


def alerts_table_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the alerts stream into a table partitioned by day, and return the table."""
    workspace = Workspace(spark, "load-alerts")
    tables = Warehouse(spark, workspace.root)
    stream = load_stream(spark, data_dir, "alert_topic")
    load_backlog(
        stream, ALERT_FEED, tables.alerts, tables.rejected_alerts, workspace.once
    )
    return tables.alerts.read().select(
        "record_id", "key", "alert", "timestamp", "event_count"
    )


ALERTS_TABLE_INGEST_SQL = f"SELECT * EXCLUDE (arrived_at) FROM {sql.PARSED_ALERTS}"


def events_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the events topic into the events table, inserting only events that are not already stored."""
    tables = Warehouse(spark, Workspace(spark, "merge").root)
    tables.events.append(stored_events(spark, data_dir))
    merges.merge_events(
        load(spark, data_dir, "event_topic"), tables.events, tables.rejected_events
    )
    merged = tables.events.read()
    return merged.selectExpr(
        "sender", "type", "message", "timestamp", "record_id IS NOT NULL AS inserted"
    )


EVENTS_TABLE_MERGE_SQL = f"""
SELECT *, TRUE AS inserted FROM (SELECT * EXCLUDE (record_id) FROM {sql.PARSED_EVENTS} EXCEPT SELECT * FROM event_store)
UNION ALL SELECT *, FALSE FROM event_store"""


def alerts_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the alerts topic into the alerts table, and return the action taken for each alert."""
    tables = Warehouse(spark, Workspace(spark, "upsert").root)
    merges.import_alerts(
        stored_alerts(spark, data_dir), tables.alerts, tables.rejected_alerts
    )
    before = tables.alerts.read()
    merges.upsert_alerts(
        load(spark, data_dir, "alert_topic"), tables.alerts, tables.rejected_alerts
    )
    return merges.classify_upsert_actions(before, tables.alerts.read())


ALERTS_TABLE_UPSERT_SQL = f"""
SELECT key, timestamp, CASE WHEN t.key IS NULL THEN s.alert ELSE t.alert END AS alert,
       CASE WHEN t.key IS NULL THEN 'kept' WHEN s.key IS NULL THEN 'inserted'
            WHEN s.alert IS NOT DISTINCT FROM t.alert THEN 'unchanged' ELSE 'updated' END AS action
FROM (SELECT alert_key AS key, timestamp_ms AS timestamp, max(alert) AS alert FROM alert_store GROUP BY ALL) s
FULL JOIN (SELECT key, timestamp, last(alert ORDER BY arrived_at, record_id) AS alert
           FROM {sql.PARSED_ALERTS} GROUP BY ALL) t USING (key, timestamp)
WHERE key IS NOT NULL AND timestamp IS NOT NULL"""


def retention_preview(
    spark: SparkSession, data_dir: str, as_of_ms: int = STORE_AS_OF_MS
) -> DataFrame:
    """Count the rows per table and day that retention would keep or delete, without modifying any data."""
    events = upkeep.preview_expiry(
        stored_events(spark, data_dir), upkeep.EVENT_RETENTION_DAYS, as_of_ms
    )
    alerts = upkeep.preview_expiry(
        stored_alerts(spark, data_dir), upkeep.ALERT_RETENTION_DAYS, as_of_ms
    )
    return events.selectExpr("'events' AS table_name", "*").union(
        alerts.selectExpr("'alerts'", "*")
    )


RETENTION_PREVIEW_SQL = f"""
SELECT table_name, {sql.day_label("timestamp_ms")} AS day,
       count(*) FILTER (timestamp_ms >= {STORE_AS_OF_MS} - days * 86400000::BIGINT) AS kept, count(*) - kept AS expired
FROM (SELECT 'events' AS table_name, 7 AS days, timestamp_ms FROM event_store
      UNION ALL SELECT 'alerts', 30, timestamp_ms FROM alert_store)
GROUP BY table_name, day"""


def table_retention(
    spark: SparkSession, data_dir: str, as_of_ms: int = STORE_AS_OF_MS
) -> DataFrame:
    """Expire stored events after 7 days and stored alerts after 30, and return the remaining rows of both tables."""
    tables = Warehouse(spark, Workspace(spark, "retention").root)
    tables.events.append(stored_events(spark, data_dir))
    tables.alerts.append(stored_alerts(spark, data_dir))
    for table, days in (
        (tables.events, upkeep.EVENT_RETENTION_DAYS),
        (tables.alerts, upkeep.ALERT_RETENTION_DAYS),
    ):
        upkeep.expire_rows(table, days, as_of_ms)
        table.prune()
    events = tables.events.read().selectExpr(
        "'events'", "sender", "type", "message", "timestamp"
    )
    alerts = tables.alerts.read().selectExpr(
        "'alerts'", "key", "NULL", "alert", "timestamp"
    )
    return events.union(alerts).toDF(
        "table_name", "source_key", "event_type", "body", "timestamp_ms"
    )


TABLE_RETENTION_SQL = f"""
SELECT 'events' AS table_name, sender AS source_key, event_type, message AS body, timestamp_ms
FROM event_store WHERE timestamp_ms >= {STORE_AS_OF_MS - 7 * 86_400_000}
UNION ALL SELECT 'alerts', alert_key, NULL, alert, timestamp_ms
FROM alert_store WHERE timestamp_ms >= {STORE_AS_OF_MS - 30 * 86_400_000}"""


def compact_events_table(
    spark: SparkSession, data_dir: str, appends: int = 3
) -> DataFrame:
    """Append the events in batches of small files, as a loader does, then compact and return per-day statistics."""
    table = Warehouse(spark, Workspace(spark, "compact").root).events
    events = stored_events(spark, data_dir)
    # Hash bucketing assigns each row to exactly one append.
    for bucket in range(appends):
        table.append(
            events.filter(pmod(F.hash("timestamp"), lit(appends)) == bucket),
            EVENT_FEED.rows_per_file,
        )
    files_before = _file_counts(table)
    upkeep.compact(table)
    table.prune()
    by_day = table.read().groupBy("day")
    daily_stats = by_day.agg(
        count("*").alias("row_count"),
        count_distinct(struct(*events.columns)).alias("distinct_rows"),
        F.min("timestamp").alias("min_ms"),
        F.max("timestamp").alias("max_ms"),
    )
    return daily_stats.withColumns(
        {"files_before": files_before, "files_after": _file_counts(table)}
    )


def _file_counts(table: Table) -> Column:
    return table.per_partition(
        {day: usage.files for day, usage in table.usage().items()}
    ).cast("long")


EVENTS_BY_DAY_SQL = f"""
SELECT {sql.day_label("timestamp_ms")} AS day, count(*) AS row_count, count(DISTINCT event_store) AS distinct_rows,
       min(timestamp_ms) AS min_ms, max(timestamp_ms) AS max_ms
FROM event_store GROUP BY day"""


def table_sql(
    spark: SparkSession, data_dir: str, text: str = adhoc.DAILY_OVERVIEW_SQL
) -> DataFrame:
    """Run an ad hoc SQL query over the stored events and alerts, defaulting to a daily overview."""
    return adhoc.run_sql(
        stored_events(spark, data_dir), stored_alerts(spark, data_dir), text
    )


TABLE_SQL_SQL = f"""
SELECT {sql.day_label("timestamp_ms")} AS day, count(event_type) AS events,
       count(*) FILTER (event_type = 'heartbeat') AS heartbeats, count(*) FILTER (event_type = 'error') AS errors,
       count(*) FILTER (event_type IS NULL) AS alerts, count(DISTINCT alert_key) AS alert_keys
FROM (SELECT * FROM event_store UNION ALL BY NAME SELECT * FROM alert_store) GROUP BY day"""


def event_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly counts by service and event type, and return them."""
    table = rollups.rollup_table(spark, Workspace(spark, "rollup").path("rollup"))
    rollups.roll_up_events(
        stored_events(spark, data_dir), load(spark, data_dir, "senders"), table
    )
    return table.read().drop("day")


EVENT_ROLLUP_SQL = f"""
SELECT timestamp_ms // 3600000 * 3600000 AS hour_ms, coalesce(service, 'unknown') AS service, event_type,
       count(*) AS events, count(DISTINCT sender) AS senders,
       min(timestamp_ms) AS first_ms, max(timestamp_ms) AS last_ms
FROM event_store LEFT JOIN senders USING (sender) WHERE timestamp_ms {sql.VALID_TIME_RANGE} GROUP BY ALL"""


def active_senders_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cardinality sketch of each day's senders, and use the sketches to estimate active sender counts."""
    table = rollups.activity_table(spark, Workspace(spark, "activity").path("activity"))
    rollups.summarize_activity(load(spark, data_dir, "event_topic"), table)
    return rollups.estimate_active_senders(table.read())
