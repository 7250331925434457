"""Streaming jobs that suppress alerts during maintenance windows and track incident history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lullwatch.analysis.incidents import (
    INCIDENT_EVENT_COLUMNS,
    TIMELINE_SCHEMA,
    build_incident_events,
    build_timelines,
)
from lullwatch.analysis.maintenance import MaintenancePlan, with_key_and_time
from lullwatch.functions.clock import arrival_ms, format_day
from lullwatch.session import cached
from lullwatch.sources.keyed import KeyedTable
from lullwatch.sources.tables import Table
from lullwatch.sources.topics import Topic, is_tick
from lullwatch.streaming.runtime import Batch, RunOptions, start


def suppressed_alerts_table(spark: SparkSession, path: str) -> Table:
    """Return the table of suppressed alerts with their payload and maintenance window, partitioned by arrival day."""
    schema = "record_id long, arrived_at timestamp, key string, alert_ms long, window_id long, payload binary"
    return Table(spark, path, schema, format_day(arrival_ms()))


def start_suppression(
    alerts: DataFrame,
    plan: MaintenancePlan,
    target: Topic,
    suppressed_table: Table,
    options: RunOptions,
) -> StreamingQuery:
    """Write alerts within a maintenance window to ``suppressed_table`` and publish all others unchanged."""
    record_columns = ["record_id", "arrived_at", "payload"]

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows) as batch_df, cached(
            plan.with_window(batch_df)
        ) as alerts_with_window:
            target.publish(
                alerts_with_window.filter("window_id IS NULL").select(*record_columns),
                batch.name,
            )
            append = (
                suppressed_table.append_missing
                if batch.may_repeat
                else suppressed_table.append
            )
            append(
                suppressed_table.clustered(
                    alerts_with_window.filter("window_id IS NOT NULL")
                )
            )

    return start(
        with_key_and_time(alerts.filter(~is_tick()).select(*record_columns)),
        process_batch,
        options,
    )


def history_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the incident timeline table. Read it as periods with :func:`lullwatch.analysis.incidents.get_state_periods`."""
    return KeyedTable(spark, path, TIMELINE_SCHEMA, key="record_id")


def start_incident_history(
    actions: DataFrame, calls: DataFrame, history: KeyedTable, options: RunOptions
) -> StreamingQuery:
    """Rebuild and upsert the timelines of the incidents affected by each batch of actions and calls.

    Duplicate rows and delivery order do not affect the result, so a late action corrects the stored timeline.
    """

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows) as new_events, cached(
            new_events.union(history.read(new_events).select(*INCIDENT_EVENT_COLUMNS))
        ) as events:
            history.upsert(build_timelines(events), batch.name)

    return start(build_incident_events(actions, calls), process_batch, options)
