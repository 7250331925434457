"""Event times, watermarks and the effects of transport delay."""

from pyspark.sql import DataFrame, SparkSession

from lullwatch.analysis import lateness
from lullwatch.operators.records import with_event_time
from lullwatch.plans import sql_parts as sql
from lullwatch.plans.inputs import records_and_senders
from lullwatch.sources.datasets import load

_EARLIER_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def extract_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's event time from the JSON field ``ts``, falling back to its arrival time."""
    return with_event_time(load(spark, data_dir, "event_topic")).select(
        "record_id", "event_ms", "used_fallback"
    )


EXTRACT_EVENT_TIME_SQL = f"""
SELECT record_id, coalesce(declared_ms, ms) AS event_ms, declared_ms IS NULL AS used_fallback FROM {sql.RECORDS}"""


def watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the topic partition's watermark at each record's arrival, using a five-second delay."""
    return lateness.add_partition_watermarks(load(spark, data_dir, "event_topic"))


WATERMARK_SQL = f"""
SELECT record_id, partition_id, coalesce(declared_ms, ms) AS event_ms,
       max(event_ms) OVER (PARTITION BY partition_id ORDER BY log_offset {_EARLIER_ROWS}) - 5000 AS watermark_ms
FROM {sql.RECORDS}"""


def watermark_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that are more than five seconds out of order in their topic partition."""
    return lateness.find_late_records(load(spark, data_dir, "event_topic"))


WATERMARK_LATE_RECORDS_SQL = f"""
SELECT *, watermark_ms - event_ms AS late_by_ms FROM ({WATERMARK_SQL}) WHERE event_ms < watermark_ms"""


def watermark_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that a global watermark would mark as late for each candidate delay."""
    return lateness.watermark_sweep(load(spark, data_dir, "event_topic"))


WATERMARK_SWEEP_SQL = f"""
SELECT {sql.day("ms")} AS day, delay_ms, count(*) AS records, count(*) FILTER (behind > delay_ms) AS late,
       late / records AS late_share
FROM (SELECT *, unnest({list(lateness.CANDIDATE_DELAYS_MS)})::BIGINT AS delay_ms
      FROM (SELECT ms, max(send_ms) OVER (ORDER BY arrived_at, record_id {_EARLIER_ROWS}) - send_ms AS behind
            FROM {sql.RECORDS} WHERE send_ms IS NOT NULL))
GROUP BY day, delay_ms"""


def transport_false_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sender's false alarms and missed alerts caused by transport delay."""
    return lateness.transport_false_alarms(*records_and_senders(spark, data_dir))


_ALERTS_BY = "coalesce(lead({0}) OVER (PARTITION BY sender ORDER BY {0}, record_id) - {0} > t, TRUE)"
TRANSPORT_FALSE_ALARMS_SQL = f"""
SELECT sender, count(*) AS records, count(*) FILTER (a) AS arrival_alerts, count(*) FILTER (s) AS send_alerts,
       count(*) FILTER (a AND NOT s) AS false_alarms, count(*) FILTER (s AND NOT a) AS hidden
FROM (SELECT sender, {_ALERTS_BY.format("ms")} AS a, {_ALERTS_BY.format("send_ms")} AS s
      FROM {sql.NAMED} WHERE send_ms IS NOT NULL)
GROUP BY sender"""
