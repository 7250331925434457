"""Plans for reading, writing, decoding and validating topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from lullwatch.analysis import topics
from lullwatch.functions.clock import arrival_ms
from lullwatch.functions.payloads import decode_payload
from lullwatch.jobs import consumers, publishing
from lullwatch.operators import records
from lullwatch.plans import sql_parts as sql
from lullwatch.plans.inputs import Workspace, both_topics, stored_alerts
from lullwatch.sources.datasets import load, load_stream
from lullwatch.sources.tables import commits_table, quarantine_table
from lullwatch.sources.topics import Topic
from lullwatch.streaming.relays import (
    ALERT_PREFIX,
    RECEIVED_LABEL,
    labelled_line,
    start_copy,
)
from lullwatch.streaming.runtime import start_publishing


def event_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the full events stream and return each record's partition, offset, arrival time and hex payload."""
    return _archive_stream(load_stream(spark, data_dir, "event_topic"))


def alert_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the full alerts stream and return each record's partition, offset, arrival time and hex payload."""
    return _archive_stream(load_stream(spark, data_dir, "alert_topic"))


def _archive_stream(stream_df: DataFrame) -> DataFrame:
    workspace = Workspace(stream_df.sparkSession, "archive")
    archive_topic = workspace.topic("archive")
    start_publishing(stream_df, archive_topic, workspace.once).awaitTermination()
    return archive_topic.read().select(
        "record_id",
        "partition_id",
        "log_offset",
        arrival_ms().alias("arrival_ms"),
        F.hex("payload").alias("hex"),
    )


_RAW_COLUMNS = "record_id, partition_id, log_offset, epoch_us(arrived_at) // 1000 AS arrival_ms, hex(payload) AS hex"
EVENT_SOURCE_SQL = f"SELECT {_RAW_COLUMNS} FROM event_topic"
ALERT_SOURCE_SQL = f"SELECT {_RAW_COLUMNS} FROM alert_topic"


def alert_source_resume(
    spark: SparkSession, data_dir: str, group: str = "forwarder"
) -> DataFrame:
    """Read the alerts topic from a consumer group's committed offsets, then commit the new offsets."""
    commits = commits_table(spark, Workspace(spark, "resume").path("commits"))
    commits.append(load(spark, data_dir, "offset_commits"))
    consumed_df = consumers.consume(
        load(spark, data_dir, "alert_topic"), topics.ALERTS, group, commits
    )
    return consumed_df.select(
        "record_id", "partition_id", "log_offset", labelled_line(RECEIVED_LABEL)
    )


ALERT_SOURCE_RESUME_SQL = f"""
SELECT record_id, partition_id, log_offset, 'Received alert: ' || coalesce(text, '') AS line
FROM {sql.decoded("alert_topic")}
LEFT JOIN (SELECT partition_id, last(next_offset ORDER BY committed_at, next_offset) AS position FROM offset_commits
           WHERE consumer_group = 'forwarder' AND topic = 'alerts' GROUP BY partition_id) USING (partition_id)
WHERE position IS NULL OR log_offset >= position"""


def console_tap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forwarder's console output line for each alert."""
    return load(spark, data_dir, "alert_topic").select(
        "record_id", labelled_line(RECEIVED_LABEL)
    )


CONSOLE_TAP_SQL = f"""
SELECT record_id, 'Received alert: ' || coalesce(text, '') AS line FROM {sql.decoded("alert_topic")}"""


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each outbox event to its JSON payload."""
    return records.encode_events(load(spark, data_dir, "event_outbox")).withColumn(
        "payload", decode_payload()
    )


ENCODE_EVENTS_SQL = """
SELECT sender, json_object('type', coalesce(event_type, ''), 'message', coalesce(message, ''),
                           'timestamp', epoch_us(created_at) // 1000)::VARCHAR AS payload
FROM event_outbox"""


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox events and return the published records with their parsed fields."""
    topic = Workspace(spark, "publish").topic("events")
    publishing.publish_events(load(spark, data_dir, "event_outbox"), topic)
    return _published_events(topic)


def event_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`publish_events`, but read the outbox as a stream."""
    workspace = Workspace(spark, "publish")
    topic = workspace.topic("events")
    publishing.publish_events(
        load_stream(spark, data_dir, "event_outbox"), topic, workspace.once
    ).awaitTermination()
    return _published_events(topic)


def _published_events(topic: Topic) -> DataFrame:
    parsed_df = records.parse_events(topic.read())
    return parsed_df.select(
        "sender", decode_payload().alias("payload"), "type", "message", "timestamp"
    )


PUBLISH_EVENTS_SQL = f"""
SELECT *, payload ->> 'type' AS type, payload ->> 'message' AS message, (payload ->> 'timestamp')::BIGINT AS timestamp
FROM ({ENCODE_EVENTS_SQL})"""
EVENT_SINK_SQL = PUBLISH_EVENTS_SQL


def encode_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored alert to its JSON payload."""
    return records.encode_alerts(stored_alerts(spark, data_dir)).withColumn(
        "payload", decode_payload()
    )


ENCODE_ALERTS_SQL = """
SELECT json_object('key', alert_key, 'alert', alert, 'timestamp', timestamp_ms)::VARCHAR AS payload FROM alert_store"""


def alert_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored alerts to a topic, then read them back and decode them."""
    topic = Workspace(spark, "republish").topic("alerts")
    topic.publish(records.encode_alerts(stored_alerts(spark, data_dir)))
    return records.decode_alerts(topic.read())


ALERT_SINK_SQL = (
    "SELECT alert_key AS key, alert, timestamp_ms AS timestamp FROM alert_store"
)


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each event record's payload to a string."""
    return load(spark, data_dir, "event_topic").select(
        "record_id", decode_payload().alias("value")
    )


DECODE_RECORDS_SQL = (
    f"SELECT record_id, text AS value FROM {sql.decoded('event_topic')}"
)


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the events topic's JSON objects into typed rows, with defaults for missing fields."""
    valid_df = records.parse_events(load(spark, data_dir, "event_topic")).filter(
        "defect IS NULL"
    )
    return valid_df.select("record_id", "sender", "type", "message", "timestamp")


PARSE_EVENTS_SQL = f"SELECT * FROM {sql.PARSED_EVENTS}"


def parse_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the alerts topic's JSON objects into typed rows, including each alert's reported event count."""
    valid_df = records.parse_alerts(load(spark, data_dir, "alert_topic")).filter(
        "defect IS NULL"
    )
    return valid_df.select("record_id", "key", "alert", "timestamp", "event_count")


PARSE_ALERTS_SQL = f"SELECT * EXCLUDE (arrived_at) FROM {sql.PARSED_ALERTS}"


def passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the events stream to an alerts topic unchanged, as a smoke test of the transport."""
    return _copy_stream(load_stream(spark, data_dir, "event_topic"), prefix="")


PASSTHROUGH_SQL = DECODE_RECORDS_SQL


def alert_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the alerts stream, prepending ``ALERT_PREFIX`` to each payload."""
    return _copy_stream(load_stream(spark, data_dir, "alert_topic"), ALERT_PREFIX)


ALERT_PREFIX_SQL = (
    f"SELECT record_id, 'ALERT:' || text AS value FROM {sql.decoded('alert_topic')}"
)


def _copy_stream(stream_df: DataFrame, prefix: str) -> DataFrame:
    workspace = Workspace(stream_df.sparkSession, "copy")
    target_topic = workspace.topic("alerts")
    start_copy(stream_df, target_topic, workspace.once, prefix).awaitTermination()
    return target_topic.read().select("record_id", decode_payload().alias("value"))


def corrupt_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return records from both topics that are malformed or lack a plausible timestamp."""
    quarantine = quarantine_table(
        spark, Workspace(spark, "validate").path("quarantine")
    )
    quarantine.append(topics.corrupt_records(both_topics(spark, data_dir)))
    payload_bytes = octet_length("payload").cast("long").alias("payload_bytes")
    return quarantine.read().select(
        "topic", "record_id", "partition_id", "log_offset", "reason", payload_bytes
    )


CORRUPT_RECORDS_SQL = f"""
SELECT topic, record_id, partition_id, log_offset,
       CASE WHEN payload IS NULL THEN 'null_payload' WHEN text = '' THEN 'empty'
            WHEN encode(text) <> payload THEN 'bad_utf8' WHEN NOT json_valid(text) THEN 'not_json'
            WHEN doc IS NULL THEN 'not_object' WHEN stated IS NULL THEN 'no_timestamp'
            WHEN abs(stated::HUGEINT - ms) > 604800000 THEN 'bad_clock' END AS reason,
       octet_length(payload) AS payload_bytes
FROM (SELECT *, {sql.json_integer("timestamp")} AS stated FROM {sql.BOTH_TOPICS}) WHERE reason IS NOT NULL"""


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON fields and value types observed in each topic, to detect schema drift."""
    return topics.detect_schema_drift(both_topics(spark, data_dir))


PAYLOAD_FIELD_DRIFT_SQL = f"""
SELECT topic, field, kind, count(*) AS records, min(ms) AS first_ms, max(ms) AS last_ms,
       (topic, field, kind) IN {topics.DECLARED_FIELDS} AS declared
FROM (SELECT *, CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                     ELSE lower(type) END AS kind
      FROM (SELECT topic, ms, unnest(json_keys(doc)) AS field, unnest(json_type(doc, '$.*')) AS type
            FROM {sql.BOTH_TOPICS}))
GROUP BY topic, field, kind"""


def offset_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset gaps in each topic partition."""
    return topics.offset_holes(both_topics(spark, data_dir))


OFFSET_HOLES_SQL = f"""
SELECT topic, partition_id, lag(log_offset) OVER log + 1 AS first_missing, log_offset - 1 AS last_missing,
       log_offset - first_missing AS missing, lag(ms) OVER log AS before_ms, ms AS after_ms
FROM {sql.BOTH_TOPICS} WINDOW log AS (PARTITION BY topic, partition_id ORDER BY log_offset) QUALIFY missing > 0"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's lag per topic partition."""
    return topics.consumer_lag(
        both_topics(spark, data_dir), load(spark, data_dir, "offset_commits")
    )


CONSUMER_LAG_SQL = f"""
SELECT consumer_group, topic, partition_id, next_offset, max(log_offset) + 1 AS end_offset,
       count(*) FILTER (unread) AS pending, min(ms) FILTER (unread) AS oldest_pending_ms
FROM (SELECT *, coalesce(log_offset >= next_offset, TRUE) AS unread
      FROM {sql.BOTH_TOPICS} JOIN (SELECT DISTINCT consumer_group, topic FROM offset_commits) USING (topic)
      LEFT JOIN (SELECT consumer_group, topic, partition_id,
                        last(next_offset ORDER BY committed_at, next_offset) AS next_offset
                 FROM offset_commits GROUP BY ALL) USING (consumer_group, topic, partition_id))
GROUP BY consumer_group, topic, partition_id, next_offset"""
