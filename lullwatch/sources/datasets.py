"""Loaders for recorded datasets, each stored as a ``<name>.parquet`` file or directory under a data directory."""

from pyspark.sql import DataFrame, SparkSession

# Config key and default for the maximum bytes per micro-batch when streaming a recorded dataset.
BATCH_BYTES = "spark.lullwatch.batchBytes"
_DEFAULT_BATCH_BYTES = 256 << 30

_POSITION = "record_id long, partition_id long, log_offset long, arrived_at timestamp"

# Explicit schemas avoid a schema inference job per read and make timezone-naive timestamps load as UTC.
SCHEMAS = {
    "event_topic": f"{_POSITION}, sender string, payload binary",
    "alert_topic": f"{_POSITION}, payload binary",
    "event_store": "sender string, event_type string, message string, timestamp_ms long",
    "alert_store": "alert_key string, alert string, timestamp_ms long",
    "event_outbox": "sender string, event_type string, message string, created_at timestamp",
    "senders": "sender string, service string, interval_ms long, threshold_ms long",
    "webhook_calls": (
        "record_id long, attempt int, called_at timestamp, has_routing_key boolean, "
        "http_status int, error_text string, latency_ms long"
    ),
    "offset_commits": (
        "consumer_group string, topic string, partition_id long, next_offset long, committed_at timestamp"
    ),
    "maintenance_windows": "window_id long, sender string, service string, start_ms long, end_ms long, reason string",
    "incident_actions": "record_id long, action string, acted_at timestamp, logged_at timestamp, responder string",
    "events": "event_id long, ts timestamp, user_id long, event_type string, value double, props string",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def batch_bytes(spark: SparkSession) -> int:
    """Return the session's configured micro-batch size in bytes."""
    return int(spark.conf.get(BATCH_BYTES, str(_DEFAULT_BATCH_BYTES)))


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset as a streaming DataFrame, with no ordering guarantee."""
    # The file stream source requires a directory or glob; the braces form a glob that also matches a single file.
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes(spark)
    )
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
