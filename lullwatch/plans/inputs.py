"""Shared query helpers: dataset loaders that use the library's column names, and a workspace for job output."""

from pyspark.sql import DataFrame, SparkSession

from lullwatch.analysis.silences import SilenceRule
from lullwatch.analysis.topics import union_topics
from lullwatch.session import scratch_folder
from lullwatch.sources.datasets import load
from lullwatch.sources.topics import FolderTopic
from lullwatch.streaming.runtime import RunOptions

# Snapshot time of the stored tables: 2025-03-03 06:00 UTC.
STORE_AS_OF_MS = 1_740_981_600_000

# Only sent to dry-run endpoints.
DUMMY_ROUTING_KEY = "test-key"


class Workspace:
    """A new scratch directory for the topics, tables and checkpoints of one run."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self.root = scratch_folder(spark, label)
        self.options = RunOptions(self.path("checkpoint"))
        self.once = RunOptions(self.path("checkpoint"), once=True)

    def path(self, name: str) -> str:
        """Return a path under the workspace root."""
        return f"{self.root}/{name}"

    def topic(self, name: str) -> FolderTopic:
        """Return a topic stored in the workspace."""
        return FolderTopic(self._spark, self.path(f"topics/{name}"))


def stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored events as ``(sender, type, message, timestamp)``."""
    return load(spark, data_dir, "event_store").toDF(
        "sender", "type", "message", "timestamp"
    )


def stored_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored alerts as ``(key, alert, timestamp)``."""
    return load(spark, data_dir, "alert_store").toDF("key", "alert", "timestamp")


def event_columns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Select ``record_id``, ``arrived_at`` and the given columns from the events topic, as input for a replay."""
    return load(spark, data_dir, "event_topic").select(
        "record_id", "arrived_at", *columns
    )


def records_and_senders(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the events topic and the senders table."""
    return load(spark, data_dir, "event_topic"), load(spark, data_dir, "senders")


def both_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the events topic and the alerts topic."""
    return union_topics(
        events=load(spark, data_dir, "event_topic"),
        alerts=load(spark, data_dir, "alert_topic"),
    )


def sender_rule(spark: SparkSession, data_dir: str) -> SilenceRule:
    """Build a per-sender silence rule using the thresholds in the senders table."""
    return SilenceRule(key="sender", senders=load(spark, data_dir, "senders"))
