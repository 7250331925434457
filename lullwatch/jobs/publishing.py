"""Publish events to a topic."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lullwatch.operators.records import encode_events
from lullwatch.sources.topics import Topic
from lullwatch.streaming.runtime import RunOptions, start_publishing


def publish_events(
    events: DataFrame, target: Topic, options: RunOptions | None = None
) -> StreamingQuery | None:
    """Timestamp and encode ``(sender, event_type, message, created_at)`` rows and publish one record per row.

    Batch input is published immediately. Streaming input requires ``options`` and returns the running query. In
    both cases, a failed write is logged and raised as a ``PublishError``.
    """
    records = encode_events(events)
    if not events.isStreaming:
        target.publish(records)
        return None
    if options is None:
        raise ValueError("publishing a stream needs run options with a checkpoint")
    return start_publishing(records, target, options)
