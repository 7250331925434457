"""Streaming job lifecycle helpers. A job takes a stream, returns the running query, and resumes from a checkpoint."""

import time
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import timestamp_millis
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from lullwatch.functions.clock import MAX_OUT_OF_ORDER_MS
from lullwatch.jobs.consumers import StreamConsumer
from lullwatch.session import is_local, overridden
from lullwatch.sources.topics import POSITION, Topic, with_wall_clock

_POLL_INTERVAL_S = 0.02

ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class RunOptions:
    """A streaming job's checkpoint location, trigger and out-of-order tolerance.

    A job triggers a batch every ``interval_ms``, or as soon as it can. With ``once``, it processes the available data
    and stops. Stream time normally comes from the records, so it stalls when the source is idle; with ``live``, the
    wall clock advances it as well. Detectors and other ordered jobs ignore the wall clock while they read a backlog;
    jobs that use Spark's built-in watermark cannot. With a ``reader``, the detectors, loaders and the forwarder
    commit their offsets.
    """

    checkpoint: str
    interval_ms: int = 0
    once: bool = False
    disorder_ms: int = MAX_OUT_OF_ORDER_MS
    live: bool = False
    reader: StreamConsumer | None = None

    @property
    def position_columns(self) -> tuple[str, ...]:
        """The columns that :meth:`save_position` needs."""
        return POSITION if self.reader else ()

    def save_position(self, processed: DataFrame) -> None:
        """Commit the offsets of a processed batch, if the job has a reader."""
        if self.reader:
            self.reader.save_position(processed)

    def clocked(self, stream: DataFrame, time_column: str = "arrived_at") -> DataFrame:
        """Add wall-clock ticks to the stream if the job is live."""
        return with_wall_clock(stream, time_column) if self.live else stream

    def nested(self, name: str) -> "RunOptions":
        """Return a copy that checkpoints to a subdirectory, for jobs that share a checkpoint root."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


class Batch(NamedTuple):
    """One micro-batch. Its ``name`` is unique across jobs and stable across replays.

    ``may_repeat`` is true only for the first batch after a start, which an earlier run may have partially processed.
    """

    rows: DataFrame
    number: int
    name: str
    may_repeat: bool


def start(
    stream: DataFrame,
    process_batch: Callable[[Batch], None],
    options: RunOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` for each micro-batch."""
    is_first = True

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal is_first
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(
            Batch(batch_df, batch_id, f"{query_id}-{batch_id:010d}", is_first)
        )
        is_first = False

    trigger = (
        {"availableNow": True}
        if options.once
        else {"processingTime": f"{options.interval_ms} milliseconds"}
    )
    writer = (
        stream.writeStream.foreachBatch(on_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with overridden(stream.sparkSession, _stream_settings(stream.sparkSession)):
        return writer.option("checkpointLocation", options.checkpoint).start()


def start_publishing(
    records: DataFrame, target: Topic, options: RunOptions
) -> StreamingQuery:
    """Publish a stream of records."""
    return start(records, lambda batch: target.publish(batch.rows, batch.name), options)


def await_batch(
    query: StreamingQuery, predicate: Callable[[StreamingQueryProgress], bool]
) -> StreamingQueryProgress:
    """Wait until the query's latest progress satisfies ``predicate``. Raises if the query terminates first."""
    while query.isActive:
        if (progress := query.lastProgress) and predicate(progress):
            return progress
        time.sleep(_POLL_INTERVAL_S)
    raise query.exception() or RuntimeError("the job was stopped")


def await_any_termination(queries: Collection[StreamingQuery]) -> None:
    """Wait until any query terminates, and raise its exception if it failed. An interrupt leaves them running."""
    while all(query.isActive for query in queries):
        time.sleep(10 * _POLL_INTERVAL_S)
    for query in queries:
        if error := query.exception():
            raise error


def stop_gracefully(query: StreamingQuery, timeout_s: float = 60) -> None:
    """Let the in-flight batch finish before stopping the query, so a restart need not repeat its calls and writes."""

    def get_last_batch_id() -> int:
        return progress.batchId if (progress := query.lastProgress) else -1

    initial_id = get_last_batch_id()
    deadline = time.monotonic() + timeout_s
    while (
        query.isActive
        and query.status["isDataAvailable"]
        and get_last_batch_id() == initial_id
        and time.monotonic() < deadline
    ):
        time.sleep(_POLL_INTERVAL_S)
    query.stop()


def with_watermark(
    stream: DataFrame, event_time_ms: Column, delay_ms: int
) -> DataFrame:
    """Add the event time as ``ms`` and as the timestamp ``at``, with a watermark delay of ``delay_ms``."""
    timestamped = stream.withColumn("ms", event_time_ms).withColumn(
        "at", timestamp_millis("ms")
    )
    return timestamped.withWatermark("at", f"{delay_ms} milliseconds")


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the default streaming settings that are not already set on the session."""
    defaults = {
        # Merge each key's records into sessions before the shuffle, so a hot key sends few rows to the state store.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        # Let a batch of a few megabytes use all cores.
        "spark.sql.files.openCostInBytes": "512k",
        # State partitions are never coalesced, so use the cluster's default parallelism instead of 200.
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        # Use RocksDB on a cluster, where state may outgrow the executor heaps.
        **({} if is_local(spark) else ROCKSDB_STATE_CONF),
    }
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
