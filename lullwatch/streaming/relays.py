"""Streaming jobs that forward every record to another topic or to the incident webhook."""

import logging
from collections.abc import Callable, Iterator
from contextlib import nullcontext

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit
from pyspark.sql.streaming import StreamingQuery

from lullwatch.functions.delivery import build_incident_summary
from lullwatch.functions.payloads import decode_payload
from lullwatch.session import cached
from lullwatch.sources.tables import Table, filter_new_records
from lullwatch.sources.topics import POSITION, QUOTA, Topic, is_tick
from lullwatch.sources.webhook import Webhook
from lullwatch.streaming.failures import log_failed_posts
from lullwatch.streaming.runtime import Batch, RunOptions, start

logger = logging.getLogger(__name__)

# Prefixes added to a record's text in tap output and in tagged alerts.
INCOMING_LABEL = "DEBUG-INCOMING> "
RECEIVED_LABEL = "Received alert: "
ALERT_PREFIX = "ALERT:"

# Callback invoked on the executors with one line per record. Pass ``print`` to write to the executor logs.
Tap = Callable[[str], None]


def labelled_line(label: str) -> Column:
    """Return a ``line`` column containing the record's text prefixed with ``label``."""
    return concat(lit(label), build_incident_summary()).alias("line")


def tap_records(records: DataFrame, label: str, tap: Tap | None) -> None:
    """Call ``tap``, if provided, with a labelled line for each record."""

    def emit_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for line in batch["line"].to_pylist():
                tap(line)
            yield batch.slice(0, 0)

    if tap is not None:
        records.select(labelled_line(label)).mapInArrow(
            emit_lines, "line string"
        ).count()


def start_copy(
    records: DataFrame,
    target: Topic,
    options: RunOptions,
    prefix: str = "",
    tap: Tap | None = None,
) -> StreamingQuery:
    """Prepend ``prefix`` to each record's text and publish it to another topic. A null payload stays null."""

    def copy_batch(batch: Batch) -> None:
        with cached(batch.rows) if tap else nullcontext(batch.rows) as batch_df:
            tap_records(batch_df, INCOMING_LABEL, tap)
            prefixed = batch_df.withColumn(
                "payload", concat(lit(prefix), decode_payload()).cast("binary")
            )
            target.publish(prefixed.drop(*POSITION, "arrived_at"), batch.name)

    return start(records.filter(~is_tick()).drop(QUOTA), copy_batch, options)


def start_forwarder(
    alerts: DataFrame,
    webhook: Webhook,
    outcomes: Table,
    options: RunOptions,
    tap: Tap | None = None,
    log: Table | None = None,
) -> StreamingQuery:
    """Post every alert to the webhook and record the outcome. A failed post is logged and does not stop the query.

    After a restart, alerts whose outcome is recorded are not posted again.
    """
    if not webhook.routing_key:
        logger.error("There is no routing key, so nobody is being paged")

    def forward_batch(batch: Batch) -> None:
        with cached(batch.rows) as batch_df:
            pending = (
                filter_new_records(outcomes.read(), batch_df)
                if batch.may_repeat and outcomes.partitions()
                else batch_df
            )
            tap_records(pending, RECEIVED_LABEL, tap)
            with cached(webhook.post(pending)) as calls:
                outcomes.append(calls)
                log_failed_posts(log, calls)
            options.save_position(batch_df)

    return start(
        alerts.filter(~is_tick()).drop("headers", QUOTA), forward_batch, options
    )
