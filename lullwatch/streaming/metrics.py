"""Streaming metrics for events: error rates, transport delays and per-sender status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, percentile_approx, struct
from pyspark.sql.streaming import StreamingQuery

from lullwatch.analysis.senders import with_service
from lullwatch.functions.alerts import key_or_shared
from lullwatch.functions.clock import SECOND_MS, arrival_ms
from lullwatch.functions.payloads import ERROR, has_type, decode_payload
from lullwatch.operators.records import encode_rows, with_send_time
from lullwatch.session import cached
from lullwatch.sources.keyed import KeyedTable
from lullwatch.sources.topics import Topic, is_tick
from lullwatch.streaming.runtime import (
    Batch,
    RunOptions,
    start,
    start_publishing,
    with_watermark,
)

ERROR_RATE_SCHEMA = "service string, window_start_ms long, records long, errors long, error_share double"
DELAY_SCHEMA = (
    "hour_ms long, records long, over_5s long, p50_ms long, p95_ms long, p99_ms long"
)

_SKETCH_ACCURACY = 2_000


def start_error_rates(
    records: DataFrame,
    senders: DataFrame,
    target: Topic,
    options: RunOptions,
    window: str = "5 minutes",
    slide: str = "1 minute",
) -> StreamingQuery:
    """Publish each service's error rate when a sliding window closes, skipping windows with no errors."""
    records_with_service = with_service(
        options.clocked(records), senders, salt_by="record_id"
    )
    window_counts = (
        with_watermark(records_with_service, arrival_ms(), options.disorder_ms)
        .select("service", "at", "record_id", has_type(ERROR).alias("error"))
        .groupBy("service", F.window("at", window, slide))
        .agg(count("record_id").alias("records"), count_if("error").alias("errors"))
    )
    error_rates = window_counts.filter("errors > 0").selectExpr(
        "service",
        "unix_millis(window.start) AS window_start_ms",
        "records",
        "errors",
        "errors / records AS error_share",
    )
    return start_publishing(encode_rows(error_rates), target, options)


def start_delay_quantiles(
    records: DataFrame, target: Topic, options: RunOptions
) -> StreamingQuery:
    """Publish approximate hourly percentiles of delay (arrival minus send time), using a bounded-size sketch."""
    delay_ms = col("ms") - col("send_ms")
    hourly_stats = (
        with_watermark(
            options.clocked(with_send_time(records)), arrival_ms(), options.disorder_ms
        )
        .groupBy(F.window("at", "1 hour"))
        .agg(
            count(delay_ms).alias("records"),
            count_if(delay_ms > 5 * SECOND_MS).alias("over_5s"),
            percentile_approx(delay_ms, [0.5, 0.95, 0.99], _SKETCH_ACCURACY).alias(
                "delays"
            ),
        )
    )
    quantiles = hourly_stats.filter("records > 0").selectExpr(
        "unix_millis(window.start) AS hour_ms",
        "records",
        "over_5s",
        "delays[0] AS p50_ms",
        "delays[1] AS p95_ms",
        "delays[2] AS p99_ms",
    )
    return start_publishing(encode_rows(quantiles), target, options)


def status_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the sender status table, with one row per key. Upserts write only the changed rows."""
    schema = "key string, records long, first_seen_ms long, last_seen_ms long, last_record_id long, last_value string"
    return KeyedTable(spark, path, schema)


def start_sender_status(
    records: DataFrame, status: KeyedTable, options: RunOptions
) -> StreamingQuery:
    """Upsert each sender's record count and latest record into a status table, regardless of input order.

    Batches contain running totals rather than increments, so writes are idempotent.
    """
    totals = (
        records.filter(~is_tick())
        .groupBy(key_or_shared().alias("key"))
        .agg(
            count("*").alias("records"),
            F.min(arrival_ms()).alias("first_seen_ms"),
            F.max(arrival_ms()).alias("last_seen_ms"),
            F.max(struct("arrived_at", "record_id", "payload")).alias("newest"),
        )
        .withColumns(
            {
                "last_record_id": col("newest.record_id"),
                "last_value": decode_payload("newest.payload"),
            }
        )
        .drop("newest")
    )

    def upsert_batch(batch: Batch) -> None:
        with cached(batch.rows) as updates:
            status.upsert(updates, batch.name)

    return start(totals, upsert_batch, options, output_mode="update")
