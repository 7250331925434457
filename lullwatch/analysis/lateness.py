"""Analysis of late and out-of-order records and their effect on watermarks and alerts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, struct

from lullwatch.analysis.senders import get_sender_arrivals, with_settings
from lullwatch.analysis.topics import OFFSETS_PER_BUCKET
from lullwatch.functions.clock import MAX_OUT_OF_ORDER_MS, arrival_ms, utc_date
from lullwatch.operators.measures import max_measure, sum_measure
from lullwatch.operators.records import with_event_time, with_send_time
from lullwatch.operators.runs import find_runs
from lullwatch.operators.scans import (
    with_balanced_slices,
    with_fixed_slices,
    aggregate_preceding,
)
from lullwatch.session import checkpointed

CANDIDATE_DELAYS_MS = (0, 1_000, 5_000, 60_000, 600_000, 3_600_000)


def add_partition_watermarks(
    records: DataFrame, delay_ms: int = MAX_OUT_OF_ORDER_MS, time_field: str = "ts"
) -> DataFrame:
    """Add each record's watermark: the maximum event time at earlier offsets in its partition, minus the delay."""
    event_times = with_event_time(records, time_field).select(
        "record_id", "partition_id", "log_offset", "event_ms"
    )
    sliced = with_fixed_slices(event_times, "log_offset", OFFSETS_PER_BUCKET)
    watermarked = aggregate_preceding(
        sliced,
        ["partition_id"],
        ["log_offset"],
        watermark_ms=max_measure(col("event_ms") - delay_ms),
    )
    return watermarked.select("record_id", "partition_id", "event_ms", "watermark_ms")


def find_late_records(
    records: DataFrame, delay_ms: int = MAX_OUT_OF_ORDER_MS, time_field: str = "ts"
) -> DataFrame:
    """Return records whose event time was behind their partition's watermark, along with their lateness."""
    watermarked = add_partition_watermarks(records, delay_ms, time_field)
    return watermarked.withColumn("late_by_ms", expr("watermark_ms - event_ms")).filter(
        "late_by_ms > 0"
    )


def watermark_sweep(
    records: DataFrame, delays_ms: Sequence[int] = CANDIDATE_DELAYS_MS
) -> DataFrame:
    """Count the records that a global send-time watermark would mark as late, per day and candidate delay."""
    order_cols = ["arrived_at", "record_id"]
    parsed = checkpointed(
        with_send_time(records)
        .filter("send_ms IS NOT NULL")
        .select(*order_cols, "send_ms")
    )
    late_counts = (
        expr(f"struct({ms}L AS delay_ms, count_if(send_ms < newest_ms - {ms}) AS late)")
        for ms in delays_ms
    )
    return (
        aggregate_preceding(
            with_balanced_slices(parsed, [], order_cols, arrival_ms()),
            [],
            order_cols,
            newest_ms=max_measure("send_ms"),
        )
        .groupBy(utc_date(arrival_ms()).alias("day"))
        .agg(count("*").alias("records"), array(*late_counts).alias("results"))
        .select("day", "records", inline("results"))
        .selectExpr(
            "day", "delay_ms", "records", "late", "late / records AS late_share"
        )
    )


def transport_false_alarms(records: DataFrame, senders: DataFrame) -> DataFrame:
    """Run silence detection on both arrival time and send time, and count mismatched alerts per sender.

    An alert raised only on arrival time is a false alarm caused by delay; one raised only on send time was masked.
    """
    arrivals = get_sender_arrivals(
        with_send_time(records), "record_id", "send_ms"
    ).filter("send_ms IS NOT NULL")
    unpivoted_times = with_settings(arrivals, senders).selectExpr(
        "sender",
        "threshold_ms",
        "record_id",
        "stack(2, TRUE, ms, FALSE, send_ms) AS (by_arrival, ms)",
    )
    runs = find_runs(
        unpivoted_times,
        ["sender", "by_arrival"],
        "threshold_ms",
        last=max_measure(struct("ms", "record_id")),
        records=sum_measure(col("by_arrival").cast("long")),
    )
    alert_flags = runs.groupBy("sender", "last.record_id").agg(
        F.sum("records").alias("records"),
        expr("bool_or(by_arrival) AS on_arrival"),
        expr("bool_or(NOT by_arrival) AS on_send"),
    )
    return alert_flags.groupBy("sender").agg(
        F.sum("records").alias("records"),
        expr("count_if(on_arrival) AS arrival_alerts"),
        expr("count_if(on_send) AS send_alerts"),
        expr("count_if(NOT on_send) AS false_alarms"),
        expr("count_if(NOT on_arrival) AS hidden"),
    )
