"""Streaming filters for deduplication, throttling and late records. Payloads are forwarded unchanged."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from lullwatch.functions.alerts import key_or_shared
from lullwatch.functions.clock import MAX_OUT_OF_ORDER_MS, MINUTE_MS, floor_to
from lullwatch.functions.payloads import ALERT_STRING_FIELDS, get_string_field
from lullwatch.operators.measures import max_measure, min_measure, sum_measure
from lullwatch.operators.records import with_parsed_json, with_send_time
from lullwatch.operators.runs import run_window
from lullwatch.operators.scans import with_fixed_slices, aggregate_preceding
from lullwatch.operators.spacing import aggregate_by_cooldown
from lullwatch.sources.topics import Topic
from lullwatch.streaming.detectors import sender_clock_ms
from lullwatch.streaming.ordered import StateSpec, Step, start_ordered_stream
from lullwatch.streaming.runtime import RunOptions

_RETENTION_PERIODS_PER_BLOCK = 30


def start_dedup(
    records: DataFrame, target: Topic, options: RunOptions, memory_ms: int = MINUTE_MS
) -> StreamingQuery:
    """Drop each record with the same sender and payload as one that arrived at most ``memory_ms`` earlier.

    Dropped duplicates also extend the window, so only the first record in each run of duplicates is kept. The
    state holds the runs that a later duplicate could still extend. Time is split into blocks that are deduplicated
    independently, each overlapping the end of the previous one, so even an unbounded run is processed in parallel.
    """
    block_width_ms = _RETENTION_PERIODS_PER_BLOCK * max(memory_ms, 1)
    start_block = floor_to("ms", block_width_ms)
    end_block = floor_to(col("ms") + memory_ms, block_width_ms)
    # Overlap rows and state rows have a null arrival time and ID. Nulls sort first, so they remain first in their run.
    id_columns = (
        when(col("block") == start_block, col(name)).alias(name)
        for name in ("arrived_at", "record_id")
    )
    first_record = F.min(struct(*id_columns)).alias("original")

    def process_step(step: Step) -> DataFrame:
        runs = step.cache(
            step.records.unionByName(step.state, allowMissingColumns=True)
            .withColumn(
                "block", explode(sequence(start_block, end_block, lit(block_width_ms)))
            )
            .groupBy("block", "sender", "payload", run_window("ms", lit(memory_ms)))
            .agg(first_record, F.max("ms").alias("ms"))
            .select("original.*", "sender", "payload", "ms")
        )
        target.publish(runs.filter("record_id IS NOT NULL").drop("ms"), step.name)
        return runs.select("sender", "payload", "ms").filter(
            col("ms") > step.horizon_ms - memory_ms
        )

    columns = ["record_id", "arrived_at", "sender", "payload"]
    return start_ordered_stream(
        records,
        columns,
        process_step,
        StateSpec("sender string, payload binary, ms long"),
        options,
    )


def start_throttle(
    alerts: DataFrame, target: Topic, options: RunOptions, pause_ms: int = 5 * MINUTE_MS
) -> StreamingQuery:
    """Emit an alert only if ``pause_ms`` has elapsed since the last alert emitted for its key.

    Each emitted alert has the headers ``key`` and ``suppressed_before``. The state holds each key's last emitted
    alert time and the record count from then on, and is included as the key's first row in its next step.
    """

    def process_step(step: Step) -> DataFrame:
        # A state row has a null arrival time and ID. Nulls sort first, so it remains first in its cooldown period.
        combined_df = step.records.withColumn("records", lit(1)).unionByName(
            step.state, allowMissingColumns=True
        )
        first_alert = min_measure(struct("arrived_at", "record_id", "payload"))
        key_window = Window.partitionBy("key").orderBy("ms")
        cooldowns = step.cache(
            aggregate_by_cooldown(
                combined_df, pause_ms, records=sum_measure("records"), head=first_alert
            ).withColumns(
                {
                    "suppressed_before": lag("records", 1, 1).over(key_window) - 1,
                    "next_ms": lead("ms").over(key_window),
                }
            )
        )
        target.publish(
            cooldowns.select("head.*", "key", "suppressed_before").filter(
                "record_id IS NOT NULL"
            ),
            step.name,
        )
        return cooldowns.filter("next_ms IS NULL").select("key", "ms", "records")

    columns = [
        "record_id",
        "arrived_at",
        "payload",
        key_or_shared(get_string_field(col("document"), "key")).alias("key"),
    ]
    parsed_alerts = with_parsed_json(alerts, ALERT_STRING_FIELDS)
    return start_ordered_stream(
        parsed_alerts,
        columns,
        process_step,
        StateSpec("key string, ms long, records long", by_key=True),
        options,
    )


def start_late_record_filter(
    records: DataFrame,
    on_time_topic: Topic,
    late_topic: Topic,
    options: RunOptions,
    delay_ms: int = MAX_OUT_OF_ORDER_MS,
) -> StreamingQuery:
    """Split a stream into on-time and late records using a send-time watermark.

    A record is late if its send time is more than ``delay_ms`` behind that of any record that arrived in an earlier
    millisecond. Unlike Spark's built-in watermark, this does not depend on batch boundaries. Send times more than
    ``delay_ms`` ahead of arrival do not advance the watermark, so one sender's clock skew cannot make all others late.
    Records keep their ``send_ms`` as a header. The state holds the maximum trusted send time so far.
    """

    def process_step(step: Step) -> DataFrame:
        trusted_send_ms = expr(
            f"IF(clock_ms <= ms + {delay_ms}, clock_ms, NULL) AS clock_ms"
        )
        send_times = step.records.select("ms", trusted_send_ms).union(step.state)
        max_send_times = send_times.groupBy("ms").agg(
            F.max("clock_ms").alias("clock_ms")
        )
        sliced_df = with_fixed_slices(max_send_times, width=10 * MINUTE_MS)
        watermarks = aggregate_preceding(
            sliced_df, [], ["ms"], watermark_ms=max_measure(col("clock_ms") - delay_ms)
        )
        watermarked_df = step.cache(
            step.records.join(watermarks.select("ms", "watermark_ms"), "ms")
        )
        is_late = expr("(clock_ms < watermark_ms) IS TRUE")
        on_time_topic.publish(
            watermarked_df.filter(~is_late).select(*record_columns), step.name
        )
        late_topic.publish(
            watermarked_df.filter(is_late).select(*record_columns, "watermark_ms"),
            step.name,
        )
        return send_times.agg(
            F.max("ms").alias("ms"), F.max("clock_ms").alias("clock_ms")
        ).dropna()

    timestamped_df = with_send_time(records)
    record_columns = [
        name
        for name in ("record_id", "arrived_at", "sender", "payload", "send_ms")
        if name in timestamped_df.columns
    ]
    columns = [*record_columns, sender_clock_ms().alias("clock_ms")]
    return start_ordered_stream(
        timestamped_df,
        columns,
        process_step,
        StateSpec("ms long, clock_ms long"),
        options,
    )
