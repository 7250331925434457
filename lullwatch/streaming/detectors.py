"""Streaming silence detection with three time semantics.

* *Wall clock* (processing time): needs no record timestamps and alerts even when all input stops.
* *Arrival time* (ingestion time): exact for any threshold.
* *Send time* (event time): uses sender timestamps, so delays within the watermark raise no alert.

The last two advance time from their input; run them ``live`` to alert when there is none. Time does not run ahead
while a backlog is being read, and all three detectors stay parallel even if the whole stream has a single key.

Each publishes ``{key, alert, timestamp}`` as JSON, with the run's ``first_ms`` and ``last_ms`` as headers.
"""

import time
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from lullwatch.analysis.silences import (
    RUN_SCHEMA,
    SilenceRule,
    runs_to_alerts,
    detect_runs,
)
from lullwatch.functions.clock import EARLIEST_MS, arrival_ms
from lullwatch.operators.records import encode_alerts, with_send_time
from lullwatch.operators.runs import PreviousRuns
from lullwatch.session import cached
from lullwatch.sources.keyed import KeyedTable
from lullwatch.sources.topics import (
    QUOTA,
    Topic,
    has_backlog,
    is_tick,
    with_quota,
    with_wall_clock,
)
from lullwatch.streaming.ordered import Clock, StateSpec, Step, start_ordered_stream
from lullwatch.streaming.runtime import Batch, RunOptions, await_batch, start

Detector = Callable[[DataFrame, Topic, SilenceRule, RunOptions], StreamingQuery]

_OPEN_RUNS_STATE = StateSpec(RUN_SCHEMA, due="deadline_ms")


def sender_clock_ms() -> Column:
    """Return the send time added by ``with_send_time``, falling back to the arrival time."""
    return coalesce("send_ms", arrival_ms())


def start_detector(
    records: DataFrame, target: Topic, rule: SilenceRule, options: RunOptions
) -> StreamingQuery:
    """Start the wall-clock detector, or the arrival detector for a ``once`` job, which cannot wait for timeouts."""
    detector = start_arrival_detector if options.once else start_wall_clock_detector
    return detector(records, target, rule, options)


def start_arrival_detector(
    records: DataFrame, target: Topic, rule: SilenceRule, options: RunOptions
) -> StreamingQuery:
    """Alert on silences between the records' arrival times at the topic. Late records are included."""

    def process_step(step: Step) -> DataFrame:
        return _emit_alerts_and_update_state(step, rule, target)

    return start_ordered_stream(
        records, [rule.key_column()], process_step, _OPEN_RUNS_STATE, options
    )


def start_send_time_detector(
    records: DataFrame,
    target: Topic,
    rule: SilenceRule,
    options: RunOptions,
    max_lead_ms: int | None = None,
) -> StreamingQuery:
    """Alert on silences between send times, once the watermark reaches the alert's timestamp.

    If ``max_lead_ms`` is set, send times further ahead of arrival do not advance the watermark. Late record counts
    are logged, and a run of late records is dropped if its alert would be behind the watermark. To keep them, run
    :func:`lullwatch.streaming.filters.start_late_record_filter` upstream.
    """

    def process_step(step: Step) -> DataFrame:
        return _emit_alerts_and_update_state(step, rule, target, after_ms=step.since_ms)

    is_trusted = (
        lit(True)
        if max_lead_ms is None
        else sender_clock_ms() <= arrival_ms() + max_lead_ms
    )
    clock = Clock(sender_clock_ms(), is_trusted)
    return start_ordered_stream(
        with_send_time(records),
        [rule.key_column()],
        process_step,
        _OPEN_RUNS_STATE,
        options,
        clock=clock,
    )


def start_wall_clock_detector(
    records: DataFrame, target: Topic, rule: SilenceRule, options: RunOptions
) -> StreamingQuery:
    """Alert when no record for a key has been processed within its threshold, even if no more input arrives.

    A key alerts only in a batch with no remaining backlog and no records for that key, so neither a backlog nor a
    slow batch causes false positives. Silences shorter than the batch interval are not detected.
    """
    state_table = KeyedTable(
        records.sparkSession, f"{options.checkpoint}/keys", RUN_SCHEMA
    )
    deadline, last_checked_ms = col("deadline_ms"), EARLIEST_MS

    def process_batch(batch: Batch) -> None:
        nonlocal last_checked_ms
        with cached(batch.rows) as batch_df:
            record_count, is_backlogged, now_ms = batch_df.agg(
                count_if(isnull("tick_ms")), has_backlog(), F.max("tick_ms")
            ).first()
            now_ms = (
                last_checked_ms
                if is_backlogged or now_ms is None
                else max(now_ms, last_checked_ms)
            )
            candidate_keys = (
                state_table.written(batch.name)
                .filter(deadline.between(last_checked_ms + 1, now_ms))
                .select("key")
            )
            if record_count or not candidate_keys.isEmpty():
                new_runs = _processing_time_runs(
                    batch_df.filter("tick_ms IS NULL"), rule
                )
                previous_runs = state_table.read(
                    new_runs.select("key").union(candidate_keys), batch.name
                ).filter(deadline.isNotNull())
                with cached(
                    _merge_runs_by_key(new_runs.unionByName(previous_runs))
                ) as runs:
                    expired_runs = runs.filter(deadline <= now_ms)
                    target.publish(_alert_records(expired_runs), batch.name)
                    open_runs = runs.filter(deadline > now_ms)
                    state_table.upsert(
                        open_runs.unionByName(
                            expired_runs.select("key"), allowMissingColumns=True
                        ),
                        batch.name,
                    )
            if record_count:
                options.save_position(batch_df)
            last_checked_ms = now_ms

    tick_ms = when(is_tick(), arrival_ms()).alias("tick_ms")
    records_with_ticks = with_quota(with_wall_clock(records))
    return start(
        records_with_ticks.select(
            rule.key_column(), tick_ms, QUOTA, *options.position_columns
        ),
        process_batch,
        options,
    )


def await_silence(query: StreamingQuery, threshold_ms: int) -> None:
    """Wait until a wall-clock detector has consumed all input and every key with this threshold or less has alerted."""
    deadline = datetime.fromisoformat(await_input(query).timestamp) + timedelta(
        milliseconds=threshold_ms
    )
    await_batch(
        query, lambda progress: datetime.fromisoformat(progress.timestamp) >= deadline
    )


def await_input(query: StreamingQuery) -> StreamingQueryProgress:
    """Wait until a job with wall-clock ticks, which is never idle, completes a batch with no input records."""
    # Skip the in-flight batch, whose offsets predate this call. The same applies to the batch replayed after a restart.
    last_progress = query.lastProgress
    stale_batch_id = (
        last_progress.batchId + 1
        if last_progress
        else await_batch(query, lambda progress: True).batchId
    )
    return await_batch(
        query,
        lambda progress: progress.batchId > stale_batch_id
        and not progress.sources[0].numInputRows,
    )


def _emit_alerts_and_update_state(
    step: Step, rule: SilenceRule, target: Topic, after_ms: int = EARLIEST_MS
) -> DataFrame:
    runs = step.cache(
        detect_runs(step.records, rule, PreviousRuns(step.state, step.since_ms))
    )
    target.publish(
        _alert_records(
            runs.filter(col("deadline_ms").between(after_ms + 1, step.horizon_ms))
        ),
        step.name,
    )
    return runs.filter(col("deadline_ms") > step.horizon_ms)


def _processing_time_runs(records: DataFrame, rule: SilenceRule) -> DataFrame:
    now_ms = lit(time.time_ns() // 1_000_000)
    counts = rule.with_threshold(
        records.groupBy("key").agg(count("*").alias("records")), salt_by=None
    )
    time_columns = {
        "first_ms": now_ms,
        "last_ms": now_ms,
        "deadline_ms": now_ms + col("threshold_ms"),
    }
    return counts.withColumns(time_columns).drop("threshold_ms")


def _merge_runs_by_key(runs: DataFrame) -> DataFrame:
    aggregations = {
        "first_ms": F.min,
        "last_ms": F.max,
        "records": F.sum,
        "deadline_ms": F.max,
    }
    return runs.groupBy("key").agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
    )


def _alert_records(runs: DataFrame) -> DataFrame:
    return encode_alerts(runs_to_alerts(runs, "first_ms", "last_ms"))
