"""End-to-end monitor runs on replayed topics: normal operation, injected faults and total loss of input."""

import json
import math
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, unix_millis, when

from lullwatch.analysis.silences import SilenceRule
from lullwatch.analysis.topics import ALERTS, EVENTS, consumer_lag
from lullwatch.functions.alerts import parse_alert_count
from lullwatch.functions.clock import SECOND_MS, arrival_ms, date_to_epoch_ms
from lullwatch.functions.delivery import SENT
from lullwatch.operators.records import decode_alerts
from lullwatch.operators.sizing import join_dimension
from lullwatch.plans import sql_parts as sql
from lullwatch.plans.detectors import SILENCE_DETECTOR_JOB_SQL
from lullwatch.plans.inputs import DUMMY_ROUTING_KEY, Workspace, both_topics
from lullwatch.session import checkpointed
from lullwatch.sources.datasets import load
from lullwatch.sources.drills import FaultInjectingTopic
from lullwatch.sources.replay import Replay, compute_batch_boundaries
from lullwatch.sources.tables import Warehouse
from lullwatch.sources.topics import RECORDS_PER_FILE, FolderTopic
from lullwatch.sources.webhook import Request, Webhook, dry_run_endpoint
from lullwatch.streaming.detectors import (
    await_input,
    await_silence,
    start_arrival_detector,
)
from lullwatch.streaming.failures import FAILED_FLOW, FAILED_POST
from lullwatch.streaming.monitor import FLOWS, Monitor

SECOND_WEEK_MS = date_to_epoch_ms(date(2025, 3, 10))

_ACCEPTING = Webhook(dry_run_endpoint, DUMMY_ROUTING_KEY, attempts=3)

# Cap failures: unlike a deployed monitor, a query must terminate even if a fault persists.
_dry_run_monitor = partial(Monitor, max_failures=4)


def monitor_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full monitor against an unreliable dry-run endpoint; return each stored alert with its outcome."""
    tables, _ = _run_monitor_replay(spark, data_dir, failing_streams=0)
    stored_event_count = lit(tables.events.read().count()).cast("long")
    return (
        tables.alerts.read()
        .join(tables.outcomes.read(), "record_id", "left")
        .select(
            "key",
            "alert",
            "timestamp",
            "outcome",
            stored_event_count.alias("stored_events"),
        )
    )


MONITOR_END_TO_END_SQL = f"""
SELECT *, CASE WHEN timestamp % 10 = 0 THEN 'http_error' ELSE 'sent' END AS outcome,
       (SELECT count(*) FROM {sql.PARSED_EVENTS}) AS stored_events
FROM ({SILENCE_DETECTOR_JOB_SQL})"""


def monitor_fault_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject one read failure into each monitor flow, and return record and failure counts per flow."""
    tables, alerts = _run_monitor_replay(spark, data_dir, failing_streams=2)
    metric_dfs = [
        decode_alerts(alerts.read()).select(
            lit("detector"), parse_alert_count(), lit(1), lit(0), lit(0)
        ),
        tables.events.read().selectExpr("'event_loader'", "1", "1", "0", "0"),
        tables.rejected_events.read().selectExpr("'event_loader'", "1", "0", "1", "0"),
        tables.alerts.read().selectExpr("'alert_loader'", "1", "1", "0", "0"),
        tables.rejected_alerts.read().selectExpr("'alert_loader'", "1", "0", "1", "0"),
        tables.outcomes.read().selectExpr(
            "'forwarder'", "1", f"int(outcome = '{SENT}')", "0", "0"
        ),
        tables.failures.read().selectExpr(
            "flow",
            "0",
            "0",
            f"int(kind = '{FAILED_POST}')",
            f"int(kind = '{FAILED_FLOW}')",
        ),
    ]
    metric_cols = ["records", "done", "rejected", "read_errors"]
    by_flow = reduce(
        DataFrame.union, (df.toDF("flow", *metric_cols) for df in metric_dfs)
    ).groupBy("flow")
    return by_flow.agg(*(F.sum(name).cast("long").alias(name) for name in metric_cols))


MONITOR_FAULT_RECOVERY_SQL = f"""
WITH raised AS (
    SELECT count(*) AS alerts, count(*) FILTER (timestamp % 10 = 0) AS refused FROM ({SILENCE_DETECTOR_JOB_SQL})),
heard AS (SELECT count(*) AS events, count(doc) AS objects FROM {sql.RECORDS})
SELECT * FROM (
    SELECT unnest(['detector', 'event_loader', 'alert_loader', 'forwarder']) AS flow,
           unnest([events, events, alerts, alerts]) AS records,
           unnest([alerts, objects, alerts, alerts - refused]) AS done,
           unnest([0, events - objects, 0, refused]) AS rejected, 1::BIGINT AS read_errors
    FROM raised, heard)
WHERE records > 0"""


def monitor_reader_positions(
    spark: SparkSession, data_dir: str, pause_ms: int = SECOND_WEEK_MS
) -> DataFrame:
    """Run the monitor's flows up to ``pause_ms`` and then to the end, and report consumer lag after each phase."""
    workspace = Workspace(spark, "positions")
    tables = Warehouse(spark, workspace.root)
    topics = {name: workspace.topic(name) for name in (EVENTS, ALERTS)}
    detector_sink = workspace.topic("raised")
    monitor = Monitor(
        *topics.values(),
        tables,
        _ACCEPTING,
        SilenceRule(),
        workspace.once,
        raised=detector_sink,
    )
    recorded = {
        EVENTS: load(spark, data_dir, "event_topic"),
        ALERTS: load(spark, data_dir, "alert_topic"),
    }
    consumer_groups = spark.sql(f"VALUES {', '.join(map(repr, FLOWS.items()))}").toDF(
        "consumer_group", "topic"
    )

    def snapshot_lag(phase: int) -> DataFrame:
        lag = consumer_lag(
            both_topics(spark, data_dir), tables.commits.read(), consumer_groups
        )
        # Checkpoint now: within one plan, Spark would treat commit log reads made at different times as identical.
        return checkpointed(lag.withColumn("phase", lit(phase)))

    lag_snapshots = [snapshot_lag(0)]
    records_with_phase = {
        name: _with_phase(records, pause_ms) for name, records in recorded.items()
    }
    for phase in (1, 2):
        for name, topic in topics.items():
            topic.publish(
                records_with_phase[name].filter(f"phase = {phase}").drop("phase")
            )
        with monitor:
            monitor.wait()
        lag_snapshots.append(snapshot_lag(phase))
    phase_window = Window.partitionBy("consumer_group", "partition_id").orderBy("phase")
    handled = F.lag("pending").over(phase_window) - col("pending")
    return (
        reduce(DataFrame.union, lag_snapshots)
        .select(
            "phase",
            "consumer_group",
            "topic",
            "partition_id",
            "next_offset",
            handled.alias("handled"),
            "pending",
        )
        .filter("phase > 0")
    )


MONITOR_READER_POSITIONS_SQL = f"""
WITH phased AS (
    SELECT topic, partition_id, log_offset,
           1 + max((ms >= {SECOND_WEEK_MS})::INT) OVER (PARTITION BY topic, partition_id ORDER BY log_offset) AS added
    FROM {sql.BOTH_TOPICS})
SELECT phase, consumer_group, topic, partition_id, max(log_offset + 1) FILTER (added <= phase) AS next_offset,
       count(*) FILTER (added = phase) AS handled, count(*) FILTER (added > phase) AS pending
FROM phased JOIN (VALUES {", ".join(map(repr, FLOWS.items()))}) readers(consumer_group, topic) USING (topic),
     (VALUES (1), (2)) phases(phase)
GROUP BY ALL"""


def live_paging(
    spark: SparkSession, data_dir: str, threshold_ms: int = SECOND_MS
) -> DataFrame:
    """Run the monitor on processing time through a mid-batch crash and a restart, until its input is exhausted.

    Returns each stored alert with its event count (``records``), its number of webhook ``calls``, whether it was
    ``paged``, and the delay between its deadline and the page.
    """
    workspace = Workspace(spark, "paging")
    records = load(spark, data_dir, "event_topic")
    tables = Warehouse(spark, workspace.root)
    alerts = FaultInjectingTopic(workspace.topic("alerts"), crashing_writes=1)
    with Replay(
        records, cuts=compute_batch_boundaries(records, 2), close=False
    ) as replay:
        rule = SilenceRule("sender", threshold_ms)
        monitor = _dry_run_monitor(
            replay.topic, alerts, tables, _ACCEPTING, rule, workspace.options
        )
        replay.release()
        with monitor:
            monitor.await_flow("detector", await_input)
        with monitor:
            while replay.remaining:
                replay.release()
                monitor.await_flow("detector", await_input)
            monitor.await_flow(
                "detector", partial(await_silence, threshold_ms=threshold_ms)
            )
            monitor.catch_up()
    by_alert = tables.outcomes.read().groupBy("record_id")
    pages = by_alert.agg(
        count("*").alias("calls"),
        F.min(when(col("outcome") == SENT, unix_millis("called_at"))).alias("paged_ms"),
    )
    return (
        tables.alerts.read()
        .join(pages, "record_id", "left")
        .selectExpr(
            "key",
            "alert",
            "timestamp",
            "event_count AS records",
            "coalesce(calls, 0) AS calls",
            "paged_ms IS NOT NULL AS paged",
            "paged_ms - timestamp AS page_delay_ms",
        )
    )


def total_silence_paging(
    spark: SparkSession,
    data_dir: str,
    threshold_ms: int = 5_000,
    pause_ms: int = SECOND_WEEK_MS,
    batches: int = 4,
) -> DataFrame:
    """Run the default monitor on two backlogs, each followed by total silence, and return the pages it sends.

    The records are read in at least ``batches`` micro-batches, so the detector must hold back its clock between them.
    """
    workspace = Workspace(spark, "silence")
    records = load(spark, data_dir, "event_topic")
    batch_files = spark.sparkContext.defaultParallelism
    records_per_file = min(
        math.ceil(records.count() / (batches * batch_files)), RECORDS_PER_FILE
    )
    events = FolderTopic(
        spark,
        workspace.path("backlog"),
        batch_files=batch_files,
        records_per_file=records_per_file,
    )
    rule = SilenceRule(threshold_ms=threshold_ms)
    tables = Warehouse(spark, workspace.root)
    alerts = workspace.topic("alerts")

    def await_page() -> None:
        monitor.await_flow(
            "detector", partial(await_silence, threshold_ms=threshold_ms)
        )
        monitor.await_flow("forwarder")

    events.publish(records.filter(arrival_ms() < pause_ms))
    with _dry_run_monitor(
        events, alerts, tables, _ACCEPTING, rule, workspace.options
    ) as monitor:
        await_page()
        events.publish(records.filter(arrival_ms() >= pause_ms))
        await_page()
    requests = tables.outcomes.read().withColumn(
        "payload", col("summary").cast("binary")
    )
    return decode_alerts(
        requests, unix_millis("called_at").alias("called_ms")
    ).selectExpr(
        "row_number() OVER (PARTITION BY key ORDER BY called_ms) AS page_no",
        "key",
        "alert",
        "timestamp",
        "called_ms - timestamp AS wait_ms",
    )


BACKLOG_ALERTS_SQL = f"""
SELECT row_number() OVER (ORDER BY second)::INT AS page_no, 'all' AS key, 'missing_event, count: ' || count(*) AS alert
FROM (SELECT epoch_us(arrived_at) >= {SECOND_WEEK_MS}000 AS second FROM event_topic) GROUP BY second"""


def _run_monitor_replay(
    spark: SparkSession, data_dir: str, failing_streams: int
) -> tuple[Warehouse, FolderTopic]:
    """Replay the events through a monitor using the arrival-time detector; return its tables and alerts topic."""
    workspace = Workspace(spark, "monitor")
    tables = Warehouse(spark, workspace.root)
    alerts = workspace.topic("alerts")
    webhook = Webhook(_unreliable_endpoint, DUMMY_ROUTING_KEY)
    with Replay(load(spark, data_dir, "event_topic")) as replay:
        topics = (
            FaultInjectingTopic(topic, failing_streams)
            for topic in (replay.topic, alerts)
        )
        with _dry_run_monitor(
            *topics,
            tables,
            webhook,
            SilenceRule(),
            workspace.options,
            start_arrival_detector,
        ) as monitor:
            while replay.remaining:
                replay.release()
                monitor.await_flow("detector")
            monitor.catch_up()
    return tables, alerts


def _unreliable_endpoint(request: Request) -> int:
    """Return HTTP 500 for alerts whose timestamp ends in 0 and 202 otherwise, without a network call."""
    alert = json.loads(json.loads(request.body)["payload"]["summary"])
    return 500 if alert["timestamp"] % 10 == 0 else 202


def _with_phase(records: DataFrame, pause_ms: int) -> DataFrame:
    """Add ``phase``: 2 from each partition's first offset that arrived at or after ``pause_ms``, and 1 before it."""
    cutoffs = (
        records.filter(arrival_ms() >= pause_ms)
        .groupBy("partition_id")
        .agg(F.min("log_offset").alias("first"))
    )
    with_cutoff = join_dimension(
        records, cutoffs, ["partition_id"], salt_by="log_offset"
    )
    return with_cutoff.select(
        *records.columns, expr("IF(log_offset >= first, 2, 1) AS phase")
    )
