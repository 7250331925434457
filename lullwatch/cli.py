"""Run the monitor's jobs and queries.

A TOPIC is kafka://host:port/name or a folder. The webhook's routing key is read from LULLWATCH_ROUTING_KEY.
"""

import logging
import os
import signal
import sys
import time
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from lullwatch.analysis.maintenance import MaintenancePlan
from lullwatch.analysis.senders import DEFAULT_THRESHOLD_MS
from lullwatch.analysis.silences import SilenceRule
from lullwatch.analysis.topics import ALERTS, EVENTS, union_topics, consumer_lag
from lullwatch.functions.clock import MAX_OUT_OF_ORDER_MS, SECOND_MS
from lullwatch.jobs import (
    adhoc,
    backfill,
    merges,
    publishing,
    redelivery,
    rollups,
    upkeep,
)
from lullwatch.jobs.consumers import StreamConsumer
from lullwatch.plans.catalogue import all_queries
from lullwatch.session import build_session
from lullwatch.sources.datasets import SCHEMAS
from lullwatch.sources.tables import Table, Warehouse
from lullwatch.sources.topics import BATCH_FILES, FolderTopic, Topic, open_topic
from lullwatch.sources.webhook import HttpEndpoint, Webhook, dry_run_endpoint
from lullwatch.streaming import (
    detectors,
    filters,
    incidents,
    loaders,
    metrics,
    patterns,
    relays,
)
from lullwatch.streaming.monitor import Monitor
from lullwatch.streaming.runtime import (
    RunOptions,
    await_any_termination,
    stop_gracefully,
)

ROUTING_KEY_ENV_VAR = "LULLWATCH_ROUTING_KEY"

Command = Callable[[SparkSession, Namespace], StreamingQuery | DataFrame | None]
Arguments = dict[str, dict[str, Any]]

_DETECTORS: dict[str, detectors.Detector] = {
    "arrival": detectors.start_arrival_detector,
    "send": partial(
        detectors.start_send_time_detector, max_lead_ms=MAX_OUT_OF_ORDER_MS
    ),
    "wall": detectors.start_wall_clock_detector,
}
_FEEDS = {EVENTS: loaders.EVENT_FEED, ALERTS: loaders.ALERT_FEED}

_SOURCE_ARGS: Arguments = {
    "--source": {"required": True, "metavar": "TOPIC", "help": "the topic to read"}
}
_TARGET_ARGS: Arguments = {
    "--target": {"required": True, "metavar": "TOPIC", "help": "the topic to write"}
}
_WAREHOUSE_ARGS: Arguments = {
    "--warehouse": {"required": True, "help": "the folder of the monitor's tables"}
}
_WAREHOUSE_TABLE_ARGS: Arguments = {
    "table": {"choices": list(_FEEDS)},
    **_WAREHOUSE_ARGS,
}
_OUTPUT_TABLE_ARGS: Arguments = {
    "--table": {"required": True, "help": "the folder of the table to write"}
}
_SENDERS_ARGS: Arguments = {
    "--senders": {"required": True, "help": "Parquet with each sender's service"}
}
_OUTPUT_ARGS: Arguments = {
    "--output": {
        "help": "a new folder for the result as Parquet; else its first rows are shown"
    }
}
_TAP_ARGS: Arguments = {
    "--tap": {
        "action": "store_const",
        "const": print,
        "help": "print each record on its executor",
    }
}
_RUN_ARGS: Arguments = {
    "--checkpoint": {"required": True, "help": "the folder that the job resumes from"},
    "--interval-ms": {
        "type": int,
        "default": SECOND_MS,
        "help": "time between batches",
    },
    "--disorder-ms": {
        "type": int,
        "default": MAX_OUT_OF_ORDER_MS,
        "help": "how far out of order records may come",
    },
    "--batch-files": {
        "type": int,
        "default": BATCH_FILES,
        "help": "how many files of a folder make a batch",
    },
    "--live": {
        "action": "store_true",
        "help": "let the wall clock move time on while no record comes",
    },
    "--once": {"action": "store_true", "help": "handle what is there and stop"},
}
_RULE_ARGS: Arguments = {
    "--key": {
        "help": "a SQL expression for whom to watch, such as sender; else all records share one key"
    },
    "--threshold-ms": {
        "type": int,
        "help": f"the silence that alerts (default {DEFAULT_THRESHOLD_MS})",
    },
    "--senders": {"help": "Parquet with a threshold_ms per sender"},
}
_CLOCK_ARGS: Arguments = {
    "--clock": {
        "choices": list(_DETECTORS),
        "help": "by default wall, or arrival with --once",
    }
}
_LIVE_RUN_ARGS: Arguments = {
    **_RUN_ARGS,
    "--live": {**_RUN_ARGS["--live"], "action": BooleanOptionalAction, "default": True},
}
_TOPIC_ARGS: Arguments = {
    f"--{name}": {"required": True, "metavar": "TOPIC"} for name in _FEEDS
}
_TABLE_MAINTENANCE_ARGS: Arguments = {
    "--upkeep": {
        "action": "store_true",
        "help": "also expire and compact the tables every hour",
    }
}
_WEBHOOK_ARGS: Arguments = {
    "--url": {
        "required": True,
        "help": "the incident webhook, or dry-run to post nothing",
    },
    "--attempts": {"type": int, "default": 1, "help": "how often to try an alert"},
    "--connections": {
        "type": int,
        "help": "how many requests may be under way at once",
    },
}

_COMMANDS: dict[str, tuple[Command, Arguments]] = {}


def _register_command(
    name: str, *arg_groups: Arguments
) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, {
            flag: spec for group in arg_groups for flag, spec in group.items()
        }
        return handler

    return register


@_register_command(
    "monitor",
    _SOURCE_ARGS,
    _TARGET_ARGS,
    _WAREHOUSE_ARGS,
    _WEBHOOK_ARGS,
    _RULE_ARGS,
    _CLOCK_ARGS,
    _LIVE_RUN_ARGS,
    _TABLE_MAINTENANCE_ARGS,
)
def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Detect silences, forward the alerts and load both topics into tables."""
    topics = (
        open_topic(spark, address, args.batch_files)
        for address in (args.source, args.target)
    )
    settings = (
        _build_webhook(args),
        _build_silence_rule(spark, args),
        _build_run_options(args),
        _get_detector(args),
        args.upkeep,
    )
    with Monitor(*topics, Warehouse(spark, args.warehouse), *settings) as monitor:
        monitor.wait()


@_register_command(
    "detect", _SOURCE_ARGS, _TARGET_ARGS, _RULE_ARGS, _CLOCK_ARGS, _LIVE_RUN_ARGS
)
def _detect(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish one alert per silence."""
    return _get_detector(args)(
        _read_source_stream(spark, args),
        _target(spark, args),
        _build_silence_rule(spark, args),
        _build_run_options(args),
    )


@_register_command(
    "forward", _SOURCE_ARGS, _WAREHOUSE_ARGS, _WEBHOOK_ARGS, _TAP_ARGS, _RUN_ARGS
)
def _forward(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Post each alert to the incident webhook and record the outcome."""
    warehouse = Warehouse(spark, args.warehouse)
    options = _build_consumer_run_options(spark, args, "forwarder", ALERTS)
    failure_log = warehouse.failures.of("forwarder")
    return relays.start_forwarder(
        _read_source_stream(spark, args),
        _build_webhook(args),
        warehouse.outcomes,
        options,
        args.tap,
        failure_log,
    )


@_register_command(
    "load",
    _WAREHOUSE_TABLE_ARGS,
    _SOURCE_ARGS,
    _RUN_ARGS,
    _TABLE_MAINTENANCE_ARGS,
    {"--rows-per-file": {"type": int}},
)
def _load(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Load a topic into its table."""
    feed = _FEEDS[args.table]
    feed = replace(feed, rows_per_file=args.rows_per_file or feed.rows_per_file)
    options = _build_consumer_run_options(
        spark,
        args,
        "event_loader" if args.table == EVENTS else "alert_loader",
        args.table,
    )
    return loaders.start_loader(
        _read_source_stream(spark, args),
        feed,
        *_get_tables(spark, args),
        options,
        args.upkeep,
    )


@_register_command(
    "publish",
    {"events": {"help": "Parquet with sender, event_type, message and created_at"}},
    _TARGET_ARGS,
    _RUN_ARGS,
    {
        "--checkpoint": {
            "help": "follow the events folder as a stream, resuming from here"
        }
    },
)
def _publish(spark: SparkSession, args: Namespace) -> StreamingQuery | None:
    """Encode events as JSON and publish them."""
    reader, options = (
        (spark.readStream, _build_run_options(args))
        if args.checkpoint
        else (spark.read, None)
    )
    events = reader.schema(SCHEMAS["event_outbox"]).parquet(args.events)
    return publishing.publish_events(events, _target(spark, args), options)


@_register_command(
    "copy",
    _SOURCE_ARGS,
    _TARGET_ARGS,
    _TAP_ARGS,
    _RUN_ARGS,
    {"--prefix": {"default": "", "help": "text to put before each record"}},
)
def _copy(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Copy one topic to another."""
    return relays.start_copy(
        _read_source_stream(spark, args),
        _target(spark, args),
        _build_run_options(args),
        args.prefix,
        args.tap,
    )


@_register_command("close", {"folder": {"help": "a folder topic"}})
def _close(spark: SparkSession, args: Namespace) -> None:
    """Mark a folder topic as complete so that its consumers flush pending output."""
    FolderTopic(spark, args.folder).close()


@_register_command("dedup", _SOURCE_ARGS, _TARGET_ARGS, _RUN_ARGS)
def _dedup(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Deduplicate a topic's records."""
    return filters.start_dedup(
        _read_source_stream(spark, args), _target(spark, args), _build_run_options(args)
    )


@_register_command("throttle", _SOURCE_ARGS, _TARGET_ARGS, _RUN_ARGS)
def _throttle(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Rate-limit alerts to one per key every five minutes."""
    return filters.start_throttle(
        _read_source_stream(spark, args), _target(spark, args), _build_run_options(args)
    )


@_register_command(
    "gate",
    _SOURCE_ARGS,
    _TARGET_ARGS,
    _RUN_ARGS,
    {"--late": {"required": True, "metavar": "TOPIC"}},
)
def _route_late_records(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Route records behind the five-second watermark to a separate late-data topic."""
    late_topic = open_topic(spark, args.late)
    return filters.start_late_record_filter(
        _read_source_stream(spark, args),
        _target(spark, args),
        late_topic,
        _build_run_options(args),
    )


@_register_command(
    "transitions", _SOURCE_ARGS, _TARGET_ARGS, _RULE_ARGS, _LIVE_RUN_ARGS
)
def _publish_transitions(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish a trigger event for each silence and a resolve event for each recovery."""
    rule = _build_silence_rule(spark, args)
    return patterns.start_outage_transitions(
        _read_source_stream(spark, args),
        _target(spark, args),
        rule,
        _build_run_options(args),
    )


@_register_command("bursts", _SOURCE_ARGS, _TARGET_ARGS, _RUN_ARGS)
def _publish_error_bursts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish a sender's fifth and subsequent errors within a five-minute window."""
    return patterns.start_error_bursts(
        _read_source_stream(spark, args), _target(spark, args), _build_run_options(args)
    )


@_register_command(
    "undelivered", _SOURCE_ARGS, _TARGET_ARGS, _WAREHOUSE_ARGS, _RUN_ARGS
)
def _publish_undelivered_alerts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish the alerts that the webhook did not accept within a minute."""
    webhook_calls = Warehouse(spark, args.warehouse).outcomes.stream()
    return patterns.start_undelivered_watch(
        _read_source_stream(spark, args),
        webhook_calls,
        _target(spark, args),
        _build_run_options(args),
    )


@_register_command("error-rates", _SOURCE_ARGS, _TARGET_ARGS, _SENDERS_ARGS, _RUN_ARGS)
def _publish_error_rates(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish each service's per-minute error rate."""
    senders = spark.read.parquet(args.senders)
    return metrics.start_error_rates(
        _read_source_stream(spark, args),
        senders,
        _target(spark, args),
        _build_run_options(args),
    )


@_register_command("delays", _SOURCE_ARGS, _TARGET_ARGS, _RUN_ARGS)
def _publish_transport_delays(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish hourly transport delay percentiles."""
    return metrics.start_delay_quantiles(
        _read_source_stream(spark, args), _target(spark, args), _build_run_options(args)
    )


@_register_command("status", _SOURCE_ARGS, _OUTPUT_TABLE_ARGS, _RUN_ARGS)
def _track_sender_status(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain a table with each sender's record count and latest record."""
    table = metrics.status_table(spark, args.table)
    return metrics.start_sender_status(
        _read_source_stream(spark, args), table, _build_run_options(args)
    )


@_register_command(
    "suppress",
    _SOURCE_ARGS,
    _TARGET_ARGS,
    _OUTPUT_TABLE_ARGS,
    _SENDERS_ARGS,
    _RUN_ARGS,
    {"--windows": {"required": True, "help": "Parquet"}},
)
def _suppress(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Forward alerts outside maintenance windows and write the suppressed ones to a table."""
    plan = MaintenancePlan(
        spark.read.parquet(args.windows), spark.read.parquet(args.senders)
    )
    suppressed_table = incidents.suppressed_alerts_table(spark, args.table)
    return incidents.start_suppression(
        _read_source_stream(spark, args),
        plan,
        _target(spark, args),
        suppressed_table,
        _build_run_options(args),
    )


@_register_command(
    "incidents",
    {"actions": {"help": "a folder of Parquet files with actions"}},
    _WAREHOUSE_ARGS,
    _OUTPUT_TABLE_ARGS,
    _RUN_ARGS,
)
def _track_incidents(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain a history table of when each paged incident was open, acknowledged or resolved."""
    reader = spark.readStream.schema(SCHEMAS["incident_actions"]).option(
        "maxFilesPerTrigger", args.batch_files
    )
    webhook_calls = Warehouse(spark, args.warehouse).outcomes.stream()
    history = incidents.history_table(spark, args.table)
    return incidents.start_incident_history(
        reader.parquet(args.actions), webhook_calls, history, _build_run_options(args)
    )


@_register_command("lag", _TOPIC_ARGS, _WAREHOUSE_ARGS, _OUTPUT_ARGS)
def _report_consumer_lag(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the lag of the monitor's consumer groups."""
    records = union_topics(
        **{name: open_topic(spark, getattr(args, name)).read() for name in _FEEDS}
    )
    return consumer_lag(records, Warehouse(spark, args.warehouse).commits.read())


@_register_command(
    "expire",
    _WAREHOUSE_TABLE_ARGS,
    {"--days": {"type": int}, "--as-of-ms": {"type": int, "help": "by default, now"}},
)
def _expire(spark: SparkSession, args: Namespace) -> None:
    """Remove rows older than the retention period from a table."""
    retention_days = (
        _FEEDS[args.table].retention_days if args.days is None else args.days
    )
    as_of_ms = time.time_ns() // 1_000_000 if args.as_of_ms is None else args.as_of_ms
    upkeep.expire_rows(_get_tables(spark, args)[0], retention_days, as_of_ms)
    _list_superseded_dirs(spark, args)


@_register_command(
    "compact",
    _WAREHOUSE_TABLE_ARGS,
    {"--days": {"nargs": "+", "metavar": "YYYY-MM-DD"}},
)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small files."""
    upkeep.compact(_get_tables(spark, args)[0], args.days)
    _list_superseded_dirs(spark, args)


@_register_command("superseded", _WAREHOUSE_TABLE_ARGS)
def _list_superseded_dirs(spark: SparkSession, args: Namespace) -> None:
    """List the folders that a table no longer uses."""
    table = _get_tables(spark, args)[0]
    if paths := table.superseded():
        print(*paths, sep="\n")
        print(
            f"These folders still hold {table.superseded_bytes():,} bytes, for you to delete.",
            file=sys.stderr,
        )


@_register_command("merge", _WAREHOUSE_TABLE_ARGS, _SOURCE_ARGS)
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Replay a topic into its table: insert missing events or upsert alerts."""
    merge = merges.merge_events if args.table == EVENTS else merges.upsert_alerts
    merge(open_topic(spark, args.source).read(), *_get_tables(spark, args))


@_register_command(
    "backfill",
    {
        "first": {"type": date.fromisoformat},
        "last": {"type": date.fromisoformat, "nargs": "?"},
    },
    _SOURCE_ARGS,
    _OUTPUT_TABLE_ARGS,
    _RULE_ARGS,
)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Run batch silence detection for a day or a date range."""
    records = open_topic(spark, args.source).read()
    table = backfill.silences_table(spark, args.table)
    backfill.detect_days(
        records,
        _build_silence_rule(spark, args),
        table,
        args.first,
        args.last or args.first,
    )


@_register_command(
    "rollup",
    {"days": {"nargs": "+", "metavar": "YYYY-MM-DD"}},
    _WAREHOUSE_ARGS,
    _SENDERS_ARGS,
    _OUTPUT_TABLE_ARGS,
)
def _rollup(spark: SparkSession, args: Namespace) -> None:
    """Write hourly counts from the events table for the given days."""
    events = Warehouse(spark, args.warehouse).events.read(args.days)
    table = rollups.rollup_table(spark, args.table)
    rollups.roll_up_events(events, spark.read.parquet(args.senders), table)


@_register_command("redeliver", _SOURCE_ARGS, _WAREHOUSE_ARGS, _WEBHOOK_ARGS)
def _redeliver(spark: SparkSession, args: Namespace) -> None:
    """Redeliver alerts that the webhook never accepted. Stop the forwarder first."""
    outcomes = Warehouse(spark, args.warehouse).outcomes
    redelivery.redeliver(
        open_topic(spark, args.source).read(), outcomes, _build_webhook(args)
    )


@_register_command(
    "sql",
    {"text": {"help": "Spark SQL over the views events and alerts"}},
    _WAREHOUSE_ARGS,
    _OUTPUT_ARGS,
)
def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Query the stored tables."""
    warehouse = Warehouse(spark, args.warehouse)
    return adhoc.run_sql(warehouse.events.read(), warehouse.alerts.read(), args.text)


@_register_command(
    "query",
    {
        "name": {
            "choices": list(all_queries()),
            "metavar": "NAME",
            "help": "%(choices)s",
        }
    },
    {"data_dir": {"help": "a folder with one NAME.parquet per dataset"}},
    _OUTPUT_ARGS,
)
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a folder of historical datasets."""
    return all_queries()[args.name](spark, args.data_dir)


def _read_source_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return open_topic(spark, args.source, args.batch_files).stream()


def _target(spark: SparkSession, args: Namespace) -> Topic:
    return open_topic(spark, args.target)


def _get_tables(spark: SparkSession, args: Namespace) -> tuple[Table, Table]:
    warehouse = Warehouse(spark, args.warehouse)
    return (
        (warehouse.events, warehouse.rejected_events)
        if args.table == EVENTS
        else (warehouse.alerts, warehouse.rejected_alerts)
    )


def _build_run_options(args: Namespace) -> RunOptions:
    return RunOptions(
        args.checkpoint,
        args.interval_ms,
        args.once,
        args.disorder_ms,
        args.live and not args.once,
    )


def _build_consumer_run_options(
    spark: SparkSession, args: Namespace, group: str, topic: str
) -> RunOptions:
    return replace(
        _build_run_options(args),
        reader=StreamConsumer(
            group, topic, Warehouse(spark, args.warehouse).commits.of(group)
        ),
    )


def _build_silence_rule(spark: SparkSession, args: Namespace) -> SilenceRule:
    return SilenceRule(
        key=expr(args.key) if args.key else None,
        threshold_ms=(
            DEFAULT_THRESHOLD_MS if args.threshold_ms is None else args.threshold_ms
        ),
        senders=spark.read.parquet(args.senders) if args.senders else None,
    )


def _get_detector(args: Namespace) -> detectors.Detector:
    if args.clock == "wall" and args.threshold_ms is None:
        raise SystemExit(
            "--clock wall needs a --threshold-ms above the time between batches"
        )
    return _DETECTORS.get(args.clock, detectors.start_detector)


def _build_webhook(args: Namespace) -> Webhook:
    endpoint = dry_run_endpoint if args.url == "dry-run" else HttpEndpoint(args.url)
    return Webhook(
        endpoint,
        os.environ.get(ROUTING_KEY_ENV_VAR, ""),
        args.attempts,
        connections=args.connections,
    )


def parse(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments."""
    parser = ArgumentParser(prog="lullwatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for flag, spec in arguments.items():
            subparser.add_argument(flag, **spec)
    return parser.parse_args(argv)


def execute(spark: SparkSession, args: Namespace) -> None:
    """Run a command to completion: await a streaming query, or write or show a DataFrame result."""
    result = _COMMANDS[args.command][0](spark, args)
    if isinstance(result, StreamingQuery):
        try:
            await_any_termination([result])
        finally:
            stop_gracefully(result)
    elif result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, shutting down gracefully on SIGINT or SIGTERM."""
    args = parse(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    with build_session() as spark, suppress(KeyboardInterrupt):
        # Override Spark's signal handler, which would cancel the in-flight batch.
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, signal.default_int_handler)
        execute(spark, args)
