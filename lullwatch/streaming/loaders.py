"""Load topics into their tables. Each record is written exactly once, to either the table or the quarantine."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lullwatch.analysis.topics import ALERTS, EVENTS
from lullwatch.jobs.upkeep import (
    ALERT_RETENTION_DAYS,
    EVENT_RETENTION_DAYS,
    TableMaintenance,
)
from lullwatch.operators.records import (
    parse_alerts,
    parse_events,
    get_rejected_records,
    clear_valid_payloads,
)
from lullwatch.session import cached, overridden, small_split_conf
from lullwatch.sources.tables import Table
from lullwatch.sources.topics import QUOTA, is_tick
from lullwatch.streaming.runtime import Batch, RunOptions, start


@dataclass(frozen=True)
class FeedConfig:
    """Load settings for a topic: its parser, maximum rows per file and retention period."""

    topic: str
    parse: Callable[[DataFrame], DataFrame]
    rows_per_file: int
    retention_days: int


EVENT_FEED = FeedConfig(
    EVENTS, parse_events, rows_per_file=5_000, retention_days=EVENT_RETENTION_DAYS
)
ALERT_FEED = FeedConfig(
    ALERTS, parse_alerts, rows_per_file=10_000, retention_days=ALERT_RETENTION_DAYS
)


def start_loader(
    records: DataFrame,
    feed: FeedConfig,
    table: Table,
    quarantine: Table,
    options: RunOptions,
    upkeep: bool = False,
) -> StreamingQuery:
    """Append records whose payload is a JSON object to ``table``, and all others to ``quarantine``.

    If ``upkeep`` is set, the loader also enforces retention and compacts the table once per wall-clock hour.
    """
    run_maintenance = TableMaintenance(feed.retention_days)

    def process_batch(batch: Batch) -> None:
        with cached(clear_valid_payloads(feed.parse(batch.rows))) as parsed_df:
            for target, df in (
                (table, parsed_df.filter("defect IS NULL")),
                (quarantine, get_rejected_records(parsed_df, feed.topic)),
            ):
                append = target.append_missing if batch.may_repeat else target.append
                append(df, feed.rows_per_file)
            options.save_position(parsed_df)
        if upkeep:
            run_maintenance(table)

    return start(
        records.filter(~is_tick()).drop("headers", QUOTA), process_batch, options
    )


def load_backlog(
    records: DataFrame,
    feed: FeedConfig,
    table: Table,
    quarantine: Table,
    options: RunOptions,
) -> None:
    """Load all currently available records, keeping task size independent of the backlog size."""
    # A file stream splits each batch using the current session config, not the config at query start.
    with overridden(records.sparkSession, small_split_conf(records.sparkSession)):
        start_loader(
            records, feed, table, quarantine, replace(options, once=True)
        ).awaitTermination()
