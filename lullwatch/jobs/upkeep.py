"""Retention and compaction for the events and alerts tables."""

import math
import time
from collections.abc import Collection
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, pmod

from lullwatch.functions.clock import (
    DAY_MS,
    HOUR_MS,
    LATEST_MS,
    UNKNOWN_DAY,
    format_day,
    epoch_ms_to_date,
)
from lullwatch.sources.tables import Table

EVENT_RETENTION_DAYS = 7
ALERT_RETENTION_DAYS = 30

TARGET_FILE_BYTES = 256 << 20


def is_retained(retention_days: int, as_of_ms: int) -> Column:
    """Check whether ``timestamp`` is at most ``retention_days`` before ``as_of_ms``. False for null timestamps."""
    return coalesce(col("timestamp") >= as_of_ms - retention_days * DAY_MS, lit(False))


def preview_expiry(df: DataFrame, retention_days: int, as_of_ms: int) -> DataFrame:
    """Dry-run a retention period by counting the rows :func:`expire_rows` would keep and delete for each day."""
    retained = is_retained(retention_days, as_of_ms)
    by_day = df.groupBy(format_day("timestamp").alias("day"))
    return by_day.agg(
        count_if(retained).alias("kept"), count_if(~retained).alias("expired")
    )


def expire_rows(table: Table, retention_days: int, as_of_ms: int) -> None:
    """Delete rows whose ``timestamp`` is null or more than ``retention_days`` before ``as_of_ms``.

    Fully expired partitions are truncated without being read. Only the cutoff day's partition and the
    ``unknown`` partition are filtered and rewritten.
    """
    cutoff_ms = as_of_ms - retention_days * DAY_MS
    cutoff_day = epoch_ms_to_date(min(max(cutoff_ms, 0), LATEST_MS)).isoformat()
    affected_days = [
        day for day in table.partitions() if day <= cutoff_day or day == UNKNOWN_DAY
    ]
    if usage := table.usage(affected_days):
        candidates_df = table.read(usage.keys() & {cutoff_day, UNKNOWN_DAY})
        table.overwrite(
            candidates_df.filter(is_retained(retention_days, as_of_ms)),
            usage,
            based_on=usage,
        )


def compact(
    table: Table,
    days: Collection[str] | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact the given day partitions (all by default) into files of about ``target_bytes``.

    A partition is skipped unless compaction at least halves its file count, so a few late rows never trigger a large
    rewrite. Rows are distributed by a hash of source file and row index, so data skew does not unbalance the files.
    """
    usage = table.usage(days)
    target_file_counts = {
        day: math.ceil(stats.size_bytes / target_bytes) for day, stats in usage.items()
    }
    file_counts = {
        day: count
        for day, count in target_file_counts.items()
        if 2 * count <= usage[day].files
    }
    if file_counts:
        file_id_offsets = dict(
            zip(file_counts, accumulate(file_counts.values(), initial=0))
        )
        position_hash = F.hash("_metadata.file_name", "_metadata.row_index")
        file_id = table.per_partition(file_id_offsets) + pmod(
            position_hash, table.per_partition(file_counts)
        )
        table.overwrite(
            table.read(file_counts).repartitionById(sum(file_counts.values()), file_id),
            based_on=usage,
        )


class TableMaintenance:
    """Callable that expires old rows and compacts all partitions except today's, at most once per ``every_ms``.

    A loader calls it between batches so the table keeps a single writer. Replaced files are not pruned until
    the next maintenance run, which gives in-flight queries time to finish reading them.
    """

    def __init__(self, retention_days: int, every_ms: int = HOUR_MS):
        self._retention_days = retention_days
        self._every_ms = every_ms
        self._due_ms = 0

    def __call__(self, table: Table) -> None:
        now_ms = time.time_ns() // 1_000_000
        if now_ms >= self._due_ms:
            table.prune()
            expire_rows(table, self._retention_days, now_ms)
            compact(
                table, set(table.partitions()) - {epoch_ms_to_date(now_ms).isoformat()}
            )
            self._due_ms = now_ms + self._every_ms
