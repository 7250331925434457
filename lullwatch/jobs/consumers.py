"""Commit consumer group offsets and resume from them in scheduled batches."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, now

from lullwatch.analysis.topics import get_committed_offsets
from lullwatch.operators.sizing import join_dimension
from lullwatch.session import checkpointed
from lullwatch.sources.tables import Table
from lullwatch.sources.topics import POSITION


class StreamConsumer(NamedTuple):
    """A streaming job's consumer group. It resumes from its checkpoint and commits offsets for lag reporting."""

    group: str
    topic: str
    commits: Table

    def save_position(self, processed_records: DataFrame) -> None:
        """Commit the next offset for each partition in the processed records."""
        end_offsets = (
            processed_records.dropna(subset=POSITION)
            .groupBy("partition_id")
            .agg(_next_offset())
            .coalesce(1)
        )
        commit_metadata = {
            "consumer_group": lit(self.group),
            "topic": lit(self.topic),
            "committed_at": now(),
        }
        self.commits.append(end_offsets.withColumns(commit_metadata))


def consume(
    records: DataFrame,
    topic: str,
    group: str,
    commits: Table,
    handle: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Read a topic from the group's committed offsets, pass the records to ``handle``, then commit the new offsets.

    A partition without a committed offset is read from the beginning. Offset ranges are fixed before processing,
    so the new commits cover exactly the processed records, which are also returned.
    """
    group_commits = commits.read().filter(
        (col("consumer_group") == group) & (col("topic") == topic)
    )
    start_offsets = get_committed_offsets(group_commits).selectExpr(
        "partition_id", "next_offset AS from_offset", "committed_at"
    )
    has_null_position = expr(
        "bool_or(partition_id IS NULL OR log_offset IS NULL) AS unplaced"
    )
    end_offsets = records.groupBy("partition_id").agg(_next_offset(), has_null_position)
    pending_filter = "unplaced OR from_offset IS NULL OR from_offset < next_offset"
    offset_ranges = checkpointed(
        end_offsets.join(start_offsets, "partition_id", "left").filter(pending_filter)
    )
    if not offset_ranges.filter("unplaced").isEmpty():
        raise ValueError(
            f"the topic {topic} has records without a partition or an offset"
        )
    new_records = (
        join_dimension(
            records, offset_ranges, ["partition_id"], salt_by="log_offset", how="inner"
        )
        .filter(
            "(from_offset IS NULL OR log_offset >= from_offset) AND log_offset < next_offset"
        )
        .select(*records.columns)
    )
    if handle is not None:
        handle(new_records)
    # The new commit must be the latest even if clock skew put the previous one in the future.
    commit_time = expr(
        "greatest(current_timestamp(), committed_at + INTERVAL 1 MICROSECOND)"
    )
    commits.append(
        offset_ranges.withColumns(
            {
                "consumer_group": lit(group),
                "topic": lit(topic),
                "committed_at": commit_time,
            }
        )
    )
    return new_records


def _next_offset() -> Column:
    return (F.max("log_offset") + 1).alias("next_offset")
