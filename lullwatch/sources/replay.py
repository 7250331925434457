"""Replay historical data as a stream, for backfills or for testing a streaming job on real data."""

import math
from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, unix_millis, when
from pyspark.sql.streaming import StreamingQuery

from lullwatch.operators.sizing import estimated_bytes
from lullwatch.sources.datasets import batch_bytes
from lullwatch.sources.files import OPEN_FILES_PER_TASK, StagingFolder
from lullwatch.sources.topics import FolderTopic, end_of_stream_tick

_MIN_ROW_GROUP_BYTES = 256 << 10
_MAX_ROW_GROUP_BYTES = 32 << 20


def compute_batch_boundaries(
    df: DataFrame, min_batches: int = 3, time_column: str = "arrived_at"
) -> list[int]:
    """Return epoch-millisecond boundaries that split ``df`` into roughly equal batches within the configured size."""
    num_batches = max(
        math.ceil(estimated_bytes(df) / batch_bytes(df.sparkSession)), min_batches
    )
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = percentile_approx(
        unix_millis(time_column), quantiles, 10 * num_batches
    )
    return sorted(set(df.agg(boundaries).first()[0] or []))


class Replay:
    """Stage rows in a new file-backed topic and publish them in order, one batch at a time.

    Each boundary in ``cuts`` starts a new batch along ``order_ms``, which defaults to ``time_column``. If ``close`` is
    true, the last batch includes an end-of-stream tick. Staging copies the rows, so select only the columns
    the job reads. The staged copy is deleted when the ``with`` block exits.
    """

    def __init__(
        self,
        rows: DataFrame,
        order_ms: Column | None = None,
        cuts: Sequence[int] | None = None,
        *,
        close: bool = True,
        time_column: str = "arrived_at",
    ):
        spark = rows.sparkSession
        order_ms = unix_millis(time_column) if order_ms is None else order_ms
        self.cuts = (
            compute_batch_boundaries(rows, time_column=time_column)
            if cuts is None
            else sorted(cuts)
        )
        self._released = 0
        self._staging = StagingFolder(spark, "replay")
        self.topic = FolderTopic(
            spark,
            self._staging.path,
            rows.schema.toNullable().toDDL(),
            batch_files=None,
        )

        staged_df = rows.withColumn("instalment", _bucket_index(order_ms, self.cuts))
        if close:
            tick_df = end_of_stream_tick(spark, time_column).withColumn(
                "instalment", lit(len(self.cuts))
            )
            staged_df = staged_df.unionByName(tick_df, allowMissingColumns=True)
        if self.remaining > OPEN_FILES_PER_TASK:
            # Rebalance so that unsorted input doesn't produce one file per task per batch.
            staged_df = staged_df.hint("rebalance", "instalment")
        # Time-ordered input leaves each batch in only a few files, so row group size limits read parallelism.
        bytes_per_core = estimated_bytes(rows) // (
            self.remaining * spark.sparkContext.defaultParallelism
        )
        row_group_bytes = min(
            max(bytes_per_core // 4, _MIN_ROW_GROUP_BYTES), _MAX_ROW_GROUP_BYTES
        )
        self._staging.write(
            staged_df,
            "_staged",
            ["instalment"],
            {"parquet.block.size": row_group_bytes},
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._staging.__exit__(*exc_info)

    @property
    def remaining(self) -> int:
        """The number of batches not yet published."""
        return len(self.cuts) + 1 - self._released

    def release(self) -> None:
        """Publish the next batch."""
        staged_path = f"_staged/instalment={self._released}"
        if self._staging.exists(staged_path):
            self._staging.rename(staged_path, f"instalment-{self._released}")
        self._released += 1

    def play(
        self,
        query: StreamingQuery,
        num_batches: int | None = None,
        alongside: Self | None = None,
    ) -> None:
        """Feed a running query ``num_batches`` batches (default: all remaining), one per micro-batch, then stop it.

        Pass a second replay with the same boundaries as ``alongside`` to advance both in lockstep.
        """
        try:
            for _ in range(self.remaining if num_batches is None else num_batches):
                self.release()
                if alongside is not None:
                    alongside.release()
                query.processAllAvailable()
        finally:
            query.stop()


def _bucket_index(
    value: Column, boundaries: Sequence[int], base_index: int = 0
) -> Column:
    """Build a binary search expression that counts the sorted ``boundaries`` less than or equal to ``value``."""
    if not boundaries:
        return lit(base_index)
    mid = len(boundaries) // 2
    left = _bucket_index(value, boundaries[:mid], base_index)
    right = _bucket_index(value, boundaries[mid + 1 :], base_index + mid + 1)
    return when(value < boundaries[mid], left).otherwise(right)
