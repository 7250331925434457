"""Streaming jobs whose logic depends on the order of a key's records.

Spark's stateful operators send all rows for a key to one task, and here a single hot key may be the whole stream.
These jobs therefore run the time-bucketed batch operators on each micro-batch, together with a state DataFrame
returned by earlier batches. The state is stored as Parquet alongside the checkpoint.

Records are buffered until stream time is ``disorder_ms`` past them, so each step sees only records later than
those of the previous step. A record that arrives behind the watermark is logged and processed on arrival.
"""

import logging
import uuid
from collections.abc import Callable
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from lullwatch.functions.clock import EARLIEST_MS, arrival_ms
from lullwatch.session import cached, empty_frame
from lullwatch.sources.files import Folder
from lullwatch.sources.keyed import KeyedTable
from lullwatch.sources.topics import QUOTA, has_backlog, is_tick, with_quota
from lullwatch.streaming.runtime import Batch, RunOptions, start

logger = logging.getLogger(__name__)


class StateSpec(NamedTuple):
    """A job's state definition. ``due`` names an optional timer column that triggers a step even without input.

    By default a step reads and overwrites the whole state, which suits state that holds only recent rows. Set
    ``by_key`` for state that retains every key: a step then reads and upserts only keys with records or expired timers.
    """

    schema: str
    due: str | None = None
    by_key: bool = False


class Clock(NamedTuple):
    """The timestamp used to order records, and a predicate for whether it is trusted to advance stream time."""

    ms: Column
    believed: Column


class Step(NamedTuple):
    """The input to one step: new ``records`` with ``ms`` up to ``horizon_ms``, and the ``state`` as of ``since_ms``.

    ``name`` identifies the step's output; ``cache`` caches a DataFrame until the step's state has been saved.
    """

    records: DataFrame
    state: DataFrame
    since_ms: int
    horizon_ms: int
    name: str
    cache: Callable[[DataFrame], DataFrame]


class _BatchState(NamedTuple):
    """The buffered records, state and watermark passed from one batch to the next."""

    held: DataFrame
    state: DataFrame
    horizon_ms: int


class _SnapshotStore:
    """Stores state snapshots of recent batches, each in a subdirectory named after its batch ID and watermark."""

    def __init__(
        self, spark: SparkSession, path: str, buffer_schema: str, state_schema: str
    ):
        self._folder = Folder(spark, path)
        self._schema = f"held struct<{buffer_schema}>, state struct<{state_schema}>"

    def before(self, batch: Batch) -> _BatchState:
        spark = batch.rows.sparkSession
        prior_snapshots = [
            name
            for name in self._folder.committed("*")
            if int(name.split("_")[0]) < batch.number
        ]
        if prior_snapshots:
            snapshot = spark.read.schema(self._schema).parquet(
                self._folder.path_of(max(prior_snapshots))
            )
            watermark_ms = int(max(prior_snapshots).split("_")[1])
        else:
            snapshot, watermark_ms = empty_frame(spark, self._schema), EARLIEST_MS
        buffered, state = (
            snapshot.filter(f"{field} IS NOT NULL").select(f"{field}.*")
            for field in ("held", "state")
        )
        return _BatchState(buffered, state, watermark_ms)

    def save(self, batch: Batch, snapshot: _BatchState) -> None:
        name = self._folder.claim(
            f"{batch.number:019d}_{snapshot.horizon_ms}_{uuid.uuid4().hex}"
        )
        buffered = snapshot.held.selectExpr("struct(*) AS held")
        state = snapshot.state.selectExpr("struct(*) AS state")
        self._folder.write(buffered.unionByName(state, allowMissingColumns=True), name)
        self._folder.commit(name)
        # Retain the previous snapshot too, since a replay of this batch would start from it.
        for outdated in self._folder.claimed()[:-2]:
            self._folder.discard(outdated)


def start_ordered_stream(
    stream: DataFrame,
    columns: list[Column | str],
    process_step: Callable[[Step], DataFrame],
    state_spec: StateSpec,
    options: RunOptions,
    keep: Column | None = None,
    clock: Clock | None = None,
) -> StreamingQuery:
    """Pass ``columns`` of a stream's records to ``process_step``, which writes its output and returns the new state.

    ``clock`` defaults to arrival time. Like ticks, records that fail the ``keep`` filter only advance stream time.
    """
    spark = stream.sparkSession
    clock = clock or Clock(arrival_ms(), lit(True))
    buffer_schema = stream.select(clock.ms.alias("ms"), *columns).schema.toNullable()
    snapshots = _SnapshotStore(
        spark, f"{options.checkpoint}/carried", buffer_schema.toDDL(), state_spec.schema
    )
    keyed_state = KeyedTable(spark, f"{options.checkpoint}/keys", state_spec.schema)
    due_ms = col(state_spec.due) if state_spec.due else lit(None)

    def run_step(batch: Batch, cache: Callable[[DataFrame], DataFrame]) -> None:
        buffered, state, since_ms = snapshots.before(batch)
        record_count, late_count, stream_time_ms = _compute_batch_stats(
            batch.rows, since_ms
        )
        if late_count:
            logger.warning(
                "%d records of batch %s came behind the watermark",
                late_count,
                batch.name,
            )
        watermark_ms = (
            since_ms
            if stream_time_ms is None
            else max(stream_time_ms - options.disorder_ms, since_ms)
        )
        pending = (
            batch.rows.filter("_wanted").select(*buffer_schema.names).union(buffered)
        )
        records = pending.filter(f"ms <= {watermark_ms}")
        due = (keyed_state.written(batch.name) if state_spec.by_key else state).filter(
            due_ms.between(since_ms + 1, watermark_ms)
        )
        if not record_count and records.select().union(due.select()).isEmpty():
            return
        if state_spec.by_key:
            state = cache(
                keyed_state.read(
                    records.select("key").union(due.select("key")), batch.name
                )
            )
        state = process_step(
            Step(records, state, since_ms, watermark_ms, batch.name, cache)
        )
        if state_spec.by_key:
            keyed_state.upsert(state, batch.name)
            state = state.limit(0)
        snapshots.save(
            batch,
            _BatchState(pending.filter(f"ms > {watermark_ms}"), state, watermark_ms),
        )
        if record_count:
            options.save_position(batch.rows)

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows) as batch_df, ExitStack() as cache_stack:
            run_step(
                batch._replace(rows=batch_df),
                lambda df: cache_stack.enter_context(cached(df)),
            )

    record_filter = ~is_tick() if keep is None else ~is_tick() & keep
    meta_columns = (
        record_filter.alias("_wanted"),
        clock.believed.alias("_believed"),
        QUOTA,
        *options.position_columns,
    )
    return start(
        with_quota(options.clocked(stream)).select(
            *meta_columns, clock.ms.alias("ms"), *columns
        ),
        process_batch,
        options,
    )


def _compute_batch_stats(
    batch_df: DataFrame, since_ms: int
) -> tuple[int, int, int | None]:
    """Return a batch's record count, late record count and stream time. Wall-clock ticks are ignored in a backlog."""
    trusted_ms = when(col("_believed"), col("ms"))
    max_source_ms = F.max(when(col(QUOTA).isNotNull(), trusted_ms))
    return batch_df.agg(
        count_if("_wanted"),
        count_if(col("_wanted") & (col("ms") < since_ms)),
        when(has_backlog(), max_source_ms).otherwise(F.max(trusted_ms)),
    ).first()
