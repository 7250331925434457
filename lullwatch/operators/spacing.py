"""Group a key's rows into cooldown periods. Its first row starts one, as does the first row after each one expires.

The rule is sequential, since each cooldown's start depends on the previous one. However, an hour's first cooldown
start (its *entry*) can only be one of its first few timestamps, so all hours compute in parallel the last cooldown
start (the *exit*) for each possible entry. One binary search per hour then chains a key's hours together, after
which each hour derives its remaining starts independently.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    collect_set,
    concat,
    element_at,
    sort_array,
    when,
)

from lullwatch.functions.clock import HOUR_MS, floor_to
from lullwatch.operators.measures import Measure

# Sentinel start for a key with no previous cooldown, early enough that it has always expired.
_MIN_TIME_MS = -(1 << 62)


def aggregate_by_cooldown(
    df: DataFrame, pause_ms: int, **measures: Measure
) -> DataFrame:
    """Aggregate rows with ``key`` and ``ms`` by cooldown period. Return the key, the period start and the measures."""
    bucketed = df.withColumn("hour_ms", floor_to("ms", HOUR_MS))
    cooldown_start = array_max(F.filter("starts", lambda ms: ms <= col("ms")))
    return (
        bucketed.join(_find_cooldown_starts(bucketed, pause_ms), ["key", "hour_ms"])
        .groupBy("key", cooldown_start.alias("ms"))
        .agg(
            *(
                measure.aggregate(measure.value).alias(name)
                for name, measure in measures.items()
            )
        )
    )


def _find_cooldown_starts(bucketed: DataFrame, pause_ms: int) -> DataFrame:
    """Return the cooldown ``starts`` for each key and hour, including the last start before that hour."""
    if pause_ms <= 0:
        raise ValueError("the pause must be positive")

    def append_if_expired(starts: Column, ms: Column) -> Column:
        return when(
            ms >= element_at(starts, -1) + pause_ms, concat(starts, array(ms))
        ).otherwise(starts)

    # An hour has at most 3.6 million distinct timestamps, regardless of row count.
    hours = bucketed.groupBy("key", "hour_ms").agg(
        sort_array(collect_set("ms")).alias("times")
    )
    transition_schema = (
        "key string, hour_ms long, entries array<long>, exits array<long>"
    )
    previous_starts = (
        hours.mapInArrow(
            partial(_compute_hour_transitions, pause_ms=pause_ms), transition_schema
        )
        .repartition("key")
        .sortWithinPartitions("key", "hour_ms")
        .mapInArrow(
            partial(_resolve_previous_starts, pause_ms=pause_ms),
            "key string, hour_ms long, before long",
        )
    )
    starts = aggregate("times", array("before"), append_if_expired)
    return hours.join(previous_starts, ["key", "hour_ms"]).select(
        "key", "hour_ms", starts.alias("starts")
    )


def _compute_hour_transitions(
    hours: Iterator[pa.RecordBatch], pause_ms: int
) -> Iterator[pa.RecordBatch]:
    """Yield each hour's possible exits (last cooldown starts), each paired with the latest entry that leads to it."""
    for batch in hours:
        sizes = batch["times"].value_lengths().to_numpy()
        times = batch["times"].flatten().to_numpy()
        indices = np.arange(len(times))
        hour_idx = np.repeat(np.arange(len(batch)), sizes)
        # Concatenate the hours into one timeline, so a single search finds the next cooldown start for every timestamp.
        timeline = times % HOUR_MS + hour_idx * HOUR_MS
        next_idx = np.searchsorted(timeline, timeline + min(pause_ms, HOUR_MS))
        hour_ends = np.cumsum(sizes)
        exit_idx = np.where(next_idx < hour_ends[hour_idx], next_idx, indices)
        while not np.array_equal(jump_idx := exit_idx[exit_idx], exit_idx):
            exit_idx = jump_idx
        entries = indices[indices <= next_idx[hour_ends - sizes][hour_idx]]
        entries = entries[np.diff(exit_idx[entries], append=-1) != 0]
        offsets = np.searchsorted(entries, [0, *hour_ends]).astype(np.int32)
        arrays = [
            pa.ListArray.from_arrays(offsets, times[idx])
            for idx in (entries, exit_idx[entries])
        ]
        yield pa.record_batch(
            [batch["key"], batch["hour_ms"], *arrays],
            ["key", "hour_ms", "entries", "exits"],
        )


def _resolve_previous_starts(
    crossings: Iterator[pa.RecordBatch], pause_ms: int
) -> Iterator[pa.RecordBatch]:
    """Yield the last cooldown start before each hour, given transitions sorted by key and hour."""
    current_key, last_start = None, _MIN_TIME_MS
    for batch in crossings:
        previous_starts = []
        for key, entries, exits in zip(
            batch["key"].to_pylist(), batch["entries"], batch["exits"]
        ):
            if key != current_key:
                current_key, last_start = key, _MIN_TIME_MS
            previous_starts.append(last_start)
            if (
                entry_idx := np.searchsorted(entries.values, last_start + pause_ms)
            ) < len(exits):
                last_start = exits[entry_idx].as_py()
        yield batch.select(["key", "hour_ms"]).append_column(
            "before", pa.array(previous_starts, pa.int64())
        )
