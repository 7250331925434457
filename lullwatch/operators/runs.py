"""Sessionize rows into runs: maximal sequences of a key's rows in which no gap exceeds a threshold."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    least,
    lit,
    make_interval,
    session_window,
    timestamp_millis,
    when,
)

from lullwatch.functions.clock import HOUR_MS, floor_to
from lullwatch.operators.measures import Measure, max_measure

_HOUR = "_hour"

# Longer than any history, but short enough for a session's end to be a valid timestamp.
_MAX_SESSION_GAP_MS = 10**15


def session_gap_interval(gap_ms: Column) -> Column:
    """Convert milliseconds to the interval type that ``session_window`` expects for a dynamic gap."""
    return make_interval(secs=lit(0.001)) * least(gap_ms, lit(_MAX_SESSION_GAP_MS))


def run_window(time_col: str, gap_ms: Column) -> Column:
    """Return a session window that groups a row with those up to and including ``gap_ms`` after its ``time_col``."""
    # The extra half millisecond cannot reach a later row, and keeps zero-length sessions from being dropped.
    return session_window(
        timestamp_millis(time_col), session_gap_interval(gap_ms + 0.5)
    )


class PreviousRuns(NamedTuple):
    """Runs found in earlier input up to ``until_ms``, with the output schema of :func:`find_runs`."""

    runs: DataFrame
    until_ms: Column | int


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    max_gap_ms: int | str,
    previous_runs: PreviousRuns | None = None,
    **measures: Measure
) -> DataFrame:
    """Group rows into runs by their ``ms``; a gap of exactly ``max_gap_ms`` continues a run.

    ``max_gap_ms`` is a number, or the name of a column that is constant per key and is kept in the result.
    Returns the keys, ``first_ms``, ``last_ms`` and one column per measure. Rows may extend ``previous_runs`` at
    either end, or fall inside them.

    Runs are first built within each hour, after map-side aggregation of rows with the same timestamp. Only
    runs close enough to an hour boundary to cross it, at most two per hour, are then merged with the key's
    runs from other hours. This distributes even a single hot key across the cluster.
    """
    has_per_key_gap = isinstance(max_gap_ms, str)
    gap = col(max_gap_ms) if has_per_key_gap else lit(max_gap_ms)
    group_cols = [*keys, max_gap_ms] if has_per_key_gap else [*keys]
    measures = {"last_ms": max_measure("ms"), **measures}

    values = (measure.value.alias(name) for name, measure in measures.items())
    points = df.select(
        *group_cols,
        floor_to("ms", HOUR_MS).alias(_HOUR),
        col("ms").alias("first_ms"),
        *values
    )
    hourly_runs = _merge_adjacent_spans(points, group_cols, gap, measures)

    first_ms = col("first_ms")
    last_ms = col("last_ms")
    hour_ms = col(_HOUR)
    is_interior = (first_ms - gap >= hour_ms) & (last_ms + gap < hour_ms + HOUR_MS)
    if previous_runs is not None:
        hourly_runs = hourly_runs.unionByName(
            previous_runs.runs, allowMissingColumns=True
        )
        is_interior &= first_ms - gap > previous_runs.until_ms
    regrouped = hourly_runs.withColumn(_HOUR, when(is_interior, hour_ms))
    return _merge_adjacent_spans(
        regrouped, group_cols, last_ms - first_ms + gap, measures
    ).drop(_HOUR)


def _merge_adjacent_spans(
    spans: DataFrame,
    group_cols: Sequence[str],
    gap_ms: Column,
    measures: Mapping[str, Measure],
) -> DataFrame:
    return (
        spans.groupBy(*group_cols, _HOUR, run_window("first_ms", gap_ms))
        .agg(
            *(measure.aggregate(name).alias(name) for name, measure in measures.items())
        )
        .selectExpr(
            *group_cols,
            _HOUR,
            "unix_millis(session_window.start) AS first_ms",
            *measures
        )
    )
