"""Silence detection on historical data.

A *run* is a session: a maximal sequence of a key's records in which no gap exceeds the key's threshold. Each run
produces exactly one alert, due one threshold after its last record and reporting its record count. A long silence
therefore alerts once, and a key with no records never alerts. Every record counts, regardless of its payload.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lit,
    max_by,
    row_number,
    timestamp_millis,
    unix_millis,
    when,
)

from lullwatch.analysis.senders import DEFAULT_THRESHOLD_MS, find_sender_silences
from lullwatch.functions.alerts import SHARED_KEY, format_alert_text, key_or_shared
from lullwatch.functions.clock import MINUTE_MS, arrival_ms
from lullwatch.functions.payloads import HEARTBEAT, has_type
from lullwatch.operators.measures import max_measure, min_measure, sum_measure
from lullwatch.operators.runs import PreviousRuns, find_runs, run_window
from lullwatch.operators.scans import (
    PART,
    ROWS_PER_PART,
    SLICE,
    aggregate_following,
    with_balanced_slices,
    with_fixed_slices,
    aggregate_preceding,
)
from lullwatch.operators.sizing import join_dimension
from lullwatch.session import checkpointed

RUN_SCHEMA = "key string, first_ms long, last_ms long, records long, deadline_ms long"


@dataclass(frozen=True, eq=False)
class SilenceRule:
    """The grouping key and thresholds used for silence detection.

    ``key`` is a column or column name; records without a key (by default, all of them) use the shared key ``all``.
    ``senders`` provides per-key threshold overrides. Other keys, and the shared key, use ``threshold_ms``.
    """

    key: Column | str | None = None
    threshold_ms: int = DEFAULT_THRESHOLD_MS
    senders: DataFrame | None = None

    def __post_init__(self) -> None:
        if self.threshold_ms <= 0:
            raise ValueError("the threshold must be positive")

    def key_column(self) -> Column:
        """Return the grouping key expression, aliased as ``key``."""
        return (lit(SHARED_KEY) if self.key is None else key_or_shared(self.key)).alias(
            "key"
        )

    def with_threshold(self, df: DataFrame, salt_by: str | None = "ms") -> DataFrame:
        """Add ``threshold_ms`` to a DataFrame with a ``key`` column."""
        default = lit(self.threshold_ms).cast("long")
        if self.senders is None:
            return df.withColumn("threshold_ms", default)
        overrides = self.senders.filter(
            f"threshold_ms > 0 AND sender <> '{SHARED_KEY}'"
        )
        joined = join_dimension(
            df, overrides.selectExpr("sender AS key", "threshold_ms"), ["key"], salt_by
        )
        return joined.withColumn("threshold_ms", coalesce("threshold_ms", default))


def detect_runs(
    events: DataFrame, rule: SilenceRule, previous_runs: PreviousRuns | None = None
) -> DataFrame:
    """Sessionize ``(key, ms)`` events into runs with the columns of ``RUN_SCHEMA``.

    Any additional columns are preserved and used as grouping keys. ``previous_runs`` holds the runs left
    open by earlier input, which these events may extend or fall within.
    """
    keys = [name for name in events.columns if name != "ms"]
    if previous_runs is not None:
        previous_runs = previous_runs._replace(
            runs=rule.with_threshold(
                previous_runs.runs.drop("deadline_ms"), salt_by=None
            )
        )
    runs = find_runs(
        rule.with_threshold(events),
        keys,
        "threshold_ms",
        previous_runs,
        records=sum_measure(lit(1)),
    )
    return runs.selectExpr(
        *keys, "first_ms", "last_ms", "records", "last_ms + threshold_ms AS deadline_ms"
    )


def merge_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Merge a key's runs where one starts at or before another's deadline. Intended for a few runs per key."""
    return (
        runs.groupBy(
            "key", run_window("first_ms", col("deadline_ms") - col("first_ms"))
        )
        .agg(
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
            F.sum("records").alias("records"),
            max_by("deadline_ms", "last_ms").alias("deadline_ms"),
        )
        .drop("session_window")
    )


def runs_to_alerts(runs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Convert each run to a ``(key, alert, timestamp)`` alert, timestamped at the run's deadline."""
    return runs.select(
        "key",
        format_alert_text("records").alias("alert"),
        col("deadline_ms").alias("timestamp"),
        *extra_cols,
    )


def missing_events(
    records: DataFrame,
    rule: SilenceRule,
    clock: str = "arrived_at",
    as_of_ms: int | None = None,
) -> DataFrame:
    """Return one alert per silence, based on the timestamp column named by ``clock``.

    With ``as_of_ms``, return only the alerts that would have fired by then. Rows with a null timestamp are skipped.
    """
    if as_of_ms is not None:
        records_as_of = records.filter(col(clock) < timestamp_millis(lit(as_of_ms + 1)))
        return missing_events(records_as_of, rule, clock).filter(
            col("timestamp") <= as_of_ms
        )
    return runs_to_alerts(
        detect_runs(
            records.select(rule.key_column(), unix_millis(clock).alias("ms")), rule
        )
    )


def get_last_seen(
    records: DataFrame, rule: SilenceRule, now_ms: int | None = None
) -> DataFrame:
    """Return each key's last-seen time and whether it is overdue at ``now_ms`` (default: the latest arrival)."""
    latest = records.groupBy(rule.key_column()).agg(F.max(arrival_ms()).alias("ms"))
    now = latest.agg(F.max("ms")).scalar() if now_ms is None else lit(now_ms)
    return (
        rule.with_threshold(latest, salt_by=None)
        .withColumn("silent_ms", now - col("ms"))
        .selectExpr(
            "key",
            "ms AS last_seen_ms",
            "ms + threshold_ms AS deadline_ms",
            "silent_ms",
            "silent_ms >= threshold_ms AS overdue",
        )
    )


def add_count_since_alert(
    records: DataFrame, rule: SilenceRule, rows_per_partition: int = ROWS_PER_PART
) -> DataFrame:
    """Assign each record a run number and a running count that resets after each alert.

    Runs are numbered within hourly window partitions, with skewed hours split into partitions of about
    ``rows_per_partition`` records. One summary row per partition then provides the offsets from the key's earlier ones.
    """
    order_cols = ["arrival_ms", "record_id"]
    partition_cols = ["key", SLICE, PART]
    keyed = records.select(
        "record_id", rule.key_column(), arrival_ms().alias("arrival_ms")
    )
    sliced = with_balanced_slices(
        rule.with_threshold(keyed, "record_id"),
        ["key"],
        order_cols,
        "arrival_ms",
        rows_per_partition,
    )
    ordered_window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_run_start = col("arrival_ms") - lag("arrival_ms").over(ordered_window) > col(
        "threshold_ms"
    )
    numbered = sliced.withColumn("place", row_number().over(ordered_window))
    with_run_starts = numbered.withColumn(
        "start", when(is_run_start, col("place"))
    ).withColumns(
        {
            "starts": count("start").over(cumulative_window),
            "last_start": F.max("start").over(cumulative_window),
        }
    )
    summaries = with_run_starts.groupBy(*partition_cols, "threshold_ms").agg(
        F.min("arrival_ms").alias("first_ms"),
        F.max("arrival_ms").alias("last_ms"),
        count("*").alias("records"),
        count("start").alias("starts"),
        F.max("start").alias("last_start"),
    )
    return with_run_starts.join(
        _compute_run_offsets(checkpointed(summaries)), partition_cols
    ).selectExpr(
        "record_id",
        "key",
        "arrival_ms",
        "first_run_no + starts AS run_no",
        "coalesce(place - last_start + 1, open_records + place) AS running_count",
    )


def _compute_run_offsets(summaries: DataFrame) -> DataFrame:
    """Compute the run number of each partition's first record, and that run's record count in earlier partitions."""
    partitions = summaries.withColumnRenamed(PART, "part")
    record_offsets = aggregate_preceding(
        partitions,
        ["key"],
        ["part"],
        previous_ms=max_measure("last_ms"),
        earlier=sum_measure("records"),
    )
    record_offsets = record_offsets.withColumn(
        "opens", expr("previous_ms IS NULL OR first_ms - previous_ms > threshold_ms")
    )
    run_offsets = aggregate_preceding(
        checkpointed(record_offsets),
        ["key"],
        ["part"],
        runs=sum_measure(expr("starts + int(opens)")),
        run_start=max_measure(
            expr("earlier + coalesce(last_start, IF(opens, 1, NULL))")
        ),
    )
    return run_offsets.selectExpr(
        "key",
        SLICE,
        f"part AS {PART}",
        "runs + int(opens) AS first_run_no",
        "IF(opens, 0, earlier - run_start + 1) AS open_records",
    )


def missing_heartbeats(records: DataFrame, rule: SilenceRule) -> DataFrame:
    """Alert when a key's heartbeats stop, even if other records would mask the silence.

    ``other_records`` counts the non-heartbeat records that arrived between the last heartbeat and the alert.
    """
    events = records.select(
        rule.key_column(), arrival_ms().alias("ms"), has_type(HEARTBEAT).alias("beat")
    )
    # A single pass sessionizes heartbeats and, using a maximum gap of zero, counts other records per millisecond.
    with_max_gap = rule.with_threshold(events).withColumn(
        "gap_ms", expr("IF(beat, threshold_ms, 0)")
    )
    runs = find_runs(
        with_max_gap, ["key", "beat"], "gap_ms", records=sum_measure(lit(1))
    )
    timeline = checkpointed(
        runs.selectExpr(
            "key",
            "last_ms AS ms",
            "beat",
            "records",
            "IF(beat, last_ms + gap_ms, NULL) AS deadline_ms",
        )
    )
    with_deadlines = aggregate_preceding(
        with_fixed_slices(timeline),
        ["key"],
        ["ms", "beat"],
        inclusive=True,
        timestamp=max_measure("deadline_ms"),
    )
    return (
        with_deadlines.filter("ms <= timestamp")
        .groupBy("key", "timestamp")
        .agg(
            expr("sum(IF(beat, records, 0)) AS heartbeats"),
            expr("sum(IF(beat, 0, records)) AS other_records"),
        )
    )


def masked_silences(records: DataFrame, senders: DataFrame) -> DataFrame:
    """Count each sender's silences, and how many would be masked by other senders' records under a shared key."""
    arrival_times = with_fixed_slices(
        records.select(arrival_ms().alias("from_ms")).distinct(),
        "from_ms",
        10 * MINUTE_MS,
    )
    next_arrivals = aggregate_following(
        arrival_times, [], ["from_ms"], next_ms=min_measure("from_ms")
    )
    masked_at = when(col("next_ms") <= col("down_ms"), col("down_ms"))
    return (
        find_sender_silences(records, senders)
        .filter("from_ms IS NOT NULL")
        .join(next_arrivals, "from_ms", "left")
        .groupBy("sender")
        .agg(
            count("*").alias("silences"),
            count(masked_at).alias("masked"),
            F.min(masked_at).alias("first_masked_ms"),
        )
    )
