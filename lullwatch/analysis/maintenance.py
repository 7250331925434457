"""Match alerts to planned maintenance windows.

A range join would pair a high-volume sender's alerts with all of its windows. Instead, each window is split into
aligned time buckets, from milliseconds to centuries wide, and each bucket keeps only its lowest window id. An alert
then looks up one bucket for each width that its sender or service uses on that day, regardless of window length or
overlap.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from lullwatch.functions.clock import (
    DAY_MS,
    EARLIEST_MS,
    HOUR_MS,
    LATEST_MS,
    MINUTE_MS,
    SECOND_MS,
    arrival_ms,
    floor_to,
    is_valid_epoch_ms,
)
from lullwatch.functions.payloads import (
    ALERT_STRING_FIELDS,
    get_string_field,
    extract_timestamp,
)
from lullwatch.operators.records import with_parsed_json
from lullwatch.operators.sizing import join_dimension, measured_bytes
from lullwatch.session import checkpointed

# Each width evenly divides the next. Small ratios between widths limit the number of buckets per window.
_BUCKET_WIDTHS_MS = (
    *(1, 5, 25, 125, 500),
    *(unit * count for unit in (SECOND_MS, MINUTE_MS) for count in (1, 5, 15)),
    *(HOUR_MS, 4 * HOUR_MS),
    *(DAY_MS * 8**power for power in range(8)),
)


def with_key_and_time(alerts: DataFrame) -> DataFrame:
    """Add a raw alert's ``key`` (if a string) and ``alert_ms`` (its ``timestamp`` if valid, else its arrival time)."""
    document = col("document")
    payload_ms = extract_timestamp(document, digits_only=True)
    alert_ms = when(is_valid_epoch_ms(payload_ms), payload_ms).otherwise(arrival_ms())
    fields = {"key": get_string_field(document, "key"), "alert_ms": alert_ms}
    return (
        with_parsed_json(alerts, ALERT_STRING_FIELDS)
        .withColumns(fields)
        .drop("document")
    )


class _CachedDimension:
    """A dimension table that is checkpointed and sized once, then joined to every batch."""

    def __init__(self, rows: DataFrame, *join_keys: str):
        self.rows = checkpointed(rows)
        self._keys = join_keys
        self._size_bytes = measured_bytes(self.rows)

    def added_to(self, alerts: DataFrame, how: str = "left") -> DataFrame:
        return join_dimension(
            alerts, self.rows, self._keys, "record_id", how, self._size_bytes
        )


class MaintenancePlan:
    """A snapshot of maintenance windows ``(window_id, sender, service, start_ms, end_ms)``, indexed for lookups.

    A window with a sender applies only to that key; otherwise it applies to the listed ``senders`` of its service.
    The start is inclusive and the end is exclusive. A null end means the window is open-ended.
    """

    def __init__(self, windows: DataFrame, senders: DataFrame):
        self._services = _CachedDimension(
            senders.selectExpr("sender AS key", "service"), "key"
        )
        intervals = windows.select(
            "window_id",
            coalesce(*_build_scope_keys("sender")).alias("scope"),
            greatest("start_ms", lit(EARLIEST_MS)).alias("start"),
            least("end_ms", lit(LATEST_MS + 1)).alias("end"),
        ).filter("scope IS NOT NULL AND start < end")
        ranges = intervals.select(
            "window_id", "scope", inline(array(*_build_boundary_ranges()))
        ).filter("low < high")
        buckets = ranges.selectExpr(
            "*", "explode(sequence(low, high - width, width)) AS block"
        )
        bucket_keys = ("scope", "width", "block")
        day = floor_to("block", DAY_MS).alias("day")
        self._blocks = _CachedDimension(
            buckets.groupBy(*bucket_keys).agg(F.min("window_id").alias("window_id")),
            *bucket_keys,
        )
        short_buckets, long_buckets = (
            self._blocks.rows.filter(f"width {op} {DAY_MS}") for op in ("<=", ">")
        )
        self._short = _CachedDimension(
            short_buckets.groupBy("scope", day).agg(
                collect_set("width").alias("short")
            ),
            "scope",
            "day",
        )
        self._long = _CachedDimension(
            long_buckets.groupBy("scope").agg(collect_set("width").alias("long")),
            "scope",
        )

    def with_window(self, alerts: DataFrame) -> DataFrame:
        """Add the lowest ``window_id`` that covers each alert ``(record_id, key, alert_ms)``, or null if none does."""
        enriched_alerts = self._services.added_to(
            alerts.select("record_id", "key", "alert_ms")
        )
        scope = explode(array(*_build_scope_keys("key"))).alias("scope")
        scoped_alerts = enriched_alerts.select(
            "record_id", "alert_ms", floor_to("alert_ms", DAY_MS).alias("day"), scope
        )
        widths = concat(*(coalesce(name, array()) for name in ("short", "long")))
        lookup_keys = (
            self._short.added_to(
                self._long.added_to(scoped_alerts.filter("scope IS NOT NULL"))
            )
            .withColumn("width", explode(widths))
            .selectExpr(
                "record_id",
                "scope",
                "width",
                "alert_ms - pmod(alert_ms, width) AS block",
            )
        )
        matches = self._blocks.added_to(lookup_keys, "inner")
        return alerts.join(
            matches.groupBy("record_id").agg(F.min("window_id").alias("window_id")),
            "record_id",
            "left",
        )


def _build_scope_keys(sender_col: str) -> list[Column]:
    # Put the name first, because sorting is only fast when key prefixes differ.
    return [concat(sender_col, lit(" sender")), concat("service", lit(" service"))]


def _build_boundary_ranges() -> list[Column]:
    """For each width, build the ranges at both ends of a window not covered by full buckets of the next width."""

    def align_bounds(width: int) -> tuple[Column, Column]:
        return -floor_to(-col("start"), width), floor_to("end", width)

    def build_range(width: int, low: Column, high: Column) -> Column:
        return struct(
            lit(width).cast("long").alias("width"), low.alias("low"), high.alias("high")
        )

    ranges = [build_range(_BUCKET_WIDTHS_MS[-1], *align_bounds(_BUCKET_WIDTHS_MS[-1]))]
    for width, next_width in pairwise(_BUCKET_WIDTHS_MS):
        (low, high), (inner_low, inner_high) = align_bounds(width), align_bounds(
            next_width
        )
        ranges.append(build_range(width, low, least(inner_low, high)))
        ranges.append(build_range(width, greatest(inner_low, inner_high), high))
    return ranges
