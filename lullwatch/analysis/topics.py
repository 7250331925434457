"""Topic health checks: corrupt records, schema drift, offset gaps and consumer lag.

These reports take the records of several topics in one DataFrame, as returned by :func:`union_topics`.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    inline_outer,
    is_valid_utf8,
    lit,
    struct,
    when,
)

from lullwatch.functions.clock import DAY_MS, arrival_ms
from lullwatch.functions.payloads import infer_field_types, extract_timestamp
from lullwatch.operators.measures import max_measure
from lullwatch.operators.records import with_defect
from lullwatch.operators.scans import with_fixed_slices, aggregate_preceding
from lullwatch.operators.sizing import join_dimension

EVENTS = "events"
ALERTS = "alerts"

# The fields that each topic's schema declares, with their JSON types.
DECLARED_FIELDS = (
    (EVENTS, "type", "string"),
    (EVENTS, "message", "string"),
    (EVENTS, "timestamp", "number"),
    (ALERTS, "key", "string"),
    (ALERTS, "alert", "string"),
    (ALERTS, "timestamp", "number"),
)

OFFSETS_PER_BUCKET = 1 << 16


def union_topics(**topics: DataFrame) -> DataFrame:
    """Union the records of the given topics, adding the topic name as a ``topic`` column."""
    topic_dfs = (
        records.select(
            lit(name).alias("topic"),
            "record_id",
            "partition_id",
            "log_offset",
            "arrived_at",
            "payload",
        )
        for name, records in topics.items()
    )
    return reduce(DataFrame.union, topic_dfs)


def corrupt_records(
    records: DataFrame, max_clock_skew_ms: int = 7 * DAY_MS
) -> DataFrame:
    """Return records that are malformed or have a missing or out-of-range ``timestamp``, with a ``reason`` column."""
    event_time = col("stated_ms")
    arrival_time = arrival_ms()
    reason = coalesce(
        when(~is_valid_utf8(col("payload").cast("string")), "bad_utf8"),
        col("defect"),
        when(event_time.isNull(), "no_timestamp"),
        when(
            ~event_time.between(
                arrival_time - max_clock_skew_ms, arrival_time + max_clock_skew_ms
            ),
            "bad_clock",
        ),
    )
    parsed = with_defect(records).withColumn(
        "stated_ms", extract_timestamp(col("document"))
    )
    return parsed.select(*records.columns, reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Profile each topic's top-level JSON fields by type: count, first and last seen, and whether the schema matches."""
    declared_fields_sql = ", ".join(map(str, DECLARED_FIELDS))
    # Use inline_outer: with inline, Spark would add a filter on the array and parse every payload twice.
    return (
        records.withColumn("fields", infer_field_types())
        .select("topic", arrival_ms().alias("ms"), inline_outer("fields"))
        .groupBy("topic", "field", "kind")
        .agg(
            count("*").alias("records"),
            F.min("ms").alias("first_ms"),
            F.max("ms").alias("last_ms"),
        )
        .filter("field IS NOT NULL")
        .withColumn(
            "declared", expr(f"(topic, field, kind) IN ({declared_fields_sql})")
        )
    )


def offset_holes(records: DataFrame) -> DataFrame:
    """Find missing offset ranges within each partition, with the arrival times before and after each range."""
    offsets = records.select(
        "topic", "partition_id", "log_offset", arrival_ms().alias("ms")
    )
    with_previous = aggregate_preceding(
        with_fixed_slices(offsets, "log_offset", OFFSETS_PER_BUCKET),
        ["topic", "partition_id"],
        ["log_offset"],
        previous=max_measure(struct("log_offset", "ms")),
    )
    return with_previous.filter("log_offset > previous.log_offset + 1").selectExpr(
        "topic",
        "partition_id",
        "previous.log_offset + 1 AS first_missing",
        "log_offset - 1 AS last_missing",
        "log_offset - previous.log_offset - 1 AS missing",
        "previous.ms AS before_ms",
        "ms AS after_ms",
    )


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return each consumer group's last committed ``next_offset`` per partition, even if that commit was a rewind."""
    latest = F.max(struct("committed_at", "next_offset")).alias("latest")
    grouped = commits.groupBy("consumer_group", "topic", "partition_id").agg(latest)
    return grouped.select("consumer_group", "topic", "partition_id", "latest.*")


def consumer_lag(
    records: DataFrame, commits: DataFrame, subscriptions: DataFrame | None = None
) -> DataFrame:
    """Compute the pending record count and oldest pending arrival time per consumer group and partition.

    ``subscriptions`` lists ``consumer_group`` and ``topic`` pairs; it defaults to those found in ``commits``.
    """
    subscriptions = (
        (commits if subscriptions is None else subscriptions)
        .select("consumer_group", "topic")
        .distinct()
    )
    partition_keys = ["topic", "partition_id"]
    consumer_keys = ["consumer_group", *partition_keys]
    committed_offsets = get_committed_offsets(commits).drop("committed_at")
    offsets = records.select(*partition_keys, "log_offset", arrival_ms().alias("ms"))
    partition_stats = offsets.groupBy(*partition_keys).agg(
        (F.max("log_offset") + 1).alias("end_offset"),
        count("*").alias("records"),
        F.min("ms").alias("oldest_ms"),
    )
    backlog = (
        join_dimension(
            offsets,
            committed_offsets,
            partition_keys,
            salt_by="log_offset",
            how="inner",
        )
        .filter("log_offset >= next_offset")
        .groupBy(*consumer_keys)
        .agg(count("*").alias("unread"), F.min("ms").alias("oldest_unread_ms"))
    )
    return (
        partition_stats.join(subscriptions, "topic")
        .join(
            committed_offsets.join(backlog, consumer_keys, "left"),
            consumer_keys,
            "left",
        )
        .selectExpr(
            *consumer_keys,
            "next_offset",
            "end_offset",
            "IF(next_offset IS NULL, records, coalesce(unread, 0)) AS pending",
            "IF(next_offset IS NULL, oldest_ms, oldest_unread_ms) AS oldest_pending_ms",
        )
    )
