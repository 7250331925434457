"""Idempotent replay of a topic into a table that may already contain some of its records."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, min_by, struct, when

from lullwatch.analysis.topics import ALERTS, EVENTS
from lullwatch.functions.alerts import parse_alert_count
from lullwatch.operators.records import (
    encode_alerts,
    parse_alerts,
    parse_events,
    get_rejected_records,
    clear_valid_payloads,
)
from lullwatch.session import cached, overridden, small_split_conf
from lullwatch.sources.tables import Table

_EVENT_KEY_COLUMNS = ["sender", "type", "message", "timestamp"]
_ALERT_KEY_COLUMNS = ["key", "timestamp"]
_KEY_REJECT_REASON_SQL = (
    "CASE WHEN key IS NULL THEN 'no_key' WHEN timestamp IS NULL THEN 'no_timestamp' END"
)


def merge_events(records: DataFrame, events: Table, quarantine: Table) -> None:
    """Deduplicate the events in the raw records and append those not already in the table.

    Only the affected day partitions are read. Existing rows are left unchanged, including duplicates.
    """
    with _cache_parsed_records(parse_events(records)) as parsed:
        quarantine.append_missing(get_rejected_records(parsed, EVENTS))
        valid_df = parsed.filter("defect IS NULL")
        existing_df = events.read(events.partitions_of(valid_df)).select(
            *_EVENT_KEY_COLUMNS, lit(True).alias("stored")
        )
        # Deduplicate and match existing rows in one aggregation; a null-safe join would add another shuffle.
        deduplicated_df = (
            valid_df.unionByName(existing_df, allowMissingColumns=True)
            .groupBy(*_EVENT_KEY_COLUMNS)
            .agg(
                F.min("record_id").alias("record_id"),
                min_by("arrived_at", "record_id").alias("arrived_at"),
                count("stored").alias("stored"),
            )
        )
        events.append(events.clustered(deduplicated_df.filter("stored = 0")))


def import_alerts(source_df: DataFrame, alerts: Table, quarantine: Table) -> None:
    """Upsert external ``(key, alert, timestamp)`` rows, keeping the maximum ``alert`` text among duplicates."""
    validated_df = source_df.withColumn("defect", expr(_KEY_REJECT_REASON_SQL))
    quarantine.append(encode_alerts(get_rejected_records(validated_df, ALERTS)))
    _upsert(validated_df.filter("defect IS NULL"), alerts)


def upsert_alerts(records: DataFrame, alerts: Table, quarantine: Table) -> None:
    """Upsert raw alert records by key and timestamp, keeping the latest arrival.

    Each affected day partition is rewritten with one row per key and timestamp.
    """
    parsed = parse_alerts(records).withColumn(
        "defect", coalesce("defect", expr(_KEY_REJECT_REASON_SQL))
    )
    with _cache_parsed_records(parsed) as validated_df:
        quarantine.append_missing(get_rejected_records(validated_df, ALERTS))
        _upsert(validated_df.filter("defect IS NULL"), alerts)


def classify_upsert_actions(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Label each alert's upsert action: ``kept``, ``inserted``, ``updated`` or ``unchanged`` (reissued, same text)."""
    previous_df = before_df.select(
        *_ALERT_KEY_COLUMNS, struct("record_id", "alert").alias("earlier")
    )
    action = (
        when(col("earlier").isNull(), "inserted")
        .when(expr("record_id <=> earlier.record_id"), "kept")
        .when(expr("alert <=> earlier.alert"), "unchanged")
        .otherwise("updated")
    )
    return after_df.join(previous_df, _ALERT_KEY_COLUMNS, "left").select(
        *_ALERT_KEY_COLUMNS, "alert", action.alias("action")
    )


@contextmanager
def _cache_parsed_records(parsed: DataFrame) -> Iterator[DataFrame]:
    """Cache parsed records using small input splits, so partition size does not grow with the topic."""
    spark = parsed.sparkSession
    with overridden(spark, small_split_conf(spark)), cached(
        clear_valid_payloads(parsed)
    ) as cached_df:
        yield cached_df


def _upsert(incoming_df: DataFrame, alerts: Table) -> None:
    days = alerts.partitions_of(incoming_df) if alerts.partitions() else []
    usage = alerts.usage(days)
    existing_df = alerts.read(days)
    latest_df = (
        existing_df.dropna(subset=_ALERT_KEY_COLUMNS)
        .unionByName(incoming_df, allowMissingColumns=True)
        .groupBy(*_ALERT_KEY_COLUMNS)
        .agg(F.max(struct("arrived_at", "record_id", "alert")).alias("winner"))
        .select(
            *_ALERT_KEY_COLUMNS,
            "winner.*",
            parse_alert_count("winner.alert").alias("event_count"),
        )
    )
    # A loader may have written alerts with a null key or timestamp. No upsert can match them, so preserve them.
    null_key_df = existing_df.filter(f"{_KEY_REJECT_REASON_SQL} IS NOT NULL")
    alerts.overwrite(
        alerts.clustered(latest_df.unionByName(null_key_df, allowMissingColumns=True)),
        based_on=usage,
    )
