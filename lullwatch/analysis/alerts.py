"""Analysis of stored alerts ``(key, alert, timestamp)``, on their own or combined with stored events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from lullwatch.functions.alerts import SHARED_KEY, parse_alert_count
from lullwatch.functions.clock import (
    DAY_MS,
    LATEST_MS,
    MINUTE_MS,
    floor_to,
    is_valid_epoch_ms,
    utc_date,
)
from lullwatch.functions.payloads import ERROR
from lullwatch.operators.measures import max_measure, sum_measure
from lullwatch.operators.runs import find_runs
from lullwatch.operators.scans import with_fixed_slices, aggregate_preceding
from lullwatch.operators.trailing import trailing_sum
from lullwatch.session import checkpointed

INCIDENT_GAP_MS = 5 * MINUTE_MS


def distinct_alerts(alerts: DataFrame) -> DataFrame:
    """Deduplicate alerts by ``key`` and valid timestamp ``ms``, keeping the maximum reported count as ``stated``."""
    valid_alerts = alerts.filter(
        col("key").isNotNull() & is_valid_epoch_ms("timestamp")
    )
    return valid_alerts.groupBy("key", col("timestamp").alias("ms")).agg(
        F.max(parse_alert_count()).alias("stated")
    )


def alert_incidents(alerts: DataFrame, gap_ms: int = INCIDENT_GAP_MS) -> DataFrame:
    """Sessionize alerts by key with a maximum gap of ``gap_ms``, returning one row per incident."""
    incidents = find_runs(
        distinct_alerts(alerts),
        ["key"],
        gap_ms,
        alerts=sum_measure(lit(1)),
        events=sum_measure(zeroifnull("stated")),
    )
    with_previous = aggregate_preceding(
        with_fixed_slices(incidents, "first_ms"),
        ["key"],
        ["first_ms"],
        previous_ms=max_measure("last_ms"),
    )
    return with_previous.selectExpr(
        "key",
        "first_ms AS opened_ms",
        "last_ms",
        "alerts",
        "events",
        "first_ms - previous_ms AS quiet_before_ms",
    )


def flapping_keys(
    alerts: DataFrame, max_records: int = 3, min_streak: int = 5
) -> DataFrame:
    """Detect flapping senders by finding streaks of alerts that each fired after at most ``max_records`` records."""
    flagged = distinct_alerts(alerts).withColumn(
        "brief", expr(f"(stated <= {max_records}) IS TRUE")
    )
    streaks = aggregate_preceding(
        with_fixed_slices(flagged),
        ["key"],
        ["ms"],
        steady_ms=max_measure(expr("IF(brief, NULL, ms)")),
    )
    return (
        streaks.filter("brief")
        .groupBy("key", "steady_ms")
        .agg(
            F.min("ms").alias("start_ms"),
            F.max("ms").alias("end_ms"),
            count("*").alias("alerts"),
            F.sum("stated").alias("events"),
        )
        .filter(col("alerts") >= min_streak)
        .drop("steady_ms")
    )


def noisiest_keys(alerts: DataFrame, senders: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` keys by alert count per UTC day, with their share of alerts and previous day's count."""
    daily_counts = checkpointed(
        distinct_alerts(alerts)
        .groupBy(utc_date("ms").alias("day"), "key")
        .agg(count("*").alias("alerts"))
    )
    # Spark applies the rank limit within each task before the shuffle, so no single task receives all of a day's keys.
    rank = row_number().over(Window.partitionBy("day").orderBy(desc("alerts"), "key"))
    return (
        daily_counts.withColumn("place", rank)
        .filter(col("place") <= top_n)
        .join(
            daily_counts.groupBy("day").agg(F.sum("alerts").alias("all_alerts")),
            "day",
            "left",
        )
        .join(
            daily_counts.selectExpr(
                "date_add(day, 1) AS day", "key", "alerts AS before"
            ),
            ["day", "key"],
            "left",
        )
        .join(senders.selectExpr("sender AS key", "service"), "key", "left")
        .selectExpr(
            "day",
            "place",
            "key",
            "service",
            "alerts",
            "alerts / all_alerts AS share",
            "coalesce(before, 0) AS previous_alerts",
        )
    )


def alert_storms(
    alerts: DataFrame, baseline_minutes: int = 60, factor: int = 10, min_keys: int = 3
) -> DataFrame:
    """Find minutes where the number of alerting keys exceeds ``factor`` times the trailing per-minute average."""
    minute_counts = (
        distinct_alerts(alerts)
        .groupBy(floor_to("ms", MINUTE_MS).alias("ms"))
        .agg(count_distinct("key").alias("breadth"), count("*").alias("alerts"))
    )
    key_count = col("breadth")
    baseline_sum = col("recent") - key_count
    return (
        trailing_sum(
            minute_counts, [], "breadth", baseline_minutes * MINUTE_MS, "recent"
        )
        .filter(
            (key_count >= min_keys)
            & (key_count * baseline_minutes > baseline_sum * factor)
        )
        .select(
            col("ms").alias("minute_ms"),
            "breadth",
            "alerts",
            (baseline_sum / baseline_minutes).alias("baseline"),
        )
    )


def alert_count_audit(alerts: DataFrame, events: DataFrame, since_ms: int) -> DataFrame:
    """Reconcile each alert's reported count with the events stored since the previous alert for its key.

    Only intervals starting at or after ``since_ms``, from which the stored events are complete, are checked. The
    shared key counts events from all senders.
    """
    keys = array_distinct(array(lit(SHARED_KEY), coalesce("sender", lit(SHARED_KEY))))
    event_counts = (
        events.filter(col("timestamp").between(since_ms, LATEST_MS))
        .select(explode(keys).alias("key"), col("timestamp").alias("ms"))
        .groupBy("key", "ms")
        .agg(count("*").alias("events"))
        .withColumn("is_alert", lit(False))
    )
    alert_rows = (
        distinct_alerts(alerts)
        .filter(col("ms") >= since_ms)
        .withColumn("is_alert", lit(True))
    )
    timeline = with_fixed_slices(
        event_counts.unionByName(alert_rows, allowMissingColumns=True)
    )
    alert_ms = expr("IF(is_alert, ms, NULL)")
    reported_count = col("stated")
    actual_count = col("found")
    audit_status = (
        when(reported_count.isNull(), "no_count")
        .when(actual_count == reported_count, "match")
        .when(actual_count < reported_count, "events_missing")
        .otherwise("events_extra")
    )
    return (
        aggregate_preceding(
            timeline, ["key"], ["ms", "is_alert"], previous_ms=max_measure(alert_ms)
        )
        .groupBy("key", "previous_ms")
        .agg(
            F.max(alert_ms).alias("timestamp"),
            F.max("stated").alias("stated"),
            F.sum(zeroifnull("events")).alias("found"),
        )
        .filter("previous_ms IS NOT NULL AND timestamp IS NOT NULL")
        .select(
            "key",
            "timestamp",
            "previous_ms",
            "stated",
            "found",
            audit_status.alias("verdict"),
        )
    )


def alert_context(
    alerts: DataFrame, events: DataFrame, lookback_ms: int = DAY_MS
) -> DataFrame:
    """Enrich each alert with its sender's latest event and latest error within the preceding ``lookback_ms``."""
    sender_events = (
        events.filter(
            col("sender").isNotNull()
            & col("timestamp").between(-lookback_ms, LATEST_MS)
        )
        .groupBy(col("sender").alias("key"), col("timestamp").alias("ms"))
        .agg(
            F.max(struct("timestamp", "type", "message")).alias("event"),
            F.max(when(col("type") == ERROR, struct("timestamp", "message"))).alias(
                "error"
            ),
        )
        .withColumn("is_alert", lit(False))
    )
    alert_rows = distinct_alerts(alerts).selectExpr("key", "ms", "TRUE AS is_alert")
    timeline = with_fixed_slices(
        sender_events.unionByName(alert_rows, allowMissingColumns=True)
    )
    latest = aggregate_preceding(
        timeline,
        ["key"],
        ["ms", "is_alert"],
        event=max_measure("event"),
        error=max_measure("error"),
    )
    return (
        latest.filter("is_alert")
        .withColumns(
            {
                name: expr(f"IF({name}.timestamp >= ms - {lookback_ms}, {name}, NULL)")
                for name in ("event", "error")
            }
        )
        .selectExpr(
            "key",
            "ms AS timestamp",
            "event.timestamp AS last_event_ms",
            "event.type AS last_type",
            "event.message AS last_message",
            "error.timestamp AS last_error_ms",
            "error.message AS last_error",
        )
    )
