"""Alert delivery metrics for the incident webhook. ``calls`` is a log of attempts, such as an outcomes table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    struct,
    unix_millis,
    when,
    zeroifnull,
)

from lullwatch.functions.clock import HOUR_MS, arrival_ms, floor_to, is_valid_epoch_ms
from lullwatch.functions.delivery import SENT, classify_call_outcome, call_succeeded
from lullwatch.operators.measures import min_measure
from lullwatch.operators.quantiles import exact_quantiles
from lullwatch.operators.records import parse_alerts
from lullwatch.operators.scans import aggregate_following, with_balanced_slices
from lullwatch.session import checkpointed


def classify_delivery_attempts(calls: DataFrame) -> DataFrame:
    """Classify each distinct attempt as sent or as one of three failure types."""
    outcomes = calls.select(
        "record_id", "attempt", classify_call_outcome().alias("outcome")
    ).distinct()
    return outcomes.withColumn("failed", col("outcome") != SENT)


def delivery_health(alerts: DataFrame, calls: DataFrame) -> DataFrame:
    """Report attempt counts, delivery counts and delivery latency for raw alerts by arrival hour."""
    accepted_ms = when(
        call_succeeded(), unix_millis("called_at") + zeroifnull("latency_ms")
    )
    calls_by_alert = (
        calls.select("record_id", "attempt", accepted_ms.alias("accepted_ms"))
        .distinct()
        .groupBy("record_id")
        .agg(
            count("*").alias("calls"),
            F.min("accepted_ms").alias("accepted_ms"),
            expr("bool_or(attempt = 1 AND accepted_ms IS NOT NULL) AS first_try"),
        )
    )
    outcomes = checkpointed(
        alerts.join(calls_by_alert, "record_id", "left").select(
            floor_to(arrival_ms(), HOUR_MS).alias("hour_ms"),
            "calls",
            "first_try",
            (col("accepted_ms") - arrival_ms()).alias("wait_ms"),
        )
    )
    counts = outcomes.groupBy("hour_ms").agg(
        count("*").alias("alerts"),
        F.sum(zeroifnull("calls")).alias("calls"),
        count_if(col("calls").isNull()).alias("untried"),
        count("wait_ms").alias("delivered"),
        count_if("first_try").alias("first_try"),
    )
    latency_quantiles = exact_quantiles(
        outcomes, ["hour_ms"], "wait_ms", p50_wait_ms=50, p95_wait_ms=95
    )
    return counts.join(latency_quantiles, "hour_ms", "left")


def find_duplicate_pages(alerts: DataFrame, calls: DataFrame) -> DataFrame:
    """Find alerts that paged more than once, a side effect of at-least-once publishing and webhook delivery.

    ``records`` counts the alert's topic records that were delivered, and ``pages`` counts the successful calls.
    """
    pages = calls.filter(call_succeeded()).select(
        "record_id", "attempt", unix_millis("called_at").alias("ms")
    )
    valid_alerts = parse_alerts(alerts).filter(
        "defect IS NULL AND key IS NOT NULL AND timestamp IS NOT NULL"
    )
    return (
        valid_alerts.join(pages.distinct(), "record_id")
        .groupBy("key", "timestamp")
        .agg(
            count_distinct("record_id").alias("records"),
            count("*").alias("pages"),
            F.min("ms").alias("first_page_ms"),
            F.max("ms").alias("last_page_ms"),
        )
        .filter("pages > 1")
    )


def compute_detection_latency(alerts: DataFrame) -> DataFrame:
    """Report detection latency by arrival hour, measured from an alert's deadline to its arrival in the topic."""
    valid_alerts = parse_alerts(alerts).filter(is_valid_epoch_ms("timestamp"))
    delays = checkpointed(
        valid_alerts.select(
            floor_to(arrival_ms(), HOUR_MS).alias("hour_ms"),
            (arrival_ms() - col("timestamp")).alias("ms"),
        )
    )
    counts = delays.groupBy("hour_ms").agg(
        count("*").alias("alerts"), F.max("ms").alias("max_delay_ms")
    )
    return counts.join(
        exact_quantiles(delays, ["hour_ms"], "ms", p50_delay_ms=50, p95_delay_ms=95),
        "hour_ms",
    )


def webhook_outages(calls: DataFrame, min_failures: int = 5) -> DataFrame:
    """Find streaks of failed requests, during which no pages were delivered, and the recovery time of each."""
    order_cols = ["called_at", "record_id", "attempt"]
    sort_key = struct(*order_cols)
    requests = (
        calls.filter("has_routing_key")
        .select(*order_cols, call_succeeded().alias("succeeded"))
        .distinct()
    )
    sliced = with_balanced_slices(requests, [], order_cols, unix_millis("called_at"))
    return (
        aggregate_following(
            sliced,
            [],
            order_cols,
            recovery=min_measure(when(col("succeeded"), sort_key)),
        )
        .filter("NOT succeeded")
        .groupBy("recovery")
        .agg(
            F.min(sort_key).alias("opening"),
            F.max("called_at").alias("ended_at"),
            count("*").alias("calls"),
            count_distinct("record_id").alias("alerts"),
        )
        .filter(col("calls") >= min_failures)
        .selectExpr(
            "opening.record_id AS first_record_id",
            "opening.attempt AS first_attempt",
            "unix_millis(opening.called_at) AS start_ms",
            "unix_millis(ended_at) AS end_ms",
            "calls",
            "alerts",
            "unix_millis(recovery.called_at) AS recovered_ms",
        )
    )
