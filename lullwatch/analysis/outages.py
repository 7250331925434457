"""Outage and availability metrics.

A sender is up after each record until its silence threshold elapses, then down until its next record.
The observation period ends at the latest arrival time across all records.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    sequence,
)

from lullwatch.analysis.senders import (
    get_sender_arrivals,
    latest_arrival,
    find_sender_silences,
    with_settings,
)
from lullwatch.functions.clock import DAY_MS, HOUR_MS, arrival_ms, floor_to, utc_date
from lullwatch.operators.measures import max_measure, min_measure, sum_measure
from lullwatch.operators.quantiles import exact_quantiles
from lullwatch.operators.runs import find_runs
from lullwatch.operators.scans import (
    aggregate_following,
    with_fixed_slices,
    aggregate_preceding,
)
from lullwatch.session import checkpointed


def outage_intervals(records: DataFrame, senders: DataFrame) -> DataFrame:
    """Return each sender's outages; ``up_ms`` is null for ongoing outages."""
    return (
        find_sender_silences(records, senders)
        .withColumn(
            "duration_ms", coalesce("up_ms", latest_arrival(records)) - col("down_ms")
        )
        .filter("duration_ms > 0")
        .withColumn(
            "missed_beats", expr("(threshold_ms + duration_ms - 1) DIV interval_ms")
        )
        .select("sender", "down_ms", "up_ms", "duration_ms", "missed_beats")
    )


def daily_availability(records: DataFrame, senders: DataFrame) -> DataFrame:
    """Report each sender's uptime ratio for every UTC day since its first record."""
    # A sender's observation period starts at its first record; uptime is that period minus its outages.
    intervals = find_sender_silences(records, senders).selectExpr(
        "sender",
        "down_ms IS NOT NULL AS down",
        "coalesce(down_ms, up_ms) AS start_ms",
        "IF(down_ms IS NULL, NULL, up_ms) AS end_ms",
    )
    days = sequence(floor_to("start_ms", DAY_MS), col("end_ms") - 1, lit(DAY_MS))
    return (
        intervals.withColumn("end_ms", coalesce("end_ms", latest_arrival(records)))
        .filter("start_ms < end_ms")
        .withColumn("day_ms", explode(days))
        .withColumn(
            "length",
            least("end_ms", col("day_ms") + DAY_MS) - greatest("start_ms", "day_ms"),
        )
        .groupBy("sender", utc_date("day_ms").alias("day"))
        .agg(
            expr("sum(IF(down, 0, length)) AS observed_ms"),
            expr("sum(IF(down, -length, length)) AS up_ms"),
        )
        .withColumn("availability", col("up_ms") / col("observed_ms"))
    )


def service_recovery_stats(records: DataFrame, senders: DataFrame) -> DataFrame:
    """Report outage count, recovery times and mean uptime before failure per service, excluding ongoing outages.

    A sender's total uptime is the time from its first record to its last recovery, minus its downtime.
    """
    recoveries = checkpointed(
        find_sender_silences(records, senders)
        .filter("service IS NOT NULL AND up_ms IS NOT NULL")
        .selectExpr("service", "sender", "up_ms", "up_ms - down_ms AS recovery_ms")
    )
    sender_stats = recoveries.groupBy("service", "sender").agg(
        count("recovery_ms").alias("outages"),
        F.max("recovery_ms").alias("max_recovery_ms"),
        expr("double(sum(recovery_ms)) AS downtime_ms"),
        expr("double(max(up_ms) - min(up_ms) - sum(recovery_ms)) AS uptime_ms"),
    )
    return (
        sender_stats.filter("outages > 0")
        .groupBy("service")
        .agg(
            F.sum("outages").alias("outages"),
            count("*").alias("failing_senders"),
            F.max("max_recovery_ms").alias("max_recovery_ms"),
            F.sum("downtime_ms").alias("downtime_ms"),
            F.sum("uptime_ms").alias("uptime_ms"),
        )
        .join(
            exact_quantiles(
                recoveries, ["service"], "recovery_ms", median_recovery_ms=50
            ),
            "service",
        )
        .selectExpr(
            "service",
            "outages",
            "failing_senders",
            "downtime_ms / outages AS mean_recovery_ms",
            "median_recovery_ms",
            "max_recovery_ms",
            "uptime_ms / outages AS mean_uptime_ms",
        )
    )


def service_blackouts(records: DataFrame, senders: DataFrame) -> DataFrame:
    """Find the periods in which all senders of a service were down at once.

    A run that starts after all of the service's earlier runs have ended marks a recovery. Runs that share
    the same next recovery time form the uptime period before that outage.
    """
    service_arrivals = with_settings(get_sender_arrivals(records), senders).filter(
        "service IS NOT NULL"
    )
    runs = checkpointed(
        find_runs(service_arrivals, ["sender", "service"], "threshold_ms").selectExpr(
            "service",
            "sender",
            "first_ms AS ms",
            "last_ms + threshold_ms AS deadline_ms",
        )
    )
    run_starts = with_fixed_slices(
        runs.groupBy("service", "ms").agg(F.max("deadline_ms").alias("end_ms"))
    )
    with_previous_end = aggregate_preceding(
        run_starts, ["service"], ["ms"], covered_ms=max_measure("end_ms")
    )
    recoveries = aggregate_following(
        with_previous_end,
        ["service"],
        ["ms"],
        up_ms=min_measure(expr("IF(ms > covered_ms, ms, NULL)")),
    )
    return (
        runs.join(recoveries, ["service", "ms"])
        .groupBy("service", "up_ms")
        .agg(
            F.max("deadline_ms").alias("down_ms"),
            count_distinct("sender").alias("senders_before"),
        )
        .withColumn(
            "duration_ms", coalesce("up_ms", latest_arrival(records)) - col("down_ms")
        )
        .filter("duration_ms > 0")
        .select("service", "down_ms", "up_ms", "duration_ms", "senders_before")
    )


def peak_silent_senders(records: DataFrame, senders: DataFrame) -> DataFrame:
    """Report the number of senders down at the start of each hour and the peak concurrent count in that hour."""
    transitions = (
        find_sender_silences(records, senders)
        .filter("down_ms IS NOT NULL")
        .selectExpr("stack(2, down_ms, 1, up_ms, -1) AS (ms, change)")
        .filter("ms IS NOT NULL")
    )
    hours = sequence(
        floor_to(F.min(arrival_ms()), HOUR_MS), F.max(arrival_ms()), lit(HOUR_MS)
    )
    hour_starts = records.agg(hours.alias("hours")).selectExpr("explode(hours)", "0")
    net_changes = (
        transitions.union(hour_starts)
        .groupBy("ms")
        .agg(F.sum("change").alias("change"))
    )
    running_counts = aggregate_preceding(
        with_fixed_slices(net_changes),
        [],
        ["ms"],
        inclusive=True,
        down=sum_measure("change"),
    )
    return (
        running_counts.filter(col("ms") <= latest_arrival(records))
        .groupBy(floor_to("ms", HOUR_MS).alias("hour_ms"))
        .agg(
            min_by("down", "ms").alias("down_at_start"),
            expr("max(struct(down, -ms AS earliness)) AS peak"),
        )
        .selectExpr(
            "hour_ms",
            "down_at_start",
            "peak.down AS peak_down",
            "-peak.earliness AS peak_at_ms",
        )
    )
