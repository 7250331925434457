"""Small daily rollups kept beyond the raw event retention period. Rerunning a day overwrites its partition."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from lullwatch.analysis.senders import get_sender_arrivals, with_service
from lullwatch.functions.clock import (
    DAY_MS,
    HOUR_MS,
    format_day,
    floor_to,
    is_valid_epoch_ms,
    utc_date,
)
from lullwatch.sources.tables import Table

# 2^14 registers: at most 16 KB a day, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def rollup_table(spark: SparkSession, path: str) -> Table:
    """Return the table of hourly event counts by service and type, partitioned by day."""
    schema = "hour_ms long, service string, event_type string, events long, senders long, first_ms long, last_ms long"
    return Table(spark, path, schema, format_day("hour_ms"))


def roll_up_events(events: DataFrame, senders: DataFrame, rollup: Table) -> None:
    """Aggregate ``events`` by hour and overwrite the matching rollup partitions. Input must cover complete days."""
    by_sender = (
        events.filter(is_valid_epoch_ms("timestamp"))
        .groupBy(
            floor_to("timestamp", HOUR_MS).alias("hour_ms"),
            "sender",
            col("type").alias("event_type"),
        )
        .agg(
            count("*").alias("events"),
            F.min("timestamp").alias("first_ms"),
            F.max("timestamp").alias("last_ms"),
        )
    )
    by_service = (
        with_service(by_sender, senders, salt_by=None)
        .groupBy("hour_ms", "service", "event_type")
        .agg(
            F.sum("events").alias("events"),
            count("sender").alias("senders"),
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
        )
    )
    rollup.overwrite(rollup.clustered(by_service))


def activity_table(spark: SparkSession, path: str) -> Table:
    """Return the activity table: one row per day with a record count and a HyperLogLog sketch of senders."""
    return Table(
        spark, path, "day_ms long, records long, sketch binary", format_day("day_ms")
    )


def summarize_activity(records: DataFrame, activity: Table) -> None:
    """Summarize raw ``records`` by day and overwrite the matching partitions. Input must cover complete days."""
    by_day = get_sender_arrivals(records).groupBy(
        floor_to("ms", DAY_MS).alias("day_ms")
    )
    activity.overwrite(
        by_day.agg(
            count("*").alias("records"),
            hll_sketch_agg("sender", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def estimate_active_senders(summaries: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct sender counts using only the daily summaries."""
    day_window = Window.orderBy("day_ms")
    merged_sketch = hll_union_agg("sketch")
    return summaries.select(
        utc_date("day_ms").alias("day"),
        "records",
        hll_sketch_estimate("sketch").alias("senders_day"),
        hll_sketch_estimate(
            merged_sketch.over(day_window.rangeBetween(-6 * DAY_MS, 0))
        ).alias("senders_week"),
        hll_sketch_estimate(merged_sketch.over(day_window)).alias("senders_ever"),
    )
