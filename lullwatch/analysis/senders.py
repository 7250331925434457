"""Sender settings, arrival times, and coverage checks of configured against observed senders."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    translate,
    trim,
    when,
    zeroifnull,
)

from lullwatch.functions.clock import arrival_ms
from lullwatch.operators.gaps import explode_gaps, build_timestamp_arrays
from lullwatch.operators.sizing import join_dimension

DEFAULT_THRESHOLD_MS = 30
UNKNOWN_SERVICE = "unknown"


def get_sender_arrivals(records: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return the ``sender`` and arrival ``ms`` of every record with a non-null sender."""
    return records.filter("sender IS NOT NULL").select(
        "sender", arrival_ms().alias("ms"), *extra_cols
    )


def latest_arrival(records: DataFrame) -> Column:
    """Return the latest arrival time as a scalar subquery, used as the current time for historical data."""
    return records.agg(F.max(arrival_ms())).scalar()


def with_settings(
    df: DataFrame, senders: DataFrame, salt_by: str | None = "ms"
) -> DataFrame:
    """Add the sender's ``service``, ``interval_ms`` (null unless positive) and effective ``threshold_ms``."""
    return join_dimension(df, senders, ["sender"], salt_by).withColumns(
        {
            "interval_ms": expr("IF(interval_ms > 0, interval_ms, NULL)"),
            "threshold_ms": expr(
                f"IF(threshold_ms > 0, threshold_ms, {DEFAULT_THRESHOLD_MS})"
            ),
        }
    )


def with_service(df: DataFrame, senders: DataFrame, salt_by: str | None) -> DataFrame:
    """Add the sender's ``service``, or ``unknown`` if it has none."""
    joined = join_dimension(
        df, senders.select("sender", "service"), ["sender"], salt_by
    )
    return joined.withColumn("service", coalesce("service", lit(UNKNOWN_SERVICE)))


def compute_sender_gaps(
    records: DataFrame, senders: DataFrame | None = None
) -> DataFrame:
    """Compute inter-arrival gaps for each non-null sender, joining its settings if ``senders`` is given."""
    timestamp_arrays = build_timestamp_arrays(get_sender_arrivals(records), ["sender"])
    return explode_gaps(
        timestamp_arrays
        if senders is None
        else with_settings(timestamp_arrays, senders, salt_by="hour_ms")
    )


def find_sender_silences(records: DataFrame, senders: DataFrame) -> DataFrame:
    """Find gaps that exceed the sender's threshold. The sender is down from ``down_ms`` and recovers at ``up_ms``.

    ``down_ms`` is null for the silence before a sender's first record, and ``up_ms`` for the one after its last.
    """
    silences = compute_sender_gaps(records, senders).filter(
        "gap_ms IS NULL OR gap_ms > threshold_ms"
    )
    return silences.withColumns(
        {"down_ms": col("from_ms") + col("threshold_ms"), "up_ms": col("to_ms")}
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def sender_coverage(records: DataFrame, senders: DataFrame) -> DataFrame:
    """Classify each sender as ``monitored``, ``unlisted`` or ``never_seen`` (has no records, so can never alert).

    For an unlisted sender, ``likely_sender`` is a listed name that differs only in case or surrounding spaces.
    """
    by_sender = get_sender_arrivals(records).groupBy("sender")
    sender_stats = by_sender.agg(
        count("*").alias("records"),
        F.min("ms").alias("first_ms"),
        F.max("ms").alias("last_ms"),
    )
    normalized_name = ascii_lower(trim("sender"))
    name_lookup = senders.groupBy(normalized_name.alias("spelling")).agg(
        F.min("sender").alias("likely_sender")
    )
    is_unlisted = col("listed").isNull()
    status = (
        when(is_unlisted, "unlisted")
        .when(col("records").isNull(), "never_seen")
        .otherwise("monitored")
    )
    return (
        sender_stats.join(senders.withColumn("listed", lit(True)), "sender", "full")
        .withColumn("spelling", normalized_name)
        .join(name_lookup, "spelling", "left")
        .select(
            "sender",
            status.alias("status"),
            "service",
            zeroifnull("records").alias("records"),
            "first_ms",
            "last_ms",
            when(is_unlisted, col("likely_sender")).alias("likely_sender"),
        )
    )
