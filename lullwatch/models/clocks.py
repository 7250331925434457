"""Estimate each sender's clock offset and drift rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, regr_intercept, regr_slope

from lullwatch.analysis.senders import get_sender_arrivals
from lullwatch.functions.clock import DAY_MS, HOUR_MS, floor_to
from lullwatch.operators.records import with_send_time


def fit_clock_drift(
    records: DataFrame, max_offset_ms: int = HOUR_MS, min_points: int = 3
) -> DataFrame:
    """Fit a linear regression to each sender's hourly clock offset; ``offset_ms`` is the fitted value at the last hour.

    Latency can only reduce send time minus arrival time, so the hourly maximum is the best estimate of the offset.
    Time is measured in whole hours, which floating point represents exactly.
    """
    offset = col("send_ms") - col("ms")
    hourly_offsets = (
        get_sender_arrivals(with_send_time(records), "send_ms")
        .filter(offset.between(-max_offset_ms, max_offset_ms))
        .groupBy("sender", (floor_to("ms", HOUR_MS) / HOUR_MS).alias("hour"))
        .agg(F.max(offset).alias("offset_ms"))
    )
    # One row per hour is small enough for a window per sender; centring keeps the fit well conditioned.
    centred = hourly_offsets.withColumn(
        "hour", expr("hour - max(hour) OVER (PARTITION BY sender)")
    )
    return (
        centred.groupBy("sender")
        .agg(
            count("*").alias("points"),
            (regr_slope("offset_ms", "hour") * (DAY_MS // HOUR_MS)).alias(
                "drift_ms_per_day"
            ),
            regr_intercept("offset_ms", "hour").alias("offset_ms"),
        )
        .filter(col("points") >= min_points)
    )
