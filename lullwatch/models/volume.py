"""Hourly record volume forecasts, used to size the detector and to spot volume drops short of a full outage."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    var_samp,
    zeroifnull,
)

from lullwatch.functions.clock import (
    DAY_MS,
    HOUR_MS,
    arrival_ms,
    floor_to,
    date_to_epoch_ms,
)


def forecast_volume(records: DataFrame, first_day: date, hours: int = 48) -> DataFrame:
    """Return each partition's hourly ``forecast`` and ``actual`` record count for ``hours`` hours from ``first_day``.

    The forecast is the partition's hour-of-day mean over all earlier days, shrunk towards its overall mean by
    the fraction of the daily profile's variance that day-to-day noise alone would explain.
    """
    start_ms = date_to_epoch_ms(first_day)
    hourly_counts = records.groupBy(
        "partition_id", floor_to(arrival_ms(), HOUR_MS).alias("hour_ms")
    ).agg(count("*").alias("actual"))
    profile = _daily_profile(hourly_counts.filter(col("hour_ms") < start_ms), start_ms)
    end_ms = start_ms + hours * HOUR_MS
    return (
        profile.withColumn(
            "day_ms", explode(sequence(lit(start_ms), lit(end_ms), lit(DAY_MS)))
        )
        .withColumn("hour_ms", col("day_ms") + col("time_of_day"))
        .filter(col("hour_ms") < end_ms)
        .join(hourly_counts, ["partition_id", "hour_ms"], "left")
        .select(
            "partition_id", "hour_ms", zeroifnull("actual").alias("actual"), "forecast"
        )
    )


def _daily_profile(history: DataFrame, end_ms: int) -> DataFrame:
    num_days = history.agg(
        (end_ms - floor_to(F.min("hour_ms"), DAY_MS)) / DAY_MS
    ).scalar()
    observed = history.selectExpr(
        "partition_id",
        f"pmod(hour_ms, {DAY_MS}) AS time_of_day",
        "double(actual) AS volume",
    )
    # Every hour of the day needs a row, including those in which a partition never had a record.
    partitions = history.select("partition_id").distinct()
    padding = partitions.selectExpr(
        "partition_id", f"explode(sequence(0L, {DAY_MS - HOUR_MS}, {HOUR_MS}))", "0D"
    )
    means = (
        observed.union(padding)
        .groupBy("partition_id", "time_of_day")
        .agg(F.sum("volume").alias("total"), expr("sum(volume * volume) AS squares"))
        .withColumn("days", num_days)
        .withColumn("mean", col("total") / col("days"))
    )
    window = Window.partitionBy("partition_id")
    noise_variance = avg(
        expr("try_divide(squares / days - mean * mean, days - 1)")
    ).over(window)
    noise_ratio = zeroifnull(try_divide(noise_variance, var_samp("mean").over(window)))
    shrinkage = least(greatest(noise_ratio, lit(0.0)), lit(1.0))
    forecast = (1 - shrinkage) * col("mean") + shrinkage * avg("mean").over(window)
    return means.select("partition_id", "time_of_day", forecast.alias("forecast"))
