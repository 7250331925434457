"""Learn silence thresholds from each sender's inter-arrival gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_millis

from lullwatch.analysis.senders import get_sender_arrivals, compute_sender_gaps
from lullwatch.operators.gaps import gap_histogram, explode_gaps, build_timestamp_arrays
from lullwatch.operators.quantiles import quantile
from lullwatch.operators.sizing import join_dimension


def learn_thresholds(
    records: DataFrame, until_ms: int, percentile: int = 95, min_gaps: int = 20
) -> DataFrame:
    """Compute each sender's ``threshold_ms`` as a percentile of its gaps before ``until_ms``.

    The result can be used as the ``senders`` input of a silence rule.
    """
    training_records = records.filter(
        col("arrived_at") < timestamp_millis(lit(until_ms))
    )
    return (
        gap_histogram(compute_sender_gaps(training_records), ["sender"])
        .groupBy("sender")
        .agg(
            F.sum("weight").alias("train_gaps"),
            quantile("gap_ms", percentile).alias("threshold_ms"),
        )
        .filter(col("train_gaps") >= min_gaps)
    )


def evaluate_thresholds(
    records: DataFrame, thresholds: DataFrame, from_ms: int
) -> DataFrame:
    """Evaluate thresholds learned from ``records`` before ``from_ms`` on the gaps that end at or after it.

    Adds ``test_gaps``, the number of those gaps, and ``test_alerts``, the number that exceed the threshold.
    """
    timestamp_arrays = build_timestamp_arrays(get_sender_arrivals(records), ["sender"])
    return (
        explode_gaps(
            join_dimension(
                timestamp_arrays, thresholds, ["sender"], salt_by="hour_ms", how="inner"
            )
        )
        .filter("gap_ms IS NOT NULL")
        .groupBy("sender", "train_gaps", "threshold_ms")
        .agg(
            F.sum("weight").alias("gaps"),
            expr(
                f"count_if(to_ms >= {from_ms} AND gap_ms > threshold_ms) AS test_alerts"
            ),
        )
        .selectExpr(
            "sender",
            "train_gaps",
            "gaps - train_gaps AS test_gaps",
            "threshold_ms",
            "test_alerts",
        )
    )
