"""Exact quantiles of integer values, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from lullwatch.functions.clock import floor_to

_BIN_WIDTH = 1 << 16


def quantile(value: str, percentile: int, rank: str = "rank") -> Column:
    """Aggregate a ranked histogram to the value at the 1-based rank ``ceil(percentile / 100 * size)``."""
    return F.min(when(col(rank) * 100 >= col("size") * percentile, col(value)))


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, **percentiles: int
) -> DataFrame:
    """Return the keys and one column per named percentile, ignoring null values.

    Values are counted map-side and grouped into fixed-width bins, and only the bins that contain a requested
    rank are ranked. For any group, a task therefore holds at most one bin or one row per bin.
    """
    histogram = (
        rows.filter(col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(count("*").alias("weight"))
        .withColumn("bin", floor_to(value, _BIN_WIDTH))
    )
    weight_sum = F.sum("weight")
    key_window = Window.partitionBy(*keys)
    contains_rank = " OR ".join(
        f"size * {pct} BETWEEN below * 100 AND through * 100"
        for pct in percentiles.values()
    )
    bins = (
        histogram.groupBy(*keys, "bin")
        .agg(weight_sum.alias("weight"))
        .withColumns(
            {
                "through": weight_sum.over(key_window.orderBy("bin")),
                "size": weight_sum.over(key_window),
            }
        )
        .withColumn("below", col("through") - col("weight"))
        .filter(contains_rank)
    )
    ranked = histogram.join(bins.drop("weight"), [*keys, "bin"]).withColumn(
        "rank",
        col("below") + weight_sum.over(Window.partitionBy(*keys, "bin").orderBy(value)),
    )
    return ranked.groupBy(*keys).agg(
        *(quantile(value, pct).alias(name) for name, pct in percentiles.items())
    )
