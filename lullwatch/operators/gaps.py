"""The gaps between a key's consecutive rows.

Times travel as *chains*: sorted arrays in which each pair of neighbours is a gap. Each hour of a key gives one
chain of its distinct times, so at most 3.6 million numbers however many rows it has, and one of two times that
bridges to its next hour. Chains are built map-side and name their key once, which makes their one shuffle a
fraction of the size of a window's, and a busy key is spread over as many tasks as it has hours.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    lag,
    lead,
    lit,
    size,
    sort_array,
    when,
)

from lullwatch.functions.clock import HOUR_MS, floor_to


def build_timestamp_arrays(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack the rows' ``ms`` into chains: the keys, ``hour_ms``, ``times`` and the number of ``repeats`` left out.

    Join per-key settings to the chains rather than to the far more numerous gaps.
    """
    by_hour = rows.groupBy(*keys, floor_to("ms", HOUR_MS).alias("hour_ms"))
    times = collect_set("ms")
    within = by_hour.agg(
        sort_array(times).alias("times"), (count("*") - size(times)).alias("repeats")
    )

    hours = Window.partitionBy(*keys).orderBy("hour_ms")
    opening = when(lag("last_ms").over(hours).isNull(), array(lit(None), "first_ms"))
    onward = array("last_ms", lead("first_ms").over(hours))
    # Using every column of the hourly chains lets the bridges share their shuffle instead of reading the rows again.
    bridges = (
        within.filter("repeats >= 0")
        .selectExpr(
            *keys,
            "hour_ms",
            "array_min(times) AS first_ms",
            "array_max(times) AS last_ms",
        )
        .select(*keys, "hour_ms", array(opening, onward).alias("bridges"))
        .selectExpr(*keys, "hour_ms", "explode(bridges) AS times", "0L AS repeats")
    )
    return within.union(bridges.filter("times IS NOT NULL"))


def explode_gaps(chains: DataFrame) -> DataFrame:
    """Unpack chains into ``from_ms``, ``to_ms``, their distance ``gap_ms`` and a ``weight``; other columns stay.

    A key's history opens with a row without ``from_ms`` and closes with one without ``to_ms``. An hour's zero gaps
    share one row, at its last time, with their number as the weight. Every other row weighs 1.
    """
    kept = [
        name for name in chains.columns if name not in ("hour_ms", "times", "repeats")
    ]
    return (
        chains.withColumn("successors", F.slice("times", 2, size("times")))
        .selectExpr(
            *kept,
            "repeats",
            "size(successors) AS pairs",
            "posexplode(arrays_zip(times, successors))",
        )
        .selectExpr(
            *kept,
            "col.times AS from_ms",
            "IF(pos < pairs, col.successors, col.times) AS to_ms",
            "IF(pos < pairs, 1, repeats) AS weight",
        )
        .filter("weight > 0")
        .withColumn("gap_ms", col("to_ms") - col("from_ms"))
    )


def gap_histogram(gaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the gaps' weights by length, adding ``rank``, the gaps up to this length, and ``size``, all the key's gaps.

    A key's distinct gaps add up to no more than its history, so a year holds at most about 250,000 of them
    however many rows it has. That makes a plain window over a key's histogram safe.
    """
    by_length = Window.partitionBy(*keys).orderBy("gap_ms")
    so_far = by_length.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    all_lengths = by_length.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = (
        gaps.filter("gap_ms IS NOT NULL")
        .groupBy(*keys, "gap_ms")
        .agg(F.sum("weight").alias("weight"))
    )
    return histogram.withColumns(
        {
            "rank": F.sum("weight").over(so_far),
            "size": F.sum("weight").over(all_lengths),
        }
    )
