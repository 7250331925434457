"""Rolling sums over a trailing time window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence

from lullwatch.functions.clock import floor_to

_SPANS_PER_BLOCK = 12


def trailing_sum(
    df: DataFrame, keys: Sequence[str], value_col: str, span_ms: int, output_col: str
) -> DataFrame:
    """Add ``output_col``: the per-key sum of ``value_col`` from ``ms - span_ms`` to ``ms``, inclusive.

    ``df`` must have one row per key and ``ms``. Time is split into blocks that are summed independently, each
    with a copy of the previous block's last span. The sum is a difference of two running sums, because a
    sliding frame would re-aggregate all of its rows for every row.
    """
    block_ms = _SPANS_PER_BLOCK * max(span_ms, 1)
    row_block = floor_to("ms", block_ms)
    last_block = floor_to(col("ms") + span_ms, block_ms)
    window = Window.partitionBy(*keys, "_block").orderBy("ms")
    running_sum = F.sum(value_col).over(
        window.rangeBetween(Window.unboundedPreceding, 0)
    )
    sum_before_span = F.sum(value_col).over(
        window.rangeBetween(Window.unboundedPreceding, -span_ms - 1)
    )
    return (
        df.withColumn("_block", explode(sequence(row_block, last_block, lit(block_ms))))
        .withColumn(output_col, running_sum - coalesce(sum_before_span, lit(0)))
        .filter(col("_block") == row_block)
        .drop("_block")
    )
