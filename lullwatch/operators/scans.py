"""Skew-resistant running aggregates (prefix scans) over each key's history.

A window over ``partitionBy(key)`` sorts all of a key's rows in one task. Here the history is split into
consecutive *slices* instead. One window runs within each slice, a second runs over one summary row per
slice, and the two results are combined. Lag and lead values, running counts, high-water marks and as-of
lookups are all scans of this kind.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_set,
    desc,
    get,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lullwatch.functions.clock import HOUR_MS, floor_to
from lullwatch.operators.measures import Measure
from lullwatch.operators.sizing import join_dimension
from lullwatch.session import checkpointed

SLICE = "_slice"
PART = "_part"
ROWS_PER_PART = 1 << 17


def with_fixed_slices(
    df: DataFrame, position: Column | str = "ms", width: int = HOUR_MS
) -> DataFrame:
    """Assign rows to fixed-width slices of an integer position, by default hourly slices of ``ms``.

    Intended for rows that are unique per key and position, so that no slice exceeds ``width`` rows.
    """
    return df.withColumn(SLICE, floor_to(position, width))


def with_balanced_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    time_col: Column | str = "ms",
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Assign rows to hourly slices and split oversized slices into parts, even if all their rows share a timestamp.

    ``time_col`` must be non-decreasing when sorted by ``order_by``. One row in ``rows_per_part`` is sampled by hash as
    a part boundary, so the parts are deterministic and the input does not need to be sorted.
    """
    sliced = with_fixed_slices(df, time_col).withColumn("_draw", xxhash64(*order_by))
    sort_key = struct(*order_by)
    sampled = sliced.filter(col("_draw") % rows_per_part == 0).groupBy(*keys, SLICE)
    bounds = checkpointed(
        sampled.agg(sort_array(collect_set(sort_key)).alias("_starts")).filter(
            "size(_starts) > 1"
        )
    )
    max_bounds = bounds.agg(F.max(size("_starts"))).first()[0] or 0

    result = join_dimension(sliced, bounds, [*keys, SLICE], salt_by="_draw").withColumn(
        PART, lit(0)
    )
    for bit in reversed(range(max_bounds.bit_length())):
        candidate = col(PART) + (1 << bit)
        result = result.withColumn(
            PART,
            when(get("_starts", candidate - 1) <= sort_key, candidate).otherwise(
                col(PART)
            ),
        )
    return result.drop("_starts", "_draw")


def aggregate_preceding(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    inclusive: bool = False,
    **measures: Measure,
) -> DataFrame:
    """Add one column per measure, aggregated over the key's preceding rows, and the current row if ``inclusive``.

    Keys must not be null, and ``order_by`` must be unique within a key. With no rows to aggregate, a sum is 0
    and a min or max is null.
    """
    return scan(sliced, keys, order_by, measures, {}, inclusive)


def aggregate_following(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    inclusive: bool = False,
    **measures: Measure,
) -> DataFrame:
    """Like :func:`aggregate_preceding`, but over the key's following rows."""
    return scan(sliced, keys, order_by, {}, measures, inclusive)


def scan(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    preceding: Mapping[str, Measure],
    following: Mapping[str, Measure],
    inclusive: bool = False,
) -> DataFrame:
    """Compute :func:`aggregate_preceding` and :func:`aggregate_following` with one row shuffle and one carry table."""
    measures = {**preceding, **following}
    has_parts = PART in sliced.columns
    group_cols = [*keys, SLICE, PART] if has_parts else [*keys, SLICE]

    def running_agg(
        name: str,
        value: Column | str,
        partition_by: Sequence[str],
        sort_by: Sequence[str],
        end: int,
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(
            *map(asc if name in preceding else desc, sort_by)
        )
        return (
            measures[name]
            .aggregate(value)
            .over(window.rowsBetween(Window.unboundedPreceding, end))
        )

    summaries = sliced.groupBy(*group_cols).agg(
        *(m.aggregate(m.value).alias(name) for name, m in measures.items())
    )
    if has_parts:
        # Scan the part summaries recursively, so that a key's task still gets only one row per slice.
        part_measures = (
            {name: m._replace(value=col(name)) for name, m in side.items()}
            for side in (preceding, following)
        )
        carries = scan(
            summaries.withColumnRenamed(PART, "_place"),
            keys,
            ["_place"],
            *part_measures,
        )
        carries = carries.withColumnRenamed("_place", PART)
    else:
        carries = summaries.withColumns(
            {name: running_agg(name, name, keys, [SLICE], -1) for name in measures}
        )

    carry_cols = {name: f"_carried_{name}" for name in measures}
    local_aggs = {
        name: running_agg(name, m.value, group_cols, order_by, 0 if inclusive else -1)
        for name, m in measures.items()
    }
    return (
        sliced.withColumns(local_aggs)
        .join(carries.withColumnsRenamed(carry_cols), group_cols, "left")
        .withColumns(
            {name: m.combine(name, carry_cols[name]) for name, m in measures.items()}
        )
        .drop(*carry_cols.values())
    )
