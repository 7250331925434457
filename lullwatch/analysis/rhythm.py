"""Heartbeat regularity statistics and threshold tuning for senders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    expr,
    greatest,
    inline,
    lag,
    lit,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from lullwatch.analysis.senders import (
    DEFAULT_THRESHOLD_MS,
    get_sender_arrivals,
    compute_sender_gaps,
    with_settings,
)
from lullwatch.functions.clock import DAY_MS, HOUR_MS, floor_to
from lullwatch.operators.gaps import gap_histogram
from lullwatch.operators.quantiles import quantile

CANDIDATE_THRESHOLDS_MS = (
    30,
    40,
    100,
    1_000,
    5_000,
    60_000,
    300_000,
    3_600_000,
    86_400_000,
)

# A grid step of 1/500 and a sketch error of 1/2000 bound a quantile's rank error at 0.25%.
_GRID_STEPS = 500
_SKETCH_ACCURACY = 2_000


def build_gap_histogram_with_median(records: DataFrame) -> DataFrame:
    """Build a ranked gap histogram per sender, with the sender's ``median_ms`` on every row."""
    histogram = gap_histogram(compute_sender_gaps(records), ["sender"])
    return histogram.withColumn(
        "median_ms", quantile("gap_ms", 50).over(Window.partitionBy("sender"))
    )


def heartbeat_jitter(records: DataFrame, senders: DataFrame) -> DataFrame:
    """Compute exact gap statistics for each sender.

    ``jitter_ms`` is the median absolute deviation of the gaps; ``on_beat`` counts the gaps that differ from
    the configured interval by at most a third.
    """
    deviations = (
        build_gap_histogram_with_median(records)
        .withColumn("deviation_ms", expr("abs(gap_ms - median_ms)"))
        .withColumn(
            "deviation_rank",
            F.sum("weight").over(Window.partitionBy("sender").orderBy("deviation_ms")),
        )
    )
    return (
        with_settings(deviations, senders, salt_by=None)
        .groupBy("sender")
        .agg(
            F.sum("weight").alias("gaps"),
            expr("sum(gap_ms * weight) / sum(weight) AS mean_ms"),
            F.max("median_ms").alias("p50_ms"),
            quantile("gap_ms", 99).alias("p99_ms"),
            F.max("gap_ms").alias("max_ms"),
            quantile("deviation_ms", 50, rank="deviation_rank").alias("jitter_ms"),
            expr(
                "sum(weight * int(abs(gap_ms - interval_ms) <= interval_ms DIV 3)) AS on_beat"
            ),
        )
    )


def threshold_for_budget(
    records: DataFrame, senders: DataFrame, alerts_per_day: int = 1
) -> DataFrame:
    """Recommend the lowest threshold, no less than the default, that keeps each sender within an alert budget.

    The budget is ``alerts_per_day`` for each UTC day on which the sender has records. The silence after its
    last record always counts as one alert.
    """
    active_days = count_distinct(floor_to("ms", DAY_MS))
    budgets = (
        get_sender_arrivals(records)
        .groupBy("sender")
        .agg((active_days * alerts_per_day).alias("budget"))
    )
    histogram = gap_histogram(compute_sender_gaps(records), ["sender"])
    gap = col("gap_ms")
    exceeds_budget = expr("size - rank + weight >= budget")

    def count_alerts(condition: Column) -> Column:
        return 1 + F.sum(when(condition, col("weight")).otherwise(0))

    return (
        with_settings(budgets, senders, salt_by=None)
        .join(histogram, "sender", "left")
        .groupBy("sender", "budget", "threshold_ms")
        .agg(
            count_alerts(gap > col("threshold_ms")).alias("current_alerts"),
            greatest(F.max(when(exceeds_budget, gap)), lit(DEFAULT_THRESHOLD_MS)).alias(
                "proposed_ms"
            ),
            count_alerts(~exceeds_budget & (gap > DEFAULT_THRESHOLD_MS)).alias(
                "proposed_alerts"
            ),
        )
        .withColumnRenamed("threshold_ms", "current_ms")
    )


def threshold_sweep(
    records: DataFrame,
    senders: DataFrame,
    candidates_ms: Sequence[int] = CANDIDATE_THRESHOLDS_MS,
) -> DataFrame:
    """Compute the alert count, interrupted sender count and longest run per service and candidate threshold.

    All candidates are evaluated in one pass over the arrivals, bucketed by hour. Each sender's records are indexed
    across hours, so the length of a run that spans hours is the distance between the breaks on either side of it.
    """
    sender_window = Window.partitionBy("sender").orderBy("first_ms")
    preceding_window = sender_window.rowsBetween(Window.unboundedPreceding, -1)
    hourly_summaries = _summarize_hourly_gaps(records, candidates_ms).withColumns(
        {
            "gap_ms": col("first_ms") - F.max("last_ms").over(preceding_window),
            "earlier": zeroifnull(F.sum("records").over(preceding_window)),
        }
    )
    offset = col("earlier")
    run_start_cols, results = {}, []
    for ms in candidates_ms:
        breaks_at_start = col("gap_ms") > ms
        last_break = coalesce(
            offset + col(f"last_break_{ms}"), when(breaks_at_start, offset)
        )
        run_start_cols[f"from_{ms}"] = zeroifnull(
            F.max(last_break).over(preceding_window)
        )
        continued_run_length = when(
            ~breaks_at_start,
            offset + coalesce(f"first_break_{ms}", "records") - col(f"from_{ms}"),
        )
        run_count = 1 + count_if(breaks_at_start) + F.sum(f"breaks_{ms}")
        max_run_length = F.max(greatest(continued_run_length, f"longest_{ms}"))
        results.append(
            struct(
                expr(f"{ms}L AS threshold_ms"),
                run_count.alias("runs"),
                max_run_length.alias("longest_run"),
            )
        )
    return (
        hourly_summaries.withColumns(run_start_cols)
        .groupBy("sender")
        .agg(array(*results).alias("results"))
        .join(senders.filter("service IS NOT NULL"), "sender")
        .select("service", inline("results"))
        .groupBy("service", "threshold_ms")
        .agg(
            F.sum("runs").alias("alerts"),
            count_if(col("runs") > 1).alias("interrupted_senders"),
            F.max("longest_run").alias("longest_run"),
        )
    )


def _summarize_hourly_gaps(
    records: DataFrame, candidates_ms: Sequence[int]
) -> DataFrame:
    """Aggregate gap statistics by sender and hour for every candidate threshold.

    A break is a gap above the threshold; its position is the number of records before it in that hour.
    """
    hour_window = Window.partitionBy("sender", "hour_ms").orderBy("ms")
    cumulative_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    arrival_counts = (
        get_sender_arrivals(records)
        .groupBy("sender", "ms")
        .agg(count("*").alias("records"))
        .withColumn("hour_ms", floor_to("ms", HOUR_MS))
        .withColumns(
            {
                "gap_ms": col("ms") - lag("ms").over(hour_window),
                "through": F.sum("records").over(cumulative_window),
            }
        )
    )
    break_positions = {
        ms: expr(f"IF(gap_ms > {ms}, through - records, NULL)") for ms in candidates_ms
    }
    agg_exprs = [
        F.min("ms").alias("first_ms"),
        F.max("ms").alias("last_ms"),
        F.sum("records").alias("records"),
    ]
    for ms, position in break_positions.items():
        agg_exprs += [
            count(position).alias(f"breaks_{ms}"),
            F.min(position).alias(f"first_break_{ms}"),
            F.max(position).alias(f"last_break_{ms}"),
            expr(f"max(through - coalesce(since_{ms}, 0)) AS longest_{ms}"),
        ]
    with_run_starts = arrival_counts.withColumns(
        {
            f"since_{ms}": F.max(position).over(cumulative_window)
            for ms, position in break_positions.items()
        }
    )
    return with_run_starts.groupBy("sender", "hour_ms").agg(*agg_exprs)


def approximate_gap_quantiles(records: DataFrame, senders: DataFrame) -> DataFrame:
    """Estimate the median, 95th and 99th percentile of each service's gaps from a mergeable sketch.

    Zero gaps are pre-aggregated into counts, and the sketch does not support weights. It is therefore built from the
    non-zero gaps and evaluated on a fine quantile grid, with the lookup index adjusted for the number of zeros.
    """
    grid = expr(
        f"array({', '.join(f'{step / _GRID_STEPS}D' for step in range(1, _GRID_STEPS + 1))})"
    )
    summaries = (
        compute_sender_gaps(records, senders)
        .filter("service IS NOT NULL AND gap_ms IS NOT NULL")
        .groupBy("service")
        .agg(
            F.sum("weight").alias("gaps"),
            F.max("gap_ms").alias("max_ms"),
            expr("sum(IF(gap_ms = 0, weight, 0)) AS zeros"),
            percentile_approx(expr("nullif(gap_ms, 0)"), grid, _SKETCH_ACCURACY).alias(
                "grid"
            ),
        )
    )

    def estimate_percentile(percent: int) -> Column:
        nonzero_rank = col("gaps") * percent / 100 - col("zeros")
        grid_index = ceil(_GRID_STEPS * nonzero_rank / (col("gaps") - col("zeros")))
        return (
            when(nonzero_rank > 0, element_at("grid", grid_index.cast("int")))
            .otherwise(0)
            .alias(f"p{percent}_ms")
        )

    return summaries.select(
        "service",
        "gaps",
        "max_ms",
        estimate_percentile(50),
        estimate_percentile(95),
        estimate_percentile(99),
    )
