"""Estimate the probability that a record is its sender's last before a silence.

The model is a lookup table of silence rates for a hierarchy of record groups, from coarse to fine. Each group's rate is
smoothed towards its parent's, so rare groups carry little weight and unseen groups fall back to the parent rate.
Training is a single aggregation, and the low-cardinality features limit the table to at most 160 rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, count_if, expr, lit

from lullwatch.analysis.senders import (
    DEFAULT_THRESHOLD_MS,
    get_sender_arrivals,
    with_settings,
)
from lullwatch.functions.payloads import ERROR, has_type
from lullwatch.operators.measures import max_measure, min_measure
from lullwatch.operators.scans import with_balanced_slices, scan

# Each level's features subdivide the previous level's groups. No feature uses future records.
_FEATURE_LEVELS = (
    {
        "default_threshold": f"int(threshold_ms = {DEFAULT_THRESHOLD_MS})",
        "is_error": "int(error)",
    },
    {
        "half_beats_of_slack": "IF(interval_ms IS NULL, -1, int(least(2 * (threshold_ms / interval_ms), 8)))",
    },
    {
        "follows_error": "int((ms - error_ms <= threshold_ms) IS TRUE)",
        "starts_run": "int((ms - previous_ms <= threshold_ms) IS NOT TRUE)",
    },
)
_FEATURES = {name: sql for level in _FEATURE_LEVELS for name, sql in level.items()}

# Prior strength: the record count at which a group's own rate and its parent's have equal weight.
_PRIOR_RECORDS = 30


def build_risk_features(records: DataFrame, senders: DataFrame) -> DataFrame:
    """Compute the features, ``deadline_ms`` and the ``went_silent`` label for each record that has a sender."""
    order_by = ["ms", "record_id"]
    arrivals = with_settings(
        get_sender_arrivals(records, "record_id", has_type(ERROR).alias("error")),
        senders,
    ).drop("service")
    sliced = with_balanced_slices(arrivals, ["sender"], order_by)
    preceding_measures = {
        "previous_ms": max_measure("ms"),
        "error_ms": max_measure(expr("IF(error, ms, NULL)")),
    }
    return scan(
        sliced, ["sender"], order_by, preceding_measures, {"next_ms": min_measure("ms")}
    ).selectExpr(
        "record_id",
        "sender",
        "ms",
        "ms + threshold_ms AS deadline_ms",
        "(next_ms - ms <= threshold_ms) IS NOT TRUE AS went_silent",
        *(f"{sql} AS {name}" for name, sql in _FEATURES.items()),
    )


def train_risk_model(features: DataFrame, until_ms: int) -> DataFrame:
    """Train on records whose label was known before ``until_ms`` and return the model as a small DataFrame."""
    model = (
        features.filter(col("deadline_ms") < until_ms)
        .groupBy(*_FEATURES)
        .agg(count("*").alias("records"), count_if("went_silent").alias("silences"))
    )
    for depth in range(len(_FEATURE_LEVELS)):
        group_window = Window.partitionBy(*_features_for_depth(depth))
        silence_count = F.sum("silences").over(group_window)
        record_count = F.sum("records").over(group_window)
        if depth:
            silence_count = silence_count + _PRIOR_RECORDS * col(f"rate_{depth - 1}")
            record_count = record_count + _PRIOR_RECORDS
        model = model.withColumn(f"rate_{depth}", silence_count / record_count)
    return model


def score_risk(features: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``risk``: the rate of the most specific matching group in the model, or 0 if none matches."""
    scored, rate_cols = features, []
    for depth in range(len(_FEATURE_LEVELS)):
        join_keys = _features_for_depth(depth)
        scored = scored.join(
            broadcast(model.select(*join_keys, f"rate_{depth}").distinct()),
            join_keys,
            "left",
        )
        rate_cols.insert(0, f"rate_{depth}")
    return scored.select(
        *features.columns, coalesce(*rate_cols, lit(0.0)).alias("risk")
    )


def _features_for_depth(depth: int) -> list[str]:
    return [name for level in _FEATURE_LEVELS[: depth + 1] for name in level]
