"""Correlation of incidents across senders, and ranking of likely root causes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from lullwatch.analysis.alerts import INCIDENT_GAP_MS
from lullwatch.functions.alerts import SHARED_KEY
from lullwatch.functions.clock import SECOND_MS, is_valid_epoch_ms
from lullwatch.operators.coincidences import repeated_coincidences
from lullwatch.operators.gaps import explode_gaps, build_timestamp_arrays
from lullwatch.operators.graphs import connected_components, page_rank
from lullwatch.operators.sizing import join_dimension
from lullwatch.session import checkpointed


def get_incident_starts(alerts: DataFrame) -> DataFrame:
    """Return the first alert ``(key, ms)`` of each incident per sender, excluding the shared key."""
    valid_alerts = alerts.filter(
        (col("key") != SHARED_KEY) & is_valid_epoch_ms("timestamp")
    )
    gaps = explode_gaps(
        build_timestamp_arrays(
            valid_alerts.selectExpr("key", "timestamp AS ms"), ["key"]
        )
    )
    return gaps.filter(f"from_ms IS NULL OR gap_ms > {INCIDENT_GAP_MS}").selectExpr(
        "key", "to_ms AS ms"
    )


def group_correlated_senders(
    alerts: DataFrame, within_ms: int = SECOND_MS, min_count: int = 3
) -> DataFrame:
    """Find connected components of senders whose incidents repeatedly start together, suggesting a common cause."""
    edges = checkpointed(
        repeated_coincidences(
            get_incident_starts(alerts), -within_ms, within_ms, min_count
        )
    )
    degrees = edges.groupBy(col("source").alias("key")).agg(count("*").alias("links"))
    members = connected_components(edges.filter("source < target")).withColumnRenamed(
        "node", "key"
    )
    groups = members.groupBy("component").agg(
        F.min("key").alias("group_key"), count("*").alias("group_size")
    )
    grouped = join_dimension(
        members.join(degrees, "key"), groups, ["component"], salt_by="key"
    )
    return grouped.select("key", "group_key", "group_size", "links")


def rank_root_causes(
    alerts: DataFrame, within_ms: int = SECOND_MS, min_count: int = 3
) -> DataFrame:
    """Score senders by PageRank, with edges from each sender to those whose incidents repeatedly precede its own."""
    edges = checkpointed(
        repeated_coincidences(get_incident_starts(alerts), 1, within_ms, min_count)
    )
    degrees = (
        edges.selectExpr("stack(2, target, TRUE, source, FALSE) AS (key, incoming)")
        .groupBy("key")
        .agg(
            expr("count_if(incoming) AS followers"),
            expr("count_if(NOT incoming) AS leaders"),
        )
    )
    return degrees.join(page_rank(edges).withColumnRenamed("node", "key"), "key")
