"""Scalability tests: column pruning, predicate pushdown, broadcast thresholds and skew handling."""

import re
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, size, spark_partition_id

from lullwatch.analysis.maintenance import MaintenancePlan
from lullwatch.analysis.silences import (
    SilenceRule,
    add_count_since_alert,
    missing_events,
)
from lullwatch.functions.clock import MINUTE_MS
from lullwatch.operators.gaps import explode_gaps, build_timestamp_arrays
from lullwatch.operators.measures import sum_measure
from lullwatch.operators.sizing import join_dimension
from lullwatch.operators.spacing import aggregate_by_cooldown
from lullwatch.operators.trailing import trailing_sum
from lullwatch.plans import errors, lateness, models, outages, silences, topics
from lullwatch.session import overridden
from lullwatch.streaming import detectors, filters, metrics, patterns
from tests.builders import json_bytes, records

HOT_KEY_ROWS = 600_000


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def recorded(datasets) -> str:
    return datasets["recorded"]


@pytest.fixture
def busy(spark):
    """Yield records for a single hot key, one second apart, with shuffle partitions fixed at eight."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, spark_conf):
        yield spark.range(HOT_KEY_ROWS).selectExpr(
            "id AS record_id",
            "'busy' AS sender",
            "id * 1000 AS ms",
            "timestamp_seconds(id) AS arrived_at",
        )


@pytest.mark.parametrize(
    "query", [silences.missing_events, silences.last_seen, outages.outage_intervals]
)
def test_detection_prunes_payload_and_avoids_python_udfs(
    spark, recorded, capsys, query
):
    assert not re.search(
        "payload|Python|Pandas|Arrow", get_query_plan(query(spark, recorded), capsys)
    )


@pytest.mark.parametrize(
    ("query", "condition"),
    [
        (silences.missing_events_as_of, "LessThan(arrived_at"),
        (errors.error_burst, "EqualTo(event_type,error)"),
    ],
)
def test_filters_are_pushed_down_to_every_scan(
    spark, recorded, capsys, query, condition
):
    pushed_filters = re.findall(
        "PushedFilters: .*", get_query_plan(query(spark, recorded), capsys)
    )
    assert pushed_filters and all(
        condition in scan_filters for scan_filters in pushed_filters
    )


@pytest.mark.parametrize(
    "query",
    [topics.parse_events, models.clock_drift_fit, lateness.transport_false_alarms],
)
def test_json_payload_is_parsed_once(spark, recorded, capsys, query):
    assert get_query_plan(query(spark, recorded), capsys).count("from_json(") == 1


@pytest.mark.parametrize(("threshold", "broadcast"), [("10MB", True), ("100", False)])
def test_senders_are_broadcast_only_within_threshold(
    spark, recorded, capsys, threshold, broadcast
):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        plan = get_query_plan(silences.missing_events(spark, recorded), capsys)
    assert ("Broadcast" in plan, "_salt" in plan) == (broadcast, not broadcast)


@pytest.mark.parametrize(
    "work",
    [
        pytest.param(lambda df: missing_events(df, SilenceRule("sender")), id="runs"),
        pytest.param(
            lambda df: add_count_since_alert(df, SilenceRule("sender")).where(
                "run_no > 0"
            ),
            id="scans",
        ),
        pytest.param(
            lambda df: explode_gaps(build_timestamp_arrays(df, ["sender"])), id="gaps"
        ),
        pytest.param(
            lambda df: trailing_sum(df, ["sender"], "ms", MINUTE_MS, "sum").where(
                "sum > 0"
            ),
            id="sums",
        ),
        pytest.param(
            lambda df: aggregate_by_cooldown(
                df.selectExpr("sender AS key", "ms"), MINUTE_MS, n=sum_measure("ms")
            ),
            id="pauses",
        ),
    ],
)
def test_hot_key_is_distributed_across_tasks(busy, work):
    assert largest_task_share(work(busy)) < 0.3


def test_duplicate_timestamps_are_aggregated_into_count(spark):
    duplicates_df = spark.range(HOT_KEY_ROWS).selectExpr("'busy' AS sender", "5L AS ms")
    stats_df = build_timestamp_arrays(duplicates_df, ["sender"]).agg(
        F.max(size("times")), F.sum("repeats")
    )
    assert tuple(stats_df.first()) == (2, HOT_KEY_ROWS - 1)


@pytest.mark.parametrize(
    "detector", [detectors.start_arrival_detector, detectors.start_send_time_detector]
)
def test_streaming_hot_key_is_distributed_across_tasks(
    busy, source, target, once, detector
):
    source.publish(busy.where("record_id % 10 = 0").drop("ms"))
    source.close()
    detector(source.stream(), target, SilenceRule(), once).awaitTermination()
    # Each task that detects runs publishes to its own topic partition.
    partition_sizes = [
        row["count"] for row in target.read().groupBy("partition_id").count().collect()
    ]
    assert sum(partition_sizes) == HOT_KEY_ROWS // 10 and max(
        partition_sizes
    ) < 0.3 * sum(partition_sizes)


def test_shuffle_join_salts_only_hot_keys(spark, busy):
    facts_df = busy.withColumn(
        "sender", expr("IF(record_id % 2 = 0, 0, record_id div 20)")
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = join_dimension(
            facts_df,
            spark.range(HOT_KEY_ROWS // 20).selectExpr("int(id) AS sender"),
            ["sender"],
            "ms",
            "inner",
        )
        by_sender = joined_df.withColumn("task", spark_partition_id()).groupBy("sender")
        task_counts_df = by_sender.agg(
            count_distinct("task").alias("tasks"), count("*").alias("n")
        )
        salted_key_count, row_count = task_counts_df.selectExpr(
            "count_if(tasks > 1)", "sum(n)"
        ).first()
        assert (
            1 <= salted_key_count <= 256
            and row_count == HOT_KEY_ROWS
            and largest_task_share(joined_df) < 0.3
        )


def test_windows_that_explode_into_many_blocks_are_not_broadcast(
    spark, capsys, tmp_path
):
    time_exprs = "id * 7919 + 1 AS start_ms", "id * 7919 + 80000000 AS end_ms"
    schedule_df = spark.range(2_000).selectExpr(
        "id AS window_id", "string(id) AS sender", "'s' AS service", *time_exprs
    )
    schedule_df.write.parquet(str(tmp_path / "windows"))
    windows_df = spark.read.parquet(str(tmp_path / "windows"))
    boundary_expr = "posexplode(array(start_ms - 1, start_ms, end_ms - 1, end_ms)) AS (edge, alert_ms)"
    alerts_df = windows_df.selectExpr("sender AS key", boundary_expr).withColumn(
        "record_id", expr("4 * bigint(key) + edge")
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        joined_df = MaintenancePlan(
            windows_df, windows_df.select("sender", "service")
        ).with_window(alerts_df)
        assert not re.search(
            r"BroadcastHashJoin\s+Left keys.*block", get_query_plan(joined_df, capsys)
        )
        match_counts_df = joined_df.groupBy("edge").agg(
            count("window_id"), expr("count_if(string(window_id) = key)")
        )
        assert sorted(map(tuple, match_counts_df.collect())) == [
            (0, 0, 0),
            (1, 2_000, 2_000),
            (2, 2_000, 2_000),
            (3, 0, 0),
        ]


def test_report_with_one_row_per_key_skips_salting(spark, recorded, capsys):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "_salt" not in get_query_plan(
            silences.last_seen(spark, recorded), capsys
        )


def test_running_counts_avoid_global_sort(spark, recorded, capsys):
    plan = get_query_plan(silences.count_since_alert(spark, recorded), capsys)
    assert not re.search("rangepartitioning|SinglePartition", plan)


def test_gap_computation_scans_input_once(busy, capsys):
    gaps_df = explode_gaps(build_timestamp_arrays(busy, [])).where("gap_ms IS NULL")
    gaps_df.collect()
    assert (
        get_query_plan(gaps_df, capsys).partition("Initial Plan")[0].count("Range (")
        == 1
    )


@pytest.mark.parametrize("job", ["status", "transitions", "throttle"])
def test_batch_writes_state_only_for_changed_keys(
    spark, source, target, once, tmp_path, job
):
    start_funcs = {
        "status": partial(
            metrics.start_sender_status,
            status=metrics.status_table(spark, f"{once.checkpoint}/t"),
        ),
        "transitions": partial(
            patterns.start_outage_transitions,
            target=target,
            rule=SilenceRule("sender", 10**9),
        ),
        "throttle": partial(filters.start_throttle, target=target),
    }
    state_row_counts = []
    for ms, key_count in ((0, 5_000), (MINUTE_MS, 30)):
        rows = [(ms, str(key), json_bytes(key=str(key))) for key in range(key_count)]
        source.publish(
            records(spark, [*rows, (ms + 9_000, "0", json_bytes(key="0"))], first_id=ms)
        )
        start_funcs[job](source.stream(), options=once).awaitTermination()
        state_row_counts.append(
            sum(
                pq.read_metadata(file).num_rows
                for file in (tmp_path / "checkpoint").rglob("*.parquet")
            )
        )
    assert (
        state_row_counts[0] >= 5_000
        and 30 <= state_row_counts[1] - state_row_counts[0] <= 31
    )
