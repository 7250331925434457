"""Test estimates and models against error bounds and simple baselines, since they have no single correct result."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from lullwatch.analysis.errors import find_frequent_errors
from lullwatch.analysis.silences import SilenceRule, missing_events
from lullwatch.functions.clock import DAY_MS, arrival_ms, date_to_epoch_ms
from lullwatch.models import risk, thresholds, volume
from lullwatch.plans import alerts, models, rhythm, streams, tables
from lullwatch.plans import sql_parts as sql
from lullwatch.plans.inputs import records_and_senders
from lullwatch.sources.datasets import load
from tests.builders import json_bytes, make_payload_records, records
from tests.compare import assert_matches_sql, connect_duckdb, collect_sorted


def assert_quantiles_near(row, values: list[int]) -> None:
    sorted_values = sorted(values)
    for percentile in (50, 95, 99):
        min_rank = max(math.floor((percentile - 0.5) / 100 * len(sorted_values)), 1)
        max_rank = math.ceil((percentile + 0.5) / 100 * len(sorted_values))
        assert row[f"p{percentile}_ms"] in sorted_values[min_rank - 1 : max_rank]
    assert row.p50_ms <= row.p95_ms <= row.p99_ms


def sum_squared_errors(pairs) -> float:
    return sum((actual - predicted) ** 2 for actual, predicted in pairs)


def test_gap_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    gaps_sql = f"SELECT service, list(gap) FROM {sql.GAPS} WHERE service IS NOT NULL GROUP BY service"
    gaps = dict(connect_duckdb(data_dir).sql(gaps_sql).fetchall())
    rows = rhythm.gap_quantiles_approx(spark, data_dir).collect()
    assert sorted(row.service for row in rows) == sorted(gaps)
    for row in rows:
        assert (row.gaps, row.max_ms) == (
            len(gaps[row.service]),
            max(gaps[row.service]),
        )
        assert_quantiles_near(row, gaps[row.service])


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    delays_sql = f"SELECT ms // 3600000 * 3600000, list(ms - send_ms) FROM {sql.RECORDS} WHERE send_ms IS NOT NULL"
    delays = dict(connect_duckdb(data_dir).sql(f"{delays_sql} GROUP BY 1").fetchall())
    rows = streams.delay_quantiles_approx(spark, data_dir).collect()
    assert sorted(row.hour_ms for row in rows) == sorted(delays)
    for row in rows:
        values = delays[row.hour_ms]
        assert (row.records, row.over_5s) == (
            len(values),
            sum(delay > 5000 for delay in values),
        )
        assert_quantiles_near(row, values)


def test_active_sender_estimates_are_within_five_percent(spark, data_dir):
    daily = dict(
        connect_duckdb(data_dir)
        .sql(f"SELECT {sql.day('ms')}, list(sender) FROM {sql.NAMED} GROUP BY 1")
        .fetchall()
    )
    rows = tables.active_senders_approx(spark, data_dir).collect()
    assert sorted((row.day, row.records) for row in rows) == sorted(
        (day, len(names)) for day, names in daily.items()
    )
    for row in rows:
        for estimate, days in (
            (row.senders_day, 1),
            (row.senders_week, 7),
            (row.senders_ever, 10_000),
        ):
            exact = len(
                {
                    name
                    for day in daily
                    if row.day - timedelta(days) < day <= row.day
                    for name in daily[day]
                }
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_finds_frequent_errors_when_distinct_messages_exceed_counters(spark):
    messages = [f"rare {n}" if n % 100 else "one in a hundred" for n in range(6_000)]
    errors = make_payload_records(
        spark, [json_bytes(type="error", message=message) for message in messages]
    ).repartition(5)
    assert collect_sorted(find_frequent_errors(errors)) == [
        ("one in a hundred", 60, 6_000)
    ]


def test_root_cause_scores_satisfy_page_rank_equations(spark, data_dir):
    edges = connect_duckdb(data_dir).sql(alerts.FOLLOWER_EDGES_SQL).fetchall()
    rows = {row.key: row for row in alerts.root_cause_rank(spark, data_dir).collect()}
    out_degree = Counter(edge[0] for edge in edges)
    in_degree = Counter(edge[1] for edge in edges)
    assert rows.keys() == out_degree.keys() | in_degree.keys()
    outgoing_weight = Counter()
    incoming_score = Counter()
    for source, _, weight in edges:
        outgoing_weight[source] += weight
    for source, target, weight in edges:
        incoming_score[target] += rows[source].score * weight / outgoing_weight[source]
    dangling_mass = sum(
        row.score for key, row in rows.items() if key not in outgoing_weight
    )
    for key, row in rows.items():
        assert (row.followers, row.leaders) == (in_degree[key], out_degree[key])
        assert row.score == pytest.approx(
            0.15 / len(rows) + 0.85 * (dangling_mass / len(rows) + incoming_score[key]),
            rel=1e-9,
        )


def test_cadence_cluster_inertia_is_no_worse_than_largest_gap_baseline(spark, data_dir):
    result = models.cadence_clusters(spark, data_dir)
    assert_matches_sql(
        result.select("sender", "pace", "regularity"), models.CADENCES_SQL, data_dir
    )
    rows = result.collect()
    paces = sorted({row.pace for row in rows})
    splits = [
        upper
        for _, upper in sorted(
            (lower - upper, upper) for lower, upper in zip(paces, paces[1:])
        )[:5]
    ]
    actual = defaultdict(list)
    baseline = defaultdict(list)
    for row in rows:
        actual[row.cluster].append((row.pace, row.regularity))
        baseline[sum(split <= row.pace for split in splits)].append(
            (row.pace, row.regularity)
        )

    def compute_inertia(clusters) -> float:
        return sum(
            np.var(points, axis=0).sum() * len(points) for points in clusters.values()
        )

    assert actual.keys() <= set(range(6))
    assert compute_inertia(actual) <= compute_inertia(baseline) + 1e-9
    for row in rows:
        assert (row.centre_pace, row.centre_regularity) == pytest.approx(
            np.mean(actual[row.cluster], axis=0)
        )


def test_risk_labels_are_exact_and_holdout_error_is_near_or_below_baseline(
    spark, data_dir
):
    result = models.silence_risk_model(spark, data_dir).checkpoint()
    assert_matches_sql(
        result.drop("risk"),
        f"SELECT * EXCLUDE (risk) FROM ({models.BASELINE_RISK_SQL})",
        data_dir,
    )
    predictions = result.select("went_silent", "risk").collect()
    baseline = (
        connect_duckdb(data_dir)
        .sql(f"SELECT went_silent, risk FROM ({models.BASELINE_RISK_SQL})")
        .fetchall()
    )
    assert all(0 <= row.risk <= 1 for row in predictions)
    assert sum_squared_errors(predictions) <= 1.1 * sum_squared_errors(baseline)


def test_risk_scores_do_not_leak_future_data(spark, datasets):
    history, senders = records_and_senders(spark, datasets["odd"])
    split_ms = models.RISK_TESTED_FROM_MS
    end_ms = models.RISK_TESTED_FROM_MS + DAY_MS

    def train_and_score(events):
        features = risk.build_risk_features(events, senders)
        scored = risk.score_risk(
            features, risk.train_risk_model(features, split_ms).checkpoint()
        )
        return collect_sorted(
            scored.filter(col("ms").between(split_ms, end_ms)).select(
                "record_id", "risk"
            )
        )

    assert (
        train_and_score(history.filter(arrival_ms() <= end_ms))
        == train_and_score(history)
        != []
    )


def test_forecast_counts_are_exact_and_holdout_error_is_near_or_below_baseline(
    spark, data_dir
):
    result = models.volume_forecast(spark, data_dir)
    baseline_sql = models.BASELINE_FORECAST_SQL
    assert_matches_sql(
        result.drop("forecast"),
        f"SELECT * EXCLUDE (forecast) FROM ({baseline_sql})",
        data_dir,
    )
    forecasts = result.select("actual", "forecast").collect()
    baseline = (
        connect_duckdb(data_dir)
        .sql(f"SELECT actual, forecast FROM ({baseline_sql})")
        .fetchall()
    )
    assert all(0 <= row.forecast < math.inf for row in forecasts)
    assert math.sqrt(sum_squared_errors(forecasts)) <= 1.1 * math.sqrt(
        sum_squared_errors(baseline)
    )


def test_forecasts_do_not_leak_future_data(spark, datasets):
    history = load(spark, datasets["odd"], "event_topic")
    training = history.filter(arrival_ms() < date_to_epoch_ms(models.FORECAST_FROM))
    full, training_only = (
        collect_sorted(volume.forecast_volume(events, models.FORECAST_FROM))
        for events in (history, training)
    )
    assert [row[3] for row in training_only] == pytest.approx([row[3] for row in full])


def test_detector_applies_learned_thresholds(spark):
    heartbeats = records(
        spark, [(ms, "a", None) for ms in [*range(0, 30_000, 1_000), 40_000]]
    )
    rule = SilenceRule(
        "sender", senders=thresholds.learn_thresholds(heartbeats, until_ms=30_000)
    )
    assert collect_sorted(missing_events(heartbeats, rule).select("timestamp")) == [
        (30_000,),
        (41_000,),
    ]
