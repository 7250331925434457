"""Tests for silence detection against hand-computed expected results."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import substring_index, unix_millis

from lullwatch.analysis.silences import (
    SilenceRule,
    add_count_since_alert,
    get_last_seen,
    missing_events,
)
from tests.builders import make_df, records
from tests.compare import sort_rows, collect_sorted

MIXED_GAP_TIMESTAMPS = [1000, 1020, 1050, 1081, 1081, 1200]


def make_heartbeats(spark, timestamps, sender=None):
    return records(spark, [(ms, sender, None) for ms in timestamps])


def alerts(*timestamp_counts, key="all"):
    return sort_rows(
        (key, f"missing_event, count: {count}", ms) for ms, count in timestamp_counts
    )


@pytest.mark.parametrize(
    ("times", "raised"),
    [
        pytest.param([], [], id="no input"),
        pytest.param([1000], [(1030, 1)], id="one record"),
        pytest.param([1000, 1020, 1040], [(1070, 3)], id="steady"),
        pytest.param([1000, 1030], [(1060, 2)], id="gap equals the threshold"),
        pytest.param(
            [1000, 1031], [(1030, 1), (1061, 1)], id="gap just over the threshold"
        ),
        pytest.param(
            [1000, 9000], [(1030, 1), (9030, 1)], id="a long silence alerts once"
        ),
        pytest.param([1000, 1000], [(1030, 2)], id="copies count"),
        pytest.param(
            MIXED_GAP_TIMESTAMPS, [(1080, 3), (1111, 2), (1230, 1)], id="mixed"
        ),
    ],
)
def test_one_alert_per_silence(spark, times, raised):
    assert collect_sorted(
        missing_events(make_heartbeats(spark, times), SilenceRule())
    ) == alerts(*raised)


@pytest.mark.parametrize(
    ("as_of_ms", "raised"),
    [(1050, []), (1079, []), (1080, [(1080, 3)]), (1110, [(1080, 3)])],
)
def test_no_alert_for_run_still_open_at_as_of_time(spark, as_of_ms, raised):
    assert collect_sorted(
        missing_events(
            make_heartbeats(spark, MIXED_GAP_TIMESTAMPS),
            SilenceRule(),
            as_of_ms=as_of_ms,
        )
    ) == alerts(*raised)


def test_only_positive_sender_thresholds_override_default(spark):
    sender_thresholds = [("slow", 500), ("zero", 0), ("unset", None), ("all", 9)]
    senders_df = make_df(spark, "sender string, threshold_ms long", sender_thresholds)
    events_df = records(
        spark, [(0, sender, None) for sender in ("slow", "zero", "unset", "SLOW", None)]
    )
    result_df = missing_events(
        events_df, SilenceRule("sender", senders=senders_df)
    ).select("key", "timestamp")
    assert dict(result_df.collect()) == {
        "slow": 500,
        "zero": 30,
        "unset": 30,
        "SLOW": 30,
        "all": 30,
    }


def test_threshold_can_exceed_timestamp_range(spark):
    assert collect_sorted(
        missing_events(
            make_heartbeats(spark, MIXED_GAP_TIMESTAMPS),
            SilenceRule(threshold_ms=2**62),
        )
    ) == alerts((1200 + 2**62, 6))


def test_key_accepts_column_expression(spark):
    events_df = records(spark, [(0, "api/0", None), (20, "api/1", None)])
    rule = SilenceRule(substring_index("sender", "/", 1))
    assert collect_sorted(missing_events(events_df, rule)) == alerts((50, 2), key="api")


def test_each_alert_resets_running_count(spark):
    counts_df = add_count_since_alert(
        make_heartbeats(spark, MIXED_GAP_TIMESTAMPS), SilenceRule()
    ).select("record_id", "run_no", "running_count")
    assert [row[1:] for row in collect_sorted(counts_df)] == [
        (1, 1),
        (1, 2),
        (1, 3),
        (2, 1),
        (2, 2),
        (3, 1),
    ]


@pytest.mark.parametrize(("now_ms", "overdue"), [(1229, False), (1230, True)])
def test_key_becomes_overdue_at_deadline(spark, now_ms, overdue):
    status_df = get_last_seen(
        make_heartbeats(spark, MIXED_GAP_TIMESTAMPS), SilenceRule(), now_ms
    )
    assert collect_sorted(status_df) == [("all", 1200, 1230, now_ms - 1200, overdue)]


def test_threshold_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        SilenceRule(threshold_ms=0)


@pytest.mark.parametrize("threshold_ms", [30, 5_000_000])
def test_running_counts_continue_across_hourly_buckets_and_skew_splits(
    spark, threshold_ms
):
    gaps = random.Random(0).choices(
        [0, 30, 31, 4_000_000, 6_000_000], [60, 30, 8, 1, 1], k=600
    )
    events_df = make_heartbeats(spark, list(accumulate(gaps)))
    expected = []
    previous_ms = None
    run_no = 0
    count = 0
    for ms, record_id in sorted(
        events_df.select(unix_millis("arrived_at"), "record_id").collect()
    ):
        if previous_ms is None or ms - previous_ms > threshold_ms:
            run_no, count = run_no + 1, 0
        previous_ms, count = ms, count + 1
        expected.append((record_id, "all", ms, run_no, count))
    assert collect_sorted(
        add_count_since_alert(events_df, SilenceRule(threshold_ms=threshold_ms), 5)
    ) == sort_rows(expected)
