"""Test streaming jobs with restarts, batch replays, out-of-order data and idle input. Payloads and keys are synthetic."""

import threading
import time
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, lit, pmod, unix_millis

from lullwatch.analysis.silences import SilenceRule
from lullwatch.functions.alerts import parse_alert_count
from lullwatch.functions.clock import DAY_MS, arrival_ms
from lullwatch.operators.records import decode_rows
from lullwatch.plans import silences, streams
from lullwatch.plans.detectors import RECORDS_BY_KEY_SQL, missing_events_live
from lullwatch.plans.inputs import sender_rule
from lullwatch.sources.datasets import load, load_stream
from lullwatch.sources.replay import Replay
from lullwatch.sources.tables import Warehouse
from lullwatch.sources.topics import FolderTopic, header
from lullwatch.streaming import detectors, filters, metrics, patterns, relays
from lullwatch.streaming.loaders import EVENT_FEED, load_backlog, start_loader
from lullwatch.streaming.runtime import RunOptions, start, stop_gracefully
from tests.builders import (
    MARCH_3_MS,
    json_bytes,
    make_payload_records,
    records,
    write_large_events,
)
from tests.compare import assert_matches_sql, collect_sorted
from tests.recording import Recorder, crash, remove_last_commit

ALERT_SCHEMA = "key string, alert string, timestamp long"

# These fall in dense parts of the "odd" dataset, so that runs, bursts and duplicates span multiple batches.
BATCH_BOUNDARIES_MS = [
    MARCH_3_MS + 3 * DAY_MS + 2_000,
    MARCH_3_MS + 3 * DAY_MS + 6_000,
    MARCH_3_MS + 8 * DAY_MS + 61_000,
]


def make_out_of_order_replay(df, time_column="arrived_at", close=True) -> Replay:
    """Build a replay that delays each record by up to five seconds."""
    order_ms = unix_millis(time_column) + pmod(F.hash("record_id"), lit(5_000))
    return Replay(
        df, order_ms, BATCH_BOUNDARIES_MS, close=close, time_column=time_column
    )


def run_with_crashes(
    start_job, replays: list[Replay], *args, options: RunOptions
) -> None:
    """Restart the job for each replay batch, removing the last commit between runs to simulate a crash."""
    while replays[0].remaining:
        for replay in replays:
            replay.release()
        start_job(
            *(replay.topic.stream() for replay in replays), *args, options
        ).awaitTermination()
        if replays[0].remaining:
            remove_last_commit(options)


def counts(topic: FolderTopic, key: str = "a") -> list[tuple]:
    alerts_df = decode_rows(topic.read(), ALERT_SCHEMA).filter(col("key") == key)
    return collect_sorted(alerts_df.select("timestamp", parse_alert_count()))


def now_ms() -> int:
    return time.time_ns() // 1_000_000


class TestCrashesAndDisorder:
    @pytest.fixture
    def odd(self, datasets):
        return datasets["odd"]

    @pytest.fixture
    def events(self, spark, odd):
        return make_out_of_order_replay(load(spark, odd, "event_topic"))

    @pytest.fixture
    def alerts(self, spark, odd):
        return make_out_of_order_replay(load(spark, odd, "alert_topic"))

    def test_arrival_detector(self, spark, odd, events, target, once):
        run_with_crashes(
            detectors.start_arrival_detector,
            [events],
            target,
            sender_rule(spark, odd),
            options=once,
        )
        assert_matches_sql(
            decode_rows(target.read(), ALERT_SCHEMA), silences.MISSING_EVENTS_SQL, odd
        )

    def test_send_time_detector(self, spark, odd, target, once):
        empty_payload_replay = make_out_of_order_replay(
            load(spark, odd, "event_topic").withColumn("payload", lit(b""))
        )
        run_with_crashes(
            detectors.start_send_time_detector,
            [empty_payload_replay],
            target,
            sender_rule(spark, odd),
            options=once,
        )
        assert_matches_sql(
            decode_rows(target.read(), ALERT_SCHEMA), silences.MISSING_EVENTS_SQL, odd
        )

    def test_error_rates(self, spark, odd, target, once):
        events = make_out_of_order_replay(load(spark, odd, "event_topic"), close=False)
        run_with_crashes(
            metrics.start_error_rates,
            [events],
            load(spark, odd, "senders"),
            target,
            options=once,
        )
        assert_matches_sql(
            decode_rows(target.read(), metrics.ERROR_RATE_SCHEMA),
            streams.ERROR_RATE_STREAM_SQL,
            odd,
        )

    def test_outage_transitions(self, spark, odd, events, target, once):
        run_with_crashes(
            patterns.start_outage_transitions,
            [events],
            target,
            sender_rule(spark, odd),
            options=once,
        )
        transitions_df = decode_rows(target.read(), patterns.TRANSITION_SCHEMA)
        assert_matches_sql(transitions_df, streams.OUTAGE_TRANSITIONS_STREAM_SQL, odd)

    def test_error_bursts(self, odd, events, target, once):
        run_with_crashes(patterns.start_error_bursts, [events], target, options=once)
        assert_matches_sql(
            decode_rows(target.read(), patterns.BURST_SCHEMA),
            streams.ERROR_BURST_STREAM_SQL,
            odd,
        )

    def test_dedup(self, odd, events, target, once):
        run_with_crashes(filters.start_dedup, [events], target, options=once)
        deduplicated_df = target.read().select(
            "record_id", "sender", arrival_ms().alias("arrival_ms"), "payload"
        )
        expected_sql = f"SELECT k.*, payload FROM ({streams.DEDUP_EVENTS_STREAM_SQL}) k JOIN event_topic USING (record_id)"
        assert_matches_sql(deduplicated_df, expected_sql, odd)

    def test_sender_status(self, spark, odd, events, once, tmp_path):
        status_table = metrics.status_table(spark, tmp_path / "status")
        run_with_crashes(
            metrics.start_sender_status, [events], status_table, options=once
        )
        assert_matches_sql(status_table.read(), streams.SENDER_STATUS_STREAM_SQL, odd)

    def test_throttle(self, odd, alerts, target, once):
        run_with_crashes(filters.start_throttle, [alerts], target, options=once)
        emitted_df = target.read().select(
            "record_id",
            header("suppressed_before").cast("long").alias("suppressed_before"),
        )
        expected_sql = f"SELECT record_id, suppressed_before FROM ({streams.ALERT_THROTTLE_STREAM_SQL})"
        assert_matches_sql(emitted_df, expected_sql, odd)

    def test_undelivered_watch(self, spark, odd, alerts, target, once):
        webhook_calls = make_out_of_order_replay(
            load(spark, odd, "webhook_calls"), "called_at"
        )
        run_with_crashes(
            patterns.start_undelivered_watch,
            [alerts, webhook_calls],
            target,
            options=once,
        )
        undelivered_df = decode_rows(target.read(), patterns.UNDELIVERED_SCHEMA)
        assert_matches_sql(undelivered_df, streams.UNDELIVERED_ALERTS_STREAM_SQL, odd)


def test_expired_state_and_old_snapshots_are_removed(spark, target, once):
    replay = Replay(
        records(spark, [(n * DAY_MS, "a", b"%d" % n) for n in range(8)]), close=False
    )
    replay.play(
        filters.start_dedup(
            replay.topic.stream(), target, replace(once, once=False, disorder_ms=0)
        )
    )
    snapshots = sorted(Path(once.checkpoint, "carried").iterdir())
    assert len(snapshots) == 2
    assert collect_sorted(
        spark.read.parquet(str(snapshots[-1])).select("state.payload")
    ) == [(b"7",)]


def test_arrival_detector_counts_record_beyond_allowed_lateness(
    spark, source, target, once
):
    for timestamps in ([100_000, 200_000], [150_000]):
        source.publish(records(spark, [(ms, "a", None) for ms in timestamps]))
        detectors.start_arrival_detector(
            source.stream(), target, SilenceRule("sender"), once
        ).awaitTermination()
    source.close()
    detectors.start_arrival_detector(
        source.stream(), target, SilenceRule("sender"), once
    ).awaitTermination()
    assert counts(target) == [(100_030, 1), (150_030, 1), (200_030, 1)]


def test_late_record_in_open_run_only_increments_count(
    spark, source, target, once, caplog
):
    for timestamps in (range(0, 20_001, 20), [10_010]):
        source.publish(records(spark, [(ms, "a", None) for ms in timestamps]))
        detectors.start_arrival_detector(
            source.stream(), target, SilenceRule("sender"), once
        ).awaitTermination()
    source.close()
    detectors.start_arrival_detector(
        source.stream(), target, SilenceRule("sender"), once
    ).awaitTermination()
    assert counts(target) == [(20_030, 1_002)]
    assert "behind the watermark" in caplog.text


def test_far_future_timestamp_does_not_make_other_senders_late(
    spark, source, target, once, tmp_path
):
    late_topic = FolderTopic(spark, tmp_path / "late")
    alert_topic = FolderTopic(spark, tmp_path / "alerts")
    rule = SilenceRule("sender")
    year_2096_ms = 4 * 10**12
    on_time_events = [
        (MARCH_3_MS + 20 * n, "a", MARCH_3_MS + 20 * n) for n in range(1, 51)
    ]
    final_events = [
        (MARCH_3_MS + 2_000, "slow", MARCH_3_MS - 4_001),
        (MARCH_3_MS + 9_000, "b", MARCH_3_MS + 9_000),
    ]
    for batch in ([(MARCH_3_MS, "z", year_2096_ms)], on_time_events + final_events):
        source.publish(
            records(
                spark,
                [
                    (ms, sender, json_bytes(timestamp=sent_ms))
                    for ms, sender, sent_ms in batch
                ],
            )
        )
        query = detectors.start_send_time_detector(
            source.stream(), alert_topic, rule, once, max_lead_ms=5_000
        )
        query.awaitTermination()
    filters.start_late_record_filter(
        source.stream(), target, late_topic, once.nested("gate")
    ).awaitTermination()
    assert counts(alert_topic) == [(MARCH_3_MS + 1_030, 50)]
    assert (
        target.read().count(),
        collect_sorted(late_topic.read().select("sender")),
    ) == (51, [("slow",)])


def test_late_batch_does_not_retrigger_open_incident(spark, source, target, once):
    for batch in ([(100_000, "a"), (200_000, "b")], [(50_000, "c")], [(300_000, "b")]):
        source.publish(records(spark, [(ms, sender, None) for ms, sender in batch]))
        patterns.start_outage_transitions(
            source.stream(), target, SilenceRule("sender"), once
        ).awaitTermination()
    transitions_df = decode_rows(target.read(), patterns.TRANSITION_SCHEMA)
    assert collect_sorted(transitions_df.filter("key = 'a'")) == [
        ("a", 100_030, "trigger", 100_030)
    ]


def test_send_time_detector_alerts_when_watermark_reaches_deadline(
    spark, source, target, once
):
    def process_batch(*events):
        source.publish(
            records(
                spark, [(0, sender, json_bytes(timestamp=ms)) for sender, ms in events]
            )
        )
        detectors.start_send_time_detector(
            source.stream(), target, SilenceRule("sender"), once
        ).awaitTermination()
        return counts(target)

    assert process_batch(("a", 100_970), ("a", 101_000), ("z", 106_029)) == []
    assert process_batch(("z", 106_030)) == [(101_030, 2)]
    assert process_batch(("a", 50_000), ("a", 107_000), ("z", 200_000)) == [
        (101_030, 2),
        (107_030, 1),
    ]


def test_wall_clock_detector_restores_deadlines_on_restart_and_resets_count_after_alert(
    spark, source, target, once
):
    def run_detector(wait_func):
        options = replace(once, once=False)
        query = detectors.start_wall_clock_detector(
            source.stream(), target, SilenceRule("sender", 1_500), options
        )
        try:
            wait_func(query)
        finally:
            query.stop()

    started_ms = now_ms()
    source.publish(records(spark, [(0, "a", None)] * 3))
    run_detector(detectors.await_input)
    run_detector(lambda query: detectors.await_silence(query, 1_500))
    source.publish(records(spark, [(0, "a", None)] * 2))
    run_detector(lambda query: detectors.await_silence(query, 1_500))
    (first_ms, first_count), (second_ms, second_count) = counts(target)
    assert (first_count, second_count) == (3, 2)
    assert started_ms + 1_500 <= first_ms < second_ms - 1_500 < now_ms() - 1_500


@pytest.mark.parametrize(
    "detector", [detectors.start_arrival_detector, detectors.start_send_time_detector]
)
def test_live_job_alerts_when_source_is_idle(spark, source, target, once, detector):
    sent_ms = now_ms()
    options = replace(once, once=False, live=True, disorder_ms=500)
    source.publish(records(spark, [(sent_ms, "a", None)]))
    query = detector(source.stream(), target, SilenceRule("sender"), options)
    try:
        while not counts(target) and now_ms() < sent_ms + 60_000:
            query.awaitTermination(0.2)
    finally:
        query.stop()
    assert counts(target) == [(sent_ms + 30, 1)]


def test_live_job_drains_backlog_before_using_wall_clock(spark, target, once, tmp_path):
    source = FolderTopic(spark, tmp_path / "backlog", batch_files=1)
    for ms in (0, 20, 40):
        source.publish(records(spark, [(ms, "a", None)]))
    options = replace(once, once=False, live=True)
    query = detectors.start_arrival_detector(
        source.stream(), target, SilenceRule("sender"), options
    )
    try:
        detectors.await_input(query)
    finally:
        stop_gracefully(query)
    assert counts(target) == [(70, 3)]


def test_graceful_stop_commits_in_flight_batch(spark, source, once):
    batch_started = threading.Event()

    def process_slowly(batch) -> None:
        batch_started.set()
        time.sleep(0.5)

    source.publish(make_payload_records(spark, [b"{}"]))
    query = start(source.stream(), process_slowly, replace(once, once=False))
    assert batch_started.wait(60)
    stop_gracefully(query)
    assert not query.isActive
    assert Path(once.checkpoint, "commits", "0").exists()


def test_wall_clock_alerts_account_for_every_record(spark, data_dir):
    result_df = missing_events_live(spark, data_dir)
    assert_matches_sql(result_df.select("key", "records"), RECORDS_BY_KEY_SQL, data_dir)
    assert result_df.filter("alerts NOT BETWEEN 1 AND records").isEmpty()


def test_loader_stores_records_exactly_once_after_failure_between_writes(
    spark, source, once, tmp_path, monkeypatch
):
    tables = Warehouse(spark, tmp_path)
    feed = replace(EVENT_FEED, rows_per_file=2)
    source.publish(
        make_payload_records(
            spark, [json_bytes(timestamp=MARCH_3_MS)] * 7 + [b"junk", None]
        ).coalesce(1)
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(tables.rejected_events, "append", crash)
        start_loader(
            source.stream(), feed, tables.events, tables.rejected_events, once
        ).awaitTermination()
    source.publish(make_payload_records(spark, [b"{}"], first_id=9))
    start_loader(
        source.stream(), feed, tables.events, tables.rejected_events, once
    ).awaitTermination()

    assert collect_sorted(tables.events.read().groupBy("day").count()) == [
        ("2025-03-03", 7),
        ("unknown", 1),
    ]
    assert tables.events.usage()["2025-03-03"].files == 4
    rejected_df = tables.rejected_events.read().select("record_id", "reason", "payload")
    assert collect_sorted(rejected_df) == [
        (7, "not_json", b"junk"),
        (8, "null_payload", None),
    ]


def test_loader_can_apply_retention_and_compaction(spark, source, once, tmp_path):
    tables = Warehouse(spark, tmp_path)
    feed = replace(EVENT_FEED, rows_per_file=1)
    recent_ms = now_ms() - 2 * DAY_MS
    source.publish(
        make_payload_records(
            spark,
            [
                json_bytes(timestamp=ms)
                for ms in (recent_ms, recent_ms, recent_ms - 6 * DAY_MS)
            ],
        )
    )
    start_loader(
        source.stream(), feed, tables.events, tables.rejected_events, once, upkeep=True
    ).awaitTermination()
    assert (
        collect_sorted(tables.events.read().select("timestamp")) == [(recent_ms,)] * 2
    )
    assert [usage.files for usage in tables.events.usage().values()] == [1]


def test_copy_logs_every_record_and_resumes_without_duplicates(
    spark, source, target, once, tmp_path
):
    recorder = Recorder(tmp_path / "tap")
    source.publish(make_payload_records(spark, [b"two\nlines", None]))
    relays.start_copy(source.stream(), target, once, tap=recorder).awaitTermination()
    remove_last_commit(once)
    source.publish(make_payload_records(spark, [b""], first_id=2))
    relays.start_copy(source.stream(), target, once).awaitTermination()
    assert collect_sorted(target.read().select("record_id", "payload")) == [
        (0, b"two\nlines"),
        (1, None),
        (2, b""),
    ]
    assert recorder.seen() == ["DEBUG-INCOMING> ", "DEBUG-INCOMING> two\nlines"]


def test_loader_bounds_partition_size_for_large_batch(spark, once, tmp_path):
    tables = Warehouse(spark, tmp_path)
    stream_df = load_stream(spark, write_large_events(tmp_path), "event_topic")
    load_backlog(stream_df, EVENT_FEED, tables.events, tables.rejected_events, once)
    # Each task writes one file.
    partition_sizes = [
        row["count"]
        for row in tables.events.read().groupBy(input_file_name()).count().collect()
    ]
    assert sum(partition_sizes) == 600 and max(partition_sizes) <= 170
