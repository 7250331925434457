"""Query tests on a small synthetic fleet of boundary cases. All expected results were computed by hand."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from lullwatch.plans.catalogue import all_queries
from tests.builders import json_bytes, write_datasets
from tests.compare import sort_rows, collect_sorted

DAY_ONE = date(1970, 1, 1)

# Timestamps in the stored tables are offsets from the start of the event retention period.
S = 1_740_376_800_000
STORED_DAY = date(2025, 2, 24)
DISK = "Disk 7 full"
LOUD_DISK = " disk  12\tFULL\nat x"


def count(event_count: int) -> str:
    return f"missing_event, count: {event_count}"


def columns_to_micros(rows: list[tuple], *columns: int) -> list[tuple]:
    return [
        tuple(
            value * 1000 if index in columns else value
            for index, value in enumerate(row)
        )
        for row in rows
    ]


EVENTS = [
    (1, 0, 0, 1000, "a", json_bytes(type="heartbeat", timestamp=1000, ts=20_000)),
    (2, 0, 1, 1100, "a", json_bytes(type="heartbeat", timestamp=1100, ts=15_000)),
    (3, 0, 2, 1100, "a", json_bytes(type="heartbeat", timestamp=1100, ts=15_000)),
    (4, 0, 5, 1201, "a", json_bytes(type="error", timestamp=1150, ts="14999")),
    (5, 1, 7, 1200, "b", json_bytes(type="heartbeat", timestamp=2150)),
    (6, 1, 8, 1500, "b", b"junk"),
    (7, 1, 9, 2000, None, None),
    (8, 1, 10, 1900, " A", b"[]"),
]
ALERTS = [
    (1, 0, 0, 1000, json_bytes(key="a", timestamp=1000)),
    (2, 0, 1, 2000, json_bytes(key="a", timestamp=2000)),
    (3, 0, 2, 300_999, json_bytes(key="b", timestamp="1500")),
    (4, 0, 3, 301_000, json_bytes(key="a")),
    (5, 0, 4, 301_000, b""),
]
CALLS = [
    *[(1, 1, 1010, True, 299, None, 5)] * 2,
    (2, 1, 2000, False, None, None, None),
    (2, 2, 2100, True, 300, None, 1),
    (2, 3, 2200, True, 200, "", 1),
    (2, 4, 2300, True, None, None, None),
    (2, 5, 2400, True, 500, None, 1),
    (2, 6, 62_000, True, 429, None, 1),
    (2, 7, 62_001, True, 202, None, None),
    (3, 1, 360_999, True, 200, None, 9),
]
ACTIONS = [
    (1, "resolve", 1009, 1009, None),
    (1, "acknowledge", 1110, 1110, None),
    (1, "acknowledge", 1150, 1150, None),
    (1, "resolve", 1310, 900_000, None),
    (1, "reopen", 1310, 1310, None),
    (1, "reopen", 1400, 1400, None),
    (2, "resolve", 62_001, 62_001, None),
    (2, "acknowledge", 62_500, 62_500, None),
    (2, "RESOLVE", 63_000, 63_000, None),
    (4, "acknowledge", 400_000, 400_000, None),
]
FLEET = {
    "senders": [
        ("a", "api", 30, 100),
        ("b", "api", 0, 0),
        ("idle", "cron", 1000, 3000),
    ],
    "event_topic": columns_to_micros(EVENTS, 3),
    "alert_topic": columns_to_micros(ALERTS, 3),
    "webhook_calls": columns_to_micros(CALLS, 2),
    "incident_actions": columns_to_micros(ACTIONS, 2, 3),
    "offset_commits": [
        ("g", "events", 0, 6, 1),
        ("g", "events", 0, 2, 2),
        ("forwarder", "alerts", 0, 3, 1),
    ],
    "maintenance_windows": [
        (7, "a", None, 1000, 2000, None),
        (9, None, "api", 1000, 2000, None),
        (8, "a", "cron", 301_000, None, None),
        (1, None, None, 0, None, None),
        (2, "b", None, 1500, 1500, None),
    ],
    "event_store": [
        *(("a", "error", DISK, ms) for ms in (S, S, S + 10, S + 20, -1)),
        ("a", "ERROR", "loud", S + 30),
        (None, "heartbeat", "", S + 40),
        ("a", "error", LOUD_DISK, S + 300_000),
        ("a", "error", "down", S + 300_001),
    ],
    "alert_store": [
        *(
            ("a", count(n), S + ms)
            for n, ms in [(1, 0), (2, 20), (1, 20), (3, 30), (1, 300_030), (1, 600_031)]
        ),
        *[
            ("b", "other", S + 5),
            ("all", count(4), S + 6),
            ("all", count(4), S + 50),
            (None, count(1), S),
        ],
    ],
    "events": [
        (0, us, user, "view", 0.0, None)
        for user, us in [(7, 999), (7, 86_400_000_999), (None, 0), (7, None)]
    ],
}

EXPECTED = {
    "missing_events": [
        *[
            ("a", count(3), 1200),
            ("a", count(1), 1301),
            ("b", count(1), 1230),
            ("b", count(1), 1530),
        ],
        *[(" A", count(1), 1930), ("all", count(1), 2030)],
    ],
    "user_inactivity_alerts": [
        ("7", count(2), 172_800_000),
        ("all", count(1), 86_400_000),
    ],
    "missing_heartbeats": [("a", 1200, 3, 0), ("b", 1230, 1, 0)],
    "masked_silences": [("a", 2, 1, 1200), ("b", 2, 1, 1230), (" A", 1, 0, None)],
    "sender_coverage": [
        ("a", "monitored", "api", 4, 1000, 1201, None),
        ("b", "monitored", "api", 2, 1200, 1500, None),
        ("idle", "never_seen", "cron", 0, None, None, None),
        (" A", "unlisted", None, 1, 1900, 1900, "a"),
    ],
    "outage_intervals": [
        *[("a", 1200, 1201, 1, 3), ("a", 1301, None, 699, 26)],
        *[
            ("b", 1230, 1500, 270, None),
            ("b", 1530, None, 470, None),
            (" A", 1930, None, 70, None),
        ],
    ],
    "daily_availability": [
        ("a", DAY_ONE, 1000, 300, 0.3),
        ("b", DAY_ONE, 800, 60, 0.075),
        (" A", DAY_ONE, 100, 30, 0.3),
    ],
    "service_recovery_stats": [("api", 2, 2, 135.5, 1, 270, 115.0)],
    "service_blackouts": [("api", 1301, 1500, 199, 2), ("api", 1530, None, 470, 1)],
    "peak_silent_senders": [(0, 0, 3, 1930)],
    "threshold_sweep": [
        *[("api", 30, 5, 2, 2), ("api", 40, 5, 2, 2), ("api", 100, 4, 2, 3)],
        *(
            ("api", ms, 2, 0, 4)
            for ms in (1000, 5000, 60_000, 300_000, 3_600_000, 86_400_000)
        ),
    ],
    "threshold_for_budget": [
        ("a", 1, 100, 2, 101, 1),
        ("b", 1, 30, 2, 300, 1),
        (" A", 1, 30, 1, 30, 1),
    ],
    "heartbeat_jitter": [
        ("a", 3, 67.0, 100, 101, 101, 1, 0),
        ("b", 1, 300.0, 300, 300, 300, 0, None),
    ],
    "watermark_late_records": [(4, 0, 14_999, 15_000, 1)],
    "watermark_sweep": [
        (DAY_ONE, 0, 5, 1, 0.2),
        *((DAY_ONE, ms, 5, 0, 0.0) for ms in (1000, 5000, 60_000, 600_000, 3_600_000)),
    ],
    "transport_false_alarms": [("a", 4, 2, 1, 1, 0), ("b", 1, 1, 1, 0, 0)],
    "offset_holes": [("events", 0, 3, 4, 2, 1100, 1201)],
    "consumer_lag": [
        ("g", "events", 0, 2, 6, 2, 1100),
        ("g", "events", 1, None, 11, 4, 1200),
        ("forwarder", "alerts", 0, 3, 5, 2, 301_000),
    ],
    "alert_source_resume": [
        (4, 0, 3, 'Received alert: {"key": "a"}'),
        (5, 0, 4, "Received alert: "),
    ],
    "corrupt_records": [
        *[
            ("events", 6, 1, 8, "not_json", 4),
            ("events", 7, 1, 9, "null_payload", None),
        ],
        ("events", 8, 1, 10, "not_object", 2),
        *[("alerts", 4, 0, 3, "no_timestamp", 12), ("alerts", 5, 0, 4, "empty", 0)],
    ],
    "payload_field_drift": [
        ("events", "type", "string", 5, 1000, 1201, True),
        ("events", "timestamp", "number", 5, 1000, 1201, True),
        ("events", "ts", "number", 3, 1000, 1100, False),
        ("events", "ts", "string", 1, 1201, 1201, False),
        ("alerts", "key", "string", 4, 1000, 301_000, True),
        ("alerts", "timestamp", "number", 2, 1000, 2000, True),
        ("alerts", "timestamp", "string", 1, 300_999, 300_999, False),
    ],
    "delivery_outcome": [
        *(
            (record_id, attempt, "sent", False)
            for record_id, attempt in [(1, 1), (2, 7), (3, 1)]
        ),
        *((2, attempt, "http_error", True) for attempt in (2, 5, 6)),
        *[
            (2, 1, "not_configured", True),
            (2, 3, "transport_error", True),
            (2, 4, "transport_error", True),
        ],
    ],
    "delivery_health": [(0, 5, 9, 2, 3, 2, 60_001, 60_009)],
    "webhook_outages": [(2, 2, 2100, 62_000, 5, 1, 62_001)],
    "redeliver_failed_alerts": [
        (4, '{"key": "a"}', 0, "never_tried"),
        (5, "", 0, "never_tried"),
    ],
    "error_burst": [("a", S + 300_000, LOUD_DISK, 5)],
    "burst_then_silence": [("a", S, S + 300_001, 6, S + 300_000, S + 300_030, 30)],
    "error_templates": [("disk # full", 6, 1, 2, LOUD_DISK), ("down", 1, 1, 1, "down")],
    "alert_incidents": [
        *[
            ("a", S, S + 300_030, 4, 7, None),
            ("a", S + 600_031, S + 600_031, 1, 1, 300_001),
        ],
        *[("b", S + 5, S + 5, 1, 0, None), ("all", S + 6, S + 50, 2, 8, None)],
    ],
    "flapping_keys": [("a", S, S + 600_031, 5, 8)],
    "noisiest_keys": [
        (STORED_DAY, 1, "a", "api", 5, 5 / 8, 0),
        (STORED_DAY, 2, "all", None, 2, 2 / 8, 0),
        (STORED_DAY, 3, "b", "api", 1, 1 / 8, 0),
    ],
    "alert_storms": [(S, 3, 6, 0.0)],
    "alert_count_audit": [
        ("a", S + 20, S, 2, 2, "match"),
        ("a", S + 30, S + 20, 3, 1, "events_missing"),
        ("a", S + 300_030, S + 30, 1, 2, "events_extra"),
        ("a", S + 600_031, S + 300_030, 1, 0, "events_missing"),
        ("all", S + 50, S + 6, 4, 4, "match"),
    ],
    "alert_context": [
        *(("a", ms, ms, "error", DISK, ms, DISK) for ms in (S, S + 20)),
        ("a", S + 30, S + 30, "ERROR", "loud", S + 20, DISK),
        *(
            ("a", S + ms, S + 300_001, "error", "down", S + 300_001, "down")
            for ms in (300_030, 600_031)
        ),
        *(
            (key, S + ms, *[None] * 5)
            for key, ms in [("b", 5), ("all", 6), ("all", 50)]
        ),
    ],
    "event_rollup": [
        (S, "api", "error", 6, 1, S, S + 300_001),
        (S, "api", "ERROR", 1, 1, S + 30, S + 30),
        (S, "unknown", "heartbeat", 1, 0, S + 40, S + 40),
    ],
    "table_sql": [("2025-02-24", 8, 1, 6, 10, 3), ("unknown", 1, 0, 1, 0, 0)],
    "silence_detector_job": [
        ("all", count(n), ms)
        for ms, n in [(1030, 1), (1130, 2), (1231, 2), (1530, 1), (1930, 1), (2030, 1)]
    ],
    "outage_transitions_stream": [
        *(
            (key, ms, "trigger", ms)
            for key, ms in [("a", 1200), ("a", 1301), ("b", 1230), ("b", 1530)]
        ),
        *[(" A", 1930, "trigger", 1930), ("all", 2030, "trigger", 2030)],
        *[("a", 1200, "resolve", 1201), ("b", 1230, "resolve", 1500)],
    ],
    "dedup_events_stream": [
        (record_id, sender, ms)
        for record_id, _, _, ms, sender, _ in EVENTS
        if record_id != 3
    ],
    "alert_throttle_stream": [
        (1, "a", 1000, 0),
        (3, "b", 300_999, 0),
        (4, "a", 301_000, 1),
        (5, "all", 301_000, 0),
    ],
    "undelivered_alerts_stream": [(2, 62_000, 6), (4, 361_000, 0), (5, 361_000, 0)],
    "maintenance_suppression": [
        *[
            (1, "a", 1000, True, 7),
            (2, "a", 2000, False, None),
            (3, "b", 1500, True, 9),
        ],
        *[(4, "a", 301_000, True, 8), (5, None, 301_000, False, None)],
    ],
    "incident_state_history": [
        *[(1, 1010, 1110, "open"), (1, 1110, 1310, "acknowledged")],
        *[(1, 1310, 1400, "resolved"), (1, 1400, None, "open")],
        *[
            (2, 62_001, 62_500, "resolved"),
            (2, 62_500, None, "acknowledged"),
            (3, 360_999, None, "open"),
        ],
    ],
    "incident_response_times": [("api", DAY_ONE, 3, 1, 2, 100.0, 100, 150.0, 300)],
    "monitor_fault_recovery": [
        *[("detector", 8, 6, 0, 1), ("event_loader", 8, 5, 3, 1)],
        *[("alert_loader", 6, 6, 0, 1), ("forwarder", 6, 1, 5, 1)],
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected queries concurrently, since each mostly waits for Spark."""
    ensure_callback_server_started(spark.sparkContext._gateway)
    data_dir = write_datasets(tmp_path_factory.mktemp("fleet"), FLEET)
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)

    def run_query(name: str) -> list[tuple]:
        return collect_sorted(all_queries()[name](spark.newSession(), data_dir))

    yield {name: pool.submit(run_query, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(results, name):
    assert results[name].result() == sort_rows(EXPECTED[name])
