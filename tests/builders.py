"""Test data builders. All names, messages and malformed payloads are synthetic."""

import json
import random
from collections import Counter
from collections.abc import Iterable, Mapping
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lullwatch.functions.clock import DAY_MS, HOUR_MS, LATEST_MS
from lullwatch.plans.inputs import STORE_AS_OF_MS
from lullwatch.sources.datasets import SCHEMAS

MARCH_3_MS = 1_740_960_000_000

_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from a flat DDL schema and rows. Timestamps are given in microseconds."""
    fields = pa.schema(
        (name, _TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist([dict(zip(fields.names, row)) for row in rows], fields)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def records(spark: SparkSession, rows: Iterable[tuple], first_id: int = 0) -> DataFrame:
    """Build topic records from ``(arrival ms, sender, payload)`` tuples, with sequential IDs and offsets."""
    numbered = (
        (n, 0, n, ms * 1000, sender, payload)
        for n, (ms, sender, payload) in enumerate(rows, first_id)
    )
    return make_df(spark, SCHEMAS["event_topic"], numbered)


def make_payload_records(
    spark: SparkSession, payloads: Iterable[bytes | None], first_id: int = 0
) -> DataFrame:
    return records(
        spark, [(MARCH_3_MS, None, payload) for payload in payloads], first_id
    )


def json_bytes(**fields: object) -> bytes:
    return json.dumps(fields).encode()


def write_datasets(data_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


_SENDERS = [
    ("api/0", "api", 30, 30),
    ("api/1", "api", 30, 1_000),
    ("api/2", "api", 1_000, 3 * HOUR_MS),
    ("cron/0", "cron", HOUR_MS, 2 * DAY_MS),
    ("cron/1", "cron", 0, 0),
    ("zähler/0", "unknown", -5, -1),
    ("😀/0", None, None, 60_000),
    ("ｚ/0", "wide", 300_000, None),
    ("idle/0", "idle", 1_000, 3_000),
    ("Api/0 ", "idle", 1_000, 3_000),
]
_NAMES = (
    [name for name, *_ in _SENDERS[:8]]
    + ["api/0"] * 5
    + [None, "all", "", " API/0", "ZÄHLER/0"]
)

# Inter-arrival gaps at and around the thresholds that the jobs use.
_STEPS_MS = [
    0,
    0,
    0,
    1,
    20,
    29,
    30,
    30,
    31,
    40,
    999,
    1_000,
    1_001,
    5_000,
    60_000,
    60_001,
    299_999,
    300_000,
    300_001,
]

_MALFORMED_PAYLOADS = [None, b"", b" ", b"{}", b"null", b"[1]", b'"up"']
_MALFORMED_PAYLOADS += [b"{'type':'error'}", b'{"type":"error"', b"\xff\xf0\x9f\x94"]
_MESSAGES = [
    "",
    "ok",
    "Disk 12  FULL\nline 2",
    " disk 7\tfull\r",
    'say "é"\\',
    "İ ٣",
    "😀",
    "ｚ",
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate small tables with ties, duplicates, nulls, threshold values and times near hour and day boundaries."""
    rng = random.Random(seed)
    alert_topic = _topic(
        rng,
        [
            (ms, _random_alert_payload(rng, ms, key))
            for ms, key in _random_arrivals(rng, MARCH_3_MS, 50)
        ],
    )
    stored_events = [
        (
            sender,
            rng.choice(["error"] * 4 + ["heartbeat", "ERROR", ""]),
            rng.choice(_MESSAGES),
            _random_stored_time(rng, ms),
        )
        for ms, sender in _random_arrivals(rng, STORE_AS_OF_MS - 9 * DAY_MS, 70, days=4)
    ]
    stored_alerts = [
        (
            key,
            _random_alert_text(rng),
            rng.choice([_random_stored_time(rng, ms)] * 30 + [None]),
        )
        for days_back in (9, 31)
        for ms, key in _random_arrivals(
            rng, STORE_AS_OF_MS - days_back * DAY_MS, 90, days=4
        )
    ]
    events = [
        (ms, sender, _random_event_payload(rng, ms))
        for ms, sender in _random_arrivals(rng, MARCH_3_MS, 250)
    ]
    tables = {
        "senders": _SENDERS,
        "event_topic": _topic(rng, events),
        "alert_topic": alert_topic,
        "event_store": stored_events + stored_events[::9],
        "alert_store": stored_alerts + stored_alerts[::9],
        "event_outbox": list(product(("a", None), ("x", None), _MESSAGES, [1_999])),
        "webhook_calls": _random_calls(rng, alert_topic),
        "offset_commits": [
            (group, topic, rng.randrange(3), rng.randrange(400), rng.randrange(3))
            for group in ("forwarder", "Forwarder", "detector")
            for topic in ("alerts", "events", "other") * 3
        ],
        "events": [
            (
                n % 50,
                rng.choice([ms * 1000 + 999] * 20 + [None]),
                rng.choice([1, -2, None]),
                "view",
                0.0,
                None,
            )
            for n, (ms, _) in enumerate(_random_arrivals(rng, MARCH_3_MS, 12))
        ],
    }
    tables["maintenance_windows"] = _random_windows(rng, alert_topic)
    tables["incident_actions"] = _random_actions(rng, tables["webhook_calls"])
    return tables


def _random_arrivals(
    rng: random.Random, start_ms: int, num_bursts: int, days: int = 14
) -> list[tuple[int, str | None]]:
    arrivals = []
    for _ in range(num_bursts):
        sender = rng.choice(_NAMES)
        gaps_ms = rng.sample(_STEPS_MS, 4)
        ms = (
            start_ms
            + rng.randrange(1, days) * DAY_MS
            + rng.choice([0, 0, 1, 12]) * HOUR_MS
        )
        ms -= rng.choice([0, 1, 30, 31, 60, 1_000, 1_001, 300_000])
        for _ in range(rng.randrange(1, 16)):
            arrivals.append((ms, sender))
            ms += rng.choice(gaps_ms)
    return arrivals


def _topic(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    offsets, topic = Counter(), []
    for record_id, (ms, *rest) in zip(
        rng.sample(range(-500, 9_000), len(rows)), sorted(rows, key=lambda row: row[0])
    ):
        partition = rng.randrange(4)
        offsets[partition] += rng.choice([1] * 40 + [2, 70_000])
        topic.append(
            (
                record_id,
                partition,
                offsets[partition],
                ms * 1000 + rng.choice([0, 0, 999]),
                *rest,
            )
        )
    rng.shuffle(topic)
    return topic


def _random_timestamp(rng: random.Random, ms: int) -> object:
    late_ms = ms - rng.choice(
        [1, 1_000, 5_000, 5_001, HOUR_MS, HOUR_MS + 1, 7 * DAY_MS, 7 * DAY_MS + 1]
    )
    dirty = [
        str(ms),
        f" {ms} ",
        f"+{ms}",
        f"00{ms}",
        f"{ms}.5",
        ms + 0.75,
        -3.5,
        True,
        None,
        "soon",
        ms * 1000,
        2**64,
    ]
    return rng.choice([ms] * 5 + [late_ms, rng.choice(dirty)])


def _random_event_payload(rng: random.Random, ms: int) -> bytes | None:
    event_type = rng.choice(["heartbeat"] * 3 + ["error"] * 5 + ["ERROR", 7, None])
    timestamps = {
        field: _random_timestamp(rng, ms)
        for field in rng.choice([["timestamp"], ["timestamp", "ts"], []])
    }
    event = json_bytes(
        type=event_type,
        message=rng.choice(["ok"] * 20 + _MESSAGES + [404, None]),
        **timestamps,
    )
    escaped = event.replace(b"error", b"\\u0065rror").replace(b'"ts"', b'"t\\u0073"')
    return rng.choice(
        [event] * 8
        + [escaped, event.replace(b"ok", b"\xe9"), rng.choice(_MALFORMED_PAYLOADS)]
    )


def _random_alert_text(rng: random.Random) -> str | None:
    count = rng.choice([1, 2, 3] * 6 + [0, 4, 5, "007", "1\n", "٣", "9" * 12, "9" * 13])
    return rng.choice([f"missing_event, count: {count}"] * 20 + [None])


def _random_alert_payload(rng: random.Random, ms: int, key: str | None) -> bytes | None:
    timestamp = rng.choice([_random_timestamp(rng, ms), STORE_AS_OF_MS - 7 * DAY_MS])
    alert = json_bytes(
        key=rng.choice([key] * 9 + [12]),
        alert=_random_alert_text(rng),
        timestamp=timestamp,
    )
    return rng.choice([alert] * 9 + [rng.choice(_MALFORMED_PAYLOADS)])


def _random_stored_time(rng: random.Random, ms: int) -> int:
    return rng.choice(
        [ms] * 150 + [-1, 0, ms * 1000, LATEST_MS, LATEST_MS + 1, 2**63 - 1, -(2**63)]
    )


def _random_calls(rng: random.Random, alerts: list[tuple]) -> list[tuple]:
    calls = [
        (
            record_id,
            attempt,
            arrived_us + 1000 * rng.choice([-1, 0, 1, 700, 60_000, 60_001, DAY_MS]),
            rng.random() < 0.9,
            rng.choice([200, 299, 300, 500, None]),
            rng.choice([None] * 5 + ["", "timeout"]),
            rng.choice([None, 0, 40]),
        )
        for record_id, _, _, arrived_us, _ in [
            *alerts,
            (99_999, 0, 0, MARCH_3_MS * 1000, None),
        ]
        for attempt in rng.sample([1, 2, 3, 5], rng.randrange(4))
    ]
    return calls + calls[::7]


def _random_windows(rng: random.Random, alerts: list[tuple]) -> list[tuple]:
    windows = [
        (900, "cron/1", None, -(2**63), 2**63 - 1, None),
        (901, None, "wide", MARCH_3_MS + 9 * DAY_MS, None, ""),
    ]
    for window_id, (_, _, _, arrived_us, _) in enumerate(rng.sample(alerts, 150), -20):
        start_ms = arrived_us // 1000 + rng.choice([0, 1, -1, -HOUR_MS, -2 * DAY_MS])
        end_ms = arrived_us // 1000 + rng.choice([0, 1, 1, 1_000, HOUR_MS + 7])
        sender = rng.choice([*_NAMES, None, None])
        service = rng.choice(["api", "cron", None])
        windows.append((window_id, sender, service, start_ms, end_ms, "work"))
    return windows


def _random_actions(rng: random.Random, calls: list[tuple]) -> list[tuple]:
    actions = []
    for record_id, _, called_us, *_ in calls + calls[:3] * 60:
        for _ in range(rng.randrange(3)):
            action = rng.choice(
                ["acknowledge", "resolve", "reopen"] * 3 + ["note", "RESOLVE", None]
            )
            acted_us = called_us + rng.choice(
                [-1_000, -1, 0, 1, 1_000, 1000 * rng.randrange(5 * HOUR_MS)]
            )
            actions.append(
                (
                    record_id,
                    action,
                    acted_us,
                    acted_us + 1000 * rng.choice([0, 1, 5 * DAY_MS]),
                    None,
                )
            )
    return actions + actions[::7]


def write_large_events(data_dir: Path) -> str:
    """Write a 60 MB events topic of 600 records, in 1 MB row groups so that it can be split."""
    payload = json_bytes(type="info", message="x" * 100_000, timestamp=MARCH_3_MS)
    table = arrow_table(
        SCHEMAS["event_topic"],
        ((n, 0, n, MARCH_3_MS * 1000, str(n), payload) for n in range(600)),
    )
    pq.write_table(
        table,
        data_dir / "event_topic.parquet",
        row_group_size=10,
        compression="none",
        use_dictionary=False,
    )
    return str(data_dir)
