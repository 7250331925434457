"""Tests for decoding and encoding individual records. The malformed payloads and the routing key are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, expr, sort_array

from lullwatch.functions.clock import EARLIEST_MS, LATEST_MS
from lullwatch.functions.payloads import (
    EVENT_STRING_FIELDS,
    infer_field_types,
    has_type,
    get_string_field,
    decode_payload,
)
from lullwatch.operators import records
from lullwatch.plans.delivery import incident_payload
from lullwatch.sources.datasets import SCHEMAS, load
from tests.builders import MARCH_3_MS, json_bytes, make_df, make_payload_records


def read(spark, operator, cases: dict, *columns: str) -> dict:
    rows = (
        operator(make_payload_records(spark, cases))
        .orderBy("record_id")
        .select(*columns)
        .collect()
    )
    return {
        payload: tuple(row) if len(row) > 1 else row[0]
        for payload, row in zip(cases, rows)
    }


def test_malformed_utf8_replacement_matches_python(spark):
    rng = random.Random(1)
    alphabet = (
        b"\x00a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xdf\xe0\xe1\xed\xef\xf0\xf1\xf4\xf5\xff"
    )
    samples = (bytes(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(3_000))
    cases = {sample: sample.decode(errors="replace") for sample in samples}
    assert (
        read(spark, lambda df: df.withColumn("text", decode_payload()), cases, "text")
        == cases
    )


def test_event_time_is_parsed_leniently_and_falls_back_to_arrival_time(spark):
    valid = {
        b'{"ts":1700000000000}': 1_700_000_000_000,
        b'{"ts":"1700000000000"}': 1_700_000_000_000,
        b'{"ts":12.9}': 12,
        b'{"ts":-12.9}': -12,
        b'{"ts":1e3}': 1_000,
        b'{"ts":true}': 1,
        b'{"ts":false}': 0,
        b'{"ts":" -12\\n"}': -12,
        b'{"t\\u0073":5}': 5,
        json_bytes(ts=EARLIEST_MS): EARLIEST_MS,
        json_bytes(ts=LATEST_MS): LATEST_MS,
    }
    invalid = [None, b"hello", b'[{"ts":5}]', b"{'ts':5}", b'{"ts":5,}', b'{"ts":NaN}']
    invalid += [b'{"TS":5}', b'{"timestamp":5}']
    invalid += [
        json_bytes(ts=value)
        for value in ("12.9", "", None, "2024-01-01", [5], LATEST_MS + 1, 10**20)
    ]
    cases = {payload: (ms, False) for payload, ms in valid.items()} | dict.fromkeys(
        invalid, (MARCH_3_MS, True)
    )
    assert (
        read(spark, records.with_event_time, cases, "event_ms", "used_fallback")
        == cases
    )


def test_send_time_requires_in_range_number_or_digit_string(spark):
    valid = [
        (17, 17),
        ("17", 17),
        ("0017", 17),
        (17.9, 17),
        (-0.5, 0),
        (1e12, 10**12),
        (LATEST_MS, LATEST_MS),
    ]
    invalid = [
        (value, None)
        for value in (" 17", "+17", "17.0", "17\n", True, None, -1, LATEST_MS + 1, [17])
    ]
    cases = {json_bytes(timestamp=value): ms for value, ms in valid + invalid}
    assert read(spark, records.with_send_time, cases, "send_ms") == cases


def test_parse_events_fills_defaults_for_missing_fields(spark):
    cases = {
        json_bytes(type="heartbeat", message="alive", timestamp=17): (
            "heartbeat",
            "alive",
            17,
        ),
        b"{}": ("", "", -1),
        json_bytes(type=None, extra=1): ("", "", -1),
        json_bytes(type=5, message=True, timestamp="17"): ("5", "true", 17),
        json_bytes(type=[1, "a"], message={"a": None}, timestamp=-12.9): (
            '[1,"a"]',
            '{"a":null}',
            -12,
        ),
        json_bytes(type=1.0, message={"z": 1, "a": 2}): ("1.0", '{"z":1,"a":2}', -1),
        json_bytes(type="", message='{ "z" ... é'): ("", '{ "z" ... é', -1),
        json_bytes(type="a", timestamp="x"): ("a", "", -1),
        json_bytes(timestamp=True): ("", "", -1),
        json_bytes(timestamp=2**63): ("", "", -1),
        json_bytes(timestamp=2**63 - 1): ("", "", 2**63 - 1),
        json_bytes(Type="a", meta={"type": "b"}): ("", "", -1),
        b'{"message":"r\xe9gl"}': ("", "r�gl", -1),
    }
    assert (
        read(spark, records.parse_events, cases, "type", "message", "timestamp")
        == cases
    )


def test_parsing_matches_python_for_canonical_payload_and_single_edit_mutations(spark):
    canonical = b'{"type":"error","message":"7: up}","timestamp":170}'
    edits = [
        b"",
        b" ",
        b'"',
        b"\\",
        b"\\n",
        b"\n",
        b"\x7f",
        b"\xe2\x82",
        "é".encode(),
        b"0",
        b"-",
        b".",
        b"e",
        b",",
    ]
    mutations = {
        canonical[:i] + edit + canonical[i + skip :]
        for i in range(len(canonical))
        for edit in edits
        for skip in (0, 1)
    }

    def parse_with_python(payload: bytes) -> tuple:
        try:
            event, _ = json.JSONDecoder().raw_decode(
                payload.decode(errors="replace").lstrip()
            )
        except ValueError:
            event = None
        if not isinstance(event, dict):
            return None, None, False, None
        timestamp = int(event.get("timestamp", -1))
        field_types = sorted(
            (name, "string" if isinstance(value, str) else "number")
            for name, value in event.items()
        )
        fields = (
            event.get("type", ""),
            event.get("message", ""),
            timestamp if timestamp < 2**63 else -1,
        )
        return fields, event.get("message"), event.get("type") == "error", field_types

    def parse_with_spark(df):
        return records.with_parsed_json(
            records.parse_events(df), EVENT_STRING_FIELDS
        ).withColumns(
            {
                "fields": expr(
                    "IF(defect IS NULL, struct(type, message, timestamp), NULL)"
                ),
                "string": get_string_field(col("document"), "message"),
                "error": has_type("error"),
                "kinds": sort_array(infer_field_types()),
            }
        )

    cases = {payload: parse_with_python(payload) for payload in mutations}
    assert (
        read(spark, parse_with_spark, cases, "fields", "string", "error", "kinds")
        == cases
    )


def test_get_string_field_distinguishes_strings_from_other_json_types(spark):
    values = [7, -1.5, True, [], {}]
    cases = {json_bytes(message=value): None for value in values}
    cases |= {
        json_bytes(message=json.dumps(value)): json.dumps(value) for value in values
    }

    def extract_messages(df):
        return records.with_parsed_json(df, EVENT_STRING_FIELDS).withColumn(
            "string", get_string_field(col("document"), "message")
        )

    assert read(spark, extract_messages, cases, "string") == cases


def test_non_object_payloads_get_defect_reason(spark):
    cases = {
        None: "null_payload",
        b"": "empty",
        b"\xff": "bad_utf8",
        b"  ": "not_json",
        b'{"a":': "not_json",
        b'{"a":01}': "not_json",
        b'{"a":"\t"}': "not_json",
        b'ALERT:{"a":1}': "not_json",
        b"[" * 5_000: "not_json",
        b"null": "not_object",
        b"[1]": "not_object",
        b' {"a":"\xff"}\n': None,
    }
    assert read(spark, records.with_defect, cases, "defect") == cases


def test_alert_event_count_is_parsed_only_from_exact_format(spark):
    counts = {
        "3": 3,
        "007": 7,
        "9" * 12: 10**12 - 1,
        "9" * 13: None,
        "3\n": None,
        "-3": None,
        "٣": None,
        "": None,
    }
    cases = {
        json_bytes(alert=f"missing_event, count: {text}"): count
        for text, count in counts.items()
    }
    assert read(spark, records.parse_alerts, cases, "event_count") == cases


def test_events_round_trip_through_encoding_and_parsing(spark):
    message = 'a "quote", a \\, \x00\x1f\n  😀 ' + "long " * 50_000
    outbox = make_df(spark, SCHEMAS["event_outbox"], [("s", None, message, -1)])
    row = records.parse_events(records.encode_events(outbox)).first()
    assert (row.type, row.message, row.timestamp) == ("", message, -1)
    assert list(json.loads(row.payload)) == ["type", "message", "timestamp"]


def test_incident_request_body_contains_full_alert(spark, data_dir):
    alerts = dict(
        load(spark, data_dir, "alert_topic").select("record_id", "payload").collect()
    )
    requests = incident_payload(spark, data_dir).collect()
    assert sorted(request.record_id for request in requests) == sorted(alerts)
    for request in requests:
        summary = (alerts[request.record_id] or b"").decode(errors="replace")
        details = {
            "summary": summary,
            "source": "kafka-alert-service",
            "severity": "critical",
        }
        fields = [
            ("routing_key", "test-key"),
            ("event_action", "trigger"),
            ("payload", list(details.items())),
        ]
        assert json.loads(request.body, object_pairs_hook=list) == fields
        assert (
            request.routing_key,
            request.event_action,
            request.payload.asDict(),
        ) == ("test-key", "trigger", details)


def test_incident_request_requires_routing_key(spark):
    with pytest.raises(ValueError, match="routing key"):
        records.build_incident_requests(make_payload_records(spark, [b"{}"]), "")
