"""Offline tests for incident webhook delivery, using a dummy routing key and URL."""

import http.client
import json
from unittest.mock import MagicMock

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from lullwatch.jobs.redelivery import redeliver
from lullwatch.sources.tables import failures_table, outcomes_table
from lullwatch.sources.webhook import HttpEndpoint, Request, Webhook
from lullwatch.streaming.relays import start_forwarder
from tests.builders import make_payload_records
from tests.compare import collect_sorted
from tests.recording import Recorder, crash, remove_last_commit

ROUTING_KEY = "made-up-routing-key"


class EchoEndpoint:
    """Fake endpoint that records each request body and returns its summary as the HTTP status.

    A non-numeric summary raises a TimeoutError containing the request body.
    """

    def __init__(self, folder):
        self.bodies = Recorder(folder)

    def __call__(self, request: Request) -> int:
        self.bodies(request.body.decode())
        summary = json.loads(request.body)["payload"]["summary"]
        if not summary.isdigit():
            raise TimeoutError(request.body.decode())
        return int(summary)


@pytest.fixture
def endpoint(tmp_path):
    return EchoEndpoint(tmp_path / "requests")


@pytest.fixture
def outcomes(spark, tmp_path):
    return outcomes_table(spark, tmp_path / "outcomes")


def test_post_sends_one_request_per_alert_and_reports_outcome(spark, endpoint):
    calls_df = Webhook(endpoint, ROUTING_KEY).post(
        make_payload_records(spark, [b"200", b"299", b"300", b'say "\xff"', None])
    )
    rows = sorted(calls_df.collect())
    assert [row.outcome for row in rows] == [
        "sent",
        "sent",
        "http_error",
        "transport_error",
        "transport_error",
    ]
    assert len(endpoint.bodies.seen()) == 5
    assert endpoint.bodies.seen()[-1] == (
        f'{{"routing_key":"{ROUTING_KEY}","event_action":"trigger",'
        '"payload":{"summary":"say \\"\ufffd\\"","source":"kafka-alert-service","severity":"critical"}}'
    )
    assert ROUTING_KEY not in f"{rows} {calls_df._jdf.queryExecution().toString()}"


def test_post_sends_nothing_without_routing_key(spark, endpoint):
    assert collect_sorted(
        Webhook(endpoint, "")
        .post(make_payload_records(spark, [b"200"]))
        .select("outcome")
    ) == [("not_configured",)]
    assert endpoint.bodies.seen() == []


def test_restarted_forwarder_does_not_repeat_recorded_calls(
    spark, source, endpoint, outcomes, once, tmp_path
):
    tap = Recorder(tmp_path / "tap")
    source.publish(make_payload_records(spark, [b"202", b"500"]))
    start_forwarder(
        source.stream(), Webhook(endpoint, ROUTING_KEY), outcomes, once, tap
    ).awaitTermination()
    remove_last_commit(once)
    source.publish(make_payload_records(spark, [b"202"], first_id=2))
    start_forwarder(
        source.stream(), Webhook(endpoint, ROUTING_KEY), outcomes, once, tap
    ).awaitTermination()
    assert collect_sorted(outcomes.read().select("record_id", "outcome")) == [
        (0, "sent"),
        (1, "http_error"),
        (2, "sent"),
    ]
    assert len(endpoint.bodies.seen()) == 3
    assert tap.seen() == [
        "Received alert: 202",
        "Received alert: 202",
        "Received alert: 500",
    ]


def test_each_failed_post_is_logged_without_the_routing_key(
    spark, source, endpoint, outcomes, once, tmp_path, caplog
):
    failure_log = failures_table(spark, tmp_path / "failures")
    source.publish(make_payload_records(spark, [b"202", b"500", b"no reply"]))
    start_forwarder(
        source.stream(), Webhook(endpoint, ROUTING_KEY), outcomes, once, log=failure_log
    ).awaitTermination()
    logged_failures = collect_sorted(failure_log.read().select("alert", "cause"))
    assert {alert: cause.split()[0] for alert, cause in logged_failures} == {
        "500": "http_error",
        "no reply": "transport_error",
    }
    assert caplog.text.count("Paging failed") == 2
    assert ROUTING_KEY not in f"{caplog.text} {logged_failures}"


def test_forwarder_warns_when_routing_key_is_missing(
    source, endpoint, outcomes, once, caplog
):
    start_forwarder(
        source.stream(), Webhook(endpoint, ""), outcomes, once
    ).awaitTermination()
    assert "nobody is being paged" in caplog.text


def test_forwarder_resends_after_crash_before_recording_outcome(
    spark, source, endpoint, outcomes, once, monkeypatch
):
    source.publish(make_payload_records(spark, [b"202"]))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(outcomes, "append", lambda calls_df: crash(calls_df.collect()))
        start_forwarder(
            source.stream(), Webhook(endpoint, ROUTING_KEY), outcomes, once
        ).awaitTermination()
    start_forwarder(
        source.stream(), Webhook(endpoint, ROUTING_KEY), outcomes, once
    ).awaitTermination()
    assert len(endpoint.bodies.seen()) == 2
    assert collect_sorted(outcomes.read().select("record_id", "outcome")) == [
        (0, "sent")
    ]


def test_redelivery_sends_only_undelivered_alerts(spark, endpoint, outcomes):
    alerts_df = make_payload_records(spark, [b"202", b"202", b"500"])
    webhook = Webhook(endpoint, ROUTING_KEY)
    outcomes.append(Webhook(endpoint, "").post(alerts_df.filter("record_id = 0")))
    assert redeliver(alerts_df, outcomes, webhook).count() == 3
    assert collect_sorted(
        redeliver(alerts_df, outcomes, webhook).select("record_id", "last_outcome")
    ) == [(2, "http_error")]
    assert collect_sorted(outcomes.read().select("record_id", "attempt")) == [
        (0, 1),
        (0, 2),
        (1, 1),
        (2, 1),
        (2, 2),
    ]


@pytest.fixture
def connect(monkeypatch):
    monkeypatch.setattr(http.client, "HTTPSConnection", MagicMock())
    return http.client.HTTPSConnection


def test_http_endpoint_posts_json_and_closes_connection_on_error_status(connect):
    connection = connect.return_value
    connection.getresponse.return_value.status = 429
    assert (
        HttpEndpoint("https://incidents.example/enqueue?v=2", timeout_s=3)(
            Request(b"{}", {})
        )
        == 429
    )
    connect.assert_called_once_with("incidents.example", timeout=3)
    connection.request.assert_called_once_with(
        "POST", "/enqueue?v=2", b"{}", {"Content-Type": "application/json"}
    )
    connection.close.assert_called_once()


def test_http_endpoint_reuses_connection_until_request_fails(connect):
    endpoint = HttpEndpoint("https://incidents.example")
    request = Request(b"{}", {})
    accepted_response = MagicMock(status=202)
    connect.return_value.getresponse.side_effect = [
        accepted_response,
        accepted_response,
        TimeoutError(),
        accepted_response,
    ]
    assert (endpoint(request), endpoint(request), connect.call_count) == (202, 202, 1)
    with pytest.raises(TimeoutError):
        endpoint(request)
    assert (endpoint(request), connect.call_count) == (202, 2)
    endpoint.close()
    assert connect.return_value.close.call_count == 2


def test_http_endpoint_rejects_non_http_urls():
    with pytest.raises(ValueError, match="http"):
        HttpEndpoint("incidents.example/enqueue")


def test_post_batches_serializes_routing_key_once_and_maps_calls_to_alerts(monkeypatch):
    dumps_spy = MagicMock(wraps=json.dumps)
    monkeypatch.setattr(json, "dumps", dumps_spy)
    columns = {
        "record_id": [2**62 + 1, None],
        "arrived_us": [5, 6],
        "summary": ["a", None],
        "incident": ["{}"] * 2,
    }
    alerts = pa.record_batch(columns)
    webhook = Webhook(
        lambda request: 500 if request.alert["record_id"] == 2**62 + 1 else 202,
        ROUTING_KEY,
        2,
        backoff_s=0,
    )
    calls = pa.Table.from_batches(webhook._post_batches([alerts.slice(0, 0), alerts]))
    assert calls.select(
        ["record_id", "summary", "attempt", "http_status"]
    ).to_pydict() == {
        "record_id": [2**62 + 1, 2**62 + 1, None],
        "summary": ["a", "a", None],
        "attempt": [1, 2, 1],
        "http_status": [500, 500, 202],
    }
    assert dumps_spy.call_count == 1
