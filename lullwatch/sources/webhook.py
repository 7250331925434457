"""Post alerts to an incident webhook from the executors.

Delivery is at-least-once: a task that is lost after posting is retried. Failures are recorded, never raised.
"""

import http.client
import json
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, nullcontext
from dataclasses import dataclass, field
from typing import Any, NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct, timestamp_micros, to_json, unix_micros
from pyspark.sql.pandas.types import from_arrow_schema

from lullwatch.functions.delivery import (
    MIN_HTTP_ERROR_STATUS,
    classify_call_outcome,
    build_incident_fields,
    build_incident_summary,
)

_ALERT_SCHEMA = pa.schema(
    {"record_id": pa.int64(), "arrived_us": pa.int64(), "summary": pa.string()}
)
_RESULT_SCHEMA = pa.schema(
    {
        "attempt": pa.int32(),
        "called_us": pa.int64(),
        "http_status": pa.int32(),
        "error_text": pa.string(),
        "latency_ms": pa.int64(),
    }
)
_CALL_SCHEMA = pa.schema([*_ALERT_SCHEMA, *_RESULT_SCHEMA])


class Request(NamedTuple):
    """A JSON request body and the alert row it was built from."""

    body: bytes
    alert: Mapping[str, Any]


# Sends a request and returns the HTTP status, or raises if there is no response. May define a ``close`` method.
Endpoint = Callable[[Request], int]


class HttpEndpoint:
    """Posts to a URL using one connection per task. Redirects are not followed, so they count as failures."""

    def __init__(self, url: str, timeout_s: float = 10.0):
        self._url = urlsplit(url)
        if self._url.scheme not in ("http", "https"):
            raise ValueError("the webhook's URL must start with http:// or https://")
        self._target = (self._url.path or "/") + (
            f"?{self._url.query}" if self._url.query else ""
        )
        self._timeout_s = timeout_s
        self._connection: http.client.HTTPConnection | None = None

    def __call__(self, request: Request) -> int:
        if self._connection is None:
            connection_cls = (
                http.client.HTTPSConnection
                if self._url.scheme == "https"
                else http.client.HTTPConnection
            )
            self._connection = connection_cls(self._url.netloc, timeout=self._timeout_s)
        succeeded = False
        try:
            self._connection.request(
                "POST", self._target, request.body, {"Content-Type": "application/json"}
            )
            response = self._connection.getresponse()
            response.read()
            succeeded = response.status < MIN_HTTP_ERROR_STATUS
            return response.status
        finally:
            # After a failure, the connection may be broken or go stale during the retry backoff.
            if not succeeded:
                self.close()

    def close(self) -> None:
        """Close the connection. The next request reconnects."""
        if self._connection is not None:
            self._connection.close()
            self._connection = None


def dry_run_endpoint(request: Request) -> int:
    """Return the alert's ``dry_run_status``, or 202 if that column is missing, without making a network call.

    A null status simulates a request that gets no response.
    """
    status = request.alert.get("dry_run_status", 202)
    if status is None:
        raise ConnectionError("no reply")
    return status


@dataclass(frozen=True)
class Webhook:
    """A webhook endpoint and its routing key. No requests are sent if the key is empty.

    ``connections`` limits the number of concurrent requests and defaults to one per cluster core.
    """

    endpoint: Endpoint
    routing_key: str = field(repr=False)
    attempts: int = 1
    backoff_s: float = 0.5
    connections: int | None = None

    def __post_init__(self) -> None:
        if self.attempts < 1:
            raise ValueError("a webhook needs at least one attempt")

    def post(self, alerts: DataFrame) -> DataFrame:
        """Post the raw ``alerts`` and return one row per call, with its outcome.

        Calls are made lazily when the result is evaluated, so write it exactly once. Attempt numbers continue from
        the ``earlier_attempts`` column, if present. The routing key is added on the executor and never appears
        in a query plan.
        """
        num_partitions = (
            self.connections or alerts.sparkSession.sparkContext.defaultParallelism
        )
        request_columns = {
            "arrived_us": unix_micros("arrived_at"),
            "summary": build_incident_summary(),
            "incident": to_json(
                struct(*build_incident_fields(build_incident_summary()))
            ),
        }
        requests = (
            alerts.repartition(num_partitions, "record_id")
            .withColumns(request_columns)
            .drop("arrived_at", "payload", "headers")
        )
        calls = requests.mapInArrow(
            self._post_batches, from_arrow_schema(_CALL_SCHEMA)
        ).withColumns(
            {
                "arrived_at": timestamp_micros("arrived_us"),
                "called_at": timestamp_micros("called_us"),
                "has_routing_key": lit(bool(self.routing_key)),
            }
        )
        return calls.withColumn("outcome", classify_call_outcome()).drop(
            "arrived_us", "called_us"
        )

    def _post_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        body_prefix = f'{{"routing_key":{json.dumps(self.routing_key)},'
        with (
            closing(self.endpoint) if hasattr(self.endpoint, "close") else nullcontext()
        ):
            for batch in filter(len, batches):
                column_names, calls = batch.schema.names, []
                for row_index, values in enumerate(
                    zip(*map(_to_python_list, batch.columns))
                ):
                    calls += self._deliver(
                        row_index, dict(zip(column_names, values)), body_prefix
                    )
                row_indices, *results = zip(*calls)
                alerts = (
                    batch.select(_ALERT_SCHEMA.names)
                    .take(pa.array(row_indices, pa.int64()))
                    .cast(_ALERT_SCHEMA)
                )
                results = map(pa.array, results, _RESULT_SCHEMA.types)
                yield pa.record_batch([*alerts.columns, *results], schema=_CALL_SCHEMA)

    def _deliver(
        self, row_index: int, alert: dict[str, Any], body_prefix: str
    ) -> list[tuple]:
        """Post an alert with retries. Return ``row_index`` and the ``_RESULT_SCHEMA`` values for each attempt."""
        first_attempt = alert.get("earlier_attempts", 0) + 1
        if not self.routing_key:
            return [
                (row_index, first_attempt, time.time_ns() // 1_000, None, None, None)
            ]
        request = Request((body_prefix + alert["incident"][1:]).encode(), alert)
        calls = []
        for retry in range(self.attempts):
            if retry:
                time.sleep(self.backoff_s * 2 ** (retry - 1))
            started_ns = time.time_ns()
            status = None
            error_text = None
            try:
                status = self.endpoint(request)
            except Exception as error:
                error_text = f"{type(error).__name__}: {error}".replace(
                    self.routing_key, "<routing key>"
                )
            latency_ms = (time.time_ns() - started_ns) // 1_000_000
            calls.append(
                (
                    row_index,
                    first_attempt + retry,
                    started_ns // 1_000,
                    status,
                    error_text,
                    latency_ms,
                )
            )
            if status is not None and status < MIN_HTTP_ERROR_STATUS:
                break
        return calls


def _to_python_list(column: pa.Array) -> list:
    """Convert an Arrow array to a list, using the much faster NumPy path when it yields the same values."""
    use_numpy = (
        pa.types.is_string(column.type)
        or pa.types.is_integer(column.type)
        and not column.null_count
    )
    return (
        column.to_numpy(zero_copy_only=False).tolist()
        if use_numpy
        else column.to_pylist()
    )
