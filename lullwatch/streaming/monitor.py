"""End-to-end monitor: detect alerts from events, forward them to the webhook, and load both topics into tables."""

import threading
import time
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass, replace
from typing import Self

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from lullwatch.analysis.silences import SilenceRule
from lullwatch.analysis.topics import ALERTS, EVENTS
from lullwatch.jobs.consumers import StreamConsumer
from lullwatch.session import overridden, small_split_conf
from lullwatch.sources.tables import Warehouse
from lullwatch.sources.topics import Topic
from lullwatch.sources.webhook import Webhook
from lullwatch.streaming.detectors import Detector, start_detector
from lullwatch.streaming.failures import log_failed_flow
from lullwatch.streaming.loaders import ALERT_FEED, EVENT_FEED, start_loader
from lullwatch.streaming.relays import start_forwarder
from lullwatch.streaming.runtime import RunOptions, stop_gracefully

# Maps each flow to its source topic. Upstream flows come first, so awaiting them in order drains the whole pipeline.
FLOWS = {
    "detector": EVENTS,
    "event_loader": EVENTS,
    "alert_loader": ALERTS,
    "forwarder": ALERTS,
}

_POLL_INTERVAL_S = 0.1
_MAX_BACKOFF_S = 30


@dataclass
class _FlowState:
    """A flow's latest streaming query and its retry state."""

    start: Callable[[], StreamingQuery]
    job: StreamingQuery | None = None
    failures_in_a_row: int = 0
    start_at: float | None = 0
    given_up: Exception | None = None


class Monitor:
    """Context manager that runs four streaming flows, each resuming from its own checkpoint.

    Each flow commits its offsets to the warehouse's commit log. A failed flow is logged and restarted with backoff
    while the others keep running. Retries stop only after ``max_failures`` consecutive failures, or after the first
    failure in ``once`` mode. The detector publishes to ``raised``, which defaults to the ``alerts`` topic that the
    downstream flows read.
    """

    def __init__(
        self,
        events: Topic,
        alerts: Topic,
        warehouse: Warehouse,
        webhook: Webhook,
        rule: SilenceRule,
        options: RunOptions,
        detector: Detector = start_detector,
        upkeep: bool = False,
        max_failures: int | None = None,
        raised: Topic | None = None,
    ):
        def options_for(name: str) -> RunOptions:
            return replace(
                options.nested(name),
                reader=StreamConsumer(name, FLOWS[name], warehouse.commits.of(name)),
            )

        start_fns = {
            "detector": lambda: detector(
                events.stream(), raised or alerts, rule, options_for("detector")
            ),
            "event_loader": lambda: start_loader(
                events.stream(),
                EVENT_FEED,
                warehouse.events,
                warehouse.rejected_events,
                options_for("event_loader"),
                upkeep,
            ),
            "alert_loader": lambda: start_loader(
                alerts.stream(),
                ALERT_FEED,
                warehouse.alerts,
                warehouse.rejected_alerts,
                options_for("alert_loader"),
                upkeep,
            ),
            "forwarder": lambda: start_forwarder(
                alerts.stream(),
                webhook,
                warehouse.outcomes,
                options_for("forwarder"),
                log=warehouse.failures.of("forwarder"),
            ),
        }
        self._flows = {name: _FlowState(start_fns[name]) for name in FLOWS}
        self._once = options.once
        self._max_failures = 1 if options.once else max_failures
        self._failures = warehouse.failures
        self._spark = warehouse.events.spark
        self._settings = ExitStack()
        self._stopping = threading.Event()
        self._watcher: threading.Thread | None = None

    @property
    def jobs(self) -> dict[str, StreamingQuery]:
        """The latest streaming query for each flow."""
        return {name: flow.job for name, flow in self._flows.items() if flow.job}

    def __enter__(self) -> Self:
        self._flows = {
            name: _FlowState(flow.start) for name, flow in self._flows.items()
        }
        self._stopping.clear()
        self._settings.enter_context(
            overridden(self._spark, small_split_conf(self._spark))
        )
        try:
            self._tend()
        except BaseException:
            self.__exit__()
            raise
        if not self._once:
            self._watcher = threading.Thread(
                target=self._watch, name="monitor", daemon=True
            )
            self._watcher.start()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._stopping.set()
        with self._settings:
            if self._watcher:
                self._watcher.join()
            for query in self.jobs.values():
                stop_gracefully(query)

    def await_flow(
        self,
        name: str,
        wait_fn: Callable[
            [StreamingQuery], object
        ] = StreamingQuery.processAllAvailable,
    ) -> None:
        """Wait on a flow's query across restarts, by default until it has processed all available data."""
        flow, failed_query = self._flows[name], None
        while not flow.given_up:
            if (query := flow.job) is failed_query:
                time.sleep(_POLL_INTERVAL_S)
                continue
            try:
                wait_fn(query)
                return
            except StreamingQueryException:
                failed_query = query
        raise flow.given_up

    def catch_up(self) -> None:
        """Wait until everything published so far has been stored and forwarded."""
        for name in list(FLOWS)[1:]:
            self.await_flow(name)

    def wait(self) -> None:
        """Block until a ``once`` run ends or the monitor stops. If a flow exhausts its retries, raise its error."""
        while not (
            failures := [
                flow.given_up for flow in self._flows.values() if flow.given_up
            ]
        ):
            if self._once or self._stopping.wait(_POLL_INTERVAL_S):
                return
        raise failures[0]

    def _watch(self) -> None:
        while not self._stopping.wait(_POLL_INTERVAL_S):
            self._tend()

    def _tend(self) -> None:
        """Start the flows that are due, and log and reschedule those that have failed."""
        for name, flow in self._flows.items():
            if (
                flow.given_up
                or flow.start_at is not None
                and time.monotonic() < flow.start_at
            ):
                continue
            try:
                if flow.start_at is not None:
                    flow.job, flow.start_at = flow.start(), None
                if self._once or not flow.job.isActive:
                    flow.job.awaitTermination()
                elif flow.failures_in_a_row and flow.job.lastProgress:
                    flow.failures_in_a_row = 0
            except Exception as error:
                log_failed_flow(self._failures.of(name), name, error)
                flow.failures_in_a_row += 1
                flow.start_at = time.monotonic() + min(
                    _POLL_INTERVAL_S * flow.failures_in_a_row**3, _MAX_BACKOFF_S
                )
                flow.given_up = (
                    error if flow.failures_in_a_row == self._max_failures else None
                )
