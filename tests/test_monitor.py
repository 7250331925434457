"""End-to-end monitor tests: paging on silence, offset reporting and failure recovery. Keys are dummy values."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lullwatch.analysis.silences import SilenceRule
from lullwatch.analysis.topics import union_topics, consumer_lag
from lullwatch.functions.clock import MINUTE_MS
from lullwatch.plans.detectors import RECORDS_BY_KEY_SQL
from lullwatch.plans.monitor import (
    BACKLOG_ALERTS_SQL,
    live_paging,
    total_silence_paging,
)
from lullwatch.sources.tables import Warehouse
from lullwatch.sources.webhook import Webhook, dry_run_endpoint
from lullwatch.streaming.detectors import start_arrival_detector
from lullwatch.streaming.monitor import FLOWS, Monitor
from tests.builders import make_payload_records, records
from tests.compare import assert_matches_sql, collect_sorted
from tests.recording import crash

WEBHOOK = Webhook(dry_run_endpoint, "made-up-key")


@pytest.fixture
def tables(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path)


def test_pages_are_timely_and_cover_all_records_across_crash_and_restart(
    spark, data_dir, caplog
):
    pages = live_paging(spark, data_dir)
    keys = assert_matches_sql(
        pages.groupBy("key").agg(F.sum("records").alias("records")),
        RECORDS_BY_KEY_SQL,
        data_dir,
    )
    assert pages.filter(
        f"NOT paged OR page_delay_ms NOT BETWEEN 0 AND {2 * MINUTE_MS}"
    ).isEmpty()
    assert ("The detector failed" in caplog.text) == bool(keys)


@pytest.mark.parametrize("dataset", ["odd", "empty"])
def test_default_monitor_pages_once_after_each_backlog(spark, datasets, dataset):
    pages = total_silence_paging(spark, datasets[dataset], threshold_ms=1)
    assert_matches_sql(
        pages.select("page_no", "key", "alert"), BACKLOG_ALERTS_SQL, datasets[dataset]
    )
    assert pages.filter(f"wait_ms NOT BETWEEN 0 AND {MINUTE_MS}").isEmpty()


def test_each_flow_resumes_from_and_reports_its_own_offsets(
    spark, source, target, tables, once
):
    def get_lag_by_group() -> dict[str, int]:
        lag = consumer_lag(
            union_topics(events=source.read(), alerts=target.read()),
            tables.commits.read(),
        )
        return dict(lag.groupBy("consumer_group").sum("pending").collect())

    monitor = Monitor(source, target, tables, WEBHOOK, SilenceRule(), once)
    source.publish(records(spark, [(1_000, "a", b"{}"), (10_000, "b", b"junk")]))
    with monitor:
        monitor.wait()
    source.publish(records(spark, [(10_030, "c", b"{}")], first_id=2))
    assert get_lag_by_group() == {
        "detector": 1,
        "event_loader": 1,
        "alert_loader": 0,
        "forwarder": 0,
    }
    source.close()
    with monitor:
        monitor.wait()

    assert not any(job.isActive for job in monitor.jobs.values())
    assert get_lag_by_group() == dict.fromkeys(FLOWS, 0)
    assert collect_sorted(tables.alerts.read().select("timestamp", "event_count")) == [
        (1_030, 1),
        (10_060, 2),
    ]
    assert collect_sorted(tables.outcomes.read().select("outcome")) == [("sent",)] * 2
    assert (tables.events.read().count(), tables.rejected_events.read().count()) == (
        2,
        1,
    )


def test_loader_failure_is_logged_and_does_not_stop_paging(
    spark, source, target, tables, once, monkeypatch
):
    monkeypatch.setattr(tables.events, "append", crash)
    source.publish(make_payload_records(spark, [b"{}"]))
    options = replace(once, once=False)
    monitor = Monitor(
        source,
        target,
        tables,
        WEBHOOK,
        SilenceRule(),
        options,
        start_arrival_detector,
        max_failures=2,
    )
    with monitor:
        with pytest.raises(StreamingQueryException):
            monitor.wait()
        source.close()
        for flow in ("detector", "forwarder"):
            monitor.await_flow(flow)
    assert not any(job.isActive for job in monitor.jobs.values())
    assert collect_sorted(tables.outcomes.read().select("outcome")) == [("sent",)]
    failures = tables.failures.read().select(
        "flow", col("cause").contains("made-up crash")
    )
    assert collect_sorted(failures) == [("event_loader", True)] * 2
