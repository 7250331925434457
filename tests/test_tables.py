"""Tests for stored tables and their batch jobs: idempotency, failure recovery and edge cases."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from lullwatch.analysis.silences import SilenceRule
from lullwatch.functions.clock import DAY_MS
from lullwatch.jobs import adhoc, backfill, consumers, merges, rollups, upkeep
from lullwatch.plans.tables import EVENTS_BY_DAY_SQL, compact_events_table
from lullwatch.sources.datasets import SCHEMAS, load
from lullwatch.sources.files import Folder
from lullwatch.sources.keyed import KeyedTable
from lullwatch.sources.tables import Warehouse, WriteConflict, commits_table
from tests.builders import (
    MARCH_3_MS,
    arrow_table,
    json_bytes,
    make_df,
    make_payload_records,
    records,
    write_large_events,
)
from tests.compare import assert_matches_sql, collect_sorted
from tests.recording import crash, fail_first_task_attempts


@pytest.fixture
def tables(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "ware house")


def make_timestamp_df(spark, *timestamps):
    return make_df(spark, "timestamp long", [(ms,) for ms in timestamps])


def read_timestamps(table) -> list[int]:
    return [ms for (ms,) in collect_sorted(table.read().select("timestamp"))]


@pytest.mark.parametrize(
    ("days", "oldest_ms"), [(7, 1_699_395_200_000), (30, 1_697_408_000_000)]
)
def test_retention_is_row_level_idempotent_and_allows_later_appends(
    spark, tables, days, oldest_ms
):
    table = tables.alerts
    retained_timestamps = [oldest_ms, oldest_ms, oldest_ms + DAY_MS, 2**62]
    table.append(
        make_timestamp_df(
            spark, None, -1, oldest_ms - 3 * DAY_MS, oldest_ms - 1, *retained_timestamps
        )
    )
    for _ in range(2):
        upkeep.expire_rows(table, days, as_of_ms=1_700_000_000_000)
        assert read_timestamps(table) == retained_timestamps
    table.append(make_timestamp_df(spark, oldest_ms - 3 * DAY_MS, oldest_ms))
    assert read_timestamps(table) == [
        oldest_ms - 3 * DAY_MS,
        oldest_ms,
        *retained_timestamps,
    ]


def test_read_skips_superseded_directories(spark, tables):
    tables.events.append(make_timestamp_df(spark, 0, 5 * DAY_MS, 9 * DAY_MS))
    upkeep.expire_rows(tables.events, 1, as_of_ms=6 * DAY_MS)
    superseded_dirs = [path.split("/events/")[1] for path in tables.events.superseded()]
    assert superseded_dirs == ["version=0/day=1970-01-01", "version=0/day=1970-01-06"]
    assert not any(
        directory in file
        for directory in superseded_dirs
        for file in tables.events.read().inputFiles()
    )


def test_prune_deletes_expired_data_but_preserves_files_from_other_runs(
    spark, tmp_path
):
    Warehouse(spark, tmp_path).events.append(make_timestamp_df(spark, 0))
    table = Warehouse(spark, tmp_path).events
    table.append(
        make_timestamp_df(spark, DAY_MS, 5 * DAY_MS, 5 * DAY_MS + 1, 9 * DAY_MS)
    )
    upkeep.expire_rows(table, 1, as_of_ms=6 * DAY_MS + 1)
    table.prune()
    timestamps_on_disk = [
        ms
        for file in tmp_path.rglob("*.parquet")
        for ms in pq.read_table(file)["timestamp"].to_pylist()
    ]
    assert (
        sorted(timestamps_on_disk)
        == [0, *read_timestamps(table)]
        == [0, 5 * DAY_MS + 1, 9 * DAY_MS]
    )
    assert [path.split("/events/")[1] for path in table.superseded()] == [
        "version=0/day=1970-01-01"
    ]
    table.append(make_timestamp_df(spark, DAY_MS, 20 * DAY_MS))
    assert read_timestamps(table) == [DAY_MS, 5 * DAY_MS + 1, 9 * DAY_MS, 20 * DAY_MS]


def test_prune_retains_recent_versions_for_readers(spark, tmp_path):
    table = Warehouse(spark, tmp_path).events
    snapshots = []
    for ms in range(4):
        table.overwrite(make_timestamp_df(spark, ms))
        table.prune(spare=1)
        snapshots.append(table.read().select("timestamp"))
    assert [collect_sorted(snapshot_df) for snapshot_df in snapshots[2:]] == [
        [(2,)],
        [(3,)],
    ]
    assert sorted(directory.name for directory in (tmp_path / "events").iterdir()) == [
        "version=2",
        "version=3",
    ]


@pytest.mark.parametrize("name", ["theirs", "own/../theirs", ""])
def test_folder_rejects_deleting_unowned_paths(spark, tmp_path, name):
    (tmp_path / "theirs").mkdir()
    folder = Folder(spark, tmp_path)
    folder.claim("own")
    with pytest.raises(FileExistsError):
        folder.claim(name)
    with pytest.raises(PermissionError):
        folder.discard(name)
    assert (tmp_path / "theirs").exists()


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, tables, monkeypatch
):
    for _ in range(3):
        tables.events.append(make_timestamp_df(spark, 1, 2))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "commit", crash)
        upkeep.compact(tables.events)
    tables.events.append(make_timestamp_df(spark, 3))
    assert read_timestamps(tables.events) == [1, 1, 1, 2, 2, 2, 3]
    upkeep.compact(tables.events)
    assert read_timestamps(tables.events) == [1, 1, 1, 2, 2, 2, 3]
    assert tables.events.usage()["1970-01-01"].files == 1


def inject_concurrent_write(monkeypatch, concurrent_write, after: bool) -> None:
    """Run ``concurrent_write`` immediately before or after the next ``Folder.write`` call."""
    original_write = Folder.write

    def patched_write(*args) -> None:
        monkeypatch.setattr(Folder, "write", original_write)
        steps = [concurrent_write, lambda: original_write(*args)]
        for step in reversed(steps) if after else steps:
            step()

    monkeypatch.setattr(Folder, "write", patched_write)


@pytest.mark.parametrize(
    "rewrite", [upkeep.compact, lambda table: upkeep.expire_rows(table, 1, DAY_MS + 1)]
)
def test_rewrite_raises_conflict_on_concurrent_append(
    spark, tmp_path, monkeypatch, rewrite
):
    appender = Warehouse(spark, tmp_path).events
    rewriter = Warehouse(spark, tmp_path).events
    appender.append(make_timestamp_df(spark, 1, 2), rows_per_file=1)
    inject_concurrent_write(
        monkeypatch,
        lambda: appender.append(make_timestamp_df(spark, 3, 5 * DAY_MS)),
        after=True,
    )
    with pytest.raises(WriteConflict):
        rewrite(rewriter)
    assert read_timestamps(rewriter) == [1, 2, 3, 5 * DAY_MS]
    rewrite(rewriter)
    assert read_timestamps(appender) == [1, 2, 3, 5 * DAY_MS]


def test_append_raises_conflict_on_concurrent_rewrite(spark, tmp_path, monkeypatch):
    appender = Warehouse(spark, tmp_path).events
    rewriter = Warehouse(spark, tmp_path).events
    appender.append(make_timestamp_df(spark, 1, 2), rows_per_file=1)
    inject_concurrent_write(monkeypatch, lambda: upkeep.compact(rewriter), after=False)
    with pytest.raises(WriteConflict):
        appender.append(make_timestamp_df(spark, 3))
    appender.append(make_timestamp_df(spark, 3))
    assert read_timestamps(rewriter) == [1, 2, 3]


def test_keyed_table_keeps_latest_rows_per_key_across_retries_and_compaction(
    spark, tmp_path
):
    schema, expected = "key string, n long", {}
    table = KeyedTable(spark, tmp_path, schema, compact_every=2)
    for n, key in enumerate("abacbab"):
        previous_rows = sorted(sum(expected.values(), []))
        expected[key] = [(key, n)] * (1 + n % 2)
        for _ in range(1 + n % 3 // 2 * 4):
            table.upsert(make_df(spark, schema, expected[key]), f"batch-{n}")
        assert collect_sorted(table.read(before=f"batch-{n}")) == previous_rows
    assert collect_sorted(
        table.read(make_df(spark, "key string", [("a",), ("a",), ("z",)]))
    ) == [("a", 5), ("a", 5)]
    assert len(list(tmp_path.iterdir())) < 9


def test_compaction_splits_large_partition_of_identical_rows_into_multiple_files(
    spark, tables
):
    tables.events.append(make_timestamp_df(spark, *[5] * 2_000), rows_per_file=100)
    upkeep.compact(
        tables.events,
        target_bytes=tables.events.usage()["1970-01-01"].size_bytes // 6 + 1,
    )
    assert 1 < tables.events.usage()["1970-01-01"].files <= 6
    assert tables.events.read().count() == 2_000


def test_late_file_does_not_trigger_recompaction_of_large_partition(spark, tables):
    tables.events.append(
        make_timestamp_df(spark, *range(4_000)).coalesce(1), rows_per_file=1_000
    )
    tables.events.append(make_timestamp_df(spark, 5))
    upkeep.compact(
        tables.events,
        target_bytes=tables.events.usage()["1970-01-01"].size_bytes // 4 + 1,
    )
    assert tables.events.superseded() == []


def test_compacting_events_table_preserves_all_rows(spark, data_dir):
    daily_stats_df = compact_events_table(spark, data_dir)
    assert_matches_sql(
        daily_stats_df.drop("files_before", "files_after"), EVENTS_BY_DAY_SQL, data_dir
    )
    assert daily_stats_df.filter("files_after <> 1 OR files_before < 1").isEmpty()


def test_retried_tasks_append_each_row_once(spark, tables):
    tables.events.append(
        fail_first_task_attempts(spark.range(0, 50_000, 1, 2).toDF("timestamp")),
        rows_per_file=5_000,
    )
    assert read_timestamps(tables.events) == list(range(50_000))


def test_append_ignores_temporary_files_from_failed_write(spark, tables, tmp_path):
    orphan_dir = (
        tmp_path
        / "ware house/events/_temporary/0/task_202503030000_0001_m_000000/version=0/day=1970-01-01"
    )
    orphan_dir.mkdir(parents=True)
    pq.write_table(arrow_table("timestamp long", [(1,)]), orphan_dir / "part-0.parquet")
    tables.events.append(make_timestamp_df(spark, 1))
    assert read_timestamps(tables.events) == [1]


def test_sql_day_filter_prunes_partitions(spark, tables):
    tables.events.append(make_timestamp_df(spark, 1, DAY_MS))
    sql = "SELECT timestamp FROM events WHERE day = '1970-01-02'"
    result_df = adhoc.run_sql(tables.events.read(), tables.alerts.read(), sql)
    assert collect_sorted(result_df) == [(DAY_MS,)]
    assert (
        "1970-01-02"
        in result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("PartitionFilters")[1]
    )


def test_merge_is_idempotent(spark, tables):
    tables.events.append(
        make_df(
            spark, "type string, message string, timestamp long", [("a", "", 1)] * 2
        )
    )
    replayed_df = make_payload_records(
        spark,
        [
            json_bytes(type="a", timestamp=1),
            *[json_bytes(type="b", timestamp=1)] * 2,
            b"junk",
        ],
    )
    for _ in range(2):
        merges.merge_events(replayed_df, tables.events, tables.rejected_events)
        assert collect_sorted(tables.events.read().select("type")) == [
            ("a",),
            ("a",),
            ("b",),
        ]
        assert collect_sorted(tables.rejected_events.read().select("payload")) == [
            (b"junk",)
        ]


def test_upsert_keeps_latest_arrival_regardless_of_batch_order(spark, tables):
    tables.alerts.append(
        make_df(
            spark,
            "key string, alert string, timestamp long",
            [("k", "stored", 5), (None, "x", 5)],
        )
    )
    newer_df = records(
        spark,
        [(20, None, json_bytes(key="k", timestamp=5)), (20, None, json_bytes(key="k"))],
    )
    older_df = records(
        spark, [(10, None, json_bytes(key="k", alert="older", timestamp=5))], first_id=7
    )
    for batch_df in (newer_df, older_df, newer_df):
        merges.upsert_alerts(batch_df, tables.alerts, tables.rejected_alerts)
        assert collect_sorted(tables.alerts.read().select("key", "alert")) == [
            (None, "x"),
            ("k", None),
        ]
    assert collect_sorted(
        tables.rejected_alerts.read().select("record_id", "reason")
    ) == [(1, "no_timestamp")]


def test_backfill_continues_runs_across_midnight_and_can_reprocess_day(spark, tmp_path):
    table = backfill.silences_table(spark, tmp_path)
    rule = SilenceRule()
    midnight_ms = MARCH_3_MS + DAY_MS
    events_df = records(
        spark,
        [(midnight_ms + offset, None, None) for offset in (-30, 0, 500, DAY_MS - 1)],
    )
    backfill.detect_days(events_df, rule, table, date(2025, 3, 3), date(2025, 3, 4))
    first_alert = ("all", "missing_event, count: 2", midnight_ms + 30, date(2025, 3, 4))
    second_alert = (
        "all",
        "missing_event, count: 1",
        midnight_ms + 530,
        date(2025, 3, 4),
    )
    assert collect_sorted(backfill.read_daily_alerts(table)) == [
        second_alert,
        first_alert,
    ]
    backfill.detect_day(
        events_df.filter("record_id <> 2"), rule, table, date(2025, 3, 4)
    )
    assert collect_sorted(backfill.read_daily_alerts(table)) == [first_alert]
    with pytest.raises(ValueError, match="2025-03-05"):
        backfill.detect_day(events_df, rule, table, date(2025, 3, 6))


def test_backfill_emits_alerts_due_on_days_without_records(spark, tmp_path):
    table = backfill.silences_table(spark, tmp_path)
    rule = SilenceRule(threshold_ms=2 * DAY_MS)
    events_df = records(spark, [(MARCH_3_MS, None, None)])
    backfill.detect_days(events_df, rule, table, date(2025, 3, 3), date(2025, 3, 3))
    backfill.detect_days(events_df, rule, table, date(2025, 3, 4), date(2025, 3, 6))
    assert collect_sorted(backfill.read_daily_alerts(table).select("day")) == [
        (date(2025, 3, 5),)
    ]


def test_rollup_rerun_overwrites_only_affected_partition(spark, tmp_path):
    table = rollups.rollup_table(spark, tmp_path)
    senders_df = make_df(spark, SCHEMAS["senders"], [])
    for timestamps in ([1, DAY_MS], [1, 2, 3]):
        events_df = make_timestamp_df(spark, *timestamps).withColumns(
            {"sender": lit("s"), "type": lit("t")}
        )
        rollups.roll_up_events(events_df, senders_df, table)
    assert collect_sorted(table.read().select("hour_ms", "events")) == [
        (0, 3),
        (DAY_MS, 1),
    ]


def test_consumer_commits_offsets_only_after_processing(spark, tmp_path):
    commits = commits_table(spark, tmp_path)
    topic_df = make_payload_records(spark, [b"0", b"1", b"2"])
    far_future_us = 10**17
    committed_offsets = [
        ("g", "alerts", 0, 3, 0),
        ("g", "alerts", 0, 1, far_future_us),
        ("other", "alerts", 0, 2, far_future_us),
    ]
    commits.append(make_df(spark, SCHEMAS["offset_commits"], committed_offsets))
    with pytest.raises(OSError):
        consumers.consume(topic_df, "alerts", "g", commits, handle=crash)
    assert collect_sorted(
        consumers.consume(topic_df, "alerts", "g", commits).select("log_offset")
    ) == [(1,), (2,)]
    assert consumers.consume(topic_df, "alerts", "g", commits).isEmpty()


def test_published_records_are_consumed_once(spark, target, tmp_path):
    def consume_and_count() -> int:
        return consumers.consume(
            target.read(), "alerts", "g", commits_table(spark, tmp_path / "commits")
        ).count()

    for batch_size in (5, 2):
        target.publish(make_df(spark, "payload binary", [(b"x",)] * batch_size))
        assert (consume_and_count(), consume_and_count()) == (batch_size, 0)


def test_consumer_rejects_records_without_offsets(spark, tmp_path):
    null_offset_df = make_payload_records(spark, [b"x"]).withColumn(
        "log_offset", lit(None).cast("long")
    )
    with pytest.raises(ValueError, match="offset"):
        consumers.consume(null_offset_df, "alerts", "g", commits_table(spark, tmp_path))


def test_merge_bounds_cached_partition_size_for_large_topic(
    spark, tables, tmp_path, monkeypatch
):
    partition_sizes = []
    original_partitions_of = tables.events.partitions_of

    def record_partition_sizes(parsed_df):
        partition_sizes.extend(
            row["count"]
            for row in parsed_df.groupBy(spark_partition_id()).count().collect()
        )
        return original_partitions_of(parsed_df)

    monkeypatch.setattr(tables.events, "partitions_of", record_partition_sizes)
    merges.merge_events(
        load(spark, write_large_events(tmp_path), "event_topic"),
        tables.events,
        tables.rejected_events,
    )
    assert (
        tables.events.read().count() == sum(partition_sizes) == 600
        and max(partition_sizes) <= 170
    )
