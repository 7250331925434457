"""End-to-end tests for folder topics, plus Kafka connector option and row format tests."""

from pathlib import Path
from urllib.parse import urlsplit

import pytest

from lullwatch.jobs.publishing import publish_events
from lullwatch.plans.topics import ENCODE_EVENTS_SQL
from lullwatch.sources.datasets import load, load_stream
from lullwatch.sources.replay import Replay
from lullwatch.sources.topics import (
    FolderTopic,
    KafkaTopic,
    PublishError,
    from_kafka,
    header,
    open_topic,
    to_kafka,
)
from tests.builders import make_df, make_payload_records, records
from tests.compare import assert_matches_sql, collect_sorted
from tests.recording import fail_first_task_attempts


def test_folder_topic_deduplicates_named_batches_and_assigns_unique_ids(spark, target):
    batch_df = make_df(
        spark, "payload binary, note string", [(b"x", "é"), (b"x", None)]
    )
    for batch_name in ("first", "first", "second"):
        target.publish(batch_df, batch_name)
    target.close()
    assert target.read().select("record_id").distinct().count() == 4
    assert collect_sorted(target.read().select(header("note"))) == [
        (None,),
        (None,),
        ("é",),
        ("é",),
    ]


def test_offsets_are_contiguous_across_publishers(spark, target):
    batch_df = spark.range(0, 6, 1, 2).selectExpr("binary('x') AS payload")
    for publisher in (target, FolderTopic(spark, target.folder.path), target):
        publisher.publish(batch_df)
    offsets_df = target.read().select("partition_id", "log_offset")
    assert collect_sorted(offsets_df) == [
        (partition, offset) for partition in (0, 1) for offset in range(9)
    ]


def test_retried_tasks_publish_each_record_once(spark, target):
    target.publish(
        fail_first_task_attempts(
            spark.range(0, 50_000, 1, 2).selectExpr("binary(string(id)) AS payload")
        )
    )
    counts_df = target.read().selectExpr(
        "count(*)", "count(DISTINCT record_id)", "count(DISTINCT payload)"
    )
    assert collect_sorted(counts_df) == [(50_000, 50_000, 50_000)]


def test_empty_batch_writes_no_files(spark, target):
    target.publish(make_payload_records(spark, [b"x"]).filter("record_id < 0"))
    assert target.folder.glob("*") == []


def test_replay_releases_batches_in_order_and_removes_temp_folder(spark):
    released_counts = []
    with Replay(
        records(spark, [(ms, None, None) for ms in range(10)]), cuts=[2, 3, 3, 7, 50]
    ) as replay:
        while replay.remaining:
            replay.release()
            released_counts.append(replay.topic.read().count())
    assert released_counts == [2, 3, 3, 7, 10, 10]
    assert not Path(urlsplit(replay.topic.folder.path).path).exists()


def test_replay_of_unordered_records_stages_one_file_per_batch(spark):
    unordered_df = records(spark, [(ms, None, None) for ms in range(400)]).repartition(
        10
    )
    with Replay(unordered_df, cuts=range(20, 400, 20), close=False) as replay:
        assert (
            len(replay.topic.folder.glob("_staged/*/*.parquet"))
            == replay.remaining
            == 20
        )


def test_failed_write_is_reported_and_publishes_nothing(spark, target, caplog):
    failing_expr = "IF(record_id = 1, raise_error('disk full'), payload) AS payload"
    with pytest.raises(PublishError):
        target.publish(
            make_payload_records(spark, [b"a", b"b"]).selectExpr(failing_expr)
        )
    assert "disk full" in caplog.text
    assert target.read().isEmpty()


def test_events_can_be_published_from_a_stream(spark, datasets, target, once):
    publish_events(
        load_stream(spark, datasets["odd"], "event_outbox"), target, once
    ).awaitTermination()
    published_df = target.read().selectExpr("sender", "string(payload) AS payload")
    assert_matches_sql(published_df, ENCODE_EVENTS_SQL, datasets["odd"])


def test_load_stream_reads_multi_file_dataset(spark, datasets, target, once, tmp_path):
    outbox_df = load(spark, datasets["odd"], "event_outbox")
    outbox_df.repartition(3).write.parquet(str(tmp_path / "event_outbox.parquet"))
    publish_events(
        load_stream(spark, tmp_path, "event_outbox"), target, once
    ).awaitTermination()
    assert target.read().count() == outbox_df.count()


def test_kafka_url_is_parsed_into_connector_options(spark):
    topic = open_topic(spark, "kafka://one:9092,two:9092/events?maxOffsetsPerTrigger=9")
    assert isinstance(topic, KafkaTopic)
    assert topic.read_options == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "events",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "maxOffsetsPerTrigger": "9",
    }
    assert topic.write_options["topic"] == "events"
    assert topic.stream_options == topic.read_options
    assert (
        "maxOffsetsPerTrigger"
        in open_topic(spark, "kafka://one:9092/events").stream_options
    )


def test_records_round_trip_through_kafka_row_format(spark):
    messages_df = to_kafka(
        make_df(
            spark, "sender string, payload binary, note long", [("zähler", b"\xff", 5)]
        )
    )
    assert messages_df.columns == ["value", "headers"]
    kafka_df = messages_df.selectExpr(
        "*", "2 AS partition", "7L AS offset", "timestamp_millis(0) AS timestamp"
    )
    decoded_df = from_kafka(kafka_df).select(
        "record_id", "partition_id", "log_offset", "sender", "payload", header("note")
    )
    assert collect_sorted(decoded_df) == [(2 * 2**48 + 7, 2, 7, "zähler", b"\xff", "5")]
