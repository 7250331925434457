"""Topics: append-only logs of raw records, backed by Kafka or a folder.

A stream may also contain *ticks*, heartbeat rows with a null ``record_id``. A tick carries no data. It advances
the clock to its ``arrived_at``, which lets a job detect a silence when no records arrive.

Streams are read in size-limited micro-batches. The ``QUOTA`` column lets a job detect that a batch hit its limit.
"""

import json
import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from urllib.parse import parse_qsl, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    current_timestamp,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    struct,
    timestamp_millis,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from lullwatch.functions.clock import LATEST_MS
from lullwatch.functions.payloads import decode_payload
from lullwatch.sources.files import Folder

logger = logging.getLogger(__name__)

_RECORD_TYPES = {
    "record_id": "long",
    "partition_id": "long",
    "log_offset": "long",
    "arrived_at": "timestamp",
    "sender": "string",
    "payload": "binary",
    "headers": "array<struct<key: string, value: binary>>",
}
RECORD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _RECORD_TYPES.items()
)

POSITION = ("partition_id", "log_offset")

QUOTA = "_quota"
_QUOTA_TYPE = "struct<file: long, size: long>"

# Default batch limits: file count and records per file for folders, and record count for Kafka.
BATCH_FILES = 1_000
RECORDS_PER_FILE = 1_000_000
BATCH_RECORDS = 10_000_000

_OFFSET_BITS = 48
_ROW_INDEX_MASK = (1 << 33) - 1


class PublishError(RuntimeError):
    """Raised when records cannot be written to a topic."""


def is_tick() -> Column:
    """Return whether a row is a tick rather than a data record."""
    return col("record_id").isNull()


def end_of_stream_tick(
    spark: SparkSession, time_column: str = "arrived_at"
) -> DataFrame:
    """Return a far-future tick that signals the end of input, so jobs flush all pending output."""
    return spark.range(0, 1, 1, 1).select(
        lit(None).cast("long").alias("record_id"),
        timestamp_millis(lit(2 * LATEST_MS)).alias(time_column),
    )


def with_wall_clock(stream: DataFrame, time_column: str = "arrived_at") -> DataFrame:
    """Add a processing-time tick to every batch, so batches trigger and time advances without input."""
    ticks = (
        stream.sparkSession.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return stream.unionByName(
        ticks.select(current_timestamp().alias(time_column)), allowMissingColumns=True
    )


def with_quota(stream: DataFrame) -> DataFrame:
    """Add a null ``QUOTA`` column if the stream has none. A null quota means batch size is unlimited."""
    return (
        stream
        if QUOTA in stream.columns
        else stream.withColumn(QUOTA, lit(None).cast(_QUOTA_TYPE))
    )


def has_backlog() -> Column:
    """Return an aggregate that is true if a batch reached its file or record quota, so more input may be pending."""
    quota = col(QUOTA)
    quota_used = F.size(collect_set(quota["file"])) + count_if(
        quota.isNotNull() & quota["file"].isNull()
    )
    return coalesce(quota_used >= F.max(quota["size"]), lit(False))


def _set_quota(
    stream: DataFrame, size: int, file_id: Column | None = None
) -> DataFrame:
    return stream.withColumn(QUOTA, struct(lit(file_id), lit(size)).cast(_QUOTA_TYPE))


def header(name: str) -> Column:
    """Return the decoded value of a record's last header with this name, or null if there is none."""
    matching_headers = F.filter("headers", lambda entry: entry["key"] == name)
    return decode_payload(try_element_at(matching_headers, lit(-1))["value"])


def _headers_from(column_names: list[str]) -> Column:
    entries = (
        struct(lit(name), col(name).cast("string").cast("binary"))
        for name in column_names
    )
    return array(*entries).cast(_RECORD_TYPES["headers"])


def _extra_columns(records: DataFrame) -> list[str]:
    return [
        name for name in records.columns if name not in _RECORD_TYPES and name != QUOTA
    ]


class Topic(ABC):
    """A log of records with the columns of ``RECORD_SCHEMA``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all records published so far."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Stream all records and ticks, starting from the earliest. A job's checkpoint tracks its position."""

    def publish(self, records: DataFrame, batch_name: str | None = None) -> None:
        """Append one unkeyed record per row. Columns outside ``RECORD_SCHEMA`` are written as headers.

        Folder writes are idempotent per ``batch_name``; on Kafka, a replayed batch is published again.
        """
        try:
            self._write(records, batch_name or uuid.uuid4().hex)
        except (PySparkException, Py4JJavaError, OSError) as error:
            logger.error("Publishing to %s failed: %s", self, error)
            raise PublishError(f"publishing to {self} failed") from error

    @abstractmethod
    def _write(self, records: DataFrame, batch_name: str) -> None:
        """Append the records."""


class FolderTopic(Topic):
    """A topic stored as Parquet files, with one subfolder per published batch.

    A batch is committed by a rename, so the file system must rename folders atomically. Records without a position
    are assigned one: each write task appends to a partition, which supports only one publisher at a time.

    A stream reads up to ``batch_files`` files per trigger, oldest first. For order-sensitive jobs, this must be at
    least the number of files in a published batch, unless all of its records arrived at the same time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str = RECORD_SCHEMA,
        batch_files: int | None = BATCH_FILES,
        records_per_file: int = RECORDS_PER_FILE,
    ):
        self.spark = spark
        self.schema = schema
        self._batch_files = batch_files
        self._records_per_file = records_per_file
        self._ends: dict[int, int] = {}
        self._counted: set[str] = set()
        self.folder = Folder(spark, path)
        self.folder.create()

    def __str__(self) -> str:
        return self.folder.path

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.folder.path, recursiveFileLookup=True)
            .filter(~is_tick())
        )

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if self._batch_files is None:
            return reader.parquet(self.folder.path)
        # Disable the file listing cache, which could produce a partial batch while newer files are pending.
        stream = reader.options(
            maxFilesPerTrigger=self._batch_files, maxCachedFiles=0
        ).parquet(self.folder.path)
        return _set_quota(stream, self._batch_files, xxhash64("_metadata.file_name"))

    def close(self) -> None:
        """Publish an end-of-stream tick so that jobs reading this topic flush their pending output."""
        self.publish(end_of_stream_tick(self.spark), "closed")

    def _write(self, records: DataFrame, batch_name: str) -> None:
        exprs = {
            "record_id": xxhash64(lit(batch_name), monotonically_increasing_id()),
            "arrived_at": current_timestamp(),
            **({} if "log_offset" in records.columns else self._next_positions()),
            **{name: col(name) for name in records.columns},
            "headers": _headers_from(_extra_columns(records)),
        }
        columns = [
            exprs.get(name, lit(None)).cast(data_type).alias(name)
            for name, data_type in _RECORD_TYPES.items()
        ]
        staging_dir = self.folder.claim(f"_draft-{uuid.uuid4().hex}")
        # Spark only creates folders for non-empty partitions, so a live job's empty batches leave no files.
        output_df = records.select(*columns, lit("records").alias("part"))
        self.folder.write(
            output_df,
            staging_dir,
            ["part"],
            {"maxRecordsPerFile": self._records_per_file},
        )
        # A replayed batch must still be computed, because that is what commits a streaming job's state.
        if self.folder.exists(f"{staging_dir}/part=records") and not self.folder.exists(
            batch_name
        ):
            self.folder.rename(f"{staging_dir}/part=records", batch_name)
        self.folder.discard(staging_dir)

    def _next_positions(self) -> dict[str, Column]:
        """Return position columns starting at each partition's end offset. Only previously unseen batches are read."""
        if new_batch_names := set(self.folder.glob("[!_.]*")) - self._counted:
            new_records = self.spark.read.schema(RECORD_SCHEMA).parquet(
                *map(self.folder.path_of, new_batch_names)
            )
            records_with_offsets = new_records.dropna(subset=["record_id", *POSITION])
            for partition, max_offset in (
                records_with_offsets.groupBy("partition_id").max("log_offset").collect()
            ):
                self._ends[partition] = max(
                    self._ends.get(partition, 0), max_offset + 1
                )
            self._counted |= new_batch_names
        end_offsets = from_json(lit(json.dumps(self._ends)), "map<string, long>")
        base_offset = zeroifnull(end_offsets[spark_partition_id().cast("string")])
        row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        return {
            "partition_id": spark_partition_id(),
            "log_offset": base_offset + row_index,
        }


class KafkaTopic(Topic):
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        connection = {"kafka.bootstrap.servers": servers, **(options or {})}
        self.read_options = {
            "subscribe": name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **connection,
        }
        self.stream_options = {
            "maxOffsetsPerTrigger": str(BATCH_RECORDS),
            **self.read_options,
        }
        self.write_options = {"topic": name, **connection}

    def __str__(self) -> str:
        return f"Kafka topic {self.name}"

    def read(self) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka").options(**self.read_options).load()
        )

    def stream(self) -> DataFrame:
        stream = from_kafka(
            self.spark.readStream.format("kafka").options(**self.stream_options).load()
        )
        # A full batch has fewer records than offsets: per-partition limits are rounded and some offsets have no record.
        return _set_quota(
            stream, max(int(self.stream_options["maxOffsetsPerTrigger"]) // 2, 1)
        )

    def _write(self, records: DataFrame, batch_name: str) -> None:
        to_kafka(records).write.format("kafka").options(**self.write_options).save()


def from_kafka(messages: DataFrame) -> DataFrame:
    """Convert Kafka source rows to records, deriving ``record_id`` from the partition and offset."""
    partition = col("partition").cast("long")
    return messages.select(
        (shiftleft(partition, _OFFSET_BITS) + col("offset")).alias("record_id"),
        partition.alias("partition_id"),
        col("offset").alias("log_offset"),
        col("timestamp").alias("arrived_at"),
        header("sender").alias("sender"),
        col("value").alias("payload"),
        "headers",
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert records to unkeyed rows for the Kafka sink, with the sender as a header."""
    header_columns = (
        ["sender"] if "sender" in records.columns else []
    ) + _extra_columns(records)
    return records.select(
        col("payload").cast("binary").alias("value"),
        _headers_from(header_columns).alias("headers"),
    )


def open_topic(
    spark: SparkSession, address: str, batch_files: int = BATCH_FILES
) -> Topic:
    """Open a Kafka topic for ``kafka://host:port[,host:port]/name[?option=value&...]``, otherwise a folder topic."""
    parsed_url = urlsplit(address)
    if parsed_url.scheme == "kafka":
        return KafkaTopic(
            spark,
            parsed_url.netloc,
            parsed_url.path.strip("/"),
            dict(parse_qsl(parsed_url.query)),
        )
    return FolderTopic(spark, address, batch_files=batch_files)
