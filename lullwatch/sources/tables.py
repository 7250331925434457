"""Partitioned Parquet tables with atomic partition overwrites.

A table is laid out as ``version=N/day=D`` directories. An overwrite writes partitions under a new version and then
commits it; readers resolve each partition to the latest committed version that contains it. An interrupted
overwrite is therefore never visible, and running queries keep their files. :meth:`Table.prune` deletes the
superseded directories written by the same instance. Those from other runs are never deleted here:
:meth:`Table.superseded` lists them for external storage cleanup.

A table supports one writer at a time. If an append and an overwrite run concurrently, one of them fails with a
:class:`WriteConflict` and can be retried.
"""

import json
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    timestamp_micros,
    unix_micros,
    unix_millis,
)
from pyspark.sql.types import StructType

from lullwatch.functions.clock import arrival_ms, format_day
from lullwatch.session import empty_frame
from lullwatch.sources.datasets import SCHEMAS
from lullwatch.sources.files import Folder, StorageUsage


class WriteConflict(RuntimeError):
    """Raised when another writer modifies a table concurrently."""


class Table:
    """A fixed-schema table partitioned by a derived string column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column,
        partition_name: str = "day",
    ):
        self.spark = spark
        self.partition = partition
        self.partition_name = partition_name
        self._folder = Folder(spark, path)
        self._fields = StructType.fromDDL(schema).fields
        self._stored_schema = f"{schema}, {partition_name} string"
        # A committed version never gains partitions, so its listing can be cached.
        self._listed: dict[int, list[str]] = {}

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes don't affect the result."""
        paths = [
            self._folder.path_of(name)
            for name in self._current_folders(partitions).values()
        ]
        if not paths:
            return empty_frame(self.spark, self._stored_schema)
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*paths).drop("version")

    def stream(self) -> DataFrame:
        """Stream rows as they are added. Only valid for append-only tables, such as the outcomes table."""
        self._folder.create()
        # An append may delete an unused reserved version while the directory is being listed.
        reader = self.spark.readStream.schema(StructType(self._fields)).option(
            "ignoreMissingFiles", True
        )
        return reader.parquet(self._folder.path, recursiveFileLookup=True)

    def partitions(self) -> list[str]:
        """Return every partition written so far, sorted."""
        return sorted(self._current_versions())

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of ``df``."""
        return [row[0] for row in df.select(self.partition).distinct().collect()]

    def usage(self, partitions: Iterable[str] | None = None) -> dict[str, StorageUsage]:
        """Return the data file count and size of each non-empty partition, optionally limited to ``partitions``."""
        stats = {
            partition: self._folder.usage(name)
            for partition, name in self._current_folders(partitions).items()
        }
        return {partition: usage for partition, usage in stats.items() if usage.files}

    def per_partition(self, values: Mapping[str, int], default: int = 0) -> Column:
        """Return a column that looks up each row's partition in ``values``, falling back to ``default``."""
        lookup = from_json(lit(json.dumps(values)), "map<string, int>")
        return coalesce(lookup[col(self.partition_name)], lit(default))

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance shuffled rows by the partition column to produce fewer, evenly sized files."""
        return df.withColumn(self.partition_name, self.partition).hint(
            "rebalance", self.partition_name
        )

    def append(self, df: DataFrame, rows_per_file: int = 0) -> None:
        """Append ``df``, with at most ``rows_per_file`` rows per file if set. Missing columns are filled with null."""
        # Write new partitions under their own version so this instance can prune them later.
        new_version = self._new_version()
        base_versions = self._current_versions()
        versioned_df = self._conformed(df).withColumn(
            "version", self.per_partition(base_versions, new_version)
        )
        self._folder.write(
            versioned_df,
            "",
            ["version", self.partition_name],
            {"maxRecordsPerFile": rows_per_file},
        )
        new_partitions = self._partitions_in(new_version)
        if new_partitions and self._current_versions() == base_versions:
            self._folder.commit(f"version={new_version}")
        else:
            self._folder.discard(f"version={new_version}")
        if self._current_versions() != base_versions | dict.fromkeys(
            new_partitions, new_version
        ):
            raise WriteConflict(
                f"{self._folder.path} was rewritten during an append, which may now lack rows"
            )

    def append_missing(self, df: DataFrame, rows_per_file: int = 0) -> None:
        """Append the topic records that are not already stored, checking only their target partitions."""
        if self.partitions():
            df = filter_new_records(self.read(self.partitions_of(df)), df)
        self.append(df, rows_per_file)

    def overwrite(
        self,
        df: DataFrame,
        partitions: Iterable[str] = (),
        based_on: Mapping[str, StorageUsage] | None = None,
    ) -> None:
        """Atomically overwrite the given partitions and any others present in ``df``.

        If ``df`` was read from this table, pass the :meth:`usage` captured before that read as ``based_on``. The
        overwrite is then aborted if any affected partition has changed since (optimistic concurrency control).
        """
        version = self._new_version()
        self._folder.write(
            self._conformed(df), f"version={version}", [self.partition_name]
        )
        for partition in partitions:
            self._folder.create(self._name(version, partition))
        replaced = (
            self._current_folders(self._partitions_in(version))
            if based_on is not None
            else {}
        )

        def find_conflicts() -> list[str]:
            return [
                name
                for part, name in replaced.items()
                if self._folder.usage(name) != based_on.get(part, (0, 0))
            ]

        if conflicts := find_conflicts():
            self._folder.discard(f"version={version}")
            raise WriteConflict(
                f"{self._folder.path} was left as it is, because another writer changed {conflicts}"
            )
        self._folder.commit(f"version={version}")
        if conflicts := find_conflicts():
            raise WriteConflict(
                f"rows added to {conflicts} at the last moment are missing from {self._folder.path}"
            )

    def superseded_bytes(self) -> int:
        """Return the total size in bytes of the :meth:`superseded` directories."""
        return sum(self._folder.usage(name).size_bytes for name in self._replaced())

    def superseded(self) -> list[str]:
        """Return the paths of overwritten partition directories, which new queries no longer read."""
        return sorted(map(self._folder.path_of, self._replaced()))

    def prune(self, spare: int = 0) -> None:
        """Delete the superseded directories written by this instance.

        Directories superseded by the last ``spare`` versions are retained for in-flight queries.
        """
        for name in filter(self._folder.owns, self._replaced(spare)):
            self._folder.discard(name)
        retained_versions = {version for version, _ in self._folders()}
        for name in self._folder.claimed():
            if int(_partition_value(name)) not in retained_versions:
                self._folder.discard(name)

    def _new_version(self) -> int:
        version = (
            max(
                (
                    int(_partition_value(name))
                    for name in self._folder.glob("version=*")
                ),
                default=-1,
            )
            + 1
        )
        self._folder.reserve(f"version={version}")
        return version

    def _replaced(self, spare: int = 0) -> list[str]:
        current = self._current_versions(spare)
        return [
            self._name(version, part)
            for version, part in self._folders()
            if version < current.get(part, 0)
        ]

    def _conformed(self, df: DataFrame) -> DataFrame:
        quoted_columns = {name: f"`{name}`" for name in df.columns}
        cast_exprs = [
            f"CAST({quoted_columns.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in self._fields
        ]
        return df.selectExpr(*cast_exprs).withColumn(
            self.partition_name, self.partition
        )

    def _name(self, version: int, partition: str) -> str:
        return f"version={version}/{self.partition_name}={partition}"

    def _folders(self) -> list[tuple[int, str]]:
        names = (
            name.split("/")
            for name in self._folder.glob(f"version=*/{self.partition_name}=*")
        )
        return sorted(
            (int(_partition_value(version)), _partition_value(partition))
            for version, partition in names
        )

    def _current_versions(self, versions_ago: int = 0) -> dict[str, int]:
        versions_desc = sorted(
            (
                int(_partition_value(name))
                for name in self._folder.committed("version=*")
            ),
            reverse=True,
        )
        listings = {
            version: self._listed.get(version) or self._partitions_in(version)
            for version in versions_desc
        }
        self._listed = listings
        return {
            part: version
            for version in reversed(versions_desc[versions_ago:])
            for part in listings[version]
        }

    def _partitions_in(self, version: int) -> list[str]:
        return [
            _partition_value(name.split("/")[1])
            for name in self._folder.glob(self._name(version, "*"))
        ]

    def _current_folders(self, partitions: Iterable[str] | None) -> dict[str, str]:
        versions = self._current_versions()
        selected_partitions = (
            versions.keys() if partitions is None else versions.keys() & set(partitions)
        )
        return {
            partition: self._name(versions[partition], partition)
            for partition in sorted(selected_partitions)
        }


def _partition_value(folder_name: str) -> str:
    return folder_name.partition("=")[2]


def filter_new_records(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the incoming topic records that are not in ``existing_df``, making batch retries idempotent.

    Only existing rows within the incoming ``arrived_at`` range are compared; Parquet statistics skip the rest.
    """
    arrival_us = unix_micros("arrived_at")
    bounds = incoming_df.agg(F.min(arrival_us), F.max(arrival_us)).first()
    earliest, latest = (timestamp_micros(lit(bound).cast("long")) for bound in bounds)
    candidates_df = existing_df.filter(col("arrived_at").between(earliest, latest))
    return incoming_df.join(candidates_df.select("record_id"), "record_id", "left_anti")


_LINEAGE_SCHEMA = "record_id long, arrived_at timestamp"


def events_table(spark: SparkSession, path: str) -> Table:
    """Return the table of parsed events, partitioned by the day of ``timestamp``."""
    schema = (
        f"{_LINEAGE_SCHEMA}, sender string, type string, message string, timestamp long"
    )
    return Table(spark, path, schema, format_day("timestamp"))


def alerts_table(spark: SparkSession, path: str) -> Table:
    """Return the table of parsed alerts, partitioned by the day of ``timestamp``."""
    schema = (
        f"{_LINEAGE_SCHEMA}, key string, alert string, timestamp long, event_count long"
    )
    return Table(spark, path, schema, format_day("timestamp"))


def quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the table of rejected records with their raw payload and rejection reason, partitioned by arrival day."""
    schema = f"topic string, {_LINEAGE_SCHEMA}, partition_id long, log_offset long, reason string, payload binary"
    return Table(spark, path, schema, format_day(arrival_ms()))


def outcomes_table(spark: SparkSession, path: str) -> Table:
    """Return the table with one row per alert delivery attempt, partitioned by call day. It stores no routing keys."""
    schema = (
        f"{_LINEAGE_SCHEMA}, attempt int, called_at timestamp, has_routing_key boolean, http_status int, "
        "error_text string, latency_ms long, summary string, outcome string"
    )
    return Table(spark, path, schema, format_day(unix_millis("called_at")))


def commits_table(spark: SparkSession, path: str) -> Table:
    """Return the table of consumer group offset commits, partitioned by commit day."""
    return Table(
        spark, path, SCHEMAS["offset_commits"], format_day(unix_millis("committed_at"))
    )


def failures_table(spark: SparkSession, path: str) -> Table:
    """Return the table of flow and delivery failures with their causes, partitioned by failure day."""
    schema = "flow string, kind string, logged_at timestamp, record_id long, alert string, cause string"
    return Table(spark, path, schema, format_day(unix_millis("logged_at")))


class SharedLog:
    """A log that supports concurrent writers by giving each job its own table under a common directory."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: Callable[[SparkSession, str], Table],
    ):
        self._spark = spark
        self._table = table
        self._folder = Folder(spark, path)

    def of(self, writer: str) -> Table:
        """Return the table for the given writer."""
        return self._table(self._spark, self._folder.path_of(writer))

    def read(self) -> DataFrame:
        """Return the union of all writers' tables."""
        return reduce(
            DataFrame.union,
            (self.of(writer).read() for writer in self._folder.glob("*") or ["nobody"]),
        )


class Warehouse:
    """The monitor's tables, stored under one root directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.events = events_table(spark, f"{path}/events")
        self.alerts = alerts_table(spark, f"{path}/alerts")
        self.rejected_events = quarantine_table(spark, f"{path}/rejected_events")
        self.rejected_alerts = quarantine_table(spark, f"{path}/rejected_alerts")
        self.outcomes = outcomes_table(spark, f"{path}/outcomes")
        self.commits = SharedLog(spark, f"{path}/commits", commits_table)
        self.failures = SharedLog(spark, f"{path}/failures", failures_table)
