"""File operations for tables and topics on any Hadoop-compatible file system."""

import secrets
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from lullwatch.session import overridden, shared_folder

# Maximum concurrent partition writers per task. A task falls back to sorting only if it writes more partitions.
OPEN_FILES_PER_TASK = 16

_RESERVED = "_RESERVED"
_COMMITTED = "_COMMITTED"

_WRITE_SETTINGS = {
    # Spark's default timestamp encoding (INT96) has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES_PER_TASK),
}
# Each open file buffers one row group, so use smaller row groups to limit memory with concurrent writers.
_WRITE_OPTIONS = {"parquet.block.size": 32 << 20}


class StorageUsage(NamedTuple):
    """The data file count and total size of a directory."""

    files: int
    size_bytes: int


class Folder:
    """A directory whose contents are addressed by relative path. An instance deletes only what it created."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(str(path))
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._fs.makeQualified(root).toString()
        self._claimed: list[str] = []

    def path_of(self, name: str) -> str:
        """Return the fully qualified path of ``name``."""
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether a file or directory exists at ``name``."""
        return self._fs.exists(self._at(name))

    def create(self, name: str = "") -> None:
        """Create a directory if it does not exist. Defaults to this directory."""
        self._fs.mkdirs(self._at(name))

    def claim(self, name: str) -> str:
        """Take ownership of an unused subdirectory name and return it, without creating the directory."""
        if self.exists(name):
            raise FileExistsError(self.path_of(name))
        self._claimed.append(name)
        return name

    def reserve(self, name: str) -> None:
        """Claim a name and create its directory immediately. If two processes race, one fails."""
        if self.exists(name):
            raise FileExistsError(self.path_of(name))
        self._fs.create(self._at(f"{name}/{_RESERVED}"), False).close()
        self._claimed.append(name)

    def claimed(self) -> list[str]:
        """Return the subdirectories owned by this instance, oldest first."""
        return list(self._claimed)

    def owns(self, name: str) -> bool:
        """Return whether ``name`` is, or is inside, a subdirectory claimed by this instance."""
        parts = name.split("/")
        return parts[0] in self._claimed and ".." not in parts

    def discard(self, name: str) -> None:
        """Recursively delete a directory owned by this instance."""
        if not self.owns(name):
            raise PermissionError(f"{self.path_of(name)} was not made by this run")
        self._fs.delete(self._at(name), True)
        self.release(name)

    def release(self, name: str) -> None:
        """Release ownership of ``name``, if claimed."""
        self._claimed = [claimed for claimed in self._claimed if claimed != name]

    def write(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        options: Mapping[str, int] | None = None,
    ) -> None:
        """Append ``df`` to a directory as Parquet files."""
        writer = (
            df.write.mode("append")
            .partitionBy(*partition_by)
            .options(**{**_WRITE_OPTIONS, **(options or {})})
        )
        # A unique attempt ID prevents this write from committing task output left behind by a crashed write.
        writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
        with overridden(df.sparkSession, _WRITE_SETTINGS):
            writer.parquet(self.path_of(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        matches = self._fs.globStatus(self._at(pattern)) or []
        return [match.getPath().toString()[len(self.path) + 1 :] for match in matches]

    def usage(self, name: str) -> StorageUsage:
        """Return the file count and total size of a directory."""
        summary = self._fs.getContentSummary(self._at(name))
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def rename(self, name: str, new_name: str) -> None:
        """Rename a directory, failing if the destination exists."""
        if self.exists(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            raise OSError(f"cannot rename {self.path_of(name)} to {new_name}")

    def commit(self, name: str) -> None:
        """Write the commit marker that flags a directory as complete."""
        self._fs.create(self._at(f"{name}/{_COMMITTED}"), False).close()

    def committed(self, pattern: str) -> list[str]:
        """Return the committed directories that match a glob pattern."""
        return [
            marker.rpartition("/")[0] for marker in self.glob(f"{pattern}/{_COMMITTED}")
        ]

    def _at(self, name: str):
        return self._hadoop_path(self.path_of(name))


class StagingFolder(Folder):
    """A temporary staging directory shared by all executors and deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, label: str):
        self._parent = Folder(spark, shared_folder(spark))
        self._name = self._parent.claim(f"lullwatch-{label}-{uuid.uuid4().hex}")
        super().__init__(spark, self._parent.path_of(self._name))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._parent.discard(self._name)
