"""Keyed tables with incremental upserts that write only the changed keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lullwatch.session import empty_frame
from lullwatch.sources.files import Folder

_CHANGES, _WHOLE = "changes", "whole"


class KeyedTable:
    """A merge-on-read table of numbered updates. Each key's rows come from the latest update containing that key.

    Every ``compact_every``-th update is a full snapshot, which bounds read amplification. The table supports a single
    writer, which deletes its own updates once two newer snapshots exist.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str = "key",
        compact_every: int = 50,
    ):
        self._spark = spark
        self._key = key
        self._compact_every = compact_every
        self._folder = Folder(spark, path)
        self._fields = StructType.fromDDL(schema)
        self._stored_schema = f"{schema}, _update long"

    def read(
        self, keys_df: DataFrame | None = None, before: str | None = None
    ) -> DataFrame:
        """Return the latest rows per key, optionally limited to ``keys_df`` or excluding the batch named ``before``."""
        df = self.written(before)
        if keys_df is not None:
            df = df.join(keys_df.select(self._key).distinct(), self._key, "left_semi")
        latest_updates_df = df.groupBy(self._key).agg(F.max("_update").alias("_update"))
        return df.join(latest_updates_df, [self._key, "_update"]).select(
            *self._fields.names
        )

    def written(self, before: str | None = None) -> DataFrame:
        """Return current rows plus some superseded ones. Filter this to find candidate keys without a shuffle."""
        updates = self._updates(before)
        if not updates:
            return empty_frame(self._spark, self._stored_schema)
        active_updates = updates[_last_snapshot_index(updates) :]
        return self._spark.read.schema(self._stored_schema).parquet(
            *map(self._folder.path_of, active_updates)
        )

    def upsert(self, df: DataFrame, batch_name: str) -> None:
        """Atomically insert or replace the rows for every key in ``df``."""
        updates = self._updates()
        update_type = _CHANGES
        df = df.to(self._fields)
        if len(updates) - _last_snapshot_index(updates) >= self._compact_every:
            update_type = _WHOLE
            df = df.unionByName(self.read().join(df, self._key, "left_anti"))
        update_id = (
            max(
                (int(name.split("_")[0]) for name in self._folder.glob("*_*_*")),
                default=-1,
            )
            + 1
        )
        name = self._folder.claim(f"{update_id:012d}_{update_type}_{batch_name}")
        self._folder.write(df.withColumn("_update", lit(update_id).cast("long")), name)
        self._folder.commit(name)
        if update_type == _WHOLE:
            # Retain the previous snapshot and its deltas, since a retry of this batch would read them again.
            prior_updates = self._updates(batch_name)
            for expired_update in filter(
                self._folder.owns, prior_updates[: _last_snapshot_index(prior_updates)]
            ):
                self._folder.discard(expired_update)

    def _updates(self, exclude_batch: str | None = None) -> list[str]:
        return sorted(
            name
            for name in self._folder.committed("*")
            if name.split("_", 2)[2] != exclude_batch
        )


def _last_snapshot_index(updates: list[str]) -> int:
    return max(
        (index for index, name in enumerate(updates) if name.split("_")[1] == _WHOLE),
        default=0,
    )
