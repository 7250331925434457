"""Find pairs of keys whose events repeatedly co-occur within a lag window.

The number of pairs that match once or twice by chance is quadratic in the number of keys, so they are never shuffled.
Keys are hash-partitioned into blocks with their full histories, and each *tile* (one source block and one target block)
runs as a task. The task sees every match for its pairs and emits only the pairs that reach the threshold.

A target with ``min_count`` matches still matches when any ``min_count - 1`` source events are left out. So each key's
largest match windows, such as fleet-wide failures, are not scanned, only probed for the candidates found elsewhere.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from lullwatch.session import checkpointed

# Probing a match window for one candidate costs about as much as scanning this many of its events.
_SEARCH_COST = 4


def repeated_coincidences(
    events: DataFrame,
    min_lag_ms: int,
    max_lag_ms: int,
    min_count: int,
    moments_per_slice: int = 1_000,
    moments_per_block: int = 2_000_000,
) -> DataFrame:
    """Return ``(source, target, weight)`` where at least ``min_count`` of the source's events lag the target's.

    ``events`` has columns ``(key, ms)``. A key's events must be more than ``max_lag_ms - min_lag_ms`` apart, which
    holds for onsets that are minutes apart. Each task holds two blocks of at most about ``moments_per_block`` events
    and processes matches in chunks of about ``moments_per_slice ** 2``.
    """
    histories = checkpointed(
        events.dropna(subset=["key", "ms"])
        .groupBy("key")
        .agg(collect_list("ms").alias("ms"))
    )
    num_events = histories.agg(F.sum(size("ms"))).first()[0] or 0
    parallelism = events.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil(num_events / moments_per_block), math.isqrt(2 * parallelism) + 1
    )

    block = pmod(xxhash64("key"), num_blocks)
    other_block = col("other")
    tile_id = when(col("is_source"), block * num_blocks + other_block).otherwise(
        other_block * num_blocks + block
    )
    tiles = (
        histories.withColumn("is_source", explode(lit([True, False])))
        .withColumn("other", explode(sequence(lit(0), lit(num_blocks - 1))))
        .repartitionById(num_blocks**2, tile_id.cast("int"))
    )
    key_type = events.schema["key"].dataType.simpleString()
    counter = _CoincidenceCounter(
        min_lag_ms, max_lag_ms, min_count, moments_per_slice**2
    )
    return tiles.mapInArrow(
        counter, f"source {key_type}, target {key_type}, weight long"
    ).filter("source <> target")


class _EventBlock:
    """The events of a block of keys, sorted by time: ``ms[i]`` belongs to ``keys[owners[i]]``."""

    def __init__(self, histories: pa.Table):
        self.keys = histories["key"].combine_chunks()
        self.sizes = pc.list_value_length(histories["ms"]).to_numpy()
        ms = pc.list_flatten(histories["ms"]).to_numpy().astype(np.int64)
        order = np.argsort(ms)
        self.ms, self.owners = (
            ms[order],
            np.repeat(np.arange(len(self.keys)), self.sizes)[order],
        )


@dataclass(frozen=True)
class _CoincidenceCounter:
    """A ``mapInArrow`` function that counts the matches per key pair in one tile."""

    min_lag_ms: int
    max_lag_ms: int
    min_count: int
    meetings_at_once: int

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tile_batches := list(batches):
            tile = pa.Table.from_batches(tile_batches)
            sources = tile.filter(tile["is_source"])
            targets = tile.filter(pc.invert(tile["is_source"]))
            if len(sources) and len(targets):
                yield from self._links(_EventBlock(sources), _EventBlock(targets))

    def _crowds(
        self, sources: _EventBlock, targets: _EventBlock
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each source event's key index and match window offset and size, sorted by key, then largest first."""
        offsets = np.searchsorted(targets.ms, sources.ms - self.max_lag_ms)
        sizes = np.maximum(
            np.searchsorted(targets.ms, sources.ms - self.min_lag_ms, "right")
            - offsets,
            0,
        )
        order = np.argsort(sources.owners * (len(targets.ms) + 1) - sizes)
        return sources.owners[order], offsets[order], sizes[order]

    def _links(
        self, sources: _EventBlock, targets: _EventBlock
    ) -> Iterator[pa.RecordBatch]:
        key_ids, offsets, sizes = self._crowds(sources, targets)
        key_starts = np.cumsum(sources.sizes) - sources.sizes
        deferred = np.arange(len(key_ids)) - key_starts[key_ids] < self.min_count - 1
        deferred &= (
            sizes
            > _SEARCH_COST * np.add.reduceat(sizes * ~deferred, key_starts)[key_ids]
        )
        probe_counts = np.bincount(key_ids[deferred], minlength=len(key_starts))
        scan_sizes = sizes * ~deferred
        stride = len(targets.ms)
        key_index = np.sort(targets.owners * stride + np.arange(stride))

        scan_starts = np.cumsum(scan_sizes) - scan_sizes
        chunk_starts = key_starts[
            np.unique(
                scan_starts[key_starts] // self.meetings_at_once, return_index=True
            )[1]
        ]
        for start, end in pairwise([*chunk_starts, len(key_ids)]):
            chunk = slice(start, end)
            matches = np.repeat(
                offsets[chunk] - scan_starts[chunk] + scan_starts[start],
                scan_sizes[chunk],
            ) + np.arange(scan_sizes[chunk].sum())
            matched_pairs = (
                np.repeat(key_ids[chunk] * stride, scan_sizes[chunk])
                + targets.owners[matches]
            )
            pairs, weights = np.unique(matched_pairs, return_counts=True)
            is_candidate = weights + probe_counts[pairs // stride] >= self.min_count
            (source_ids, target_ids), weights = (
                np.divmod(pairs[is_candidate], stride),
                weights[is_candidate],
            )
            for rank in range(probe_counts[source_ids].max(initial=0)):
                probed = np.flatnonzero(probe_counts[source_ids] > rank)
                windows = key_starts[source_ids[probed]] + rank
                low = target_ids[probed] * stride + offsets[windows]
                weights[probed] += np.searchsorted(
                    key_index, low + sizes[windows]
                ) - np.searchsorted(key_index, low)
            is_linked = weights >= self.min_count
            endpoints = sources.keys.take(source_ids[is_linked]), targets.keys.take(
                target_ids[is_linked]
            )
            yield pa.record_batch(
                [*endpoints, weights[is_linked]], ["source", "target", "weight"]
            )
