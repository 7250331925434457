"""Near-duplicate document detection using a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

1. Compute MinHash signatures and deduplicate documents with identical shingle sets.
2. Build each tree by sorting the signatures from a different offset. A document's candidates are its nearest
   neighbours by longest common prefix, down to the depth at which its region (prefix bucket) fits in a leaf.
3. Group candidates with similar signatures into neighbourhoods (connected components), and verify the edges within
   each one using exact Jaccard similarity.
4. In a dense region, unrelated documents can sort between two near duplicates. Documents in these regions also go
   through a prefix-filter join on their rarest shingles, which misses no edge among them
   (Bayardo, Ma and Srikant, 2007).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    unhex,
    xxhash64,
)

from lullwatch.llm.frames import settled, text_or_empty
from lullwatch.llm.words import (
    LOWERCASE_BYTE_MAP,
    TokenizedTexts,
    expand_group_indices,
    split_batches,
    splitmix64_mix,
    hash_word_spans,
)
from lullwatch.operators.graphs import connected_components, min_component_labels
from lullwatch.operators.sizing import join_dimension

_BATCHES_PER_CHUNK = 32
_DOCUMENTS_PER_BLOCK = 1024
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class LSHForestConfig:
    """Similarity threshold and LSH forest parameters for near-duplicate detection.

    Two documents share an edge if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``min_percent`` percent. A pair with similarity s shares no region with probability
    ``(1 - s ** min_depth) ** trees``, which is 5e-8 at the defaults.
    A region is split from ``min_depth`` towards ``max_depth`` until it contains at most ``leaf_size`` documents.
    No edge is missed within a larger region; in a smaller one, 1.3e-6 of edges at the threshold fail ``min_agreement``.
    Each task verifies blocks of about ``block_bytes`` of text.
    """

    shingle_words: int = 5
    min_percent: int = 80
    trees: int = 32
    min_depth: int = 4
    max_depth: int = 12
    leaf_size: int = 6
    block_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if not (
            0 < self.trees <= 256
            and 0 < self.min_depth <= self.max_depth <= self.signature_size
        ):
            raise ValueError(
                "need 1 to 256 trees, and 0 < min_depth <= max_depth <= trees * min_depth"
            )
        if (
            self.shingle_words < 1
            or self.leaf_size < 2
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "need shingle_words >= 1, leaf_size >= 2 and 0 < min_percent <= 100"
            )

    @property
    def signature_size(self) -> int:
        """Number of MinHash values per signature, chosen so that the trees' root prefixes do not overlap."""
        return self.trees * self.min_depth

    @property
    def min_agreement(self) -> float:
        """Minimum fraction of matching signature values: five standard deviations below the similarity threshold."""
        similarity = self.min_percent / 100
        return similarity - 5 * math.sqrt(
            similarity * (1 - similarity) / self.signature_size
        )


def group_near_duplicates(
    docs: DataFrame,
    config: LSHForestConfig = LSHForestConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near duplicates and return ``(id, n_shingles, component_id, kept)`` for each row.

    The minimum id in each component is used as its ``component_id`` and is marked as ``kept``.

    Ids must be integers. Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    yields one shingle. A null or blank text yields none and matches nothing. Rows with a null id are dropped. Rows
    with the same id each produce an output row and belong to the same component. Other columns are ignored.
    """
    texts = docs.select(
        col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text")
    ).dropna()
    signatures = settled(
        texts.mapInArrow(
            lambda batches: _compute_minhash_signatures(batches, config),
            "id long, n_shingles long, digest binary, signature binary",
        )
    )
    deduplicated = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min("id").alias("id"))
    )
    deduplicated = settled(deduplicated)

    candidates = settled(
        _filter_pairs_by_signature(
            _find_candidate_pairs(deduplicated, config), deduplicated, config
        )
    )
    neighbourhoods = connected_components(candidates).toDF("id", "neighbourhood")
    members = settled(neighbourhoods.join(texts, "id").distinct())
    components = _find_verified_components(members, config)

    dense_docs = texts.join(
        _find_dense_region_ids(deduplicated, config).join(neighbourhoods, "id", "left"),
        "id",
    )
    cross_edges = _find_cross_neighbourhood_edges(
        dense_docs.withColumn(
            "neighbourhood", coalesce("neighbourhood", "id")
        ).distinct(),
        config,
    )
    if cross_edges.count():
        components = connected_components(
            components.toDF("source", "target").union(cross_edges)
        )

    min_ids = settled(components.groupBy("component").agg(F.min("node").alias("least")))
    node_labels = join_dimension(
        components, min_ids, ["component"], salt_by="node"
    ).select(col("node").alias("id"), "least")
    digest_labels = deduplicated.join(node_labels, "id", "left").select(
        "digest", coalesce("least", "id").alias("least")
    )
    component_id = coalesce("least", "id")
    return signatures.join(digest_labels, "digest", "left").select(
        col("id").alias(id_col),
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("id")).alias("kept"),
    )


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    words = TokenizedTexts(texts, LOWERCASE_BYTE_MAP)
    shingle_counts = np.maximum(
        words.counts - shingle_words + 1, np.minimum(words.counts, 1)
    )
    doc_indices, positions = expand_group_indices(shingle_counts)
    shingles = hash_word_spans(
        words.hashes(),
        words.bounds[doc_indices] + positions,
        np.minimum(words.counts, shingle_words)[doc_indices],
    )
    offsets = np.cumsum([0, *shingle_counts]).tolist()
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    distinct_mask = (positions == 0) | (shingles != np.roll(shingles, 1))
    return [
        shingles[start:end][distinct_mask[start:end]]
        for start, end in pairwise(offsets)
    ]


def _compute_minhash_signatures(
    batches: Iterator[pa.RecordBatch], config: LSHForestConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the digest and signature of each shingle set, using one byte per MinHash value."""
    multipliers = splitmix64_mix(
        np.arange(1, config.signature_size + 1, dtype=np.uint64)
    ).astype(np.uint32) | np.uint32(1)
    for batch in split_batches(batches):
        shingle_sets = _build_shingle_sets(batch["text"], config.shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        nonempty_rows = np.flatnonzero(sizes)
        hashes = np.concatenate(shingle_sets).astype(np.uint32) | np.uint32(1)
        offsets = (np.cumsum(sizes) - sizes)[nonempty_rows]
        min_hashes = np.zeros((len(shingle_sets), config.signature_size), np.uint64)
        for column, multiplier in enumerate(multipliers):
            min_hashes[nonempty_rows, column] = np.minimum.reduceat(
                hashes * multiplier, offsets
            )
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_shingles": sizes,
                "digest": [
                    blake2b(shingles, digest_size=16).digest()
                    for shingles in shingle_sets
                ],
                "signature": [
                    row.tobytes() for row in splitmix64_mix(min_hashes).astype(np.uint8)
                ],
            }
        )


def _find_candidate_pairs(signatures: DataFrame, config: LSHForestConfig) -> DataFrame:
    """Return candidate pairs ``(source, target)``.

    Tree entries are range-partitioned and sorted, so a dense region is spread across many tasks. The few entries at
    the boundaries of each sorted chunk are scanned again to find neighbours that fall in different chunks.
    """
    tree = col("tree")
    path = substring(
        concat("signature", "signature"), tree * config.min_depth + 1, config.max_depth
    )
    entries = signatures.withColumn("tree", _explode_range(lit(config.trees))).select(
        concat(unhex(F.hex(tree)), path).alias("label"), col("id").alias("source")
    )
    sort_keys = ["label", xxhash64("label", "source")]

    def sort_and_scan(df: DataFrame) -> DataFrame:
        sorted_entries = df.sortWithinPartitions(*sort_keys)
        return sorted_entries.mapInArrow(
            lambda batches: _scan_sorted_entries(batches, config),
            "source long, target long, label binary",
        )

    scan_results = settled(sort_and_scan(entries.repartitionByRange(*sort_keys)))
    boundary_entries = scan_results.filter("target IS NULL").select("label", "source")
    scan_results = scan_results.union(
        sort_and_scan(
            boundary_entries.repartition(substring("label", 1, config.min_depth + 1))
        )
    )
    pairs = scan_results.filter("source <> target")
    return pairs.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    ).distinct()


def _scan_sorted_entries(
    batches: Iterator[pa.RecordBatch], config: LSHForestConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each sorted chunk's candidate pairs, then its boundary entries with their label and a null target."""
    for chunk in map(pa.concat_batches, batched(batches, _BATCHES_PER_CHUNK)):
        ids = chunk["source"].to_numpy()
        left, right = _generate_leaf_pairs(_binary_to_matrix(chunk["label"]), config)
        yield pa.record_batch(
            {
                "source": ids[left],
                "target": ids[right],
                "label": pa.nulls(len(left), pa.binary()),
            }
        )
        positions = np.arange(len(ids))
        boundary_entries = chunk.filter(
            np.minimum(positions, positions[::-1]) < config.leaf_size
        )
        yield boundary_entries.append_column(
            "target", pa.nulls(len(boundary_entries), pa.int64())
        ).select(["source", "target", "label"])


def _generate_leaf_pairs(
    labels: np.ndarray, config: LSHForestConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices pairing each sorted label with the others in its leaf and with the next label in its region."""
    # The first byte is the tree index, so labels from different trees have a common prefix length of -1.
    adjacent_prefix_lengths = (
        np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(
            axis=1, dtype=np.int16
        )
        - 1
    )
    padded = np.pad(adjacent_prefix_lengths, (0, config.leaf_size), constant_values=-1)
    prefix_lengths = np.minimum.accumulate(
        [padded[offset : offset + len(labels)] for offset in range(config.leaf_size)]
    )
    # A subtree exceeds the leaf capacity if it contains leaf_size + 1 consecutive labels.
    overflow_depths = np.max(
        [np.roll(prefix_lengths[-1], offset) for offset in range(config.leaf_size + 1)],
        axis=0,
    )
    pair_mask = prefix_lengths >= np.maximum(overflow_depths + 1, config.min_depth)
    pair_mask[0] = prefix_lengths[0] >= config.min_depth
    offsets, left = np.nonzero(pair_mask)
    return left, left + offsets + 1


def _filter_pairs_by_signature(
    pairs: DataFrame, signatures: DataFrame, config: LSHForestConfig
) -> DataFrame:
    """Drop candidate pairs whose agreement over the full signature is below ``min_agreement``."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            agreement = (
                _binary_to_matrix(batch["source_signature"])
                == _binary_to_matrix(batch["target_signature"])
            ).mean(axis=1)
            yield batch.select(["source", "target"]).filter(
                agreement >= config.min_agreement
            )

    for endpoint in ("source", "target"):
        pairs = pairs.join(
            signatures.select("id", "signature").toDF(
                endpoint, f"{endpoint}_signature"
            ),
            endpoint,
        )
    return pairs.mapInArrow(filter_batches, "source long, target long")


def _find_verified_components(members: DataFrame, config: LSHForestConfig) -> DataFrame:
    """Return the connected components ``(node, component)`` of all verified edges within the neighbourhoods.

    Most neighbourhoods fit in one block. Larger ones are hash-partitioned into blocks twice, which connects most of a
    duplicate group at linear cost. Only documents outside the largest group are then compared against every block.
    """
    members = _with_block_counts(members, _count_blocks(members, config), "blocks")
    block_assignments = members.withColumn(
        "deal", _explode_range(least("blocks", lit(2)))
    ).withColumns(
        {
            "block": pmod(xxhash64("id", "deal"), "blocks"),
            "group": col("id"),
            "probe": lit(True),
        }
    )
    edges = _find_edges_by_block(block_assignments, config)
    components = connected_components(edges)

    multi_block_docs = members.filter("blocks > 1").join(
        components.toDF("id", "group"), "id", "left"
    )
    multi_block_docs = settled(
        multi_block_docs.withColumn("group", coalesce("group", "id"))
    )
    group_sizes = multi_block_docs.groupBy("neighbourhood", "group").count()
    largest_groups = settled(
        group_sizes.groupBy("neighbourhood").agg(
            F.max(struct("count", "group"))["group"].alias("largest")
        )
    )
    remaining_docs = (
        join_dimension(
            multi_block_docs, largest_groups, ["neighbourhood"], salt_by="id"
        )
        .filter("group <> largest")
        .drop("largest")
    )
    probe_block_counts = _count_blocks(remaining_docs, config)
    probes = _with_block_counts(
        remaining_docs, probe_block_counts, "deals"
    ).withColumns(
        {
            "deal": pmod(xxhash64("id"), "deals"),
            "block": _explode_range(col("blocks")),
            "probe": lit(True),
        }
    )
    targets = _with_block_counts(
        multi_block_docs, probe_block_counts, "deals"
    ).withColumns(
        {
            "deal": _explode_range(col("deals")),
            "block": pmod(xxhash64("id"), "blocks"),
            "probe": lit(False),
        }
    )
    missed_edges = _find_edges_by_block(probes.unionByName(targets), config)
    return (
        connected_components(edges.union(missed_edges))
        if missed_edges.count()
        else components
    )


def _find_dense_region_ids(signatures: DataFrame, config: LSHForestConfig) -> DataFrame:
    """Return the document ids whose region at ``min_depth`` has more than ``leaf_size`` documents in any tree."""
    root_prefix = substring(
        "signature", col("tree") * config.min_depth + 1, config.min_depth
    )
    entries = signatures.withColumn("tree", _explode_range(lit(config.trees)))
    entries = entries.select("id", xxhash64("tree", root_prefix).alias("region"))
    dense_regions = settled(
        entries.groupBy("region")
        .count()
        .filter(col("count") > config.leaf_size)
        .select("region")
    )
    return settled(
        join_dimension(entries, dense_regions, ["region"], salt_by="id", how="inner")
        .select("id")
        .distinct()
    )


def _find_cross_neighbourhood_edges(
    dense_docs: DataFrame, config: LSHForestConfig
) -> DataFrame:
    """Return all edges ``(source, target)`` between ``(id, text, neighbourhood)`` rows in different neighbourhoods."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            set_pairs = zip(
                *(
                    _build_shingle_sets(batch[text_col], config.shingle_words)
                    for text_col in ("text", "other")
                )
            )
            overlaps, total_sizes = np.array(
                [
                    (len(np.intersect1d(a, b, True)), len(a) + len(b))
                    for a, b in set_pairs
                ]
            ).T
            yield batch.select(["source", "target"]).filter(
                100 * overlaps >= config.min_percent * (total_sizes - overlaps)
            )

    # Different texts may share an id, so assign each row a surrogate key.
    dense_docs = settled(dense_docs.withColumn("doc", monotonically_increasing_id()))
    pairs = _find_prefix_overlaps(_build_prefix_index(dense_docs, config), config)
    pairs = pairs.join(
        dense_docs.select("doc", "id", "text").toDF("left", "source", "text"), "left"
    )
    pairs = pairs.join(
        dense_docs.select("doc", "id", "text").toDF("right", "target", "other"), "right"
    )
    return settled(pairs.mapInArrow(verify_pairs, "source long, target long"))


def _build_prefix_index(dense_docs: DataFrame, config: LSHForestConfig) -> DataFrame:
    """Return ``(doc, size, shingle, neighbourhood)`` for a prefix of each document's shingles, rarest first.

    Prefixes are long enough that any two near duplicates share an indexed shingle. Shingles unique to one document
    count towards the prefix but are omitted because they cannot match in the join.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = _build_shingle_sets(batch["text"], config.shingle_words)
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            doc_keys = np.repeat(batch["doc"].to_numpy(), sizes)
            hashes = np.concatenate(shingle_sets).view(np.int64)
            yield pa.record_batch(
                {"doc": doc_keys, "size": np.repeat(sizes, sizes), "shingle": hashes}
            )

    shingles = dense_docs.select("doc", "text").mapInArrow(
        explode_shingles, "doc long, size long, shingle long"
    )
    doc_frequencies = settled(shingles.groupBy("shingle").count().filter("count > 1"))
    shared_shingles = join_dimension(
        shingles, doc_frequencies, ["shingle"], salt_by="doc", how="inner"
    )
    frequency_window = Window.partitionBy("doc").orderBy(desc("count"), "shingle")
    ranked = shared_shingles.withColumn(
        "place", row_number().over(frequency_window).cast("long")
    )
    prefixes = ranked.filter(
        100 * col("place") >= config.min_percent * col("size")
    ).select("doc", "size", "shingle")
    return settled(prefixes.join(dense_docs.select("doc", "neighbourhood"), "doc"))


def _find_prefix_overlaps(prefixes: DataFrame, config: LSHForestConfig) -> DataFrame:
    """Return cross-neighbourhood pairs ``(left, right)`` whose prefix overlap could meet the similarity threshold.

    For each shingle, the neighbourhood with the most occurrences appears on only one side of the join, which avoids
    joining a large duplicate group with itself.
    """
    counts_by_shingle = (
        prefixes.groupBy("shingle", "neighbourhood").count().groupBy("shingle")
    )
    largest_neighbourhood = F.max(struct("count", "neighbourhood"))[
        "neighbourhood"
    ].alias("largest")
    shared_shingles = settled(
        counts_by_shingle.agg(largest_neighbourhood, F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    postings = settled(
        join_dimension(
            prefixes, shared_shingles, ["shingle"], salt_by="doc", how="inner"
        )
    )
    probes = postings.filter("neighbourhood <> largest").select(
        "shingle", struct("doc", "size", "neighbourhood")
    )
    targets = postings.select(
        "shingle", struct("doc", "size", "neighbourhood", "largest")
    )
    pairs = probes.toDF("shingle", "a").join(targets.toDF("shingle", "b"), "shingle")
    pairs = pairs.filter(
        "b.neighbourhood = b.largest OR a.neighbourhood < b.neighbourhood"
    ).selectExpr(
        "least(a.doc, b.doc) AS left",
        "greatest(a.doc, b.doc) AS right",
        "least(a.size, b.size) AS small",
        "greatest(a.size, b.size) AS large",
    )
    pairs = (
        pairs.filter(f"100 * small >= {config.min_percent} * large")
        .groupBy(*pairs.columns)
        .count()
    )
    # Any other shared shingles come after the prefix that ends first, in a suffix under min_percent of that set.
    max_overlap = expr(f"count + ({config.min_percent} * large - 1) div 100")
    can_meet_threshold = 100 * max_overlap >= config.min_percent * (
        col("small") + col("large") - max_overlap
    )
    return settled(pairs.filter(can_meet_threshold).select("left", "right"))


def _count_blocks(members: DataFrame, config: LSHForestConfig) -> DataFrame:
    """Return the block count of each neighbourhood that needs more than one block."""
    total_bytes = F.sum(
        greatest(octet_length("text"), lit(config.block_bytes // _DOCUMENTS_PER_BLOCK))
    )
    return settled(
        members.groupBy("neighbourhood")
        .agg(ceil(total_bytes / config.block_bytes).alias("n"))
        .filter("n > 1")
    )


def _with_block_counts(
    members: DataFrame, block_counts: DataFrame, count_col: str
) -> DataFrame:
    return join_dimension(
        members,
        block_counts.toDF("neighbourhood", count_col),
        ["neighbourhood"],
        salt_by="id",
    ).fillna(1, [count_col])


def _find_edges_by_block(
    block_assignments: DataFrame, config: LSHForestConfig
) -> DataFrame:
    """Compare each block's probes with its documents and return a spanning forest of matching groups per block."""

    def find_spanning_edges(block: pa.Table) -> pa.Table:
        batches = split_batches(block.to_batches())
        shingle_sets = [
            shingles
            for batch in batches
            for shingles in _build_shingle_sets(batch["text"], config.shingle_words)
        ]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        probe_indices = np.flatnonzero(block["probe"].to_numpy())
        overlaps = _compute_intersection_sizes(shingle_sets, probe_indices)
        left, right = np.nonzero(
            100 * overlaps
            >= config.min_percent * (sizes[probe_indices, None] + sizes - overlaps)
        )
        groups, group_indices = np.unique(
            block["group"].to_numpy(), return_inverse=True
        )
        roots = groups[
            min_component_labels(
                len(groups), group_indices[probe_indices[left]], group_indices[right]
            )
        ]
        return pa.table({"source": roots, "target": groups}).filter(roots != groups)

    partition_keys = ["neighbourhood", "deal", "block"]
    blocks = (
        block_assignments.select(*partition_keys, "group", "probe", "text")
        .repartition(*partition_keys)
        .groupBy(*partition_keys)
    )
    return settled(blocks.applyInArrow(find_spanning_edges, "source long, target long"))


def _compute_intersection_sizes(
    shingle_sets: list[np.ndarray], probe_indices: np.ndarray
) -> np.ndarray:
    """Count the shingles each probe shares with every other set by multiplying incidence matrices."""
    doc_indices, _ = expand_group_indices(
        np.array([len(shingles) for shingles in shingle_sets])
    )
    shingles = np.concatenate(shingle_sets)
    sort_order = np.argsort(shingles)
    _, doc_frequencies = np.unique(shingles[sort_order], return_counts=True)
    doc_indices = doc_indices[sort_order][
        np.repeat(doc_frequencies > 1, doc_frequencies)
    ]
    columns, _ = expand_group_indices(doc_frequencies[doc_frequencies > 1])
    overlaps = np.zeros((len(probe_indices), len(shingle_sets)), np.int64)
    batch_starts = np.searchsorted(
        columns,
        np.arange(0, np.count_nonzero(doc_frequencies > 1), _SHINGLE_BATCH_SIZE),
    )
    for start, end in pairwise([*batch_starts, len(columns)]):
        incidence = np.zeros(
            (len(shingle_sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[doc_indices[start:end], columns[start:end] - columns[start]] = 1
        overlaps += (incidence[probe_indices] @ incidence.T).astype(np.int64)
    return overlaps


def _binary_to_matrix(values: pa.Array) -> np.ndarray:
    """Convert equal-length binary values to a uint8 matrix with one row per value."""
    width = len(values[0].as_py())
    fixed_width = values.cast(pa.binary(width))
    return np.frombuffer(
        fixed_width.buffers()[1],
        np.uint8,
        len(fixed_width) * width,
        fixed_width.offset * width,
    ).reshape(-1, width)


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))
