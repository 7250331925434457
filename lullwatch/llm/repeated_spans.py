"""Deduplicate text spans across documents by compacting a De Bruijn graph of word k-mers.

1. Minimizers filter out spans that cannot occur in another document, with no false negatives.
2. Each remaining k-mer is an edge, and those found in multiple documents form the graph. Edges are deduplicated per
   document, so cyclic text, such as one phrase repeated many times, costs no more than its first cycle.
3. Joins compact the nonbranching paths, so a long passage becomes one row regardless of its length.
4. Each occurrence of a path is read back from its source position and removed only if the same words occur in a
   document with a smaller id. A k-mer hash collision therefore never removes text. Later repeats within a
   document are kept or removed together with their first occurrence.
"""

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    min_by,
    row_number,
    struct,
    xxhash64,
)

from lullwatch.llm.frames import settled, text_or_empty, unpack_rows, pack_row
from lullwatch.llm.words import (
    TokenizedTexts,
    mark_group_starts,
    expand_group_indices,
    split_batches,
    hash_word_spans,
)

_SPANS_SCHEMA = "array<struct<first: int, count: int>>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"first": pa.int32(), "count": pa.int32()}))


def remove_repeated_spans(
    docs: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every span of ``k`` consecutive words that also occurs in a document with a smaller id.

    Returns each input row with its deduplicated text, the ``n_removed`` word count and ``removed_spans`` as
    ``(first, count)`` in zero-based word positions. These two columns overwrite existing ones of the same name.
    Words are split on ASCII whitespace and compared exactly, always against the original input. The remaining text
    keeps its spacing, and null or short text is returned unchanged. Rows with the same id are not deduplicated
    against each other. Rows with a null id are unchanged and cause no removals from other rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    packed_rows = docs.select(
        pack_row(), col(id_col).alias("id"), xxhash64(id_col, text_col).alias("doc")
    )
    texts = docs.select(
        col(id_col).alias("id"),
        xxhash64(id_col, text_col).alias("doc"),
        text_or_empty(text_col).alias("text"),
    )

    candidate_spans = settled(_find_candidate_spans(texts, k))
    candidate_docs = settled(texts.join(candidate_spans, "doc"))
    kmers = extract_kmers(candidate_docs, k)
    paths = settled(compact_paths(settled(find_repeated_edges(kmers))))
    occurrences = kmers.join(paths, "kmer").select(
        "doc", "first", (col("edges") + k - 1).alias("count")
    )
    candidate_docs = candidate_docs.drop("spans")
    duplicate_spans = _verify_occurrences(
        settled(_group_spans_by_document(occurrences)), candidate_docs
    )

    edited_docs = candidate_docs.join(
        _group_spans_by_document(duplicate_spans), "doc"
    ).dropDuplicates(["doc", "id"])
    id_type = texts.schema["id"].dataType.simpleString()
    schema = (
        f"doc long, id {id_type}, text string, n_removed long, spans {_SPANS_SCHEMA}"
    )
    edited_docs = settled(
        edited_docs.mapInArrow(lambda batches: _remove_spans(batches, k), schema)
    )
    output_columns = {
        text_col: coalesce("text", col("row")[text_col]),
        "n_removed": coalesce("n_removed", lit(0)),
        "removed_spans": coalesce("spans", array().cast(_SPANS_SCHEMA)),
    }
    return unpack_rows(
        packed_rows.join(edited_docs, ["doc", "id"], "left"), output_columns
    )


def extract_kmers(candidate_docs: DataFrame, k: int) -> DataFrame:
    """Return ``(kmer, doc, first, next_word)`` for the k-mers that begin in the ``spans`` of each ``text``."""
    return candidate_docs.select("doc", "text", "spans").mapInArrow(
        lambda batches: _generate_distinct_kmers(batches, k),
        "kmer long, doc long, first int, next_word int",
    )


def find_repeated_edges(kmers: DataFrame) -> DataFrame:
    """Return k-mers found in multiple documents, with their coverage, one source position and a branching flag."""
    edges = kmers.groupBy("kmer").agg(
        count("*").alias("coverage"),
        F.min("doc").alias("doc"),
        min_by("first", "doc").alias("first"),
        F.max("doc").alias("last_doc"),
        (F.min("next_word") != F.max("next_word")).alias("forks"),
    )
    return edges.filter("doc <> last_doc").drop("last_doc")


def compact_paths(edges: DataFrame) -> DataFrame:
    """Return each nonbranching path as its first ``kmer`` and its number of ``edges``.

    A path continues through a node if every occurrence of an incoming edge is followed by the same outgoing edge,
    and no other text merges in. Its edges are then adjacent in one source document, so a node is keyed by its
    position there, and the n-th path start in a document matches the n-th path end. Compaction therefore takes two
    joins regardless of path length.
    """
    join_keys = ["doc", "node", "coverage", "forks"]
    incoming = edges.selectExpr(
        "doc", "first + 1 AS node", "coverage", "forks", "TRUE AS entered"
    )
    outgoing = edges.select(
        "doc", col("first").alias("node"), "coverage", lit(False).alias("forks"), "kmer"
    )
    endpoints = incoming.join(outgoing, join_keys, "full").filter(
        "entered IS NULL OR kmer IS NULL"
    )
    endpoint_window = Window.partitionBy("doc", "entered").orderBy("node")
    endpoints = settled(
        endpoints.withColumn("path", row_number().over(endpoint_window))
    )
    starts = endpoints.filter("entered IS NULL").select(
        "doc", "path", "kmer", col("node").alias("start")
    )
    ends = endpoints.filter("entered").select("doc", "path", col("node").alias("end"))
    return starts.join(ends, ["doc", "path"]).select(
        "kmer", (col("end") - col("start")).alias("edges")
    )


def _find_candidate_spans(texts: DataFrame, k: int) -> DataFrame:
    """Return each document's k-mer runs whose minimizer occurs in another document. Equal k-mers have equal minimizers."""
    runs = texts.select("doc", "text").mapInArrow(
        lambda batches: _compute_minimizer_runs(batches, k),
        "minimizer long, doc long, first int, count int",
    )
    runs = settled(runs)
    shared_minimizers = (
        runs.groupBy("minimizer")
        .agg((F.min("doc") != F.max("doc")).alias("shared"))
        .filter("shared")
    )
    return _group_spans_by_document(
        runs.join(settled(shared_minimizers.select("minimizer")), "minimizer")
    )


def _verify_occurrences(occurrences: DataFrame, candidate_docs: DataFrame) -> DataFrame:
    """Return the occurrences whose exact word sequence also occurs in a document with a smaller id."""
    schema = f"doc long, id {candidate_docs.schema['id'].dataType.simpleString()}, first int, count int, digest binary"
    spans = settled(
        candidate_docs.join(occurrences, "doc").mapInArrow(
            _compute_span_digests, schema
        )
    )
    min_ids = settled(spans.groupBy("digest").agg(F.min("id").alias("earliest")))
    return spans.join(min_ids, "digest").filter("id > earliest")


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    return (
        spans.repartition("doc")
        .groupBy("doc")
        .agg(collect_set(struct("first", "count")).alias("spans"))
    )


def _compute_minimizer_runs(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive k-mers with the same minimizer.

    A k-mer's minimizer is the minimum hash of its half-length word spans. Adjacent k-mers usually share it.
    """
    seed_length = (k + 1) // 2
    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"])
        hashes = words.hashes()
        seed_hashes = hash_word_spans(
            hashes, np.arange(len(hashes) - seed_length + 1), seed_length
        )
        row_indices, starts = words.windows(k)
        minimizers = _sliding_minimum(seed_hashes.view(np.int64), k - seed_length + 1)[
            starts
        ]
        run_starts = np.flatnonzero(mark_group_starts(minimizers, row_indices))
        yield pa.record_batch(
            {
                "minimizer": minimizers[run_starts],
                "doc": batch["doc"].take(row_indices[run_starts]),
                "first": (
                    starts[run_starts] - words.bounds[row_indices[run_starts]]
                ).astype(np.int32),
                "count": np.diff(run_starts, append=len(starts)).astype(np.int32),
            }
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _generate_distinct_kmers(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the first occurrence of each k-mer in a document's candidate spans. A ``next_word`` of 0 means no successor."""
    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"])
        hashes = words.hashes()
        row_indices, starts, lengths = _flatten_spans(batch)
        positions = np.flatnonzero(
            _build_span_mask(words, words.bounds[row_indices] + starts, lengths)
        )
        row_indices = np.searchsorted(words.bounds, positions, "right") - 1
        kmers = hash_word_spans(hashes, positions, k)
        is_first = (
            _find_first_occurrences(words, row_indices, positions, kmers, k)
            == positions
        )
        row_indices = row_indices[is_first]
        positions = positions[is_first]
        has_next = (np.diff(positions, append=0) == 1) & (
            positions + k < words.bounds[row_indices + 1]
        )
        yield pa.record_batch(
            {
                "kmer": kmers[is_first].view(np.int64),
                "doc": batch["doc"].take(row_indices),
                "first": (positions - words.bounds[row_indices]).astype(np.int32),
                "next_word": np.where(
                    has_next, hashes.take(positions + k, mode="clip"), 0
                ).astype(np.int32),
            }
        )


def _find_first_occurrences(
    words: TokenizedTexts,
    row_indices: np.ndarray,
    positions: np.ndarray,
    kmers: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return the word position of each k-mer's first exact match in its own text. ``positions`` must be ascending."""
    order = np.argsort(kmers, kind="stable")
    lags = np.zeros(len(positions), np.int64)
    lags[order] = np.diff(positions[order], prepend=0) * ~mark_group_starts(
        kmers[order], row_indices[order]
    )
    run_starts = np.flatnonzero(
        mark_group_starts(lags, row_indices, positions - np.arange(len(positions)))
    )
    run_lengths = np.diff(run_starts, append=len(positions))
    is_repeat = lags[run_starts] > 0
    for start, length in zip(
        run_starts[is_repeat].tolist(), run_lengths[is_repeat].tolist()
    ):
        if words.run(positions[start], length + k - 1) != words.run(
            positions[start] - lags[start], length + k - 1
        ):
            lags[start : start + length] = 0
    first_positions = np.empty_like(positions)
    first_positions[order] = positions[order][
        np.maximum.accumulate(np.arange(len(order)) * (lags[order] == 0))
    ]
    return first_positions


def _build_span_mask(
    words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Return a boolean mask of the words covered by any of the given spans."""
    size = len(words.starts) + 1
    return (
        np.cumsum(
            np.bincount(starts, minlength=size)
            - np.bincount(starts + lengths, minlength=size)
        )
        > 0
    )


def _compute_span_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"])
        row_indices, starts, lengths = _flatten_spans(batch)
        spans = map(
            words.run, (words.bounds[row_indices] + starts).tolist(), lengths.tolist()
        )
        digests = [sha256(b" ".join(span)).digest() for span in spans]
        keys = {name: batch[name].take(row_indices) for name in ("doc", "id")}
        yield pa.record_batch(
            {**keys, "first": starts, "count": lengths, "digest": digests}
        )


def _remove_spans(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Remove from each text every occurrence of the k-mers in its spans, along with their trailing whitespace."""
    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"])
        row_indices, starts, lengths = _flatten_spans(batch)
        is_duplicate = _build_span_mask(
            words, words.bounds[row_indices] + starts, lengths - k + 1
        )
        row_indices, positions = words.windows(k)
        first_positions = _find_first_occurrences(
            words,
            row_indices,
            positions,
            hash_word_spans(words.hashes(), positions, k),
            k,
        )
        removal_mask = _build_span_mask(
            words, positions[is_duplicate[first_positions]], k
        )
        texts, removed_counts, spans = [], [], []
        for row, text in enumerate(batch["text"].cast(pa.large_binary()).to_pylist()):
            word_slice = slice(words.bounds[row], words.bounds[row + 1])
            boundaries = np.flatnonzero(
                np.diff(removal_mask[word_slice], prepend=False, append=False)
            )
            offsets = [
                0,
                *np.append(
                    words.starts[word_slice] - words.text_starts[row], len(text)
                )[boundaries],
                len(text),
            ]
            cleaned_text = b"".join(
                text[start:end] for start, end in zip(offsets[0::2], offsets[1::2])
            )
            texts.append(
                cleaned_text.rstrip() if removal_mask[word_slice][-1] else cleaned_text
            )
            removed_counts.append(np.count_nonzero(removal_mask[word_slice]))
            spans.append(
                [
                    (start, end - start)
                    for start, end in boundaries.reshape(-1, 2).tolist()
                ]
            )
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "id": batch["id"],
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                "n_removed": pa.array(removed_counts, pa.int64()),
                "spans": pa.array(spans, _SPANS_ARROW_TYPE),
            }
        )


def _flatten_spans(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start word position and length of every span in a batch."""
    spans = batch["spans"].flatten()
    row_indices, _ = expand_group_indices(
        pc.list_value_length(batch["spans"]).to_numpy()
    )
    return row_indices, spans.field("first").to_numpy(), spans.field("count").to_numpy()
