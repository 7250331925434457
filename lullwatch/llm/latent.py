"""Latent semantic analysis of passages using corpus-wide TF-IDF weights and a distributed randomised SVD.

Passages are sliding windows of ``EMBEDDING_DIM`` words with a stride of ``EMBEDDING_DIM / 2``. Terms are hashed into a
fixed number of buckets, which bounds the amount of data collected to the driver.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lullwatch.llm.words import (
    ALPHANUMERIC_BYTE_MAP,
    TokenizedTexts,
    expand_group_indices,
    split_batches,
)

EMBEDDING_DIM = 32
NUM_HASH_BUCKETS = 1 << 18

# Term index used to pad short passages. Its weight is zero.
_PADDING_INDEX = NUM_HASH_BUCKETS

_OVERSAMPLING = 8
_VECTOR_BATCH_SIZE = 1_024
_VALUES_PER_SLICE = 1 << 14

# Eigenvalues below this fraction of the largest are rounding noise from single-precision summation.
_ROUNDING_TOLERANCE = 1e-6


def tokenize_normalised(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase words, dropping punctuation."""
    punctuation = (
        r"[\x{A0}-\x{A9}\x{AB}\x{B7}\x{BB}\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
    )
    return TokenizedTexts(
        pc.replace_substring_regex(pc.utf8_lower(texts), punctuation, " "),
        ALPHANUMERIC_BYTE_MAP,
    )


class Passages:
    """Sliding-window passages over a batch of texts.

    ``terms[i]`` contains the sorted terms of the passage starting at word ``firsts[i]`` of text ``owners[i]``.
    Rows ``ends[i] - 1`` and ``ends[i]`` of ``halves`` together contain the same terms. A half shared by two passages
    is stored only once.
    """

    def __init__(self, texts: pa.Array):
        self.words = tokenize_normalised(texts)
        self.hashes = self.words.hashes()
        counts = self.words.counts
        stride = EMBEDDING_DIM // 2
        last_starts = np.maximum(counts - EMBEDDING_DIM, 0)
        self.owners, window_indices = expand_group_indices(
            (last_starts + stride - 1) // stride + (counts > 0)
        )
        self.firsts = np.minimum(window_indices * stride, last_starts[self.owners])
        self.lengths = np.minimum(counts, EMBEDDING_DIM)[self.owners]
        terms = np.pad(
            (self.hashes & np.uint64(NUM_HASH_BUCKETS - 1)).astype(np.int32),
            (0, EMBEDDING_DIM),
        )
        windows = np.lib.stride_tricks.sliding_window_view(terms, EMBEDDING_DIM)
        self.terms = windows[self.words.bounds[self.owners] + self.firsts]
        self.terms[np.arange(EMBEDDING_DIM) >= self.lengths[:, None]] = _PADDING_INDEX
        is_new_half = np.ones(2 * len(self.terms), bool)
        is_new_half[2::2] = np.diff(self.firsts) != stride
        self.halves = self.terms.reshape(-1, stride)[is_new_half]
        self.ends = np.cumsum(is_new_half)[1::2] - 1
        self.terms.sort(axis=1)

    def repeats(self) -> np.ndarray:
        """For each entry of ``terms``, count the earlier occurrences of that term in the passage."""
        run_starts = np.zeros(self.terms.shape, np.int8)
        run_starts[:, 1:] = (self.terms[:, 1:] != self.terms[:, :-1]) * np.arange(
            1, EMBEDDING_DIM, dtype=np.int8
        )
        return np.arange(EMBEDDING_DIM, dtype=np.int8) - np.maximum.accumulate(
            run_starts, axis=1
        )

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each TF-IDF vector. A term count n is squared by summing the first n odd numbers."""
        return np.sqrt(
            (idf.take(self.terms) ** 2 * (2 * self.repeats() + 1)).sum(axis=1)
        )


@dataclass(frozen=True)
class LatentSpace:
    """An LSA model. ``basis`` has right singular vectors as columns and a row per term in the sorted ``vocabulary``."""

    idf: np.ndarray
    vocabulary: np.ndarray
    basis: np.ndarray

    def rows_by_term(self) -> np.ndarray:
        """Map each term to its row index in ``basis``. Out-of-vocabulary terms map to one past the last row."""
        rows = np.full(NUM_HASH_BUCKETS + 1, len(self.vocabulary), np.int32)
        rows[self.vocabulary] = np.arange(len(self.vocabulary))
        return rows

    def projector(self) -> Callable[[Passages], np.ndarray]:
        """Return a function that projects L2-normalised TF-IDF passage vectors into the latent space."""
        rows_by_term = self.rows_by_term()
        weighted_basis = np.pad(
            self.basis * self.idf[self.vocabulary, None], ((0, 1), (0, 0))
        )

        def project(passages: Passages) -> np.ndarray:
            rows = rows_by_term.take(passages.halves)
            sums = np.empty((len(rows), weighted_basis.shape[1]), np.float32)
            for offset in range(0, len(rows), 64):
                weighted_basis.take(rows[offset : offset + 64].T, axis=0).sum(
                    axis=0, out=sums[offset : offset + 64]
                )
            embeddings = sums.take(passages.ends, axis=0)
            embeddings += sums.take(passages.ends - 1, axis=0)
            embeddings /= passages.norms(self.idf)[:, None]
            return embeddings

        return project


def count_passage_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return the number of passages containing each term and the total passage count for the ``text`` column."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(NUM_HASH_BUCKETS + 1, np.int64)
        num_passages = 0
        for batch in split_batches(batches):
            passages = Passages(batch["text"])
            counts += np.bincount(
                passages.terms[passages.repeats() == 0], minlength=len(counts)
            )
            num_passages += len(passages.terms)
        counts[_PADDING_INDEX] = num_passages
        return counts

    counts = _sum_partition_arrays(
        texts, count_terms, np.zeros(NUM_HASH_BUCKETS + 1, np.int64)
    )
    return counts[:NUM_HASH_BUCKETS], int(counts[_PADDING_INDEX])


def compute_idf(frequencies: np.ndarray, num_passages: int) -> np.ndarray:
    """Return the smoothed IDF weight of each term, followed by a zero weight for the padding term."""
    return np.append(np.log((num_passages + 2) / (frequencies + 1)), 0).astype(
        np.float32
    )


def randomised_svd(
    texts: DataFrame,
    idf: np.ndarray,
    vocabulary: np.ndarray,
    rank: int,
    iterations: int = 1,
) -> LatentSpace:
    """Fit a latent space to the passages of ``(text, weight)`` rows, following Halko, Martinsson and Tropp (2011).

    The matrix A of weighted, L2-normalised TF-IDF rows is never collected. In each pass, every partition computes its
    contribution to ``A.T @ A @ basis``, and only that product, with one row per vocabulary term, is summed and
    orthonormalised. The paper's Nystrom step reuses the last product to order the components, so the input is scanned
    only ``iterations`` times.
    """
    sketch_size = min(rank + _OVERSAMPLING, len(vocabulary))
    space = LatentSpace(
        idf,
        vocabulary,
        np.random.default_rng(0).standard_normal(
            (len(vocabulary), sketch_size), np.float32
        ),
    )
    for _ in range(iterations - 1):
        space = replace(
            space, basis=np.linalg.qr(_compute_gram_product(texts, space)).Q
        )
    product = _compute_gram_product(texts, space).astype(np.float64)
    basis, r_factor = np.linalg.qr(product)
    core = space.basis.T @ product
    core_pinv = np.linalg.pinv((core + core.T) / 2, _ROUNDING_TOLERANCE, hermitian=True)
    rotation = np.linalg.eigh(r_factor @ core_pinv @ r_factor.T).eigenvectors
    return replace(
        space, basis=(basis @ rotation[:, ::-1][:, :rank]).astype(np.float32)
    )


def _compute_gram_product(texts: DataFrame, space: LatentSpace) -> np.ndarray:
    def compute_partial_product(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        project = space.projector()
        rows_by_term = space.rows_by_term()
        product = np.zeros(space.basis.shape, np.float32)
        for batch in split_batches(batches):
            passages = Passages(batch["text"])
            scales = batch["weight"].to_numpy()[passages.owners] / passages.norms(
                space.idf
            )
            embeddings = project(passages) * scales[:, None].astype(np.float32)
            sums_by_half = np.zeros(
                (len(passages.halves), embeddings.shape[1]), np.float32
            )
            sums_by_half[passages.ends] = embeddings
            sums_by_half[passages.ends - 1] += embeddings
            _scatter_add(product, rows_by_term.take(passages.halves), sums_by_half)
        return product * space.idf[space.vocabulary, None]

    return _sum_partition_arrays(
        texts, compute_partial_product, np.zeros(space.basis.shape, np.float32)
    )


def _scatter_add(sums: np.ndarray, rows: np.ndarray, vectors: np.ndarray) -> None:
    """Add ``vectors[i]`` in place to each row of ``sums`` listed in ``rows[i]``, skipping out-of-range indices.

    Target rows with similar frequencies are batched together.
    """
    source_indices = (
        np.argsort(rows.astype(np.min_scalar_type(len(sums))), axis=None, kind="stable")
        // rows.shape[1]
    )
    counts = np.bincount(rows.ravel(), minlength=len(sums))[: len(sums)]
    starts = np.cumsum(counts) - counts
    pending = np.argsort(-counts)[: np.count_nonzero(counts)]
    padded = np.pad(vectors, ((0, 1), (0, 0)))
    while len(pending):
        positions = np.arange(counts[pending[0]])[:, None]
        group_size = _VECTOR_BATCH_SIZE // len(positions) + 1
        group = pending[:group_size]
        pending = pending[group_size:]
        indices = np.where(
            positions < counts[group],
            source_indices.take(starts[group] + positions, mode="clip"),
            len(vectors),
        )
        for offset in range(0, len(indices), _VECTOR_BATCH_SIZE):
            chunk = indices[offset : offset + _VECTOR_BATCH_SIZE]
            gathered = padded.take(chunk, axis=0).reshape(len(chunk), -1)
            sums[group] += (np.ones(len(chunk), np.float32) @ gathered).reshape(
                len(group), -1
            )


def _sum_partition_arrays(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    zero_value: np.ndarray,
) -> np.ndarray:
    """Sum the per-partition arrays from ``partition_fn``. Slices are reduced in parallel; only the sum is collected."""
    dtype = zero_value.dtype

    def emit_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = partition_fn(batches).ravel()
        offsets = range(0, len(values), _VALUES_PER_SLICE)
        yield pa.record_batch(
            {
                "first": offsets,
                "values": [
                    values[i : i + _VALUES_PER_SLICE].tobytes() for i in offsets
                ],
            }
        )

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for offset, values in zip(batch["first"].to_pylist(), batch["values"]):
                sums[offset] = sums.get(offset, 0) + np.frombuffer(
                    values.as_buffer(), dtype
                )
        for offset, values in sums.items():
            yield pa.record_batch({"first": [offset], "values": [values.tobytes()]})

    schema = "first long, values binary"
    total = zero_value.flatten()
    for offset, values in (
        df.mapInArrow(emit_slices, schema)
        .repartition("first")
        .mapInArrow(sum_slices, schema)
        .collect()
    ):
        total[offset : offset + _VALUES_PER_SLICE] = np.frombuffer(values, dtype)
    return total.reshape(zero_value.shape)
