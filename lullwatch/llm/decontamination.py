"""Detect documents that contain verbatim or paraphrased benchmark items.

Every document passage is projected into a latent semantic space and compared with the benchmark passages by cosine
similarity. A paraphrase that omits an item's rarest words has low similarity, so any span that shares enough words
with an item to be a leak is also a candidate. Candidates are verified by computing the longest common subsequence
(LCS) of the surrounding text and the item, and by checking for the item's answer.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)

from lullwatch.llm.frames import settled, text_or_empty
from lullwatch.llm.latent import (
    NUM_HASH_BUCKETS,
    EMBEDDING_DIM,
    LatentSpace,
    Passages,
    compute_idf,
    tokenize_normalised,
    count_passage_frequencies,
    randomised_svd,
)
from lullwatch.llm.words import expand_group_indices, split_batches
from lullwatch.session import empty_frame

_ITEMS_AT_ONCE = 64
_PASSAGES_AT_ONCE = 512


@dataclass(frozen=True)
class LeakSearchConfig:
    """Thresholds and size limits for leak detection.

    A span of up to ``slack`` times an item's length is a leak if it contains at least ``min_overlap`` of the item's
    words in order, or ``min_overlap_with_answer`` when the answer appears nearby. If an item has no answer, its last
    ``closing_words`` words are used instead. Items with fewer than ``min_words`` words are ignored because their
    matches cannot be distinguished from chance.

    Every such span is found regardless of cosine similarity. Passages are also checked if they reach ``min_cosine`` in
    a ``rank``-dimensional latent space over the benchmark's terms and the ``corpus_terms`` most frequent corpus terms.
    The space is fitted to the benchmark and all document passages. The benchmark is processed in blocks of about
    ``block_bytes``, each requiring one corpus pass to fit the space and one to search.
    """

    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    slack: float = 1.5
    closing_words: int = 6
    min_words: int = 6
    min_cosine: float = 0.35
    rank: int = 128
    corpus_terms: int = 4_096
    block_bytes: int = 250_000


def find_leaks(
    docs_df: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
    answer_col: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(id, item_id, cosine, overlap, answer_found, first_word)`` for each benchmark item found in each row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Matching ignores case and punctuation. ``overlap`` is the
    fraction of the item's words found in the best-matching span, which starts at ``first_word``. Null and empty texts
    never match, null and duplicate IDs are preserved, benchmark items are deduplicated, and other columns are ignored.
    The documents are never shuffled.
    """
    texts_df = docs_df.select(
        col(id_col).alias("id"), _sanitize_text(text_col).alias("text")
    )
    answer = _sanitize_text(answer_col) if answer_col else lit("")
    items_df = benchmark.select(
        "item_id", _sanitize_text("text").alias("text"), answer.alias("answer")
    ).distinct()
    id_type = texts_df.schema["id"].dataType.simpleString()
    item_type = items_df.schema["item_id"].dataType.simpleString()
    schema = f"id {id_type}, item_id {item_type}, cosine double, overlap double, answer_found boolean, first_word long"

    frequencies, num_passages = count_passage_frequencies(texts_df.select("text"))
    leak_dfs = [empty_frame(docs_df.sparkSession, schema)]
    for block in _blocks(items_df, search):
        space = _fit_latent_space(block, texts_df, frequencies, num_passages, search)
        leak_dfs.append(
            settled(texts_df.mapInArrow(_LeakSearcher(block, space, search), schema))
        )
    return reduce(DataFrame.union, leak_dfs).withColumnRenamed("id", id_col)


def lcs_length(position_masks: dict[int, int], size: int, words: Sequence[int]) -> int:
    """Return the LCS length of ``words`` and a sequence of ``size`` words, given as a position bitmask per word.

    Uses the bit-parallel algorithm of Crochemore et al. (2001): one addition replaces a dynamic programming table row.
    """
    row = full_mask = (1 << size) - 1
    for mask in filter(None, map(position_masks.get, words)):
        if matches := row & mask:
            row = (row + matches | row - matches) & full_mask
    return size - row.bit_count()


def _sanitize_text(column: str) -> Column:
    return make_valid_utf8(text_or_empty(column))


def _blocks(items_df: DataFrame, search: LeakSearchConfig) -> Iterator[pa.Table]:
    """Collect the benchmark to the driver one bounded-size block at a time."""
    total_bytes = (
        items_df.agg(F.sum(octet_length("text") + octet_length("answer"))).first()[0]
        or 0
    )
    num_blocks = math.ceil(total_bytes / search.block_bytes)
    for i in range(num_blocks):
        block = items_df.filter(
            (col("text") != "") & (pmod(xxhash64(*items_df.columns), num_blocks) == i)
        ).toArrow()
        if block := block.filter(
            tokenize_normalised(block["text"]).counts >= search.min_words
        ):
            yield block.sort_by("text")


def _fit_latent_space(
    block: pa.Table,
    texts_df: DataFrame,
    frequencies: np.ndarray,
    num_passages: int,
    search: LeakSearchConfig,
) -> LatentSpace:
    """Fit a latent space, weighting items equally and giving the corpus the same total weight as the block."""
    item_passages = Passages(block["text"])
    top_terms = np.argsort(-frequencies, kind="stable")[: search.corpus_terms]
    vocabulary = np.union1d(
        item_passages.terms[item_passages.terms < NUM_HASH_BUCKETS],
        top_terms[frequencies[top_terms] > 0],
    )
    weights = 1 / np.bincount(item_passages.owners)
    items_df = texts_df.sparkSession.createDataFrame(
        pa.table({"text": block["text"], "weight": weights})
    )
    weighted_df = texts_df.select(
        "text", lit(len(block) / max(num_passages, len(block))).alias("weight")
    )
    idf = compute_idf(frequencies, num_passages)
    return randomised_svd(
        weighted_df.union(items_df.coalesce(1)), idf, vocabulary, search.rank
    )


class _BenchmarkItem:
    """A benchmark item represented as word hashes for matching against text spans."""

    def __init__(self, words: list[int], answer: list[int], search: LeakSearchConfig):
        self.size, self.search = len(words), search
        self.span = math.ceil(search.slack * len(words))
        self.answer = answer or words[-search.closing_words :]
        self.places: dict[int, int] = {}
        for position, word in enumerate(words):
            self.places[word] = self.places.get(word, 0) | 1 << position
        min_threshold = min(search.min_overlap, search.min_overlap_with_answer)
        self.least = bisect_left(
            range(self.size + 1),
            min_threshold,
            lo=1,
            key=lambda length: length / self.size,
        )

    def telling_words(self, idf: np.ndarray) -> tuple[list[int], int]:
        """Return the item's high-IDF words and the minimum number of occurrences a leaking span must contain.

        A leak matches at least ``self.least`` words. Each dropped common word can account for no more matches than
        its count in the item, so the minimum is reduced by that count.
        """
        words = sorted(self.places, key=lambda word: -idf[word % NUM_HASH_BUCKETS])
        min_hits = self.least
        while words and min_hits - self.places[words[-1]].bit_count() >= self.least / 3:
            min_hits -= self.places[words.pop()].bit_count()
        return words, min_hits

    def leak_in(self, words: list[int]) -> tuple[float, bool, int] | None:
        """Return ``(overlap, answer_found, first_word)`` for the best leaking span, or None if there is no leak."""
        if lcs_length(self.places, self.size, words) < self.least:
            return None
        answer_starts = [
            i
            for i in range(len(words))
            if words[i : i + len(self.answer)] == self.answer
        ]
        leaks = []
        for start, word in enumerate(words):
            if word in self.places:
                overlap = (
                    lcs_length(self.places, self.size, words[start : start + self.span])
                    / self.size
                )
                answer_found = bisect_left(answer_starts, start) < bisect_left(
                    answer_starts, start + self.span + 1
                )
                if overlap >= (
                    self.search.min_overlap_with_answer
                    if answer_found
                    else self.search.min_overlap
                ):
                    leaks.append((overlap, answer_found, start))
        return max(leaks, default=None)


class _CandidateFilter:
    """Prefilter for spans with enough of an item's high-IDF words to be a leak. It has no false negatives."""

    def __init__(self, items: list[_BenchmarkItem], idf: np.ndarray):
        words_by_item, min_hits = zip(*(item.telling_words(idf) for item in items))
        self.words = np.array(
            [word for item_words in words_by_item for word in item_words], np.uint64
        )
        self.owners, _ = expand_group_indices(
            np.array([len(item_words) for item_words in words_by_item])
        )
        self.needed = np.array(min_hits)
        self.spans = np.array([item.span for item in items])

    def candidates(self, passages: Passages) -> Iterator[tuple[int, int, int]]:
        """Yield the text index, item index and starting word offset of each span with enough high-IDF word hits."""
        order = np.argsort(passages.hashes)
        bounds = passages.words.bounds
        starts, ends = (
            np.searchsorted(passages.hashes, self.words, side, order)
            for side in ("left", "right")
        )
        # Offset each item's hits so that hits for different items are more than a span apart.
        stride = len(order) + self.spans.max()
        for offset in range(0, len(self.spans), _ITEMS_AT_ONCE):
            chunk = slice(
                *np.searchsorted(self.owners, [offset, offset + _ITEMS_AT_ONCE])
            )
            word_indices, hit_offsets = expand_group_indices(
                ends[chunk] - starts[chunk]
            )
            hits = np.sort(
                self.owners[chunk][word_indices] * stride
                + order[starts[chunk][word_indices] + hit_offsets]
            )
            items, positions = np.divmod(hits, stride)
            is_candidate = (
                np.searchsorted(hits, hits + self.spans[items]) - np.arange(len(hits))
                >= self.needed[items]
            )
            rows = np.searchsorted(bounds, positions[is_candidate], "right") - 1
            yield from zip(
                rows.tolist(),
                items[is_candidate].tolist(),
                (positions[is_candidate] - bounds[rows]).tolist(),
            )


@dataclass(frozen=True)
class _LeakSearcher:
    """A ``mapInArrow`` callable that matches document batches against one benchmark block."""

    block: pa.Table
    space: LatentSpace
    search: LeakSearchConfig

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        project = self.space.projector()
        item_passages = Passages(self.block["text"])
        items = [
            _BenchmarkItem(*pair, self.search)
            for pair in zip(
                *(_hash_words(self.block[name]) for name in ("text", "answer"))
            )
        ]
        word_filter = _CandidateFilter(items, self.space.idf)
        # Scale so that each item passage has a self-similarity of 1, however much of its norm the projection retains.
        queries = project(item_passages)
        queries /= np.maximum((queries**2).sum(axis=1, keepdims=True), 1e-6)
        # Lower the threshold for items shorter than a passage, which cannot reach full cosine similarity.
        thresholds = (
            self.search.min_cosine * np.sqrt(item_passages.lengths / EMBEDDING_DIM)
        ).astype(np.float32)

        for batch in split_batches(batches):
            passages = Passages(batch["text"])
            embeddings, candidates = project(passages), {}
            for offset in range(0, len(embeddings), _PASSAGES_AT_ONCE):
                similarities = (
                    embeddings[offset : offset + _PASSAGES_AT_ONCE] @ queries.T
                )
                passage_indices, query_indices = np.divmod(
                    np.flatnonzero(similarities >= thresholds), len(queries)
                )
                keys = zip(
                    passages.owners[offset + passage_indices].tolist(),
                    item_passages.owners[query_indices].tolist(),
                )
                for key, position in zip(
                    keys, passages.firsts[offset + passage_indices].tolist()
                ):
                    candidates.setdefault(key, []).append(position)
            for row, item, position in word_filter.candidates(passages):
                candidates.setdefault((row, item), []).append(position)
            leaks = []
            for (row, item), positions in candidates.items():
                words = passages.hashes[
                    passages.words.bounds[row] : passages.words.bounds[row + 1]
                ]
                if leak := _find_best_match(items[item], words, sorted(positions)):
                    doc_embeddings = embeddings[
                        slice(*np.searchsorted(passages.owners, [row, row + 1]))
                    ]
                    leaks.append(
                        (
                            row,
                            item,
                            min(
                                1.0,
                                float(
                                    (
                                        doc_embeddings
                                        @ queries[item_passages.owners == item].T
                                    ).max()
                                ),
                            ),
                            *leak,
                        )
                    )
            if leaks:
                rows, item_indices, *metrics = map(pa.array, zip(*leaks))
                ids = [
                    batch["id"].take(rows),
                    self.block["item_id"].take(item_indices).combine_chunks(),
                ]
                names = [
                    "id",
                    "item_id",
                    "cosine",
                    "overlap",
                    "answer_found",
                    "first_word",
                ]
                yield pa.record_batch([*ids, *metrics], names)


def _find_best_match(
    item: _BenchmarkItem, words: np.ndarray, positions: list[int]
) -> tuple[float, bool, int] | None:
    """Return the best leak around the candidate ``positions``, which must be sorted. Overlapping regions are merged."""
    regions: list[list[int]] = []
    for position in positions:
        start, end = max(
            position - item.span, 0
        ), position + EMBEDDING_DIM + item.span + len(item.answer)
        if regions and start <= regions[-1][1]:
            regions[-1][1] = end
        else:
            regions.append([start, end])
    leaks = ((item.leak_in(words[start:end].tolist()), start) for start, end in regions)
    return max(
        ((leak[0], leak[1], start + leak[2]) for leak, start in leaks if leak),
        default=None,
    )


def _hash_words(texts: pa.ChunkedArray) -> list[list[int]]:
    words = tokenize_normalised(texts)
    return [
        text_hashes.tolist()
        for text_hashes in np.split(words.hashes(), words.bounds[1:-1])
    ]
