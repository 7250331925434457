"""Score documents with a distributed Stupid Backoff n-gram model (Brants et al., 2007).

Documents are exploded into n-gram hashes, the count tables are partitioned by the same hashes, and the two are
joined shard by shard. The counts are then joined back to their documents, and token scores are summed per document.

One row per n-gram would shuffle many times the corpus size, so rows are packed. Documents are batched into chunks of
a few megabytes, and each chunk emits one row of distinct n-grams per shard. Even a frequent n-gram therefore adds
only one entry per chunk, which avoids skew across shards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, try_divide

from lullwatch.llm.frames import settled, text_or_empty
from lullwatch.llm.words import (
    LOWERCASE_BYTE_MAP,
    TokenizedTexts,
    mark_group_starts,
    expand_group_indices,
    split_batches,
    splitmix64_mix,
    hash_word_spans,
)

_CHUNK_BYTES = 3 << 20


@dataclass(frozen=True)
class NgramCounts:
    """A sharded n-gram model. ``tables[n - 1]`` has one ``(shard, grams, counts)`` row per n-gram hash range."""

    tables: tuple[DataFrame, ...]
    shards: int
    tokens: int


def count_ngrams(
    corpus: DataFrame,
    order: int = 3,
    shard_tokens: int = 1_000_000,
    text_col: str = "text",
) -> NgramCounts:
    """Count the n-grams of up to ``order`` words in all texts, in shards of about ``shard_tokens`` each.

    Words are split on ASCII whitespace, with A-Z lowercased, and each n-gram is identified by a 64-bit hash.
    Null texts are ignored and duplicate rows are counted each time.
    """
    return _counted(
        _pack_chunks(corpus.select(text_or_empty(text_col).alias("text"))),
        order,
        shard_tokens,
        min_count=1,
    )


def score_documents(
    docs: DataFrame,
    model: NgramCounts,
    alpha: float = 0.4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(id, n_tokens, n_backoffs, n_unknown, log10_score, perplexity)`` for each row.

    A word's score is the count of the longest known n-gram ending at that word, divided by its context count and
    multiplied by ``alpha`` per backoff step. An out-of-vocabulary word is scored as if it were added to the corpus
    once. A text that is null or has no words gets a score of 0 and a null perplexity. Null and duplicate ids pass
    through, and other columns are ignored.
    """
    texts = docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    return _score_chunks(
        _pack_chunks(texts), texts, model, alpha, leave_out=False
    ).withColumnRenamed("id", id_col)


def score_leave_one_out(
    docs: DataFrame,
    order: int = 3,
    alpha: float = 0.4,
    shard_tokens: int = 1_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score like ``score_documents`` using counts from all other rows, so no document inflates its own score."""
    texts = docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    chunks = _pack_chunks(texts)
    # An n-gram that occurs once always has a leave-one-out count of zero, so it does not need to be stored.
    model = _counted(chunks, order, shard_tokens, min_count=2)
    return _score_chunks(chunks, texts, model, alpha, leave_out=True).withColumnRenamed(
        "id", id_col
    )


def _pack_chunks(texts: DataFrame) -> DataFrame:
    """Pack rows into ``(chunk, tokens, rows)``. Checkpointing keeps the row-to-chunk assignment stable."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _CHUNK_BYTES):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
            ) as writer:
                writer.write_batch(batch)
            num_tokens = len(TokenizedTexts(batch["text"]).starts)
            yield pa.record_batch(
                {"tokens": [num_tokens], "rows": [sink.getvalue().to_pybytes()]}
            )

    chunks = texts.mapInArrow(serialize_batches, "tokens long, rows binary")
    return settled(chunks.withColumn("chunk", monotonically_increasing_id()))


def _counted(
    chunks: DataFrame, order: int, shard_tokens: int, min_count: int
) -> NgramCounts:
    if order < 1:
        raise ValueError("order must be positive")
    total_tokens = chunks.agg(F.sum("tokens")).first()[0] or 0
    num_shards = math.ceil(total_tokens / shard_tokens) + int(
        chunks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def merge_counts(partials: pa.Table) -> pa.Table:
        ngrams = np.concatenate(
            [np.cumsum(_decompress_ints(part)) for part in partials["grams"]]
        )
        sort_indices = np.argsort(ngrams)
        group_starts = np.flatnonzero(mark_group_starts(ngrams[sort_indices]))
        counts = np.add.reduceat(
            np.concatenate([_decompress_ints(part) for part in partials["counts"]])[
                sort_indices
            ],
            group_starts,
        )
        ngrams = ngrams[sort_indices[group_starts[counts >= min_count]]]
        counts = counts[counts >= min_count]
        return pa.table(
            {
                "shard": partials["shard"][:1],
                "grams": [_compress_sorted_ints(ngrams)],
                "counts": [_compress_ints(counts)],
            }
        )

    tables = (
        _explode_ngram_shards(chunks, n, num_shards)
        .groupBy("shard")
        .applyInArrow(merge_counts, "shard long, grams binary, counts binary")
        for n in range(1, order + 1)
    )
    return NgramCounts(tuple(map(settled, tables)), num_shards, total_tokens)


def _explode_ngram_shards(chunks: DataFrame, n: int, num_shards: int) -> DataFrame:
    """Return each chunk's distinct n-grams and their counts, as one row per shard."""

    def split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_id, serialized_rows in zip(
                batch["chunk"].to_pylist(), batch["rows"]
            ):
                words = TokenizedTexts(
                    _deserialize_chunk(serialized_rows)["text"], LOWERCASE_BYTE_MAP
                )
                ngrams, counts = np.unique(
                    hash_word_spans(words.hashes(), words.windows(n)[1], n),
                    return_counts=True,
                )
                shard_ids = (ngrams >> np.uint64(33)).view(np.int64) * num_shards >> 31
                shard_starts = np.flatnonzero(mark_group_starts(shard_ids))
                if shard_slices := [
                    slice(start, end)
                    for start, end in pairwise([*shard_starts, len(ngrams)])
                ]:
                    yield pa.record_batch(
                        {
                            "shard": shard_ids[shard_starts],
                            "chunk": [chunk_id] * len(shard_slices),
                            "grams": [
                                _compress_sorted_ints(ngrams[shard_slice])
                                for shard_slice in shard_slices
                            ],
                            "counts": [
                                _compress_ints(counts[shard_slice])
                                for shard_slice in shard_slices
                            ],
                        }
                    )

    return chunks.mapInArrow(
        split_by_shard, "shard long, chunk long, grams binary, counts binary"
    )


def _lookup_ngram_counts(chunks: DataFrame, model: NgramCounts, n: int) -> DataFrame:
    """Look up each exploded n-gram's count in the model, or 0 if absent. Return only the counts, in n-gram order."""

    def lookup_shard(queries: pa.Table, model_shard: pa.Table) -> pa.Table:
        # Append a sentinel so hashes greater than every known hash stay in bounds.
        known_ngrams = np.concatenate(
            [
                *(np.cumsum(_decompress_ints(part)) for part in model_shard["grams"]),
                [~np.uint64(0)],
            ]
        )
        counts = np.concatenate(
            [*map(_decompress_ints, model_shard["counts"]), [np.uint64(0)]]
        )
        results = []
        for part in queries["grams"]:
            ngrams = np.cumsum(_decompress_ints(part))
            indices = np.searchsorted(known_ngrams, ngrams)
            results.append(
                _compress_ints(counts[indices] * (known_ngrams[indices] == ngrams))
            )
        return queries.select(["shard", "chunk"]).append_column(
            "counts", pa.array(results, pa.binary())
        )

    queries = (
        _explode_ngram_shards(chunks, n, model.shards).drop("counts").groupBy("shard")
    )
    cogrouped = queries.cogroup(model.tables[n - 1].groupBy("shard"))
    return settled(
        cogrouped.applyInArrow(
            lookup_shard, "shard long, chunk long, counts binary"
        ).withColumn("n", lit(n))
    )


def _score_chunks(
    chunks: DataFrame,
    texts: DataFrame,
    model: NgramCounts,
    alpha: float,
    leave_out: bool,
) -> DataFrame:
    order = len(model.tables)
    total_tokens = model.tokens

    def score_chunk(chunk: pa.Table, lookup_results: pa.Table) -> pa.Table:
        docs = _deserialize_chunk(chunk["rows"][0])
        lookup_results = lookup_results.sort_by("shard")
        words = TokenizedTexts(docs["text"], LOWERCASE_BYTE_MAP)
        hashes = words.hashes()
        doc_indices, word_positions = expand_group_indices(words.counts)
        context_counts = (total_tokens - leave_out * words.counts)[doc_indices]
        ratios = 1 / (context_counts + 1)
        matched_orders = np.zeros(len(doc_indices), np.int64)
        for n in range(1, order + 1):
            packed_counts = lookup_results["counts"].filter(
                lookup_results["n"].to_numpy() == n
            )
            counts = _align_counts_to_words(
                words,
                hashes,
                n,
                np.concatenate([[], *map(_decompress_ints, packed_counts)]),
                leave_out,
            )
            is_known = (counts > 0) & (context_counts > 0)
            ratios[is_known], matched_orders[is_known] = (
                counts[is_known] / context_counts[is_known],
                n,
            )
            context_counts = np.roll(counts, 1)
        backoffs = np.minimum(word_positions + 1, order) - np.maximum(matched_orders, 1)
        scores = np.log10(ratios) + backoffs * math.log10(alpha)
        token_metrics = {
            "n_backoffs": backoffs,
            "n_unknown": matched_orders == 0,
            "log10_score": scores,
        }
        doc_metrics = {
            name: np.bincount(doc_indices, values, len(docs)).astype(float)
            for name, values in token_metrics.items()
        }
        return pa.table({"id": docs["id"], "n_tokens": words.counts, **doc_metrics})

    lookup_results = reduce(
        DataFrame.union,
        (_lookup_ngram_counts(chunks, model, n) for n in range(1, order + 1)),
    )
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, n_tokens long, n_backoffs double, n_unknown double, log10_score double"
    scores = (
        chunks.groupBy("chunk")
        .cogroup(lookup_results.groupBy("chunk"))
        .applyInArrow(score_chunk, schema)
    )
    perplexity = F.pow(10.0, -try_divide("log10_score", "n_tokens"))
    count_columns = {
        name: col(name).cast("long") for name in ("n_backoffs", "n_unknown")
    }
    return scores.withColumns({**count_columns, "perplexity": perplexity})


def _align_counts_to_words(
    words: TokenizedTexts,
    hashes: np.ndarray,
    n: int,
    model_counts: np.ndarray,
    leave_out: bool,
) -> np.ndarray:
    """Return the count of the n-gram ending at each word. ``model_counts`` aligns with the chunk's sorted distinct n-grams."""
    doc_indices, window_starts = words.windows(n)
    ngrams = hash_word_spans(hashes, window_starts, n)
    ngram_counts = model_counts[np.unique(ngrams, return_inverse=True)[1]]
    if leave_out:
        _, inverse_indices, in_doc_counts = np.unique(
            ngrams ^ splitmix64_mix(doc_indices.view(np.uint64)),
            return_inverse=True,
            return_counts=True,
        )
        ngram_counts -= in_doc_counts[inverse_indices]
    counts = np.zeros(len(hashes))
    counts[window_starts + n - 1] = ngram_counts
    return counts


def _deserialize_chunk(chunk: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        chunk.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _compress_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle integers and compress them with zstd, so leading zero bytes take almost no space."""
    return zstandard.compress(
        values.astype("<u8").view(np.uint8).reshape(-1, 8).T.copy(), 1
    )


def _compress_sorted_ints(values: np.ndarray) -> bytes:
    return _compress_ints(np.diff(values, prepend=np.uint64(0)))


def _decompress_ints(packed: pa.BinaryScalar) -> np.ndarray:
    byte_planes = np.frombuffer(
        zstandard.decompress(packed.as_buffer()), np.uint8
    ).reshape(8, -1)
    return np.stack(list(byte_planes), axis=1).view("<u8").ravel()
