"""Tokenize Arrow batches of text and hash word spans without allocating a Python object per word."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = [bytes([code]) for code in range(256)]

# Byte translation tables. Any byte mapped to a space is a word delimiter.
VERBATIM_BYTE_MAP = b"".join(b" " if byte.isspace() else byte for byte in _BYTES)
LOWERCASE_BYTE_MAP = VERBATIM_BYTE_MAP.lower()
ALPHANUMERIC_BYTE_MAP = b"".join(
    byte if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
).lower()

_HASH_BASE = 0x9E3779B97F4A7C13
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


class TokenizedTexts:
    """A batch of texts split into consecutively indexed words. Text ``i`` has words ``bounds[i]:bounds[i + 1]``.

    Word ``w`` is ``data[starts[w]:ends[w]]``. A null text has no words.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, byte_map: bytes = VERBATIM_BYTE_MAP
    ):
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        self.data = b" ".join([b"", *encoded, b" " * 8]).translate(byte_map)
        is_word_byte = np.frombuffer(self.data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in eight-byte chunks."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = splitmix64_mix(
            chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        group_indices, chunk_indices = expand_group_indices(
            (lengths[long_words] - 1) // 8
        )
        word_indices = long_words[group_indices]
        offsets = 8 * chunk_indices + 8
        tail_chunks = (
            chunks[self.starts[word_indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        )
        np.add.at(
            hashes,
            word_indices,
            splitmix64_mix(tail_chunks ^ splitmix64_mix(offsets.view(np.uint64))),
        )
        return splitmix64_mix(hashes)

    def run(self, start: int, count: int) -> list[bytes]:
        """Return ``count`` consecutive words beginning at word index ``start``."""
        return self.data[self.starts[start] : self.ends[start + count - 1]].split()

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start word index of every sliding window of ``size`` words within a text."""
        text_indices, offsets = expand_group_indices(
            np.maximum(self.counts - size + 1, 0)
        )
        return text_indices, self.bounds[text_indices] + offsets


def hash_word_spans(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute a polynomial rolling hash of the word spans at ``starts``, at a cost independent of their lengths."""
    powers = np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(hashes), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return splitmix64_mix(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and its offset within that group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return group_indices, np.arange(len(group_indices)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )


def mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first row and each row that differs from the previous row in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so each has about ``target_bytes`` in its ``text`` column, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
        starts = np.flatnonzero(
            mark_group_starts(np.cumsum(sizes, dtype=np.int64) // target_bytes)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
