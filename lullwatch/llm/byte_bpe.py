"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from lullwatch.llm.frames import text_or_empty
from lullwatch.llm.words import split_batches

# Pre-tokenization pattern for byte-level BPE: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Splitting here is safe: no SPLIT_PATTERN match or lookahead crosses from non-whitespace into the following whitespace.
_SAFE_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]")


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a BPE rank file, read on the driver and serialised with the tasks."""

    rank_lines: bytes

    @classmethod
    def load(
        cls, name: str = "byte_bpe_50k.tiktoken", directory: str | None = None
    ) -> Self:
        """Read a rank file from ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
        return cls(Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes())

    def encoding(self, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
        """Build a tiktoken encoding from these ranks, without special tokens."""
        fields = self.rank_lines.split()
        ranks = dict(zip(map(base64.b64decode, fields[0::2]), map(int, fields[1::2])))
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    piece_chars: int = 16_384,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row into ``(id, n_tokens, token_ids)`` without a shuffle, keeping rows with null or duplicate IDs.

    Token IDs are returned as an array or, if ``packed``, as little-endian uint32 bytes. Long texts are encoded in
    chunks of about ``piece_chars`` characters, split only where the token IDs are unaffected. Null or empty texts
    produce no tokens, invalid UTF-8 is replaced with U+FFFD, and special token strings are encoded as ordinary text.
    Other columns are ignored.
    """
    if piece_chars < 1:
        raise ValueError("piece_chars must be positive")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_encoding = cache(vocabulary.encoding)

        def encode_text(text: str) -> np.ndarray:
            chunks = _split_text(text, piece_chars)
            arrays = [
                get_encoding(pattern).encode_to_numpy(chunk, disallowed_special=())
                for chunk, pattern in chunks
            ]
            return np.concatenate([np.empty(0, "<u4"), *arrays])

        for batch in split_batches(batches):
            token_ids = [encode_text(text) for text in batch["text"].to_pylist()]
            values = [
                row.tobytes() if packed else row.view(np.int32) for row in token_ids
            ]
            yield pa.record_batch(
                [batch["id"], pa.array(map(len, token_ids)), pa.array(values)],
                schema.names,
            )

    texts_df = docs_df.select(
        col(id_col).alias("id"), make_valid_utf8(text_or_empty(text_col)).alias("text")
    )
    schema = (
        StructType()
        .add(id_col, texts_df.schema["id"].dataType)
        .add("n_tokens", LongType())
    )
    schema.add("token_ids", BinaryType() if packed else ArrayType(IntegerType()))
    return texts_df.mapInArrow(encode_batches, schema)


def decode(
    tokens_df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each row's token IDs (array or packed) to raw bytes, adding or replacing the ``decoded`` column.

    The bytes may not be valid UTF-8, since a token sequence can end mid-character. The result is null if the input is
    null, contains a null or out-of-vocabulary ID, or is packed with a byte length that is not a multiple of four.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabulary.encoding()
        for batch in batches:
            for offset in range(0, len(batch), 256):
                chunk = batch.slice(offset, 256)
                values = [
                    _decode_token_ids(token_ids, encoding)
                    for token_ids in chunk[ids_col]
                ]
                yield chunk.append_column("decoded", pa.array(values, pa.binary()))

    tokens_df = tokens_df.drop("decoded")
    return tokens_df.mapInArrow(
        decode_batches,
        StructType([*tokens_df.schema, StructField("decoded", BinaryType())]),
    )


def _split_text(text: str, chunk_size: int) -> Iterator[tuple[str, str]]:
    """Split text at safe boundaries and yield each chunk with the pre-tokenization pattern tiktoken should use."""
    start = 0
    while start < len(text):
        boundary = _SAFE_BOUNDARY.search(text, start + chunk_size)
        end = boundary.start() if boundary else len(text)
        if end - start <= 2 * chunk_size:
            yield text[start:end], SPLIT_PATTERN
        else:
            # A very long match would overflow tiktoken's regex stack, so pre-tokenize here and pass each match whole.
            yield from (
                (match[0], "(?s).+")
                for match in regex.finditer(SPLIT_PATTERN, text[start:end])
            )
        start = end


def _decode_token_ids(ids: pa.Scalar, encoding: tiktoken.Encoding) -> bytes | None:
    if not ids.is_valid:
        return None
    try:
        id_array = (
            ids.values.to_numpy()
            if isinstance(ids, pa.ListScalar)
            else np.frombuffer(ids.as_buffer(), "<u4")
        )
        return encoding.decode_bytes(id_array.tolist())
    except (KeyError, OverflowError, ValueError):
        return None
