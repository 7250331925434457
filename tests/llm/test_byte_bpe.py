"""Compare chunked BPE encoding with whole-text tiktoken encoding, and test decoding to bytes."""

import numpy as np
import pytest

from lullwatch.llm.byte_bpe import Vocabulary, decode, encode
from tests.compare import sort_rows, collect_sorted
from tests.llm.corpus import make_documents, random_text

TEXTS = [
    None,
    "",
    " ",
    "it's  we'll \n\n  I'd\t\t'x",
    "<|endoftext|>",
    "😀 é\u0301 中文 ١٢٣\xa0 \x1c \x85 a",
    "a" * 999,
]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.mark.parametrize("piece_chars", [1, 7, 16_384])
def test_chunked_encoding_matches_whole_text_encoding(spark, vocabulary, piece_chars):
    rows = [
        *enumerate([*TEXTS, random_text(6_000, 1).replace("of", " \n")]),
        (None, "no id"),
        (3, TEXTS[3]),
    ]
    reference_encode = vocabulary.encoding().encode_ordinary
    expected = sort_rows(
        (doc_id, len(reference_encode(text or "")), reference_encode(text or ""))
        for doc_id, text in rows
    )
    assert (
        collect_sorted(
            encode(make_documents(spark, rows), vocabulary, piece_chars=piece_chars)
        )
        == expected
    )


@pytest.mark.parametrize("packed", [False, True])
def test_round_trip_preserves_bytes(spark, vocabulary, packed):
    rows = list(
        enumerate(
            [*TEXTS, " " * 1_200_000 + "x", "ab" * 100_000, random_text(100_000, 2)]
        )
    )
    decoded = decode(
        encode(make_documents(spark, rows), vocabulary, packed), vocabulary
    )
    assert collect_sorted(decoded.select("doc_id", "decoded")) == [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ]


def test_packed_ids_are_little_endian(spark, vocabulary):
    ids = vocabulary.encoding().encode_ordinary("hello world")
    packed = encode(
        make_documents(spark, [(1, "hello world")]), vocabulary, packed=True
    )
    assert collect_sorted(packed) == [(1, 2, np.array(ids, "<u4").tobytes())]


def test_decodes_partial_utf8_to_raw_bytes_and_unknown_ids_to_null(spark, vocabulary):
    partial_char_ids = vocabulary.encoding().encode_ordinary("😀")[:1]
    rows = [
        (n, ids, "old")
        for n, ids in enumerate([partial_char_ids, [], None, [1, None], [-1], [60_000]])
    ]
    decoded = decode(
        spark.createDataFrame(rows, "n int, token_ids array<int>, decoded string"),
        vocabulary,
    )
    assert [row[-1] for row in collect_sorted(decoded)] == [
        "😀".encode()[:3],
        b"",
        None,
        None,
        None,
        None,
    ]


def test_empty_input(spark, vocabulary):
    assert (
        collect_sorted(
            decode(encode(make_documents(spark, []), vocabulary), vocabulary)
        )
        == []
    )
