"""Compare vectorised word tokenisation and hashing with plain Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lullwatch.llm.words import (
    LOWERCASE_BYTE_MAP,
    TokenizedTexts,
    split_batches,
    hash_word_spans,
)
from tests.llm.corpus import ascii_words

pieces = st.sampled_from(
    [
        "a",
        "A",
        "abcdefgh",
        "é",
        "É",
        "\0",
        "😀",
        "\xa0",
        "\x1c",
        " ",
        "\t",
        "\x0b",
        "\r\n",
    ]
)
texts = st.lists(st.none() | st.lists(pieces, max_size=30).map("".join), max_size=6)
hypothesis_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


@hypothesis_settings
@given(texts)
def test_tokens_match_python_split(rows):
    tokens = TokenizedTexts(pa.array(rows, pa.string()), LOWERCASE_BYTE_MAP)
    expected = [[word.lower() for word in ascii_words(text)] for text in rows]
    assert tokens.counts.tolist() == [len(words) for words in expected]
    assert [
        tokens.data[start:end] for start, end in zip(tokens.starts, tokens.ends)
    ] == sum(expected, [])


@hypothesis_settings
@given(texts, st.integers(1, 3))
def test_hashes_match_if_and_only_if_spans_are_equal(rows, size):
    tokens = TokenizedTexts(pa.array(rows, pa.string()))
    hashes = hash_word_spans(tokens.hashes(), tokens.windows(size)[1], size).tolist()
    spans = [
        tuple(words[i : i + size])
        for words in map(ascii_words, rows)
        for i in range(len(words) - size + 1)
    ]
    assert len(hashes) == len(spans)
    assert len(set(hashes)) == len(set(spans)) == len(set(zip(hashes, spans)))


def test_split_batches_preserves_rows_and_limits_batch_size():
    batch = pa.record_batch(
        {"text": ["x" * size or None for size in (0, 4, 4, 4, 50, 1, 0, 9)]}
    )
    slices = list(split_batches([batch, batch.slice(0, 0)], 10))
    assert pa.Table.from_batches(slices) == pa.table(batch)
    assert np.all(
        [
            sum(len(text or "") for text in batch_slice["text"].to_pylist()[1:]) < 10
            for batch_slice in slices
        ]
    )
