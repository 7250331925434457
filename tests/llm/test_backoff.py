"""Compare Stupid Backoff scores with a reference implementation of the recursive definition."""

import math
from collections import Counter

import pytest

from lullwatch.llm.backoff import count_ngrams, score_leave_one_out, score_documents
from tests.compare import sort_rows, collect_sorted
from tests.llm.corpus import (
    ascii_words,
    make_documents,
    replace_random_words,
    random_text,
)

ROWS = [
    *enumerate(
        [
            None,
            "",
            " \n",
            "the",
            "The THE\tthe the",
            "É é unheard-of",
            random_text(30_000, "long"),
        ]
    ),
    *(
        (10 + n, replace_random_words(random_text(60, n % 4), n % 7, n))
        for n in range(30)
    ),
    *[(None, random_text(20, 1)), (50, random_text(20, 50)), (50, random_text(20, 50))],
]


def ngrams(text: str | None, order: int) -> Counter:
    words = [word.lower() for word in ascii_words(text)]
    counts = Counter(
        tuple(words[i : i + n])
        for n in range(1, order + 1)
        for i in range(len(words) - n + 1)
    )
    return counts + Counter({(): len(words)})


def reference_backoff_score(
    text: str | None, counts: Counter, excluded_counts: Counter, order: int
) -> tuple:
    words = [word.lower() for word in ascii_words(text)]
    score = 0.0
    backoffs = 0
    oov_count = 0
    for end in range(1, len(words) + 1):
        ngram = tuple(words[max(end - order, 0) : end])
        while len(ngram) > 1 and counts[ngram] == excluded_counts[ngram]:
            ngram, backoffs = ngram[1:], backoffs + 1
        ngram_count = counts[ngram] - excluded_counts[ngram]
        context_count = counts[ngram[:-1]] - excluded_counts[ngram[:-1]]
        score += math.log10(
            ngram_count / context_count if ngram_count else 1 / (context_count + 1)
        )
        oov_count += not ngram_count
    score += backoffs * math.log10(0.4)
    return (
        len(words),
        backoffs,
        oov_count,
        score,
        10 ** (-score / len(words)) if words else None,
    )


def assert_close(result, expected) -> None:
    assert collect_sorted(result) == [pytest.approx(row) for row in sort_rows(expected)]


@pytest.mark.parametrize("order", [1, 3])
def test_leave_one_out_scores_match_reference(spark, as_if_large, order):
    counts = sum((ngrams(text, order) for _, text in ROWS), Counter())
    expected = [
        (doc_id, *reference_backoff_score(text, counts, ngrams(text, order), order))
        for doc_id, text in ROWS
    ]
    assert_close(
        score_leave_one_out(make_documents(spark, ROWS), order, shard_tokens=2_000),
        expected,
    )


@pytest.mark.parametrize(
    "corpus", [ROWS[7:20], []], ids=["other corpus", "empty corpus"]
)
def test_scores_unseen_documents(spark, corpus):
    counts = sum((ngrams(text, 4) for _, text in corpus), Counter())
    expected = [
        (doc_id, *reference_backoff_score(text, counts, Counter(), 4))
        for doc_id, text in ROWS
    ]
    assert_close(
        score_documents(
            make_documents(spark, ROWS),
            count_ngrams(make_documents(spark, corpus), order=4),
        ),
        expected,
    )


def test_empty_input(spark):
    assert collect_sorted(score_leave_one_out(make_documents(spark, []))) == []
