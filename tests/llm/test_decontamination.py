"""Test leak detection against injected leaks and brute-force search, and randomised SVD against dense SVD."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from lullwatch.llm import latent
from lullwatch.llm.datasets import load
from lullwatch.llm.decontamination import LeakSearchConfig, lcs_length, find_leaks
from tests.builders import make_df
from tests.compare import collect_sorted
from tests.llm.corpus import (
    with_conflicting_columns,
    make_documents,
    replace_random_words,
    random_text,
)

ITEM_SCHEMA = "item_id long, text string"


def find_leak_pairs(spark, docs, items, schema=ITEM_SCHEMA, **kwargs) -> list[tuple]:
    leaks = find_leaks(
        make_documents(spark, docs),
        with_conflicting_columns(make_df(spark, schema, items)),
        **kwargs,
    )
    return collect_sorted(leaks.select("doc_id", "item_id"))


def reference_lcs_length(left: list, right: list) -> int:
    row = [0] * (len(right) + 1)
    for word in left:
        prev_row, row = row, [0]
        for i, other in enumerate(right):
            row.append(
                prev_row[i] + 1 if word == other else max(prev_row[i + 1], row[-1])
            )
    return row[-1]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 4), max_size=80)
)
def test_bit_parallel_lcs_matches_dynamic_programming(left, right):
    position_masks = {
        word: sum(1 << i for i, other in enumerate(left) if other == word)
        for word in left
    }
    assert lcs_length(position_masks, len(left), right) == reference_lcs_length(
        left, right
    )


def test_finds_all_corpus_copies_without_false_positives(spark, corpus_dir):
    docs = load(spark, corpus_dir, "documents")
    items = load(spark, corpus_dir, "benchmark")

    def collect_normalised(df) -> list[tuple]:
        return [
            (row[0], f" {' '.join(re.findall(r'\w+', row.text.lower()))} ")
            for row in df.collect()
        ]

    normalised_items = collect_normalised(items)
    copies = [
        (doc_id, item_id)
        for doc_id, text in collect_normalised(docs)
        for item_id, item in normalised_items
        if item in text
    ]
    assert (
        collect_sorted(find_leaks(docs, items).select("doc_id", "item_id"))
        == sorted(copies)
        != []
    )


@pytest.mark.parametrize("block_bytes", [50_000, 250_000])
def test_paraphrase_recall_with_more_items_than_dimensions(spark, block_bytes):
    rng = random.Random(0)
    items = [(n, random_text(rng.randrange(14, 60), f"item {n}")) for n in range(400)]
    contaminated_docs = [
        (
            n,
            f"{random_text(rng.randrange(300), n)} {replace_random_words(text, len(text.split()) // 5, n).upper()}, {random_text(40, -n)}",
        )
        for n, text in items
    ]
    clean_docs = [(1_000 + n, random_text(500, f"clean {n}")) for n in range(200)]
    leaks = find_leak_pairs(
        spark,
        contaminated_docs + clean_docs,
        items,
        search=LeakSearchConfig(block_bytes=block_bytes),
    )
    assert all(doc_id == item_id for doc_id, item_id in leaks)
    assert len(leaks) >= 0.97 * len(contaminated_docs)


def best_overlap(item: list[str], text: list[str]) -> float:
    """Return the highest reference LCS overlap among windows that qualify as leaks, or 0 if none do."""
    window_size = math.ceil(1.5 * len(item))
    max_overlap = 0
    item_vocabulary = set(item)
    for start in (i for i, word in enumerate(text) if word in item_vocabulary):
        shared_words = [
            word
            for word in text[start : start + window_size]
            if word in item_vocabulary
        ]
        overlap = (
            reference_lcs_length(item, shared_words) / len(item)
            if 2 * len(shared_words) >= len(item)
            else 0
        )
        answer_matches = (
            text[i : i + 6] == item[-6:] for i in range(start, start + window_size + 1)
        )
        if overlap >= 0.7 or overlap >= 0.5 and any(answer_matches):
            max_overlap = max(max_overlap, overlap)
    return max_overlap


@pytest.mark.parametrize(("percent", "closing"), [(50, 6), (60, 6), (70, 6), (70, 0)])
def test_finds_paraphrases_with_rarest_words_replaced(spark, percent, closing):
    items = [random_text(15 + n % 45, f"item {n}").split() for n in range(100)]
    counts = Counter(random_text(200_000, "counts").split())
    texts = []
    for n, item in enumerate(items):
        positions_by_frequency = sorted(
            range(len(item) - closing), key=lambda i: counts[item[i]]
        )
        replaced_positions = positions_by_frequency[
            : len(item) * (100 - percent) // 100
        ]
        paraphrase = " ".join(
            f"new{n}x{i}" if i in replaced_positions else word
            for i, word in enumerate(item)
        )
        texts.append(f"{random_text(n, n)} {paraphrase} {random_text(n % 30, -n)}")
    pairs = [
        (n, m, best_overlap(item, text.split()))
        for n, text in enumerate(texts)
        for m, item in enumerate(items)
    ]
    expected = [pair for pair in pairs if pair[2]]
    leaks = find_leaks(
        make_documents(spark, enumerate(texts)),
        make_df(spark, ITEM_SCHEMA, enumerate(map(" ".join, items))),
    )
    leaks = collect_sorted(leaks.select("doc_id", "item_id", "overlap"))
    assert len(leaks) == len(expected) >= len(items)
    assert leaks == expected


def test_latent_space_is_fitted_on_all_documents(spark, fitted_rows):
    item = random_text(30, "item")
    docs = [(0, item), *((n, random_text(1_000, n)) for n in range(1, 500))]
    assert find_leak_pairs(spark, docs, [(7, item)]) == [(0, 7)]
    assert fitted_rows == [len(docs) + 1]


def test_finds_copy_surrounded_by_repeated_rare_word(spark):
    item = "the of and the and of of the"
    docs = [
        (1, f"{'zzz ' * 40}{item}{' zzz' * 40}"),
        *((n, f"the of and {random_text(1, n)}") for n in range(2, 200)),
    ]
    assert find_leak_pairs(spark, docs, [(7, item)]) == [(1, 7)]


def test_higher_overlap_window_without_answer_does_not_mask_leak(spark):
    question = [f"q{n}" for n in range(20)]
    text = " ".join([*question[:13], *["and"] * 35, *question[:11], "forty two"])
    docs = [(1, text), (2, random_text(900, 2))]
    items = [(7, " ".join(question), "forty two")]
    assert find_leak_pairs(
        spark, docs, items, f"{ITEM_SCHEMA}, answer string", answer_col="answer"
    ) == [(1, 7)]


def test_low_overlap_paraphrase_requires_answer_match(spark):
    question = [f"q{n}" for n in range(20)]
    paraphrase = " ".join(
        "the" if n % 5 in (1, 3) else word for n, word in enumerate(question)
    )
    docs = [
        (1, f"{paraphrase}? Forty-two."),
        (2, f"{paraphrase}? Unknown."),
        *((n, random_text(200, n)) for n in range(3, 30)),
    ]
    items = [(7, " ".join(question), "forty two")]
    assert find_leak_pairs(
        spark, docs, items, f"{ITEM_SCHEMA}, answer string", answer_col="answer"
    ) == [(1, 7)]


def test_handles_nulls_duplicates_and_edge_case_texts(spark, as_if_large):
    item = random_text(20, "odd item")
    quoted = f"“{item.title()}”"
    docs = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, item),
        (4, quoted),
        (4, quoted),
        (5, f"{random_text(80_000, 5)} {item}"),
    ]
    items = [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "the of")]
    assert find_leak_pairs(spark, docs, items) == [
        (None, None),
        (None, 1),
        *[(4, None)] * 2,
        *[(4, 1)] * 2,
        (5, None),
        (5, 1),
    ]


def test_empty_inputs(spark):
    assert (
        find_leak_pairs(spark, [], [(1, random_text(20, 1))])
        == find_leak_pairs(spark, [(1, random_text(20, 1))], [])
        == []
    )


def test_randomised_svd_matches_dense_singular_values(spark):
    texts = [replace_random_words(random_text(30, n % 6), 5, n) for n in range(200)]
    df = (
        make_df(spark, "text string", zip(texts))
        .repartition(3)
        .withColumn("weight", lit(1.0))
    )
    frequencies, count = latent.count_passage_frequencies(df)
    idf = latent.compute_idf(frequencies, count)
    vocabulary = np.flatnonzero(frequencies)
    term_counts = (
        latent.Passages(pa.array(texts)).terms[:, :, None] == vocabulary
    ).sum(axis=1)
    assert count == 200 and np.array_equal(
        frequencies[vocabulary], (term_counts > 0).sum(axis=0)
    )

    matrix = term_counts * idf[vocabulary]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    basis = latent.randomised_svd(df, idf, vocabulary, rank=6, iterations=2).basis
    assert basis.T @ basis == pytest.approx(np.eye(6), abs=1e-4)
    assert np.linalg.norm(matrix @ basis, axis=0) == pytest.approx(
        np.linalg.svdvals(matrix)[:6], rel=0.01
    )


def test_single_pass_svd_on_overlapping_passages_matches_dense_singular_values(spark):
    texts = [
        " ".join(random.Random(n).choices("abcdefghijkl", range(1, 13), k=n))
        for n in range(0, 500, 3)
    ]
    df = (
        make_df(spark, "text string", zip(texts))
        .coalesce(1)
        .withColumn("weight", lit(1.0))
    )
    idf = latent.compute_idf(np.zeros(latent.NUM_HASH_BUCKETS), 1)
    passages = latent.Passages(pa.array(texts))
    vocabulary = np.unique(passages.terms)[:-1]
    matrix = (passages.terms[:, :, None] == vocabulary).sum(axis=1).astype(float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)

    latent_space = latent.randomised_svd(df, idf, vocabulary, rank=6)
    assert latent_space.projector()(passages) == pytest.approx(
        matrix @ latent_space.basis, abs=1e-4
    )
    assert np.linalg.norm(matrix @ latent_space.basis, axis=0) == pytest.approx(
        np.linalg.svdvals(matrix)[:6], rel=0.01
    )
