"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from lullwatch.llm.lsh_forest import (
    LSHForestConfig,
    _generate_leaf_pairs,
    _find_cross_neighbourhood_edges,
    group_near_duplicates,
)
from tests.builders import make_df
from tests.compare import sort_rows, collect_sorted
from tests.llm.corpus import (
    ascii_words,
    make_documents,
    replace_random_words,
    random_text,
)


def brute_force_groups(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in rows:
        words = [word.lower() for word in ascii_words(text)]
        shingle_sets[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        if (
            left
            and components[a] != components[b]
            and 100 * len(left & right) >= 80 * len(left | right)
        ):
            low, high = sorted((components[a], components[b]))
            components = {
                doc_id: low if component_id == high else component_id
                for doc_id, component_id in components.items()
            }
    return sort_rows(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id, _ in rows
    )


@pytest.mark.parametrize("size", [2, 5])
def test_matches_brute_force_on_duplicates_chains_and_edge_cases(
    spark, as_if_large, size
):
    chain = [random_text(200, "chain")]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], 3, step))
    words = [f"w{n}" for n in range(20)]
    threshold_texts = [
        " ".join(words[start : size + extra_words])
        for start, extra_words in [(0, 9), (0, 7), (3, 9)]
    ]
    long_text = random_text(60_000, "long")
    edge_cases = [
        None,
        None,
        "",
        " \t\n",
        "One",
        "oNE",
        "one  two",
        "ONE\ntwo",
        "É",
        "é",
        "a\xa0b",
        "x " * 500,
        "x " * 9,
    ]
    texts = [
        *chain,
        *threshold_texts,
        long_text,
        replace_random_words(long_text, 50, 0),
        *edge_cases,
        *(random_text(80, n // 2) for n in range(40)),
    ]
    rows = [(37 * n % 101 - 50, text) for n, text in enumerate(texts)]
    result = group_near_duplicates(
        make_documents(spark, rows), LSHForestConfig(shingle_words=size)
    )
    assert collect_sorted(result) == brute_force_groups(rows, size)


def test_dense_cluster_near_threshold_keeps_cross_block_edges(spark):
    base_text = random_text(100, "crowd")
    rows = [(n, replace_random_words(base_text, n % 10, n)) for n in range(400)]
    expected = brute_force_groups(rows, 2)
    assert 20 < sum(kept for *_, kept in expected) < 200
    config = LSHForestConfig(shingle_words=2, block_bytes=18_000)
    assert (
        collect_sorted(group_near_duplicates(make_documents(spark, rows), config))
        == expected
    )


def test_finds_pairs_at_threshold_when_many_documents_share_a_passage(spark):
    rng, rows = random.Random(0), []
    for n in range(4_500):
        passage = [f"passage{n % 3}x{i}" for i in range(80)]
        # Three pairs contain their full passage. The non-duplicates that sort between them contain half of it.
        shared_words, n_unique_words = (
            (passage, 10) if n < 6 else (rng.sample(passage, 40), 12)
        )
        rows.append(
            (
                n,
                " ".join(
                    [*shared_words, *(f"own{n}x{i}" for i in range(n_unique_words))]
                ),
            )
        )
    # Shallow trees produce oversized leaves even with few documents.
    result = group_near_duplicates(
        make_documents(spark, rows), LSHForestConfig(shingle_words=1, max_depth=4)
    )
    assert collect_sorted(
        result.filter("NOT kept").select("doc_id", "component_id")
    ) == [(3, 0), (4, 1), (5, 2)]


def test_rare_shingle_join_finds_exact_cross_neighbourhood_edges(spark, as_if_large):
    texts = [
        " ".join(
            replace_random_words(random_text(30, n % 3), n % 4, n).split()[n % 7 :]
        )
        for n in range(150)
    ]
    texts += ["a b c d", "a b c d e"]
    rows = [(n % 140, text, max(n % 140, 5)) for n, text in enumerate(texts)]
    shingle_sets = [
        (doc_id, set(text.split()), neighbourhood)
        for doc_id, text, neighbourhood in rows
    ]
    expected = [
        sorted((a, b))
        for (a, left, left_neighbourhood), (
            b,
            right,
            right_neighbourhood,
        ) in combinations(shingle_sets, 2)
        if left_neighbourhood != right_neighbourhood
        and 100 * len(left & right) >= 80 * len(left | right)
    ]
    edges = _find_cross_neighbourhood_edges(
        make_df(spark, "id long, text string, neighbourhood long", rows),
        LSHForestConfig(shingle_words=1),
    )
    assert sorted(map(sorted, collect_sorted(edges))) == sorted(expected) != []


def test_handles_null_and_duplicate_ids(spark):
    first = random_text(50, 1)
    second = random_text(50, 2)
    result = group_near_duplicates(
        make_documents(
            spark, [(None, first), (3, first), (3, first), (4, first), (5, second)]
        )
    )
    assert [(row[0], *row[2:]) for row in collect_sorted(result)] == [
        (3, 3, True),
        (3, 3, True),
        (4, 3, False),
        (5, 5, True),
    ]


def test_empty_input(spark):
    assert collect_sorted(group_near_duplicates(make_documents(spark, []))) == []


def test_dense_prefixes_split_deeper_than_sparse_prefixes():
    labels = np.array(
        [
            list(label)
            for label in (
                b"0aa",
                b"0ab",
                b"0ac",
                b"0ba",
                b"0ba",
                b"0ba",
                b"0bb",
                b"1bb",
            )
        ]
    )
    left, right = _generate_leaf_pairs(
        labels, LSHForestConfig(min_depth=1, max_depth=2, leaf_size=3)
    )
    assert sorted(zip(left, right)) == [
        (0, 1),
        (0, 2),
        (1, 2),
        (3, 4),
        (3, 5),
        (4, 5),
        (5, 6),
    ]
