"""Compare repeated-span removal with a reference implementation that indexes every k-mer."""

import random

import pytest

from lullwatch.llm.repeated_spans import (
    compact_paths,
    remove_repeated_spans,
    find_repeated_edges,
    extract_kmers,
)
from tests.builders import make_df
from tests.compare import sort_rows, collect_sorted
from tests.llm.corpus import (
    ascii_words,
    make_documents,
    replace_random_words,
    random_text,
)


def reference_span_removal(rows: list[tuple], k: int) -> list[tuple]:
    first_doc_by_kmer, expected = {}, []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, removed_positions = ascii_words(text), set()
        for i in range(len(words) - k + 1):
            if first_doc_by_kmer.setdefault(tuple(words[i : i + k]), doc_id) < doc_id:
                removed_positions.update(range(i, i + k))
        expected.append(
            (
                doc_id,
                len(removed_positions),
                [word for i, word in enumerate(words) if i not in removed_positions],
            )
        )
    return sort_rows(expected)


def run_span_removal(spark, rows: list[tuple], k: int) -> list[tuple]:
    result = remove_repeated_spans(make_documents(spark, rows), k).collect()
    assert all(
        row.n_removed == sum(count for _, count in row.removed_spans) for row in result
    )
    return sort_rows(
        (row.doc_id, row.n_removed, ascii_words(row.text)) for row in result
    )


def test_matches_reference_on_shared_passages_duplicates_and_edge_cases(spark):
    passage = random_text(130, "passage")
    long_text = random_text(40_000, "long")
    kmer_words = passage.split()[20:70]
    texts = [
        " ".join(kmer_words[:49]),
        *(
            f"{random_text(n, n)} {passage}\n{random_text(n % 7, -n)}"
            for n in range(30)
        ),
        *(
            "\t \n".join(kmer_words),
            " ".join(kmer_words[1:]),
            passage.upper(),
            f"{passage} {passage}",
        ),
        *(long_text, replace_random_words(long_text, 300, 1), long_text),
        *(
            f"{random_text(60, 'own')} " * 2,
            "x " * 49,
            "x " * 50,
            "x " * 300,
            "x y " * 100,
            "y x " * 26,
        ),
        *(None, "", " "),
    ]
    rows = list(enumerate(texts, -5))
    assert run_span_removal(spark, rows, 50) == reference_span_removal(rows, 50)


@pytest.mark.parametrize("k", [1, 4, 9])
def test_matches_reference_on_graph_with_branches_and_cycles(spark, as_if_large, k):
    rng = random.Random(k)
    rows = [
        (rng.randrange(50), " ".join(rng.choices("aab", k=rng.randrange(40))))
        for _ in range(60)
    ]
    rows += rows[:5]
    assert run_span_removal(spark, rows, k) == reference_span_removal(rows, k)


def test_preserves_whitespace_extra_columns_and_null_id_rows(spark):
    docs = make_documents(
        spark,
        [(1, "a b c"), (2, " é\n\na  b c\td  e\na b c\n"), (None, "a b c"), (3, None)],
    )
    result = remove_repeated_spans(docs, 3)
    assert result.columns == [*docs.columns, "removed_spans"]
    assert collect_sorted(result.select("doc_id", "text", "removed_spans", "row")) == [
        (None, "a b c", [], "extra"),
        (1, "a b c", [], "extra"),
        (2, " é\n\nd  e", [(1, 3), (6, 3)], "extra"),
        (3, None, [], "extra"),
    ]


def test_empty_input(spark):
    assert run_span_removal(spark, [], 50) == []


def test_compacts_nonbranching_paths_and_splits_at_branches(spark):
    walks = {1: [1, 2, 3, 4, 5, 6], 2: [1, 2, 3, 4, 5, 6], 3: [9, 1, 2, 3, 4, 8]}
    kmers = [
        (kmer, doc, i, [*walk, 0][i + 1])
        for doc, walk in walks.items()
        for i, kmer in enumerate(walk)
    ]
    edges = find_repeated_edges(
        make_df(spark, "kmer long, doc long, first int, next_word int", kmers)
    )
    assert collect_sorted(compact_paths(edges)) == [(1, 4), (5, 2)]


def test_periodic_text_emits_kmers_for_first_period_only(spark):
    texts = make_df(
        spark, "doc long, text string", [(1, "x y " * 5_000), (2, "y x " * 5_000)]
    )
    candidates = texts.selectExpr(
        "*", "array(named_struct('first', 0, 'count', 9951)) AS spans"
    )
    kmers = extract_kmers(candidates, 50).selectExpr("doc", "first", "next_word = 0")
    assert collect_sorted(kmers) == [
        (1, 0, False),
        (1, 1, True),
        (2, 0, False),
        (2, 1, True),
    ]


def test_later_periods_are_removed_only_where_first_period_is_removed(spark):
    repeated_passage = random_text(80, "refrain")
    texts = [
        " ".join(repeated_passage.split()[10:65]),
        f"{repeated_passage} " * 6,
        f"{random_text(9, 'before')} {'x y z ' * 17}",
        f"{'z x y ' * 200} {random_text(70, 'between')} {'y z x ' * 16} {random_text(5, 'and')} {'y z x ' * 17}",
        f"{repeated_passage} " * 3,
    ]
    rows = list(enumerate(texts))
    assert run_span_removal(spark, rows, 50) == reference_span_removal(rows, 50)
