"""Test SimHash fingerprints against a reference implementation, and block tables against brute-force search."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from lullwatch.llm.simhash import (
    find_near_duplicate_pairs,
    compute_fingerprints,
    with_near_duplicate_counts,
)
from tests.builders import make_df
from tests.compare import sort_rows, collect_sorted
from tests.llm.corpus import (
    with_conflicting_columns,
    make_documents,
    replace_random_words,
    random_text,
)

FINGERPRINT_SCHEMA = "doc_id long, fingerprint long"


def to_signed_int64(value: int) -> int:
    return int.from_bytes(value.to_bytes(8), signed=True)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    bit_weights = [0] * 64
    for term, count in Counter(
        re.findall(rb"[^\s!-/:-@\[-`{-~]+", (text or "").lower().encode())
    ).items():
        term_hash = xxhash.xxh64_intdigest(term, seed=42)
        for bit in range(64):
            bit_weights[bit] += (
                min(count, 2) * min(len(term), 8) * (1 if term_hash >> bit & 1 else -1)
            )
    return to_signed_int64(
        sum(1 << bit for bit, total in enumerate(bit_weights) if total > 0)
    )


def test_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        "?! ",
        "a",
        "a b",
        "A, a; a a b",
        "Éé 😀",
        random_text(300, 1),
        random_text(300, 1),
        random_text(50_000, 2),
    ]
    rows = [*enumerate(texts), (None, "no id")]
    expected = sort_rows((doc_id, reference_simhash(text)) for doc_id, text in rows)
    assert (
        collect_sorted(compute_fingerprints(make_documents(spark, rows + rows[6:8])))
        == expected
    )


def test_near_duplicates_have_smaller_hamming_distance_than_unrelated_texts(spark):
    rows = [
        (0, random_text(400, 0)),
        (1, replace_random_words(random_text(400, 0), 2, 0)),
        *((n, random_text(400, n)) for n in range(2, 20)),
    ]
    (_, original), (_, edited), *unrelated = collect_sorted(
        compute_fingerprints(make_documents(spark, rows))
    )
    assert (
        hamming_distance(original, edited)
        <= 6
        < 15
        < min(hamming_distance(original, other) for _, other in unrelated)
    )


@pytest.mark.parametrize(("radius", "blocks"), [(0, 1), (3, 4), (3, 6), (5, 7)])
def test_finds_each_pair_within_radius_exactly_once(spark, as_if_large, radius, blocks):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    values = [
        to_signed_int64(
            rng.choice(centres) ^ sum(1 << bit for bit in rng.sample(range(64), n % 5))
        )
        for n in range(300)
    ]
    pairs = (
        (low, high, hamming_distance(low, high))
        for low, high in combinations(sorted(set(values)), 2)
    )
    fingerprints = with_conflicting_columns(
        make_df(spark, FINGERPRINT_SCHEMA, enumerate([*values, None]))
    )
    assert collect_sorted(
        find_near_duplicate_pairs(fingerprints, radius, blocks, slice_size=4)
    ) == [pair for pair in pairs if pair[2] <= radius]


def test_near_duplicate_counts_include_identical_fingerprints(spark):
    fingerprints = make_df(
        spark,
        FINGERPRINT_SCHEMA,
        [(5, 0), (6, 0), (7, 0), (2, 0b111), (1, 0b111111), (9, -1)],
    )
    counts = with_near_duplicate_counts(with_conflicting_columns(fingerprints)).drop(
        "fingerprint"
    )
    assert collect_sorted(counts) == [
        (1, 1, 1),
        (2, 4, 1),
        (5, 3, 2),
        (6, 3, 2),
        (7, 3, 2),
        (9, 0, 9),
    ]


def test_empty_input(spark):
    assert (
        collect_sorted(
            with_near_duplicate_counts(compute_fingerprints(make_documents(spark, [])))
        )
        == []
    )
