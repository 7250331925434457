"""Test the sliced operators against plain Python reference implementations, using rows near slice boundaries."""

import random
from collections import Counter
from itertools import groupby, pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from lullwatch.functions.clock import HOUR_MS
from lullwatch.operators.coincidences import repeated_coincidences
from lullwatch.operators.gaps import explode_gaps, build_timestamp_arrays
from lullwatch.operators.graphs import connected_components, page_rank
from lullwatch.operators.measures import max_measure, min_measure, sum_measure
from lullwatch.operators.quantiles import exact_quantiles
from lullwatch.operators.runs import find_runs
from lullwatch.operators.scans import (
    PART,
    SLICE,
    aggregate_following,
    with_balanced_slices,
    with_fixed_slices,
    aggregate_preceding,
    scan,
)
from lullwatch.operators.spacing import aggregate_by_cooldown
from lullwatch.operators.trailing import trailing_sum
from lullwatch.session import overridden
from tests.builders import make_df
from tests.compare import sort_rows, collect_sorted

EVENT_SCHEMA = "key string, ms long"

timestamp_strategy = st.builds(
    lambda hour, offset: hour * HOUR_MS + offset,
    st.integers(-2, 3),
    st.sampled_from(
        [-61, -31, -30, -29, -1, 0, 1, 29, 30, 31, 60, 61, 91, HOUR_MS // 2]
    ),
)
events_strategy = st.lists(
    st.tuples(st.sampled_from("aab"), timestamp_strategy), min_size=30, max_size=150
)
property_test_settings = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


def by_key(rows) -> dict[str, list[int]]:
    return {
        key: [ms for _, ms in group]
        for key, group in groupby(sorted(rows), lambda row: row[0])
    }


@pytest.fixture
def scattered(spark):
    """Keep small inputs split across several tasks and Arrow batches to simulate large inputs."""
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "9",
    }
    with overridden(spark, conf_overrides):
        yield


@pytest.mark.parametrize("gap_ms", [0, 30, HOUR_MS // 2, HOUR_MS + 1])
@property_test_settings
@given(rows=events_strategy)
def test_find_runs(spark, gap_ms, rows):
    expected = []
    for key, ms in sorted(rows):
        if expected and expected[-1][0] == key and ms - expected[-1][2] <= gap_ms:
            expected[-1][2:] = ms, expected[-1][3] + 1
        else:
            expected.append([key, ms, ms, 1])
    assert collect_sorted(
        find_runs(
            make_df(spark, EVENT_SCHEMA, rows), ["key"], gap_ms, n=sum_measure(lit(1))
        )
    ) == sort_rows(expected)


@property_test_settings
@given(rows=events_strategy)
def test_scans_over_fixed_slices(spark, rows):
    sliced = with_fixed_slices(make_df(spark, EVENT_SCHEMA, set(rows)))
    scanned = aggregate_preceding(
        sliced, ["key"], ["ms"], previous=max_measure("ms"), earlier=sum_measure(lit(1))
    )
    scanned = aggregate_following(
        scanned, ["key"], ["ms"], inclusive=True, rest=sum_measure("ms")
    )
    expected = [
        (key, ms, timestamps[n - 1] if n else None, n, sum(timestamps[n:]))
        for key, timestamps in by_key(set(rows)).items()
        for n, ms in enumerate(timestamps)
    ]
    assert collect_sorted(
        scanned.select("key", "ms", "previous", "earlier", "rest")
    ) == sort_rows(expected)


def test_scans_over_balanced_slices_split_skewed_timestamp(spark, scattered):
    order_by = ["ms", "id"]
    events = spark.range(3_000).selectExpr(
        "'hot' AS key", f"IF(id < 2990, 5L, id * {HOUR_MS}) AS ms", "id"
    )
    sliced = with_balanced_slices(events, ["key"], order_by, rows_per_part=64)
    assert (
        max(row["count"] for row in sliced.groupBy(SLICE, PART).count().collect()) < 500
    )
    scanned = scan(
        sliced,
        ["key"],
        order_by,
        {"earlier": sum_measure(lit(1))},
        {"next_id": min_measure("id")},
    )
    expected = [(n, n, n + 1 if n < 2_999 else None) for n in range(3_000)]
    assert collect_sorted(scanned.select("id", "earlier", "next_id")) == expected


@property_test_settings
@given(rows=events_strategy)
def test_explode_gaps(spark, rows):
    gaps = explode_gaps(
        build_timestamp_arrays(make_df(spark, EVENT_SCHEMA, rows), ["key"])
    )
    last_of_hour = {(key, ms // HOUR_MS): ms for key, ms in sorted(rows)}
    expected = Counter(
        (key, *[last_of_hour[key, a // HOUR_MS]] * 2) if a == b else (key, a, b)
        for key, timestamps in by_key(rows).items()
        for a, b in pairwise([None, *timestamps, None])
    )
    assert collect_sorted(gaps.drop("gap_ms")) == sort_rows(
        (*gap, weight) for gap, weight in expected.items()
    )


@property_test_settings
@given(rows=events_strategy)
def test_exact_quantiles(spark, rows):
    result = exact_quantiles(
        make_df(spark, EVENT_SCHEMA, [*rows, ("a", None)]),
        ["key"],
        "ms",
        p50=50,
        p95=95,
    )
    expected = [
        (key, *(values[-(-len(values) * p // 100) - 1] for p in (50, 95)))
        for key, values in by_key(rows).items()
    ]
    assert collect_sorted(result) == expected


@pytest.mark.parametrize("span_ms", [30, HOUR_MS])
@property_test_settings
@given(rows=events_strategy)
def test_trailing_sum(spark, span_ms, rows):
    event_counts = [(key, ms, count) for (key, ms), count in Counter(rows).items()]
    result = trailing_sum(
        make_df(spark, f"{EVENT_SCHEMA}, n long", event_counts),
        ["key"],
        "n",
        span_ms,
        "recent",
    )
    expected = [
        (*row, sum(key == row[0] and 0 <= row[1] - ms <= span_ms for key, ms in rows))
        for row in event_counts
    ]
    assert collect_sorted(result) == sort_rows(expected)


@pytest.mark.parametrize("pause_ms", [30_000, 300_000, 2 * HOUR_MS])
def test_aggregate_by_cooldown(spark, scattered, pause_ms):
    rng = random.Random(pause_ms)
    sizes = {"a": 2_000, "b": 90, "c": 1}
    rows = [
        (key, 10_000 * rng.randrange(-500, 2_000))
        for key, size in sizes.items()
        for _ in range(size)
    ]
    expected = []
    for key, ms in sorted(rows):
        if not expected or expected[-1][0] != key or ms >= expected[-1][1] + pause_ms:
            expected.append([key, ms, 0])
        expected[-1][2] += 1
    assert collect_sorted(
        aggregate_by_cooldown(
            make_df(spark, EVENT_SCHEMA, rows), pause_ms, n=sum_measure(lit(1))
        )
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "breadths",
    [[2, 6, 20] * 5, [25, 25] + [2, 3] * 20],
    ids=["many storms", "two crowds"],
)
@pytest.mark.parametrize(
    ("min_lag_ms", "moments_per_slice"), [(-1_000, 12), (1, 12), (-1_000, 1_000)]
)
def test_repeated_coincidences(spark, breadths, min_lag_ms, moments_per_slice):
    rng = random.Random(moments_per_slice)
    rows = [
        (f"k{key}", storm * 60_000 + rng.choice([0, 1, 500, 999, 1_000, 1_001, 2_000]))
        for storm, key_count in enumerate(breadths)
        for key in rng.sample(range(25), key_count)
    ]
    pairs = Counter(
        (a, b)
        for (a, t), (b, u) in product(rows, rows)
        if a != b and min_lag_ms <= t - u <= 1_000
    )
    result = repeated_coincidences(
        make_df(spark, EVENT_SCHEMA, rows), min_lag_ms, 1_000, 3, moments_per_slice
    )
    assert (
        collect_sorted(result)
        == sort_rows((*pair, weight) for pair, weight in pairs.items() if weight >= 3)
        != []
    )


def test_coincidences_include_all_pairs_after_three_fleet_wide_failures(spark):
    storms = spark.range(900).selectExpr(
        "string(id % 300) AS key", "id div 300 * 600000 + id % 300 * 3 AS ms"
    )
    pairs = repeated_coincidences(storms, -1_000, 1_000, 3, moments_per_slice=50)
    assert collect_sorted(pairs.distinct().groupBy("weight").count()) == [
        (3, 300 * 299)
    ]


@pytest.mark.parametrize("min_count", [1, 2, 4])
def test_coincidences_are_independent_of_block_size(spark, min_count):
    rng = random.Random(min_count)
    rows = [
        (key, storm * 60_000 + rng.randrange(1_200))
        for storm, key_count in enumerate([200] * 3 + [4] * 40)
        for key in rng.sample([None, *map(str, range(200))], key_count)
    ]
    pairs = Counter(
        (a, b)
        for (a, t), (b, u) in product(rows, rows)
        if a and b and a != b and abs(t - u) <= 1_000
    )
    events = make_df(spark, EVENT_SCHEMA, [*rows, ("7", None)])
    result = repeated_coincidences(
        events, -1_000, 1_000, min_count, moments_per_slice=9, moments_per_block=200
    )
    assert (
        collect_sorted(result)
        == sort_rows(
            (*pair, weight) for pair, weight in pairs.items() if weight >= min_count
        )
        != []
    )


def test_random_coincidences_are_not_shuffled(spark):
    def get_shuffle_write_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    shuffle_sizes = []
    for key_count in (1_000, 8_000):
        timestamp_expr = "id % 10 * 9000000 + pmod(xxhash64(id), 1000000) AS ms"
        events = spark.range(10 * key_count).selectExpr(
            "string(id div 10) AS key", timestamp_expr
        )
        bytes_before = get_shuffle_write_bytes()
        repeated_coincidences(events, -1_000, 1_000, 3).collect()
        shuffle_sizes.append(get_shuffle_write_bytes() - bytes_before)
    assert 0 < shuffle_sizes[1] < 10 * shuffle_sizes[0]


def test_coincidences_avoid_enumerating_all_pairs_for_two_fleet_wide_failures(spark):
    storms = spark.range(200_000).selectExpr(
        "string(id div 2) AS key", "id % 2 * 600000 AS ms"
    )
    third_failure = make_df(spark, EVENT_SCHEMA, [("7", 1_200_000), ("8", 1_200_001)])
    assert collect_sorted(
        repeated_coincidences(storms.union(third_failure), -1_000, 1_000, 3)
    ) == [("7", "8", 3), ("8", "7", 3)]


def test_connected_components_of_chains_and_stars_spanning_tasks(spark, scattered):
    chain = [(f"c{n:03}", f"c{n + 1:03}") for n in range(150)]
    star = [("s", f"s{n}") for n in range(60)]
    edges = make_df(spark, "source string, target string", [*chain, *star, ("p", "p2")])
    members = connected_components(edges, edges_per_task=40).collect()
    assert len({row.node for row in members}) == len(members)
    assert sorted(
        Counter((row.node[0], row.component) for row in members).values()
    ) == [2, 61, 151]
    assert all(row.node[0] == row.component[0] for row in members)


@pytest.mark.parametrize("block_edges", [1, 100])
def test_page_rank_is_independent_of_block_size(spark, block_edges):
    edges = [
        ("0", "1", 3),
        ("1", "2", 1),
        ("2", "0", 1),
        ("2", "3", 9),
        ("0", "3", 1),
        ("4", "5", 2),
    ]
    damping, transitions = 0.3, np.zeros((6, 6))
    for source, target, weight in edges:
        transitions[int(target), int(source)] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    transitions /= transitions.sum(axis=0)
    expected = np.linalg.solve(
        np.eye(6) - damping * transitions, np.full(6, (1 - damping) / 6)
    )
    result = page_rank(
        make_df(spark, "source string, target string, weight long", edges),
        damping,
        block_edges,
    )
    assert [score for _, score in collect_sorted(result)] == pytest.approx(
        expected, rel=1e-9
    )
