"""Tests for the generic operators against brute-force reference implementations."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.operators import components, dedup, joins, pairs, ranking
from starloom.session import override_settings, create_small_dataframe
from tests.support import column, reference_connected_components, collect_sorted

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_graph(shape: str) -> list[tuple]:
    rng = random.Random(3)
    vertices = rng.sample(range(-500, 500), 600)
    return {
        "ascending chain": [(n, n + 1) for n in range(600)],
        "scattered cycle": list(
            zip(vertices, vertices[1:] + vertices[:1], strict=True)
        ),
        "hub": [(999, n) for n in range(400)] + [(n, -n) for n in range(50)],
        "sparse": [
            (rng.choice([*vertices, None]), rng.choice([*vertices, None]))
            for _ in range(400)
        ],
        "loose ends": [
            (1, 1),
            (2, None),
            (None, 3),
            (None, None),
            (4, 5),
            (5, 4),
            (4, 5),
        ],
    }[shape]


# Arrow imports pandas during the first example, which can exceed the default Hypothesis deadline.
@example_settings(deadline=5000)
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1))
def test_local_components_match_reference(edges):
    roots = components.find_local_components(
        pa.table(list(zip(*edges, strict=True)), names=["a", "b"])
    ).to_pydict()
    assert dict(
        zip(roots["vertex"], roots["root"], strict=True)
    ) == reference_connected_components(edges)


@pytest.mark.parametrize(
    "shape", ["ascending chain", "scattered cycle", "hub", "sparse", "loose ends"]
)
def test_connected_components_across_partitions(spark, shape):
    edges = make_graph(shape)
    with override_settings(spark, NO_COALESCE_CONF):
        labels = components.connected_components(
            create_small_dataframe(spark, edges, "x long, y long"), "x", "y"
        )
        assert collect_sorted(labels) == sorted(
            reference_connected_components(edges).items()
        )


def test_connected_components_with_string_ids_and_multiple_chunks_per_partition(spark):
    edges = [(f"{a}é", f"{b}é") for a, b in make_graph("sparse")] + [
        ("\U0001f600", "｡"),
        ("", "115"),
        ("12", ""),
    ]
    with override_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        edges_df = create_small_dataframe(spark, edges, "x string, y string")
        labels = components.connected_components(edges_df, "x", "y", edges_in_memory=40)
        assert collect_sorted(labels) == sorted(
            reference_connected_components(edges).items()
        )


@pytest.mark.parametrize("tile_size", [1, 7, 500])
def test_generates_all_pairs_regardless_of_tile_size(spark, tile_size):
    groups = {
        "large": range(40),
        None: range(40, 45),
        "two": range(45, 47),
        "alone": [47],
    }
    rows = [
        (name, member)
        for name, members in groups.items()
        for member in [*members, None]
    ]
    expected = {
        (name, *pair)
        for name, members in groups.items()
        for pair in combinations(members, 2)
    }
    actual = collect_sorted(
        pairs.generate_pairs_within_groups(
            create_small_dataframe(spark, rows, "g string, m long"), "g", "m", tile_size
        )
    )
    assert len(actual) == len(expected)
    assert set(actual) == expected


@pytest.mark.parametrize(
    ("fraction", "size"), [(0, 0), (0.001, 1), (0.07, 7), (0.555, 56), (1, 100)]
)
def test_top_fraction_breaks_ties_across_partitions(spark, fraction, size):
    rows = [(key, key % 3) for key in range(100)]
    with override_settings(spark, NO_COALESCE_CONF):
        top_df = ranking.top_fraction(
            create_small_dataframe(spark, rows, "k long, m long"), "m", "k", fraction
        )
        assert collect_sorted(top_df) == sorted(
            sorted(rows, key=lambda row: (-row[1], row[0]))[:size]
        )


def test_top_k_puts_null_measures_last_and_breaks_ties_by_key(spark):
    df = create_small_dataframe(
        spark,
        [("12", 5), ("115", 5), ("1", None), (None, 5), ("9", 1)],
        "k string, m long",
    )
    assert [row.k for row in ranking.top_k(df, "m", "k", 5).collect()] == [
        None,
        "115",
        "12",
        "9",
        "1",
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    left_df = create_small_dataframe(
        spark, [("a", 1), ("a", 2), ("", 3), (None, 4), ("z", 5)], "k string, x long"
    )
    right_df = create_small_dataframe(
        spark, [("a", 6), ("a", 7), (None, 8), ("b", 9)], "k string, y long"
    )
    assert collect_sorted(
        joins.skew_join(left_df, right_df, "k", how)
    ) == collect_sorted(left_df.join(right_df, "k", how))


def test_lookup_or_default_and_find_orphans(spark):
    child_df = create_small_dataframe(
        spark, [(1, "a"), (2, None), (3, "z")], "n long, k string"
    )
    parent_df = create_small_dataframe(spark, [("a",), (None,)], "k string")
    assert collect_sorted(joins.lookup_or_default(child_df, parent_df, "k", "?")) == [
        (1, "a"),
        (2, "?"),
        (3, "?"),
    ]
    assert collect_sorted(joins.find_orphans(child_df, parent_df, "k")) == [(3, "z")]


def test_deduplication_treats_null_keys_as_equal(spark):
    df = create_small_dataframe(
        spark, enumerate([None, "a", None, "b", "a", ""], start=1), "n long, k string"
    )
    assert column(dedup.deduplicate_keep_first(df, "k", F.desc("n")), "n") == [
        3,
        4,
        5,
        6,
    ]
    assert column(dedup.find_duplicate_rows(df, "k"), "n") == [1, 2, 3, 5]
    minima = collect_sorted(
        dedup.with_group_minimum(df, "k", "n", "least"), "n", "least"
    )
    assert minima == [(1, 1), (2, 2), (3, 1), (4, 4), (5, 2), (6, 6)]
