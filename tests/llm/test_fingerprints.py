"""Test weighted SimHash against a reference implementation, and block tables against brute-force search."""

import re
import string
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64

from starloom.llm.fingerprints import BlockTables, bit_similarity, term_simhash
from starloom.llm.simhash import CellLimits, to_hex
from starloom.session import create_small_dataframe
from tests.llm.support import (
    hamming_distance,
    make_clustered_fingerprints,
    make_edge_case_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted

SEARCH_CONFIGS = {
    "usual": BlockTables(),
    "tiled": BlockTables(limits=CellLimits(probes=3, members=7)),
    "wide": BlockTables(radius=6, blocks=7),
    "long keys": BlockTables(radius=1, blocks=9),
    "equal only": BlockTables(radius=0, blocks=1),
}


def reference_fingerprint(text: str | None) -> str:
    term_counts = Counter(
        re.findall(
            f"[^{re.escape(string.punctuation + string.whitespace)}]+",
            (text or "").lower(),
        )
    )
    bit_sums = [0] * 64
    for term, count in term_counts.items():
        weight, term_hash = (
            count.bit_length() * min(len(term.encode()), 12),
            xxh64(term.encode(), seed=42).intdigest(),
        )
        bit_sums = [
            total + (weight if term_hash >> bit & 1 else -weight)
            for bit, total in enumerate(bit_sums)
        ]
    return f"{sum(1 << bit for bit, total in enumerate(bit_sums) if total > 0):016x}"


def test_weighted_simhash_matches_reference_on_edge_cases(spark):
    rows = (
        make_edge_case_documents(spark)
        .withColumn("fingerprint", to_hex(term_simhash("text")))
        .collect()
    )
    assert len(rows) == len(make_edge_case_rows())
    assert [row.fingerprint for row in rows] == [
        reference_fingerprint(row.text) for row in rows
    ]


def test_bit_similarity_is_fraction_of_matching_bits(spark):
    pairs_df = create_small_dataframe(
        spark, [(5, 5), (0, -1), (-1, 0xFFFF)], "a long, b long"
    )
    assert [
        row[0]
        for row in pairs_df.select(bit_similarity(F.col("a"), F.col("b"))).collect()
    ] == [1, 0, 0.25]


@pytest.mark.parametrize("search", SEARCH_CONFIGS)
def test_block_tables_find_each_pair_within_radius_once(spark, search):
    tables = SEARCH_CONFIGS[search]
    distinct_fingerprints = sorted(make_clustered_fingerprints(clusters=10, size=30))
    fingerprints = [
        *distinct_fingerprints,
        *distinct_fingerprints[:40],
        *distinct_fingerprints[:5],
    ]
    df = with_conflicting_columns(
        create_small_dataframe(
            spark, zip([*fingerprints, None, None]), "fingerprint long"
        )
    )

    pairs = [
        (*pair, hamming_distance(*pair))
        for pair in combinations(distinct_fingerprints, 2)
    ]
    assert collect_sorted(tables.near_pairs(df)) == [
        pair for pair in pairs if pair[2] <= tables.radius
    ]
    counts = [
        (
            left,
            sum(
                hamming_distance(left, right) <= tables.radius for right in fingerprints
            )
            - 1,
        )
        for left in fingerprints
    ]
    assert collect_sorted(tables.count_near(df), "fingerprint", "n_near") == [
        *sorted(counts),
        (None, 0),
        (None, 0),
    ]


def test_empty_input_has_no_neighbours(spark):
    empty_df = create_small_dataframe(spark, [], "text string").withColumn(
        "fingerprint", term_simhash("text")
    )
    assert (
        BlockTables().near_pairs(empty_df).collect()
        == BlockTables().count_near(empty_df).collect()
        == []
    )


def test_rejects_too_few_blocks():
    with pytest.raises(ValueError, match="more blocks"):
        BlockTables(radius=6, blocks=6)
