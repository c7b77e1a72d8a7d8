"""Test SimHash near-deduplication against brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from math import comb

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64

from starloom.llm import queries
from starloom.llm.covering_codes import GOLAY, HAMMING
from starloom.llm.near_duplicates import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicates,
)
from starloom.llm.simhash import CellLimits, to_hex
from starloom.session import override_settings, create_small_dataframe
from tests.llm.support import (
    hamming_distance,
    make_clustered_fingerprints,
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    read_sample_texts,
)
from tests.support import column, reference_connected_components, collect_sorted


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(1, len(words) - 2)) if words else []
    hash_counts = Counter(
        xxh64(b" ".join(words[start : start + 3]), seed=42).intdigest()
        for start in shingle_starts
    )
    bit_counts = (
        sum(
            count
            for shingle_hash, count in hash_counts.items()
            if shingle_hash >> bit & 1
        )
        for bit in range(64)
    )
    return sum(
        1 << bit
        for bit, set_count in enumerate(bit_counts)
        if 2 * set_count > hash_counts.total()
    )


def find_pairs_within_distance(
    fingerprints, max_distance: int = 3
) -> list[tuple[int, int]]:
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]


def reference_components(rows: list[tuple]) -> Counter:
    hashed_rows = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in hashed_rows}
    components = reference_connected_components(
        [
            *find_pairs_within_distance(fingerprints),
            *zip(fingerprints, fingerprints, strict=True),
        ]
    )
    min_doc_ids = {
        components[fp]: doc_id
        for doc_id, fp in sorted(
            (row for row in hashed_rows if row[0] is not None), reverse=True
        )
    }
    return Counter(
        (doc_id, f"{fp:016x}", min_doc_ids.get(components[fp]))
        for doc_id, fp in hashed_rows
    )


@pytest.mark.parametrize("code", [GOLAY, HAMMING])
def test_code_is_perfect_and_flip_masks_match_their_syndromes(spark, code):
    coset_leaders = code.flips_by_syndrome(code.radius)
    assert [len(flip_masks) for flip_masks in coset_leaders["flips"]] == [
        1
    ] * 2**code.check_bits
    flip_masks_df = spark.createDataFrame(
        code.flips_by_syndrome(code.radius + 3)
    ).withColumn("flip", F.explode("flips"))
    matching_df = (
        flip_masks_df.filter(code.syndrome(F.col("flip")) == F.col("syndrome"))
        .select("flip")
        .distinct()
    )
    assert matching_df.count() == sum(
        comb(code.bits, num_flips) for num_flips in range(code.radius + 4)
    )


@pytest.mark.parametrize(
    ("distance", "limits"),
    [
        (3, CellLimits()),
        (3, CellLimits(probes=2, members=6)),
        (4, CellLimits(probes=5)),
        (0, CellLimits()),
    ],
    ids=["roomy", "divided and tiled", "wider", "equal only"],
)
def test_clusters_match_brute_force_despite_anchor_skew(spark, distance, limits):
    fingerprints = make_clustered_fingerprints(clusters=12, size=30, flips=5)
    df = create_small_dataframe(spark, zip(fingerprints), "fingerprint long")
    with override_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "777"}
    ):
        components = dict(collect_sorted(cluster_fingerprints(df, distance, limits)))
    assert components == reference_connected_components(
        find_pairs_within_distance(fingerprints, distance)
    )


def test_near_duplicate_components_match_reference(spark, sample_folder):
    actual = collect_sorted(queries.near_duplicate_components(spark, sample_folder))
    assert Counter(actual) == reference_components(
        list(read_sample_texts(sample_folder).items())
    )


def test_matches_reference_on_edge_cases(spark):
    result_df = find_near_duplicates(make_edge_case_documents(spark)).withColumn(
        "fingerprint", to_hex("fingerprint")
    )
    assert Counter(collect_sorted(result_df)) == reference_components(
        make_edge_case_rows()
    )


def test_keeps_one_row_per_component_with_all_columns(spark):
    words = [f"w{i}" for i in range(5000)]
    near_duplicates_df = make_documents(
        spark, [" ".join(words).upper(), "\n".join([*words, "more"])], [21, 20]
    )
    input_df = make_edge_case_documents(spark).unionByName(
        near_duplicates_df, allowMissingColumns=True
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert column(deduplicated_df, "doc_id") == [0, 3, 3, 4, 6, 7, 8, 9, 10, 20, None]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
