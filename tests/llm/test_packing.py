"""Test sequence packing against a reference best-fit implementation and by reassembling the documents."""

import random
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from starloom.llm import packing, queries
from starloom.llm.packing import assemble_sequences, pack_best_fit, pack_documents
from starloom.session import create_small_dataframe
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted

TOKEN_COUNTS_SCHEMA = "doc_id long, n_tokens long"


def reference_best_fit(sizes: list[int], costs: dict[int, float]) -> list[tuple]:
    capacities, bins, placements = [], [], []
    for item_index, size in enumerate(sizes):
        free_space = {i: length - sum(bins[i]) for i, length in enumerate(capacities)}
        bin_index = min(
            (i for i in free_space if free_space[i] >= size),
            key=free_space.get,
            default=len(capacities),
        )
        if bin_index == len(capacities):
            cost_per_token = {
                length: cost / min(length, sum(sizes[item_index:]))
                for length, cost in costs.items()
            }
            capacities.append(
                min(
                    (length for length in costs if length >= size),
                    key=cost_per_token.get,
                )
            )
            bins.append([])
        placements.append((bin_index, sum(bins[bin_index])))
        bins[bin_index].append(size)
    final_lengths = [
        min((length for length in costs if length >= sum(item_sizes)), key=costs.get)
        for item_sizes in bins
    ]
    return [
        (bin_index, offset, final_lengths[bin_index])
        for bin_index, offset in placements
    ]


def collect_and_validate_sequences(plan_df, lengths) -> dict[int, list]:
    """Collect chunks by sequence, asserting that they are contiguous and use the shortest length that fits."""
    sequences = defaultdict(list)
    for chunk in plan_df.filter("n_tokens > 0").orderBy("sequence_offset").collect():
        sequences[chunk.sequence_id].append(chunk)
    for chunks in sequences.values():
        *offsets, total_tokens = accumulate(
            (chunk.n_tokens for chunk in chunks), initial=0
        )
        assert [chunk.sequence_offset for chunk in chunks] == offsets
        assert {chunk.sequence_length for chunk in chunks} == {
            min(length for length in lengths if length >= total_tokens)
        }
    return sequences


@pytest.mark.parametrize("seed", range(20))
def test_pack_best_fit_matches_reference(seed):
    rng = random.Random(seed)
    costs = {length: length * rng.uniform(0.5, 1.5) for length in (8, 16, 40, 64)}
    sizes = sorted(
        (rng.randint(1, rng.choice([10, 64])) for _ in range(80)), reverse=True
    )
    assert pack_best_fit(sizes, costs) == reference_best_fit(sizes, costs)


def test_selects_sequence_length_by_cost_and_shrinks_to_fit():
    assert pack_best_fit([4, 4, 3], {4: 4, 8: 9}) == [(0, 0, 4), (1, 0, 4), (2, 0, 4)]
    assert pack_best_fit([4, 4, 3], {4: 4, 8: 7}) == [(0, 0, 8), (0, 4, 8), (1, 0, 4)]
    assert pack_best_fit([6, 6, 0], {6: 6, 10: 7}) == [
        (0, 0, 6),
        (1, 0, 6),
        (None, None, None),
    ]


def test_every_token_is_in_exactly_one_assembled_sequence(spark):
    rng = random.Random(3)
    tokens = {
        doc_id: [
            1000 * doc_id + position for position in range(1, rng.choice([9, 30, 150]))
        ]
        for doc_id in range(200)
    }
    encoded_df = create_small_dataframe(
        spark, tokens.items(), "doc_id long, token_ids array<int>"
    )
    plan_df = pack_documents(
        encoded_df.withColumn("n_tokens", F.size("token_ids")),
        lengths=(16, 64),
        pieces_per_pool=50,
    )
    expected = {}
    for sequence_id, chunks in collect_and_validate_sequences(
        plan_df, (16, 64)
    ).items():
        ids = [
            token
            for chunk in chunks
            for token in tokens[chunk.doc_id][chunk.token_start :][: chunk.n_tokens]
        ]
        expected[sequence_id] = (
            ids + [0] * (chunks[0].sequence_length - len(ids)),
            [chunk.n_tokens for chunk in chunks],
        )
    assert {
        key: (ids, sizes)
        for key, ids, sizes in assemble_sequences(plan_df, encoded_df).collect()
    } == expected
    packed_tokens = sorted(
        token for ids, _ in expected.values() for token in ids if token
    )
    assert packed_tokens == [token for ids in tokens.values() for token in ids]


@pytest.mark.parametrize(
    "arrays",
    [[], [None], [[7]], [[7, 8], [7, 8]]],
    ids=["missing", "null", "short", "twice"],
)
def test_rejects_tokens_that_do_not_match_plan(spark, arrays):
    columns = ("doc_id", "token_start", "n_tokens", *packing.Placement._fields)
    plan_df = create_small_dataframe(
        spark, [(1, 0, 2, 5, 0, 4)], ", ".join(f"{name} long" for name in columns)
    )
    encoded_df = create_small_dataframe(
        spark, [(1, ids) for ids in arrays], "doc_id long, token_ids array<int>"
    )
    with pytest.raises(Exception, match="sequence 5 do not match the plan"):
        assemble_sequences(plan_df, encoded_df).collect()


def test_plan_includes_all_edge_case_rows(spark):
    rows = [(1, None), (2, 0), (3, -5), (4, 8), (5, 19), (6, 3), (6, 3), (None, 2)]
    plan_df = pack_documents(
        with_conflicting_columns(
            create_small_dataframe(spark, rows, TOKEN_COUNTS_SCHEMA)
        ),
        lengths=(4, 8),
    )
    collect_and_validate_sequences(plan_df, (4, 8))
    assert collect_sorted(
        plan_df.filter("sequence_id IS NULL"), "doc_id", "n_tokens"
    ) == [(1, 0), (2, 0), (3, 0)]
    chunks = collect_sorted(
        plan_df.filter("sequence_id IS NOT NULL"), "doc_id", "token_start", "n_tokens"
    )
    assert chunks == [
        (4, 0, 8),
        (5, 0, 8),
        (5, 8, 8),
        (5, 16, 3),
        (6, 0, 3),
        (6, 0, 3),
        (None, 0, 2),
    ]
    assert (
        pack_documents(create_small_dataframe(spark, [], TOKEN_COUNTS_SCHEMA)).collect()
        == []
    )
    with pytest.raises(ValueError, match="must be positive"):
        pack_documents(plan_df, lengths=())


def test_plan_is_independent_of_partitioning_with_many_duplicate_rows(spark):
    df = (
        spark.range(3000)
        .selectExpr("if(id % 3 = 0, 0, id) AS doc_id")
        .withColumn("n_tokens", F.col("doc_id") + 7)
    )
    single_partition_plan, multi_partition_plan = (
        collect_sorted(pack_documents(df.repartition(n), pieces_per_pool=100))
        for n in (1, 7)
    )
    assert (
        single_partition_plan == multi_partition_plan
        and len(single_partition_plan) == 3000
    )


def test_packs_sample_into_multiple_lengths_with_minimal_padding(spark, sample_folder):
    plan_df = queries.packing_plan(spark, sample_folder)
    lengths = [
        chunks[0].sequence_length
        for chunks in collect_and_validate_sequences(
            plan_df, packing.SEQUENCE_LENGTHS
        ).values()
    ]
    token_counts = collect_sorted(
        queries.token_round_trip(spark, sample_folder), "doc_id", "n_tokens"
    )
    assert collect_sorted(plan_df.groupBy("doc_id").sum("n_tokens")) == token_counts
    assert len(set(lengths)) >= 3
    assert sum(n_tokens for _, n_tokens in token_counts) / sum(lengths) > 0.99
