"""Tests that shard sizes are proportional to their weights and topology changes move rows only where needed."""

import zlib

import pytest
from pyspark.sql import functions as F

from starloom.llm import queries
from starloom.llm.rows import with_row_numbers
from starloom.llm.sharding import (
    assign_shards,
    build_uniform_tree,
    shard_rows,
    write_shards,
)
from starloom.session import override_settings
from tests.llm.support import (
    make_edge_case_documents,
    make_edge_case_rows,
    read_sample_texts,
)
from tests.support import column, get_executed_plan, collect_sorted

NUM_KEYS = 60_000
SHARD_TOPOLOGY = {
    "east": {"a": {0: 1, 1: 3}, "b": {2: 2}},
    "west": {"a": {3: 2, 4: 0}},
    "north": {"c": {5: 1, 6: 1}},
}


def get_reassignment_fractions(
    spark, old_topology, new_topology
) -> dict[tuple[int, int], float]:
    assigned_df = assign_shards(
        assign_shards(spark.range(NUM_KEYS), "id", old_topology),
        "id",
        new_topology,
        prefix="new_",
    )
    reassigned_df = (
        assigned_df.filter("shard != new_shard").groupBy("shard", "new_shard").count()
    )
    return {(old, new): count / NUM_KEYS for old, new, count in reassigned_df.collect()}


def assert_contiguous_slots(sharded_df) -> None:
    for _, slots in sharded_df.groupBy("shard").agg(F.collect_list("slot")).collect():
        assert sorted(slots) == list(range(len(slots)))


def test_shard_sizes_match_weights_without_python_udf_or_shuffle(spark):
    assigned_df = assign_shards(spark.range(NUM_KEYS), "id", SHARD_TOPOLOGY)
    assert (
        "Python" not in (plan := get_executed_plan(assigned_df))
        and "Exchange" not in plan
    )
    counts = assigned_df.groupBy("region", "rack", "shard").count().collect()
    assert len(counts) == 6
    for region, rack, shard, count in counts:
        assert count / NUM_KEYS == pytest.approx(
            SHARD_TOPOLOGY[region][rack][shard] / 10, abs=0.01
        )


def test_adding_region_moves_rows_only_to_new_region(spark):
    fractions = get_reassignment_fractions(
        spark, build_uniform_tree(8), build_uniform_tree(9)
    )
    assert set(fractions) == {(shard, 8) for shard in range(8)}
    assert sum(fractions.values()) == pytest.approx(1 / 9, abs=0.01)


def test_reweighting_within_rack_moves_rows_only_within_rack(spark):
    new_topology = SHARD_TOPOLOGY | {"east": {"a": {0: 3, 1: 1}, "b": {2: 2}}}
    assert get_reassignment_fractions(spark, SHARD_TOPOLOGY, new_topology) == {
        (1, 0): pytest.approx(0.2, abs=0.01)
    }


def test_increasing_shard_weight_moves_rows_only_to_its_region(spark):
    new_topology = SHARD_TOPOLOGY | {"north": {"c": {5: 4, 6: 1}}}
    assert {
        new
        for _, new in get_reassignment_fractions(spark, SHARD_TOPOLOGY, new_topology)
    } == {5, 6}


def test_edge_case_rows_get_slots_and_duplicate_keys_share_a_shard(spark, tmp_path):
    sharded_df = shard_rows(
        make_edge_case_documents(spark), "doc_id", build_uniform_tree(3)
    )
    assert_contiguous_slots(sharded_df)
    assert column(sharded_df, "`a.b`") == ["extra"] * len(make_edge_case_rows())
    assert len(set(collect_sorted(sharded_df, "doc_id", "shard"))) == len(
        {doc_id for doc_id, _ in make_edge_case_rows()}
    )
    assert shard_rows(sharded_df.limit(0), "doc_id", SHARD_TOPOLOGY).collect() == []

    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted(written_df, "shard", "slot", "text") == collect_sorted(
        sharded_df, "shard", "slot", "text"
    )


def test_row_numbering_distributes_skewed_key_across_tasks(spark):
    skewed_df = spark.range(0, NUM_KEYS, 1, 4).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key", "NULL + 0 AS only"
    )
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_row_numbers(skewed_df, "place", ["key"], within=["only"])
    assert column(numbered_df.filter("key IS NULL"), "place") == list(
        range(NUM_KEYS // 3)
    )
    rows_per_file = [
        spark.read.parquet(file).count() for file in numbered_df.inputFiles()
    ]
    assert sum(rows_per_file) == NUM_KEYS and max(rows_per_file) < NUM_KEYS / 5


@pytest.mark.parametrize("rack", [{}, {0: 0}, {0: 1, 1: -1}, {0: float("nan")}, {9: 1}])
def test_rejects_invalid_topology(spark, rack):
    with pytest.raises(ValueError):
        assign_shards(spark.range(1), "id", {"region": {"one": rack, "other": {9: 0}}})


def test_shard_manifest_query(spark, sample_folder):
    manifest = queries.shard_manifest(spark, sample_folder)
    assert_contiguous_slots(manifest)
    encoded = {
        doc_id: text.encode()
        for doc_id, text in read_sample_texts(sample_folder).items()
    }
    expected = sorted(
        (doc_id, len(data) + 1, zlib.crc32(data), "key")
        for doc_id, data in encoded.items()
    )
    assert collect_sorted(manifest, "doc_id", "size", "text_crc32", "law") == expected
    assert set(collect_sorted(manifest, "shard", "grown_shard")) == {
        (old, new) for old in range(8) for new in (old, 8)
    }
