"""Test exact deduplication against reference SQL that compares the texts directly."""

from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom.llm import exact_duplicates as naming
from starloom.llm import queries, queries_sql
from starloom.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from starloom.llm.rows import document_key, select_one_row_per_key
from starloom.session import override_settings
from starloom.workspace import materialize
from tests.llm.support import LONG_TEXT, make_documents, make_edge_case_documents
from tests.support import assert_matches_sql, column, get_executed_plan, collect_sorted


@pytest.fixture
def check(tmp_path):
    def assert_duplicates_match_sql(df, **options):
        pq.write_table(
            df.select("doc_id", "text").toArrow(), tmp_path / "documents.parquet"
        )
        result_df = find_exact_duplicates(df, **options).drop("identity")
        assert_matches_sql(result_df, queries_sql.EXACT_DUPLICATE_GROUPS, tmp_path)

    return assert_duplicates_match_sql


def test_exact_duplicate_groups_match_sql(spark, sample_folder):
    result_df = queries.exact_duplicate_groups(spark, sample_folder)
    assert_matches_sql(result_df, queries_sql.EXACT_DUPLICATE_GROUPS, sample_folder)


def test_handles_edge_cases_and_long_texts_differing_only_in_suffix(spark, check):
    long_texts_df = make_documents(
        spark, [f" {LONG_TEXT}", f"{LONG_TEXT}!"], [100, 101]
    )
    check(
        make_edge_case_documents(spark).unionByName(
            long_texts_df, allowMissingColumns=True
        )
    )


@pytest.mark.parametrize("common_above", [10**6, 150])
def test_ids_stay_distinct_when_all_values_share_one_run(
    spark, check, monkeypatch, common_above
):
    monkeypatch.setattr(naming, "_RUNS", 1)
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in product("a😀 ", repeat=length)
    ]
    check(
        make_documents(spark, [*texts, "rare", "r are"]),
        block_characters=2,
        common_above=common_above,
    )


def test_many_frequent_blocks_are_deduplicated_before_sort(spark, check, monkeypatch):
    materialized = {}

    def materialize_spy(df, prefix):
        materialized[prefix] = materialize(df, prefix)
        return materialized[prefix]

    monkeypatch.setattr(naming, "materialize", materialize_spy)
    check(
        make_documents(spark, [*map(str, range(3000))] * 4 + ["rare", "rare"]),
        common_above=3,
    )
    assert materialized["sorted-blocks"].count() == 3000 + 2


def test_handles_empty_input(spark, check):
    check(make_documents(spark, []))
    assert drop_exact_duplicates(make_documents(spark, [])).collect() == []


def test_keeps_one_row_per_group_with_all_columns(spark):
    edge_case_df = make_edge_case_documents(spark).filter(
        F.col("text").isNull() | (F.length("text") < 99)
    )
    deduplicated_df = drop_exact_duplicates(
        edge_case_df.withColumn("tags", F.create_map(F.lit("k"), F.lit(1)))
    )
    assert deduplicated_df.columns == [*edge_case_df.columns, "tags"]
    assert column(deduplicated_df, "doc_id") == [2, 3, 3, 4, 6, 7, 8, 9, None]


def test_select_one_row_per_key_shuffles_each_side_once(spark):
    df = make_documents(spark, ["a", "a", "b"], [1, 1, 2]).coalesce(2)
    key = document_key("doc_id", "text")
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        selected_df = select_one_row_per_key(
            df, key, materialize(df.filter("doc_id = 2").select(key), "wanted")
        )
        assert get_executed_plan(selected_df).count("Exchange") == 2
    assert collect_sorted(selected_df) == [(2, "b")]


def test_supports_whitespace_sensitive_matching(spark):
    df = make_documents(spark, ["a b", "ab", "a b"])
    assert collect_sorted(
        find_exact_duplicates(df, ignored=""), "doc_id", "keep_id"
    ) == [(0, 0), (1, 1), (2, 0)]
