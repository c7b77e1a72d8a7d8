"""Tests for the corpus pipeline, using the sample data plus synthetic documents that exercise each stage."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starloom import filesystem
from starloom.llm.queries import BYTE_TOKENIZER, SHARDS, read_documents
from starloom.llm.vocabularies import get_tokenizer_path
from starloom.session import create_small_dataframe
from tests.llm.support import make_edge_case_documents
from tests.support import column, collect_sorted

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def training_set(spark, sample_folder, tmp_path_factory):
    base_text = " ".join(
        column(
            read_documents(spark, sample_folder).filter("lang = 'en' AND doc_id < 50"),
            "text",
        )
    )
    synthetic_texts = {
        -1: base_text,
        -2: base_text.replace(" ", "", 1),
        5000: f"{base_text} The end.",
        -3: None,
        -4: "12 34 !!",
        -5: "Совсем другой язык",
        -6: "It is the one that was at ann@example.test in the end.",
    }
    synthetic_df = create_small_dataframe(
        spark,
        [(doc_id, text, None, None, None) for doc_id, text in synthetic_texts.items()],
        SCHEMA,
    )
    folder = tmp_path_factory.mktemp("training-set")
    read_documents(spark, sample_folder).union(synthetic_df).union(
        synthetic_df
    ).write.parquet(str(folder / "documents.parquet"))
    corpus_pipeline.write_training_set(spark, str(folder), str(folder))
    return folder


@pytest.fixture(scope="module")
def after_stage(spark, training_set):
    return {
        name: spark.read.parquet(str(training_set / name))
        for name, _ in corpus_pipeline.STAGES
    }


def added_ids(docs) -> list[int]:
    return column(docs.filter("doc_id NOT BETWEEN 0 AND 999"), "doc_id")


def test_all_stages_except_last_preserve_document_schema(
    spark, sample_folder, after_stage
):
    for docs in list(after_stage.values())[:-1]:
        assert docs.dtypes == read_documents(spark, sample_folder).dtypes


def test_each_filter_stage_drops_expected_documents(after_stage):
    assert added_ids(after_stage["language_id"]) == [-6, -6, -2, -2, -1, -1, 5000, 5000]
    assert added_ids(after_stage["exact_dedup"]) == [-6, -1, 5000]
    assert added_ids(after_stage["simhash_near_dedup"]) == [-6, -1]
    assert after_stage["language_id"].filter("doc_id BETWEEN 0 AND 999").count() >= 998


def test_redaction_preserves_rows_and_changes_few_texts(after_stage):
    before, after = (
        dict(collect_sorted(after_stage[name], "doc_id", "text"))
        for name in list(after_stage)[2:4]
    )
    assert after.keys() == before.keys()
    assert after[-6] == "It is the one that was at [EMAIL] in the end."
    assert sum(after[doc_id] != before[doc_id] for doc_id in after) < len(after) / 8
    assert (
        after_stage["pii_redaction"].filter("NOT n_chars <=> length(text)").count() == 0
    )


def test_packs_all_remaining_documents(after_stage):
    packed_df = after_stage["best_fit_packing"].filter(
        "token_start = 0 AND sequence_id IS NOT NULL"
    )
    assert column(packed_df, "doc_id") == column(after_stage["pii_redaction"], "doc_id")


def test_sequence_tokens_match_redacted_texts(spark, training_set, after_stage):
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    encodings = reference_tokenizer.encode_batch(
        column(after_stage["pii_redaction"], "text"), add_special_tokens=False
    )
    sequences = spark.read.parquet(str(training_set / "sequences")).collect()
    token_counts = Counter(
        token for row in sequences for token in row.token_ids[: sum(row.piece_lengths)]
    )
    assert token_counts == Counter(
        token for encoding in encodings for token in encoding.ids
    )
    assert {row.shard for row in sequences} == set(range(SHARDS))


def test_rerun_skips_completed_stages(spark, training_set, after_stage, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, lambda *_: pytest.fail()) for name in after_stage],
    )
    row_counts = corpus_pipeline.write_training_set(
        spark, str(training_set), str(training_set)
    )
    assert row_counts == {name: df.count() for name, df in after_stage.items()}


def test_incomplete_stage_output_raises_and_is_not_deleted(
    spark, sample_folder, tmp_path
):
    (tmp_path / "language_id" / "_temporary").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="language_id is unfinished"):
        corpus_pipeline.write_training_set(spark, sample_folder, str(tmp_path))
    assert (tmp_path / "language_id" / "_temporary").exists()


def test_stages_handle_edge_cases_and_preserve_extra_columns(spark, sample_folder):
    edge_case_df = make_edge_case_documents(spark).filter(
        "NOT length(text) > 999 OR text IS NULL"
    )
    docs = create_small_dataframe(spark, [], SCHEMA).unionByName(
        edge_case_df, allowMissingColumns=True
    )
    results = [stage(spark, docs, sample_folder) for _, stage in corpus_pipeline.STAGES]
    assert [result.dtypes for result in results[:-1]] == [docs.dtypes] * 4
    assert [len(result.collect()) for result in results] == [8, 9, 9, 14, 14]


def test_deletes_intermediate_output_after_next_stage_and_keeps_input(
    spark, sample_folder, monkeypatch
):
    input_files, existing_inputs_by_stage = [], []

    def passthrough_stage(spark, docs, folder):
        input_files.append(docs.inputFiles()[0])
        existing_inputs_by_stage.append(
            [
                index
                for index, file in enumerate(input_files)
                if filesystem.exists(spark, file)
            ]
        )
        return docs

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, passthrough_stage) for name, _ in corpus_pipeline.STAGES],
    )
    result = corpus_pipeline.run(spark, sample_folder)
    assert existing_inputs_by_stage == [[0], [0, 1], [0, 2], [0, 3], [0, 4]]
    assert [
        file for file in input_files if filesystem.exists(spark, file)
    ] == input_files[:1]
    assert column(result, "doc_id") == column(
        read_documents(spark, sample_folder), "doc_id"
    )


def test_empty_input_returns_empty_packing_plan(spark, tmp_path):
    create_small_dataframe(spark, [], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packing_plan = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in packing_plan.columns and packing_plan.collect() == []
