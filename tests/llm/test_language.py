"""Test language identification against a reference kernel ridge regression and held-out labels."""

from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import language, queries
from starloom.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from starloom.session import create_small_dataframe
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    random_texts,
    with_conflicting_columns,
)
from tests.support import column, collect_sorted

# Two synthetic languages.
SYLLABLES = {
    "ka": ["ka", "ki", "to", "Ra ", "n "],
    "ol": ["ol", "ül", "to", "Be ", "s "],
}
LABELLED_TEXTS = sorted(
    {
        (text, lang)
        for lang, syllables in SYLLABLES.items()
        for text in random_texts(syllables, 15)
        if text
    }
)


@pytest.fixture(scope="module")
def labelled(spark):
    return create_small_dataframe(spark, LABELLED_TEXTS, "text string, lang string")


@pytest.fixture(scope="module")
def sample_model(spark, sample_folder):
    return fit_language_model(queries.read_documents(spark, sample_folder))


def presence_kernel(left: str, right: str) -> float:
    def get_ngrams(text: str) -> set[str]:
        text = f" {text.lower()} "
        return {
            text[start : start + length]
            for length in range(1, 5)
            for start in range(len(text) - length + 1)
        }

    return len(get_ngrams(left) & get_ngrams(right)) / np.sqrt(
        len(get_ngrams(left)) * len(get_ngrams(right))
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(labelled):
    model = fit_language_model(
        with_conflicting_columns(labelled.union(labelled)), ridge=0.5
    )
    train_texts = [text for text, _ in LABELLED_TEXTS]
    test_texts = ["kato ülki", "OLBE", "中文 ka"]
    kernel = np.array(
        [
            [presence_kernel(left, right) for right in train_texts]
            for left in train_texts + test_texts
        ]
    )
    targets = np.array(
        [[label == lang for lang in model.languages] for _, label in LABELLED_TEXTS]
    )
    coefficients = np.linalg.solve(
        kernel[: len(train_texts)] + 0.5 * np.eye(len(train_texts)), targets
    )
    assert model.outputs(train_texts + test_texts) == pytest.approx(
        kernel @ coefficients, abs=1e-6
    )


def test_preserves_ngrams_across_window_boundaries(sample_model, monkeypatch):
    texts = [text for text, _ in LABELLED_TEXTS]
    expected = sample_model.outputs(texts)
    monkeypatch.setattr(language, "_WINDOW", 7)
    assert np.array_equal(sample_model.outputs(texts), expected)


def test_training_sample_is_bounded_and_independent_of_partitioning(labelled):
    model, repartitioned_model = (
        fit_language_model(df, texts_per_language=1)
        for df in (labelled, labelled.repartition(5))
    )
    assert len(model.ngrams) <= 2 * 4 * (
        2 + max(len(text) for text, _ in LABELLED_TEXTS)
    )
    assert model.weights == pytest.approx(repartitioned_model.weights)


def test_classifies_held_out_documents_accurately(spark, sample_folder):
    predictions_df = queries.predicted_languages(spark, sample_folder)
    rows = predictions_df.join(
        queries.read_documents(spark, sample_folder), "doc_id"
    ).collect()
    assert len(rows) == 1000 and all(0 <= row.score <= 1 for row in rows)
    assert 0.2 < fmean(row.held_out for row in rows) < 0.3
    assert fmean(row.lang_pred == row.lang for row in rows if row.held_out) > 0.99


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    df = make_documents(spark, [f"text {i}" for i in range(40)])
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    df = df.withColumn("lang", F.when(is_held_out, "hidden").otherwise("shown"))
    df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = collect_sorted(
        queries.predicted_languages(spark, str(tmp_path)), "held_out", "lang_pred"
    )
    assert set(predictions) == {(False, "shown"), (True, "shown")}


def test_fits_on_edge_cases_and_marks_only_texts_without_letters_undetermined(spark):
    edge_case_df = make_edge_case_documents(spark).withColumn(
        "lang", F.nullif(F.col("doc_id") % 3, F.lit(0))
    )
    rows = identify_languages(edge_case_df, fit_language_model(edge_case_df)).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ("1", "2") and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_breaks_ties_by_language_order(spark):
    tied_df = create_small_dataframe(
        spark, [("same", "b"), ("same", "a")], "text string, lang string"
    )
    assert (
        collect_sorted(
            identify_languages(tied_df, fit_language_model(tied_df)),
            "lang_pred",
            "score",
        )
        == [("a", 0.5)] * 2
    )


def test_filter_drops_unseen_scripts_and_texts_without_letters(spark, sample_model):
    texts = [
        "It is the end of that.",
        "Der und die ist nicht.",
        "Совсем другой язык",
        "12 34",
        None,
    ]
    assert column(
        filter_by_language_score(make_documents(spark, texts), sample_model), "doc_id"
    ) == [0, 1]


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(
    spark, labelled
):
    model = fit_language_model(labelled.limit(0))
    df = make_documents(spark, ["word", "1"])
    assert (
        collect_sorted(identify_languages(df, model), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert column(filter_by_language_score(df, model), "text") == ["word"]
    assert identify_languages(df.limit(0), model).collect() == []
