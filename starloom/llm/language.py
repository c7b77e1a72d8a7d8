"""Language identification using kernel ridge regression with a string kernel.

The kernel is the blended-spectrum presence kernel: the number of distinct character n-grams, up to
a maximum length, shared by two lowercased texts, normalized so that self-similarity is 1. The
Nystroem approximation replaces the full kernel matrix with each text's similarity to a small set of
landmark texts. Tasks then only accumulate small normal equations, which are solved to fit a
one-vs-rest regression for each language.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.key_index import GOLDEN_MULTIPLIER
from starloom.llm.texts import (
    to_code_points,
    map_texts,
    iter_batch_slices,
    sanitize_text,
)
from starloom.session import register_pickle_by_value
from starloom.workspace import temporary_table

register_pickle_by_value(__name__)

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# Inverse softmax temperature. Regression outputs are near 1 for the correct language and near 0 for
# the others. At this scale, the top score is near 1 for an unambiguous text, and near
# 1 / (number of languages) for a text that matches none.
_SHARPNESS = 10

# Texts per presence matrix; a text's row index replaces the lowest bits of its n-gram hashes.
_BLOCK_SIZE = 64
_ROW_MASK = np.uint64(_BLOCK_SIZE - 1)
_WINDOW = 1 << 19

# Texts above this character count are chosen last as landmarks, because landmarks are sent to every task.
_LONG_LANDMARK = 20_000


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted language identification model.

    ``weights`` has one row per landmark n-gram and one column per language. It is the landmarks'
    presence matrix times their regression coefficients, so a single matrix product scores a block
    of texts against all landmarks.
    """

    languages: tuple[str, ...]
    longest_ngram: int
    ngrams: np.ndarray
    weights: np.ndarray

    def outputs(self, texts: Sequence[str]) -> np.ndarray:
        presence, vocab_indices, norms = _build_presence_matrix(
            texts, self.ngrams, self.longest_ngram
        )
        return presence @ self.weights[vocab_indices] / norms


def fit_language_model(
    labelled: DataFrame,
    text: str = "text",
    label: str = "lang",
    *,
    texts_per_language: int = 2000,
    landmarks: int = 256,
    longest_ngram: int = 4,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on up to ``texts_per_language`` distinct, untruncated texts per label, sampled by hash.

    Rows with a null label or no letters are ignored; if no rows remain, the model has no languages.
    Landmarks are selected round-robin across languages, and ``landmarks`` should be large enough
    to give each language dozens.
    """
    rows = labelled.filter(F.isnotnull(label) & F.col(text).rlike(r"\p{L}"))
    rows = rows.select(
        F.col(label).cast("string").alias("label"), sanitize_text(text).alias("text")
    )
    rows = rows.withColumn("draw", F.xxhash64("text"))
    thresholds = _compute_sampling_thresholds(rows, texts_per_language)
    if len(thresholds) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {label} holds more than {MAX_LANGUAGES} languages"
        )
    if not thresholds:
        return LanguageModel(
            (), longest_ngram, np.empty(0, np.uint64), np.empty((0, 0))
        )

    languages = tuple(sorted(thresholds))
    threshold = F.map_from_arrays(
        F.lit(list(thresholds)), F.lit(list(thresholds.values()))
    )[F.col("label")]
    row_number = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    candidates = (
        rows.filter(F.col("draw") <= threshold)
        .distinct()
        .withColumn("turn", row_number)
    )
    with temporary_table(
        candidates.filter(F.col("turn") <= texts_per_language), "language-sample"
    ) as sample:
        landmark_rows = sample.orderBy(
            F.length("text") > _LONG_LANDMARK, "turn", "label"
        ).take(landmarks)
        basis = _Landmarks([row.text for row in landmark_rows], longest_ngram)
        partial_sums = sample.repartition("turn").mapInArrow(
            partial(_normal_equations, basis, languages), "cell int, amount double"
        )
        totals = (
            partial_sums.groupBy("cell")
            .sum("amount")
            .toArrow()
            .sort_by("cell")[1]
            .to_numpy()
        )

    gram, moments = np.hsplit(
        totals.reshape(len(landmark_rows), -1), [len(landmark_rows)]
    )
    whitening = basis.inverse_root()
    regularized_gram = whitening.T @ gram @ whitening + ridge * np.eye(
        whitening.shape[1]
    )
    coefficients = whitening @ np.linalg.solve(regularized_gram, whitening.T @ moments)
    return LanguageModel(
        languages, longest_ngram, basis.ngrams, basis.spread(coefficients)
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and its confidence, from 0 to 1, as ``score``.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties go to the language that sorts first.
    """
    prediction = _prediction_column(model, text)
    return documents.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def filter_by_language_score(
    documents: DataFrame,
    model: LanguageModel,
    text: str = "text",
    min_score: float = 0.5,
) -> DataFrame:
    """Keep documents that score at least ``min_score`` for one of the model's languages.

    Rows are returned unchanged. If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return documents.filter(F.col(text).rlike(r"\p{L}"))
    prediction = _prediction_column(model, text)
    return documents.filter(
        (prediction["language"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _compute_sampling_thresholds(rows: DataFrame, sample_size: int) -> dict[str, int]:
    """Return a hash threshold per language that oversamples slightly and always selects at least one text."""
    target_size = sample_size + sample_size // 8 + 32
    stats = (
        rows.groupBy("label")
        .agg(F.count_distinct("draw"), F.min("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    return {
        label: max(min_hash, (2**64 - 1) * min(target_size, count) // count - 2**63)
        for label, count, min_hash in stats
    }


class _Landmarks:
    """The landmark texts' n-gram vocabulary and bit-packed presence matrix (n-grams by landmarks)."""

    def __init__(self, texts: list[str], longest_ngram: int) -> None:
        ngrams_per_text = [_ngram_keys([text], longest_ngram) for text in texts]
        self.longest_ngram = longest_ngram
        self.ngrams = _sorted_distinct(np.concatenate(ngrams_per_text))
        self.norms = np.sqrt([len(ngrams) for ngrams in ngrams_per_text])
        self.bits = np.zeros((len(self.ngrams), (len(texts) + 7) // 8), np.uint8)
        for index, ngrams in enumerate(ngrams_per_text):
            self.bits[np.searchsorted(self.ngrams, ngrams), index // 8] |= (
                0x80 >> index % 8
            )
        self.own_kernel = np.vstack(
            [self.kernel(block) for block in batched(texts, _BLOCK_SIZE)]
        )

    def kernel(self, texts: Sequence[str]) -> np.ndarray:
        presence, vocab_indices, norms = _build_presence_matrix(
            texts, self.ngrams, self.longest_ngram, np.float32
        )
        return presence @ self._unpacked(vocab_indices) / norms / self.norms

    def inverse_root(self) -> np.ndarray:
        """Return the Nystroem map, dropping the near-zero eigenvalues caused by redundant landmarks."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.own_kernel)
        above_cutoff = eigenvalues > 1e-9 * eigenvalues[-1]
        return eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])

    def spread(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert landmark coefficients to the equivalent n-gram weights."""
        scaled = coefficients / self.norms[:, None]
        chunks = np.array_split(
            np.arange(len(self.ngrams)), len(self.ngrams) // 4096 + 1
        )
        return np.vstack([self._unpacked(chunk) @ scaled for chunk in chunks])

    def _unpacked(self, rows: np.ndarray) -> np.ndarray:
        return np.unpackbits(self.bits[rows], axis=1, count=len(self.norms)).astype(
            np.float32
        )


def _normal_equations(
    basis: _Landmarks, languages: tuple[str, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial sum of ``K'[K Y]``, for kernel matrix ``K`` and one-vs-rest targets ``Y``."""
    total = None
    for batch in batches:
        for block in iter_batch_slices(
            pc.binary_length(batch["text"]).to_numpy(), _BLOCK_SIZE
        ):
            kernel = basis.kernel(batch["text"][block].to_pylist())
            targets = np.equal.outer(
                batch["label"][block].to_numpy(False), np.array(languages, object)
            )
            block_sum = kernel.T @ np.hstack([kernel, targets])
            total = block_sum if total is None else total + block_sum
    if total is not None:
        yield pa.record_batch(
            {"cell": np.arange(total.size, dtype=np.int32), "amount": total.ravel()}
        )


def _prediction_column(model: LanguageModel, text: str) -> Column:
    return map_texts(
        text,
        partial(_predict, model),
        "struct<language: string, score: double>",
        _BLOCK_SIZE,
    )


def _predict(model: LanguageModel, texts: list[str]) -> pa.Array:
    languages = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if model.languages:
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        outputs = model.outputs(texts)[has_letter].round(9)
        languages[has_letter] = np.array(model.languages, object)[outputs.argmax(1)]
        scores[has_letter] = 1 / np.exp(
            _SHARPNESS * (outputs - outputs.max(1, keepdims=True))
        ).sum(1)
    return pa.StructArray.from_arrays(
        [pa.array(languages), pa.array(scores.round(6))], ["language", "score"]
    )


def _build_presence_matrix(
    texts: Sequence[str],
    vocabulary: np.ndarray,
    longest_ngram: int,
    dtype: type = np.float64,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's binary text-by-n-gram matrix, each column's vocabulary index, and each text's norm.

    Norms include out-of-vocabulary n-grams.
    """
    keys = _ngram_keys(texts, longest_ngram)
    rows = (keys & _ROW_MASK).astype(np.intp)
    ngrams = keys & ~_ROW_MASK
    is_first = _differs_from_previous(ngrams)
    distinct_ngrams = ngrams[is_first]
    vocab_indices = np.searchsorted(vocabulary, distinct_ngrams).clip(
        max=len(vocabulary) - 1
    )
    in_vocab = vocabulary[vocab_indices] == distinct_ngrams
    # Out-of-vocabulary n-grams map to a placeholder first column, which is dropped from the result.
    columns = (np.cumsum(in_vocab) * in_vocab)[np.cumsum(is_first) - 1]
    matrix = np.zeros((in_vocab.sum() + 1, len(texts)), dtype)
    matrix[columns, rows] = 1
    return (
        matrix[1:].T,
        vocab_indices[in_vocab],
        np.sqrt(np.bincount(rows, minlength=len(texts)))[:, None],
    )


def _ngram_keys(texts: Sequence[str], longest_ngram: int) -> np.ndarray:
    """Return sorted keys for a block's distinct (n-gram, text) pairs, computed in overlapping windows."""
    characters = to_code_points([f" {text.lower()} " for text in texts])
    text_indices = np.repeat(np.arange(len(texts), dtype=np.uint8), characters.lengths)
    keys = np.empty(0, np.uint64)
    for start in range(0, len(text_indices), _WINDOW):
        window = slice(start, start + _WINDOW + longest_ngram - 1)
        code_points = characters.values[window] + np.uint64(1)
        rows = text_indices[window]
        hashes = np.zeros(len(code_points) + 1, np.uint64)
        key_arrays = [keys]
        for offset in range(longest_ngram):
            hashes = (hashes[:-1] + code_points[offset:]) * GOLDEN_MULTIPLIER
            within_text = rows[: len(hashes)] == rows[offset:]
            key_arrays.append(
                _sorted_distinct((hashes & ~_ROW_MASK | rows[offset:])[within_text])
            )
        keys = _sorted_distinct(np.concatenate(key_arrays))
    return keys


def _sorted_distinct(keys: np.ndarray) -> np.ndarray:
    keys.sort()
    return keys[_differs_from_previous(keys)]


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs
