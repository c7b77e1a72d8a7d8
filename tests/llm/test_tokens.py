"""Tests for encoding, decoding and token counting against the reference tokenizer libraries."""

import hashlib
import random
from itertools import product

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starloom.llm import bpe, queries
from starloom.llm.key_index import KeyIndex
from starloom.llm.texts import RaggedArray, sizes_to_offsets
from starloom.llm.token_counts import MergeTable, count_tokens
from starloom.llm.vocabularies import Merge, read_byte_vocabulary, get_tokenizer_path
from starloom.session import create_small_dataframe
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    read_sample_texts,
    make_tokenizer_edge_cases,
)
from tests.support import get_executed_plan, collect_sorted

BYTE_FILE = get_tokenizer_path(queries.BYTE_TOKENIZER)
PIECE_FILE = get_tokenizer_path(queries.PIECE_TOKENIZER)
BYTE_LIBRARY = Tokenizer.from_file(BYTE_FILE)
PIECE_LIBRARY = SentencePieceProcessor(model_file=PIECE_FILE)


def byte_ids(text: str | None) -> list[int]:
    return BYTE_LIBRARY.encode(text or "", add_special_tokens=False).ids


def piece_ids(text: str | None) -> list[int]:
    return PIECE_LIBRARY.encode(text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def random_merges(
    seed: int, alphabet_size: int = 2, num_merges: int = 14
) -> list[Merge]:
    """Generate random BPE merges over a small alphabet, including many self-merges and some unreachable rules."""
    rng, pairs = random.Random(seed), []
    while len(pairs) < num_merges:
        pair = tuple(
            min(rng.choices(range(alphabet_size + len(pairs)), k=2)) for _ in "lr"
        )
        pairs += [pair] * (pair not in pairs)
    return [Merge(*pair, alphabet_size + rank, rank) for rank, pair in enumerate(pairs)]


def apply_merges_sequentially(word: tuple[int, ...], merges: list[Merge]) -> list[int]:
    symbols = list(word)
    rules = {merge[:2]: merge for merge in merges}
    while candidates := [
        (rules[pair].rank, pos)
        for pos, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in rules
    ]:
        _, pos = min(candidates)
        symbols[pos : pos + 2] = [rules[symbols[pos], symbols[pos + 1]].merged]
    return symbols


ALL_SHORT_WORDS = [
    word for length in range(1, 10) for word in product((0, 1), repeat=length)
]
SHORT_WORDS_RAGGED = RaggedArray(
    np.concatenate(ALL_SHORT_WORDS),
    sizes_to_offsets([len(word) for word in ALL_SHORT_WORDS]),
)


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_sequential_merges_for_batch(seed):
    merges = random_merges(seed)
    paths = bpe.TokenAutomaton(2 + len(merges), [0, 1], merges).paths(
        SHORT_WORDS_RAGGED
    )
    actual = [path.tolist() for path in np.split(paths.values, paths.bounds[1:-1])]
    assert actual == [
        apply_merges_sequentially(word, merges) for word in ALL_SHORT_WORDS
    ]


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_sequential_merges_for_single_word(seed):
    merges = random_merges(seed)
    rng = random.Random(seed)
    automaton = bpe.TokenAutomaton(2 + len(merges), [0, 1], merges)
    for word in (tuple(rng.choices((0, 1), k=length)) for length in range(60)):
        path = automaton.paths(
            RaggedArray(np.array(word, np.int32), sizes_to_offsets([len(word)]))
        )
        assert path.values.tolist() == apply_merges_sequentially(word, merges)


@pytest.mark.parametrize("letters", ["a", "-", " ", "acgt", "0123456789", "中文字词"])
def test_long_word_encoding_avoids_per_byte_array_operations(monkeypatch, letters):
    calls = []
    original_has_arc = bpe.TokenAutomaton.has_arc
    monkeypatch.setattr(
        bpe.TokenAutomaton,
        "has_arc",
        lambda *args: calls.append(1) or original_has_arc(*args),
    )
    texts = [
        " ".join(map(str, range(5000))),
        "".join(random.Random(1).choices(letters, k=20_001)),
        "The end.",
    ]
    paths = bpe._encode_batch(
        read_byte_vocabulary(BYTE_FILE)[0], bpe._compile_automaton(BYTE_FILE), texts
    )
    assert paths.to_pylist() == [byte_ids(text) for text in texts]
    assert len(calls) < 100


@pytest.mark.parametrize("seed", range(10))
def test_vectorized_and_per_word_merging_agree_with_tied_and_unordered_ranks(seed):
    rng = random.Random(seed)
    merges = [merge._replace(rank=rng.randrange(5)) for merge in random_merges(seed)]
    expected = [
        len(apply_merges_sequentially(word, merges)) for word in ALL_SHORT_WORDS
    ]
    for long_word_threshold in (0, 5, 99):
        assert (
            MergeTable(merges, 2 + len(merges))
            .surviving_symbols(SHORT_WORDS_RAGGED, long_word_threshold)
            .tolist()
            == expected
        )


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_key_index_finds_only_indexed_keys(size):
    keys = np.random.default_rng(size).permutation(10_000) ** 3
    assert KeyIndex(keys[:size]).find(keys).tolist() == [
        min(pos, size) for pos in range(len(keys))
    ]


def encode_then_decode(rows, tokenizer):
    return bpe.decode(bpe.encode(rows, tokenizer), tokenizer, output="decoded")


@pytest.mark.parametrize("there_and_back", [encode_then_decode, bpe.round_trip])
def test_edge_cases_encode_once_match_reference_and_round_trip(spark, there_and_back):
    result = there_and_back(make_edge_case_documents(spark), BYTE_FILE)
    assert get_executed_plan(result).count("in_portions") == 1
    rows = result.collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        assert (row.token_ids, row.decoded, row["a.b"]) == (
            byte_ids(row.text),
            row.text or "",
            "extra",
        )


def test_pre_tokenization_matches_reference(spark):
    for row in bpe.encode(
        make_documents(spark, make_tokenizer_edge_cases(5000)), BYTE_FILE
    ).collect():
        assert row.token_ids == byte_ids(row.text)


def test_decoding_arbitrary_ids_matches_reference(spark):
    rng = random.Random(1)
    sequences = [
        rng.choices([*range(400), 50256, 99_999], k=length) for length in range(200)
    ]
    tokens_df = create_small_dataframe(
        spark,
        [[ids] for ids in [*sequences, None, [None, -1, 64]]],
        "token_ids array<int>",
    )
    expected = [
        BYTE_LIBRARY.decode(ids, skip_special_tokens=False) for ids in sequences
    ]
    assert [row.text for row in bpe.decode(tokens_df, BYTE_FILE).collect()] == [
        *expected,
        "",
        "a",
    ]


@pytest.mark.parametrize(
    ("tokenizer", "ids"),
    [(BYTE_FILE, byte_ids), (PIECE_FILE, piece_ids)],
    ids=["json", "model"],
)
def test_token_counts_match_reference(spark, tokenizer, ids):
    docs = make_edge_case_documents(spark).unionByName(
        make_documents(spark, make_tokenizer_edge_cases(5000)), allowMissingColumns=True
    )
    rows = count_tokens(docs, tokenizer, output="size").collect()
    assert len(rows) == docs.count()
    assert [row.size for row in rows] == [len(ids(row.text)) for row in rows]


def test_invalid_utf8_encodes_as_replacement_character(spark):
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert bpe.encode(invalid_utf8_df, BYTE_FILE).select("token_ids").first()[
        0
    ] == byte_ids("a\N{REPLACEMENT CHARACTER}b")


def test_empty_input_returns_empty_output(spark):
    empty_df = count_tokens(make_documents(spark, []), PIECE_FILE)
    assert bpe.decode(bpe.encode(empty_df, BYTE_FILE), BYTE_FILE).collect() == []
    assert bpe.round_trip(empty_df, BYTE_FILE).collect() == []


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.encode(make_documents(spark, []), get_tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="earlier merges"):
        bpe.TokenAutomaton(3, [0], [Merge(2, 0, 1, 0), Merge(0, 0, 2, 1)])


def test_round_trip_query_encodes_each_text_once(spark, sample_folder):
    result = queries.token_round_trip(spark, sample_folder)
    assert get_executed_plan(result).count("in_portions") == 1
    encoded = (
        (doc_id, byte_ids(text), text)
        for doc_id, text in read_sample_texts(sample_folder).items()
    )
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in encoded
    ]
    assert collect_sorted(result) == sorted(expected)


def test_document_token_counts_query(spark, sample_folder):
    counts = (
        (doc_id, len(text.encode()), len(piece_ids(text)))
        for doc_id, text in read_sample_texts(sample_folder).items()
    )
    expected = sorted((*row, row[-1] > 4096) for row in counts)
    assert (
        collect_sorted(queries.document_token_counts(spark, sample_folder)) == expected
    )
