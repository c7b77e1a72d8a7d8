"""Edge-case documents and helpers for the corpus tests. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import create_small_dataframe

LONG_TEXT = " ".join(f"word{i * 7919 % 10007} é" for i in range(200_000))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "a",
    "Twice the same.",
    "Twice the same.",
    "\x00 \x1c\x85\xa0 \N{ZERO WIDTH NO-BREAK SPACE}\N{REPLACEMENT CHARACTER}",
    "İstanbul ΣΑΣ straße 中文 😀👍🏽",
    "I'll say <|endoftext|> and <s> and ▁ too",
    "12345 67890",
    LONG_TEXT,
]

# Column names that the operators use internally or in their output, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id",
        "key",
        "row",
        "size",
        "name",
        "hash",
        "position",
        "label",
        "turn",
        "draw",
        "cell",
        "copies",
    ),
    *(
        "fingerprint",
        "score",
        "spans",
        "shard",
        "slot",
        "token_start",
        "token_ids",
        "kept",
        "first",
        "a.b",
    ),
)


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    rows = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return create_small_dataframe(spark, rows, "doc_id long, text string")


def make_edge_case_rows() -> list[tuple]:
    """Return the edge-case texts as rows, plus a duplicate row, a duplicate ID and null IDs."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "a"),
        (3, "Another text under id three."),
        (None, "No id."),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    ids, texts = zip(*make_edge_case_rows(), strict=True)
    return with_conflicting_columns(make_documents(spark, texts, ids))


def read_sample_texts(folder: str) -> dict[int, str]:
    table = pq.read_table(Path(folder, "documents.parquet"))
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def random_texts(
    fragments: Sequence[str], num_texts: int, fragment_limit: int = 25
) -> list[str]:
    rng = random.Random(num_texts)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))
        for _ in range(num_texts)
    ]


def make_tokenizer_edge_cases(num_texts: int) -> list[str]:
    """Generate short texts that mix pre-tokenizer special cases with a wide range of Unicode characters."""
    whitespace = [" ", " ", "  ", "\n", "\r\n", "\t", "\x1c", "\x85", "\xa0", "▁"]
    fragments = [
        "'",
        "s",
        "t",
        "re",
        "ll",
        "a",
        "aa",
        "é",
        "1",
        "²",
        "!",
        "=",
        "the",
        "<|endoftext|>",
        "<s>",
        "\x00",
    ]
    rare_chars = [
        chr(code_point)
        for code_point in range(0x80, 0x32000, 37)
        if not 0xD800 <= code_point < 0xE000
    ]
    long_runs = [
        "a" * 3000,
        " " * 3000 + "x",
        "ab" * 999,
        "=" * 777,
        "\n" * 600,
        "".join(rare_chars),
    ]
    return [
        *random_texts((whitespace + fragments) * 1000 + rare_chars, num_texts),
        *long_runs,
    ]


def make_clustered_fingerprints(clusters: int, size: int, flips: int = 4) -> list[int]:
    """Generate distinct signed fingerprints by flipping up to ``flips`` random bits of an earlier cluster member."""
    rng, fingerprints = random.Random(clusters), set()
    for _ in range(clusters):
        members = [rng.getrandbits(64)]
        while len(members) < size:
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, flips))
            )
            members.append(rng.choice(members) ^ flip_mask)
        fingerprints.update(members)
    return [value - (1 << 63) for value in fingerprints]


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % (1 << 64)).bit_count()
