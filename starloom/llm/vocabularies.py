"""Load BPE vocabularies and pre-tokenize texts into words. Merges never cross word boundaries.

The ``tokenizers`` and ``sentencepiece`` packages are only used to build lookup tables, once per
application. Neither is required on executors.
"""

import json
import os
import re
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, pre_tokenizers

from starloom.llm.texts import RaggedArray, to_code_points, sizes_to_offsets
from starloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
_CLASS_PATTERNS = {_LETTER: r"\p{L}+", _NUMBER: r"\p{N}+", _BLANK: r"\s+"}

# Contraction suffixes that byte-level BPE keeps attached to the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Bytes that a byte-level vocabulary maps to the same code point; the rest map sequentially from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# The symbol SentencePiece uses to represent a space.
_SPACE_MARK = "▁"


class Merge(NamedTuple):
    left: int
    right: int
    merged: int
    rank: int


class Words(NamedTuple):
    """Dictionary-encoded texts: the distinct words in UTF-32, and the word indices for each text."""

    distinct: pa.LargeBinaryArray
    of_texts: RaggedArray

    def characters(self) -> RaggedArray:
        _, byte_offsets, data = self.distinct.buffers()
        offsets = np.frombuffer(byte_offsets, np.int64, len(self.distinct) + 1) // 4
        return RaggedArray(np.frombuffer(data, "<u4", offsets[-1]), offsets)


@dataclass(frozen=True, eq=False)
class ByteVocabulary:
    """Byte-level BPE vocabulary. ``tokens`` maps each id to its bytes; ``added`` tokens are never split."""

    tokens: list[bytes]
    byte_ids: np.ndarray
    added: dict[str, int]
    classes: np.ndarray

    def __len__(self) -> int:
        return len(self.tokens)

    def split(self, texts: Sequence[str]) -> Words:
        """Split texts into runs of letters, digits, symbols or whitespace, each with an optional leading space."""
        characters = to_code_points(texts)
        added_spans = self._added_spans(texts, characters.bounds)
        code_points = np.pad(characters.values, (0, 3))
        is_boundary = np.zeros(len(code_points), bool)
        is_boundary[characters.bounds] = is_boundary[added_spans] = True

        char_classes = self.classes[code_points]
        is_word_start = is_boundary.copy()
        is_word_start[1:] |= char_classes[1:] != char_classes[:-1]
        is_last_whitespace = (
            (char_classes[:-1] == _BLANK)
            & (char_classes[1:] != _BLANK)
            & ~is_boundary[1:]
        )
        is_word_start[:-1] |= is_last_whitespace
        is_word_start[1:] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            positions = apostrophes
            for step, letter in enumerate(suffix, 1):
                positions = positions[
                    (code_points[positions + step] == ord(letter))
                    & ~is_boundary[positions + step]
                ]
            is_word_start[positions + 1], is_word_start[positions + 1 + len(suffix)] = (
                False,
                True,
            )

        for start, end in added_spans:
            is_word_start[start + 1 : end] = False
        return _split_words(characters, is_word_start[: len(characters.values)])

    def symbols(self, words: Words) -> RaggedArray:
        """Return the pre-merge token ids of each distinct word: one per byte, or one for an added token."""
        code_points, offsets = words.characters()
        ids = self.byte_ids[
            np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
        ]
        offsets = sizes_to_offsets(_utf8_sizes(code_points))[offsets]
        keep_mask = np.ones(len(ids), bool)
        for token, token_id in self.added.items():
            if (
                word_index := words.distinct.index(token.encode("utf-32-le")).as_py()
            ) >= 0:
                (
                    ids[offsets[word_index]],
                    keep_mask[offsets[word_index] + 1 : offsets[word_index + 1]],
                ) = (token_id, False)
        return RaggedArray(ids[keep_mask], sizes_to_offsets(keep_mask)[offsets])

    def _added_spans(self, texts: Sequence[str], offsets: np.ndarray) -> np.ndarray:
        pattern = re.compile(
            "|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))
            or "(?!)"
        )
        spans = [
            (offset + match.start(), offset + match.end())
            for text, offset in zip(texts, offsets[:-1], strict=True)
            for match in pattern.finditer(text)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)


@dataclass(frozen=True, eq=False)
class PieceVocabulary:
    """SentencePiece BPE vocabulary with byte fallback. Both lookup tables are indexed by code point."""

    size: int
    unknown: int
    character_ids: np.ndarray
    never_merges: np.ndarray

    def __len__(self) -> int:
        return self.size

    def split(self, texts: Sequence[str]) -> Words:
        """Split texts before each run of spaces and around characters not found in any multi-character piece."""
        characters = to_code_points(
            [text and " " + text.replace(_SPACE_MARK, " ") for text in texts]
        )
        is_space = characters.values == ord(" ")
        is_unmergeable = self.never_merges[characters.values]
        is_word_start = np.append(is_unmergeable, True)
        is_word_start[1:-1] |= is_unmergeable[:-1] | is_space[1:] & ~is_space[:-1]
        is_word_start[characters.bounds] = True
        return _split_words(characters, is_word_start[:-1])

    def symbols(self, words: Words) -> RaggedArray:
        """Return the pre-merge token ids of each distinct word: one per character, or one per byte if unknown."""
        code_points, offsets = words.characters()
        ids = self.character_ids[code_points]
        sizes = np.where(ids == self.unknown, _utf8_sizes(code_points), 1)
        return RaggedArray(np.repeat(ids, sizes), sizes_to_offsets(sizes)[offsets])


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


@cache
def read_byte_vocabulary(path: str) -> tuple[ByteVocabulary, list[Merge]]:
    """Read a ``tokenizers`` JSON file. Raise ``ValueError`` unless it is plain byte-level BPE."""
    config = json.loads(Path(path).read_text("utf-8"))
    _validate_byte_level_bpe(config, path)
    ids = config["model"]["vocab"]
    added_tokens = {
        token["content"]: token["id"] for token in config.get("added_tokens", [])
    }

    unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {chr(0x100 + index): byte for index, byte in enumerate(unprintable)}
    tokens = [b""] * (max([*ids.values(), *added_tokens.values()]) + 1)
    for token, token_id in (ids | added_tokens).items():
        tokens[token_id] = (
            token.encode()
            if token in added_tokens
            else bytes(map(char_to_byte.get, token))
        )

    byte_ids = np.array(
        [ids[char] for char in sorted(char_to_byte, key=char_to_byte.get)], np.int32
    )
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    )
    merges = [
        Merge(ids[a], ids[b], ids[a + b], rank) for rank, (a, b) in enumerate(pairs)
    ]
    return ByteVocabulary(tokens, byte_ids, added_tokens, _character_classes()), merges


@cache
def read_piece_vocabulary(path: str) -> tuple[PieceVocabulary, list[Merge]]:
    """Read a SentencePiece BPE model that has byte fallback and leaves text unnormalised.

    Two pieces can merge if their concatenation is also a piece. Higher-scoring merges apply first.
    """
    model = SentencePieceProcessor(model_file=path)
    ids = {
        model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
        for piece_id in range(len(model))
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    }
    probe = " A  ﬁ\tＡ "
    if (
        model.normalize(probe).replace(_SPACE_MARK, " ") != " " + probe
        or not model.is_byte(model.piece_to_id("<0xFF>"))
        or any(
            " " in piece.lstrip(" ") or not ids.keys() >= set(piece) for piece in ids
        )
    ):
        raise ValueError(
            f"{path} is not a BPE model with byte fallback over unnormalised words"
        )

    character_ids = np.full(sys.maxunicode + 1, model.unk_id(), np.int32)
    never_merges = np.ones(sys.maxunicode + 1, bool)
    _, ranks = np.unique(
        [-model.get_score(piece_id) for piece_id in ids.values()], return_inverse=True
    )
    merges = []
    for (piece, piece_id), rank in zip(ids.items(), ranks.tolist(), strict=True):
        if len(piece) == 1:
            character_ids[ord(piece)] = piece_id
            continue
        never_merges[[ord(character) for character in piece]] = False
        splits = ((piece[:index], piece[index:]) for index in range(1, len(piece)))
        merges += [
            Merge(ids[a], ids[b], piece_id, rank)
            for a, b in splits
            if a in ids and b in ids
        ]
    return (
        PieceVocabulary(len(model), model.unk_id(), character_ids, never_merges),
        merges,
    )


def _validate_byte_level_bpe(config: dict, path: str) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
    ]
    for token in config.get("added_tokens", []):
        unsupported_options += map(token.get, ("single_word", "lstrip", "rstrip"))
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")


@cache
def _character_classes() -> np.ndarray:
    """Classify every code point using the Unicode version of ``tokenizers`` rather than Python's."""
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for offset in range(0, len(classes), 0x10000):
        plane = (
            np.arange(offset, offset + 0x10000, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "replace")
        )
        for char_class, pattern in _CLASS_PATTERNS.items():
            runs = pre_tokenizers.Split(
                Regex(pattern), "removed", invert=True
            ).pre_tokenize_str(plane)
            for _, (start, end) in runs:
                classes[offset + start : offset + end] = char_class
    return classes


def _split_words(characters: RaggedArray, is_word_start: np.ndarray) -> Words:
    offsets = np.append(np.flatnonzero(is_word_start), len(is_word_start))
    buffers = [None, pa.py_buffer(offsets * 4), pa.py_buffer(characters.values)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return Words(
        words.dictionary,
        RaggedArray(
            words.indices.to_numpy(), np.searchsorted(offsets, characters.bounds)
        ),
    )


def _utf8_sizes(code_points: np.ndarray) -> np.ndarray:
    return (
        np.uint8(1)
        + (code_points >= 0x80)
        + (code_points >= 0x800)
        + (code_points >= 0x10000)
    )
