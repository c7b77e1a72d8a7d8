"""Exact BPE token counts using vectorized merges.

The distinct words in a batch of texts are flattened into one symbol array. Each iteration merges the
lowest-ranked pair of every word in a few vectorized operations, and drops words with no remaining
merges. A text's token count is the total number of symbols left in its words after merging.
"""

import heapq
from collections.abc import Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.key_index import KeyIndex
from starloom.llm.texts import RaggedArray, map_texts, sizes_to_offsets
from starloom.llm.vocabularies import (
    ByteVocabulary,
    Merge,
    PieceVocabulary,
    read_byte_vocabulary,
    read_piece_vocabulary,
)
from starloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Vectorized merging is quadratic (one pass per merge), so longer words use an equivalent heap-based algorithm.
LONG_WORD_THRESHOLD = 512

_NO_RANK = (1 << 30) - 1


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    output: str = "n_tokens",
) -> DataFrame:
    """Add a column with each text's token count, excluding BOS and EOS tokens.

    ``tokenizer_path`` points to a SentencePiece BPE ``.model`` or a byte-level BPE ``.json`` file,
    and counts match those of the corresponding library. Null or empty text has 0 tokens, and there
    is no length limit. When pairs have equal rank, the leftmost merges first.
    """
    read_vocabulary = (
        read_piece_vocabulary
        if str(tokenizer_path).endswith(".model")
        else read_byte_vocabulary
    )
    vocabulary, merges = read_vocabulary(str(tokenizer_path))
    count_fn = partial(
        _count_batch_tokens, vocabulary, MergeTable(merges, len(vocabulary))
    )
    return documents.withColumn(output, map_texts(text_col, count_fn, "bigint"))


class MergeTable:
    """BPE lookup table with one entry per mergeable symbol pair and a trailing sentinel for all other pairs."""

    def __init__(self, merges: Sequence[Merge], vocab_size: int) -> None:
        self.separator = vocab_size
        left, right, merged, rank = np.array(merges, np.int64).reshape(-1, 4).T
        self.pairs = self._pair(left, right)
        self.index = KeyIndex(self.pairs)
        self.merged = np.append(merged, vocab_size)
        self.rank = np.append(rank, _NO_RANK)

    def surviving_symbols(
        self, words: RaggedArray, long_word_threshold: int = LONG_WORD_THRESHOLD
    ) -> np.ndarray:
        """Return the number of symbols in each word after all merges are applied."""
        counts = words.lengths
        is_short = counts <= long_word_threshold
        short_words = RaggedArray(
            words.values[np.repeat(is_short, counts)],
            sizes_to_offsets(counts[is_short]),
        )
        counts[is_short] -= self._merge_in_step(short_words)
        for i in np.flatnonzero(~is_short):
            counts[i] -= self._merge_alone(
                words.values[words.bounds[i] : words.bounds[i + 1]]
            )
        return counts

    def _merge_in_step(self, words: RaggedArray) -> np.ndarray:
        """Return the merge count per word. ``entries[i]`` is the table index for symbols ``i`` and ``i + 1``."""
        symbols = np.insert(
            words.values.astype(np.int64), words.bounds[1:], self.separator
        )
        entries = self._find(symbols, np.roll(symbols, -1))
        lengths = words.lengths + 1
        active_words = np.arange(len(lengths))
        merge_counts = np.zeros(len(lengths), np.int64)
        while len(active_words):
            ranked_positions = self.rank[entries] << 32 | np.arange(len(symbols))
            best_pairs = np.minimum.reduceat(
                ranked_positions, sizes_to_offsets(lengths)[:-1]
            )
            can_merge = best_pairs >> 32 != _NO_RANK
            positions = best_pairs[can_merge] & 0xFFFFFFFF
            symbols[positions] = self.merged[entries[positions]]
            entries[positions - 1] = self._find(
                symbols[positions - 1], symbols[positions]
            )
            entries[positions] = self._find(symbols[positions], symbols[positions + 2])

            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[positions + 1] = False
            symbols = symbols[keep_mask]
            entries = entries[keep_mask]
            active_words = active_words[can_merge]
            lengths = lengths[can_merge] - 1
            merge_counts[active_words] += 1
        return merge_counts

    def _merge_alone(self, word: np.ndarray) -> int:
        symbols = [self.separator, *word.tolist(), self.separator]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        heap, merge_count = [], 0

        def get_rule(pos: int) -> tuple[int, int] | None:
            return self._rules.get(self._pair(symbols[pos], symbols[next_pos[pos]]))

        def push_candidate(pos: int) -> None:
            if rule := get_rule(pos):
                heapq.heappush(heap, rule[0] << 32 | pos)

        for pos in range(1, len(word)):
            push_candidate(pos)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if (rule := get_rule(pos)) and rule[0] == rank:
                symbols[pos], symbols[next_pos[pos]] = rule[1], self.separator
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
                merge_count += 1
        return merge_count

    @cached_property
    def _rules(self) -> dict[int, tuple[int, int]]:
        rules = zip(self.rank[:-1].tolist(), self.merged[:-1].tolist(), strict=True)
        return dict(zip(self.pairs.tolist(), rules, strict=True))

    def _pair(self, left, right):
        return left * (self.separator + 1) + right

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.index.find(self._pair(left, right))


def _count_batch_tokens(
    vocabulary: ByteVocabulary | PieceVocabulary, table: MergeTable, texts: list[str]
) -> pa.Array:
    words = vocabulary.split(texts)
    tokens_per_word = table.surviving_symbols(vocabulary.symbols(words))
    return pa.array(
        np.diff(
            sizes_to_offsets(tokens_per_word[words.of_texts.values])[
                words.of_texts.bounds
            ]
        )
    )
