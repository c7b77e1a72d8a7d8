"""Byte-level BPE encoding and decoding with a deterministic finite automaton (DFA).

The DFA's arcs are labeled with tokens, and it accepts exactly the token sequences that BPE can produce
(Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). Construction starts
from a single state with a self-loop for every byte, then applies each merge ``u v`` in rank order:

* every state with an outgoing arc ``u`` gains an arc ``uv`` to the state that ``v`` led to;
* arcs ``u`` are redirected to a copy of their target state that has no arc ``v``, and therefore never
  gains an arc for a later token that extends ``v``.

Arcs are numbered so that those forbidden by a merge form a contiguous range. Each row of the
transition table is then a short list of ranges instead of one entry per token.

Each word has exactly one accepting path. Encoding finds it left to right by table lookups, one arc at
a time and without comparing merge ranks; decoding concatenates the arcs' byte labels.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.key_index import KeyIndex
from starloom.llm.texts import (
    RaggedArray,
    map_texts,
    iter_batch_slices,
    sizes_to_offsets,
)
from starloom.llm.vocabularies import ByteVocabulary, Merge, read_byte_vocabulary
from starloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A vectorized step costs about as much as this many scalar steps, however small the batch.
_MIN_VECTORIZED_BATCH = 32


def encode(
    documents: DataFrame, tokenizer: str, text: str = "text", output: str = "token_ids"
) -> DataFrame:
    """Add a column of token ids, using the ``tokenizers`` JSON file at ``tokenizer``.

    No special tokens are inserted and no truncation or padding is applied; special token strings in
    the text are encoded as those tokens. Null or empty text produces an empty array. Runtime is
    linear in the text length, even within a single word.
    """
    encode_fn = partial(
        _encode_batch, read_byte_vocabulary(tokenizer)[0], _compile_automaton(tokenizer)
    )
    return documents.withColumn(
        output, map_texts(text, encode_fn, "array<int>", feeds_python=True)
    )


def decode(
    df: DataFrame, tokenizer: str, ids: str = "token_ids", output: str = "text"
) -> DataFrame:
    """Add a column of text decoded from token ids, including special tokens.

    A null array decodes to an empty string. Null and unknown ids are skipped. Invalid UTF-8, such as
    at the truncated end of a packed sequence, is replaced with U+FFFD.
    """
    labels = _arc_labels(tokenizer)

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for paths in batches:
            lengths = pc.list_value_length(paths).fill_null(0).to_numpy()
            yield from (
                _decode_paths(paths[chunk], lengths[chunk], labels)
                for chunk in iter_batch_slices(lengths)
            )

    return df.withColumn(output, decode_batches(ids))


def round_trip(
    documents: DataFrame,
    tokenizer: str,
    text: str = "text",
    ids: str = "token_ids",
    output: str = "decoded",
) -> DataFrame:
    """Encode and decode in one Python worker per task; chaining ``encode`` and ``decode`` would use two."""
    vocabulary = read_byte_vocabulary(tokenizer)[0]
    automaton = _compile_automaton(tokenizer)
    labels = _arc_labels(tokenizer)

    def encode_and_decode(texts: list[str]) -> pa.Array:
        paths = _encode_batch(vocabulary, automaton, texts)
        decoded = _decode_paths(paths, pc.list_value_length(paths).to_numpy(), labels)
        return pa.StructArray.from_arrays([paths, decoded], ["ids", "text"])

    result = map_texts(text, encode_and_decode, "struct<ids: array<int>, text: string>")
    return documents.withColumns({ids: result["ids"], output: result["text"]})


class TokenAutomaton:
    """DFA transition tables over ``size`` tokens. State 0 is the start state, and all states are accepting.

    A token always transitions to state ``target[token]``. Transition ``state * size + arc[token]`` is
    forbidden if it falls in one of the ranges whose bounds are stored in ``closed``. The sentinel
    token ``size`` separates words and resets to the start state.
    """

    def __init__(
        self, size: int, alphabet: Sequence[int], merges: Sequence[Merge]
    ) -> None:
        self.size = size
        self.arc, forbidden_ranges = _build_forbidden_ranges(size, alphabet, merges)
        self.target = np.zeros(size + 1, np.int64)
        states = {b"": 0}
        for token, row in forbidden_ranges.items():
            self.target[token] = states.setdefault(row.tobytes(), len(states))
        rows = (
            np.frombuffer(row, np.int32) + np.int64(state * size)
            for row, state in states.items()
        )
        self.closed = np.concatenate(list(rows))

        labels = {symbol: (symbol,) for symbol in alphabet}
        for merge in merges:
            labels[merge.merged] = labels[merge.left] + labels[merge.right]
        self._index_labels({labels[token]: token for token in forbidden_ranges})

    def paths(self, words: RaggedArray) -> RaggedArray:
        """Return the tokens on each word's unique accepting path.

        The search tries candidate tokens at each position, longest first, and backtracks one arc when
        none remain. Every prefix also has a unique path, so no position is reached by two arcs. Steps
        are vectorized while enough words are active, and the rest finish in a scalar loop.
        """
        symbols = np.insert(words.values, words.bounds[1:], self.size)
        bounds = words.bounds + np.arange(len(words.bounds))
        in_word = symbols != self.size
        outgoing = self._longest_labels(symbols)
        incoming = np.full(len(symbols), -1, np.int32)

        positions = bounds[:-1]
        incoming[positions] = self.size
        while len(positions := positions[in_word[positions]]) >= _MIN_VECTORIZED_BATCH:
            positions = self._step_together(positions, outgoing, incoming)
        for pos, end in zip(
            positions.tolist(),
            (bounds[bounds.searchsorted(positions, "right")] - 1).tolist(),
            strict=True,
        ):
            self._walk_alone(pos, end, memoryview(outgoing), memoryview(incoming))

        on_path = (incoming >= 0) & (outgoing != self.size)
        return RaggedArray(outgoing[on_path], sizes_to_offsets(on_path)[bounds])

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return (
            self.closed.searchsorted(states * self.size + self.arc[tokens], "right") & 1
            == 0
        )

    def _step_together(
        self, positions: np.ndarray, outgoing: np.ndarray, incoming: np.ndarray
    ) -> np.ndarray:
        """Try one candidate token at each position in a vectorized step and return the new positions."""
        is_exhausted = outgoing[positions] == self.size
        exhausted = positions[is_exhausted]
        positions = positions[~is_exhausted]
        tokens = outgoing[positions]
        is_allowed = self.has_arc(self.target[incoming[positions]], tokens)
        advanced = positions[is_allowed] + self.length[tokens[is_allowed]]
        incoming[advanced] = tokens[is_allowed]
        rejected = np.concatenate(
            [positions[~is_allowed], exhausted - self.length[incoming[exhausted]]]
        )
        outgoing[rejected] = self.shorter[outgoing[rejected]]
        return np.concatenate([advanced, rejected])

    def _walk_alone(
        self, pos: int, end: int, outgoing: memoryview, incoming: memoryview
    ) -> None:
        """Finish a single word using the scalar equivalent of ``_step_together``."""
        tables = self.closed, self.target, self.arc, self.length, self.shorter
        closed, target, arc, length, shorter = (
            memoryview(table).cast("B").cast("q") for table in tables
        )
        while pos < end:
            token = outgoing[pos]
            if token == self.size:
                pos -= length[incoming[pos]]
            elif (
                bisect_right(closed, target[incoming[pos]] * self.size + arc[token]) % 2
                == 0
            ):
                pos += length[token]
                incoming[pos] = token
                continue
            outgoing[pos] = shorter[outgoing[pos]]

    def _index_labels(self, token_by_label: dict[tuple[int, ...], int]) -> None:
        """Build a trie of the labels and store each token's longest proper prefix token in ``shorter``."""
        prefixes = dict.fromkeys(
            label[: end + 1] for label in token_by_label for end in range(len(label))
        )
        node_ids = {prefix: node for node, prefix in enumerate([*prefixes, ()])}
        self.branches = KeyIndex(
            np.array(
                [
                    node_ids[prefix[:-1]] * (self.size + 1) + prefix[-1]
                    for prefix in prefixes
                ]
            )
        )
        self.length, self.shorter = np.zeros((2, self.size), np.int64)
        longest_match = {(): self.size}
        for prefix in prefixes:
            longest_match[prefix] = token_by_label.get(
                prefix, longest_match[prefix[:-1]]
            )
        self.longest_at = np.array(
            [longest_match[prefix] for prefix in prefixes], np.int32
        )
        for label, token in token_by_label.items():
            self.length[token], self.shorter[token] = (
                len(label),
                longest_match[label[:-1]],
            )

    def _longest_labels(self, symbols: np.ndarray) -> np.ndarray:
        """Return the longest matching token starting at each position."""
        longest_match = np.full(len(symbols), self.size, np.int32)
        starts = np.arange(len(symbols))
        nodes = np.full(len(symbols), self.branches.absent)
        depth = 0
        while len(starts):
            nodes = self.branches.find(
                nodes * (self.size + 1) + symbols[depth:][starts]
            )
            active = np.flatnonzero(nodes != self.branches.absent)
            starts = starts[active]
            nodes = nodes[active]
            depth = depth + 1
            longest_match[starts] = self.longest_at[nodes]
        return longest_match


def _build_forbidden_ranges(
    size: int, alphabet: Sequence[int], merges: Sequence[Merge]
) -> tuple[np.ndarray, dict[int, array]]:
    """Return each token's arc number and the forbidden ranges of each reachable token's target state.

    Each token is allocated a contiguous range of arc numbers: those of the tokens that extend it, in
    rank order, followed by its own. ``start[token]`` advances past each extension as it is created.
    """
    subtree_sizes = [1] * size
    for merge in reversed(merges):
        subtree_sizes[merge.left] += subtree_sizes[merge.merged]
    bounds = sizes_to_offsets([subtree_sizes[token] for token in alphabet]).tolist()
    start = dict(zip(alphabet, bounds[:-1], strict=True))
    end = dict(zip(alphabet, bounds[1:], strict=True))

    forbidden_ranges = dict.fromkeys(alphabet, array("i"))
    for left, right, merged, _ in merges:
        if left not in end or right not in end or merged in end:
            raise ValueError(
                "Each merge must make a new token out of tokens that earlier merges made"
            )
        right_range = start[right], end[right]
        start[merged] = start[left]
        end[merged] = start[left] = start[left] + subtree_sizes[merged]
        both_reachable = left in forbidden_ranges and right in forbidden_ranges
        if (
            both_reachable
            and bisect_right(forbidden_ranges[left], end[right] - 1) % 2 == 0
        ):
            forbidden_ranges[merged] = forbidden_ranges[right]
            forbidden_ranges[left] = _with_range(forbidden_ranges[left], *right_range)
    return np.array([end.get(token, 0) - 1 for token in range(size)]), forbidden_ranges


def _with_range(ranges: array, start: int, end: int) -> array:
    lo = bisect_left(ranges, start)
    hi = bisect_right(ranges, end)
    new_bounds = [bound for bound, index in ((start, lo), (end, hi)) if index % 2 == 0]
    return ranges[:lo] + array("i", new_bounds) + ranges[hi:]


@cache
def _compile_automaton(tokenizer: str) -> TokenAutomaton:
    vocabulary, merges = read_byte_vocabulary(tokenizer)
    alphabet = [*vocabulary.byte_ids.tolist(), *vocabulary.added.values()]
    return TokenAutomaton(len(vocabulary), alphabet, merges)


def _arc_labels(tokenizer: str) -> pa.Array:
    """Return the bytes of each token, followed by an empty label for out-of-vocabulary ids."""
    return pa.array([*read_byte_vocabulary(tokenizer)[0].tokens, b""], pa.binary())


def _encode_batch(
    vocabulary: ByteVocabulary, automaton: TokenAutomaton, texts: list[str]
) -> pa.Array:
    words = vocabulary.split(texts)
    paths = automaton.paths(vocabulary.symbols(words))
    ordered_paths = pa.ListArray.from_arrays(paths.bounds, paths.values).take(
        words.of_texts.values
    )
    return pa.ListArray.from_arrays(
        ordered_paths.offsets.take(words.of_texts.bounds), ordered_paths.values
    )


def _decode_paths(paths: pa.Array, lengths: np.ndarray, labels: pa.Array) -> pa.Array:
    empty_label_id = len(labels) - 1
    ids = paths.flatten().fill_null(empty_label_id).to_numpy()
    token_bytes = labels.take(
        np.where((ids >= 0) & (ids < empty_label_id), ids, empty_label_id)
    )
    text_bytes = pc.binary_join(
        pa.ListArray.from_arrays(sizes_to_offsets(lengths), token_bytes), b""
    )
    return pa.array(
        [data.decode(errors="replace") for data in text_bytes.to_pylist()], pa.string()
    )
