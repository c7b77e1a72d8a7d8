"""Utilities for passing text to Python UDFs in size-bounded batches."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Vectorized code uses tens of bytes of memory per byte of text, so keep this well below an Arrow batch.
MAX_BATCH_SIZE = 2 << 20


class RaggedArray(NamedTuple):
    """Variable-length sequences in a flat array: sequence ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert sequence sizes to offsets: 0 followed by the cumulative sums."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def to_code_points(texts: Sequence[str]) -> RaggedArray:
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return RaggedArray(code_points, sizes_to_offsets([len(text) for text in texts]))


def sanitize_text(text_col: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text_col, F.lit("")))


def iter_batch_slices(
    sizes: np.ndarray, max_rows: int | None = None
) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``MAX_BATCH_SIZE``. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        num_rows = (
            int(np.searchsorted(offsets, offsets[start] + MAX_BATCH_SIZE, "right"))
            - 1
            - start
        )
        stop = start + max(1, min(num_rows, max_rows or num_rows))
        yield slice(start, stop)
        start = stop


def map_texts(
    text_col: Column | str,
    batch_fn: Callable[[list[str]], pa.Array],
    return_type: str,
    max_rows: int | None = None,
    *,
    feeds_python: bool = False,
) -> Column:
    """Apply ``batch_fn`` to a text column as an Arrow UDF, one batch of whole texts at a time.

    Spark inlines a deterministic UDF into every Python UDF that consumes its result, causing repeated
    evaluation. ``feeds_python`` marks it nondeterministic to prevent this, but also blocks filter pushdown.
    """

    @F.arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in iter_batch_slices(
                pc.binary_length(texts).to_numpy(), max_rows
            ):
                yield batch_fn(texts[batch_slice].to_pylist())

    return (process_batches.asNondeterministic() if feeds_python else process_batches)(
        sanitize_text(text_col)
    )
