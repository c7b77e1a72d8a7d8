"""Best-fit-decreasing bin packing of documents into training sequences of several allowed lengths.

Pieces are processed from longest to shortest. Each goes into the open sequence with the least
remaining capacity that fits it, regardless of that sequence's length. If none fits, a new sequence
is opened at the length with the lowest cost per token it can still be filled with. Finally, each
sequence is downsized to the cheapest length that holds its contents (Crainic et al., "Efficient
lower bounds and heuristics for the variable cost and size bin packing problem", 2011).
"""

from bisect import bisect_left, insort
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starloom.llm.rows import temp_column_name, with_row_numbers
from starloom.operators.joins import skew_join
from starloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)


class Placement(NamedTuple):
    sequence_id: int | None
    sequence_offset: int | None
    sequence_length: int | None


def training_cost(length: int) -> float:
    """Estimate a sequence's cost in tokens: fixed overhead + length + attention. Per-token cost is lowest at 2,048."""
    return 64 + length + length**2 / 65536


def pack_documents(
    documents: DataFrame,
    id_column: str = "doc_id",
    count_column: str = "n_tokens",
    *,
    lengths: Sequence[int] = SEQUENCE_LENGTHS,
    cost: Callable[[int], float] = training_cost,
    pieces_per_pool: int = 10_000,
) -> DataFrame:
    """Build a packing plan from the per-document token counts in ``count_column``.

    Returns one row per document piece: the id, ``token_start`` and ``n_tokens`` within the document,
    and ``sequence_id``, ``sequence_offset`` and ``sequence_length``. Only documents that exceed the
    maximum length are split, into full-length pieces and a remainder. A document with a null, zero
    or negative count gets a row with no tokens and no sequence. Null and duplicate ids are packed
    like any other, and ties between pieces are broken by a hash of the id.

    Pieces are shuffled deterministically into pools of ``pieces_per_pool``, each packed
    independently. This bounds task memory at the cost of about one partially filled sequence per
    pool. Sequence ids are unique but not consecutive.
    """
    if not lengths or min(lengths) < 1 or pieces_per_pool < 1:
        raise ValueError("Sequence lengths and the pool size must be positive")
    costs = {length: cost(length) for length in sorted(lengths)}
    max_length = max(lengths)
    token_counts = documents.select(
        F.col(id_column).alias("id"),
        F.greatest(F.col(count_column).cast("long"), F.lit(0)).alias("total"),
    )
    start_offsets = F.sequence(
        F.lit(0), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(max_length)
    )
    pieces = token_counts.withColumn("token_start", F.explode(start_offsets)).select(
        "id",
        "token_start",
        F.least(F.col("total") - F.col("token_start"), F.lit(max_length)).alias(
            "n_tokens"
        ),
    )
    shuffled = with_row_numbers(
        pieces, "turn", [F.xxhash64("id", "token_start"), *pieces.columns]
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("n_tokens", "descending"), ("turn", "ascending")])
        placements = pack_best_fit(
            pool["n_tokens"].to_pylist(), costs, first_id=pc.min(pool["turn"]).as_py()
        )
        for name, values in zip(
            Placement._fields, zip(*placements, strict=True), strict=True
        ):
            pool = pool.append_column(name, pa.array(values, pa.int64()))
        return pool.drop_columns("turn")

    schema = StructType(
        [*pieces.schema, *(StructField(name, LongType()) for name in Placement._fields)]
    )
    pools = shuffled.groupBy(F.expr(f"turn div {pieces_per_pool:d}"))
    return pools.applyInArrow(pack_pool, schema.toNullable()).withColumnRenamed(
        "id", id_column
    )


def assemble_sequences(
    plan: DataFrame,
    encoded: DataFrame,
    id_column: str = "doc_id",
    tokens_column: str = "token_ids",
    pad_id: int = 0,
) -> DataFrame:
    """Build sequences from a packing plan: ``sequence_id``, padded ``token_ids``, and ``piece_lengths`` for masking.

    ``encoded`` must have one row per id, with the token array that was counted for the plan. If a
    piece is missing, too short or duplicated, the job fails with an error naming its sequence.
    """
    temp_column = temp_column_name("tokens")
    pieces = skew_join(
        plan.filter(F.isnotnull("sequence_id")),
        encoded.select(id_column, F.col(tokens_column).alias(temp_column)),
        id_column,
        "left",
        match_nulls=True,
    )
    piece_tokens = F.slice(
        temp_column,
        (F.col("token_start") + 1).cast("int"),
        F.col("n_tokens").cast("int"),
    )
    sorted_pieces = F.array_sort(
        F.collect_list(
            F.struct("sequence_offset", "n_tokens", piece_tokens.alias("ids"))
        )
    )
    sequences = pieces.groupBy("sequence_id", "sequence_length").agg(
        sorted_pieces.alias("pieces")
    )

    is_complete = F.forall(
        "pieces", lambda piece: F.equal_null(F.size(piece["ids"]), piece["n_tokens"])
    )
    has_unique_offsets = F.size(F.array_distinct("pieces.sequence_offset")) == F.size(
        "pieces"
    )
    error = F.raise_error(
        F.format_string(
            "The tokens of sequence %d do not match the plan", "sequence_id"
        )
    )
    token_ids = F.flatten("pieces.ids")
    padding = F.array_repeat(
        F.lit(pad_id), (F.col("sequence_length") - F.size(token_ids)).cast("int")
    )
    return sequences.select(
        "sequence_id",
        F.when(is_complete & has_unique_offsets, F.concat(token_ids, padding))
        .otherwise(error)
        .alias("token_ids"),
        F.col("pieces.n_tokens").alias("piece_lengths"),
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float], first_id: int = 0
) -> list[Placement]:
    """Pack one pool by best fit. ``sizes`` must be descending, and ``costs`` keyed by allowed length, ascending."""
    remaining = sum(sizes)
    loads: list[int] = []
    open_sequences: list[tuple[int, int]] = []
    assignments = []
    for size in filter(None, sizes):
        best_fit_index = bisect_left(open_sequences, (size, 0))
        if best_fit_index < len(open_sequences):
            capacity, sequence = open_sequences.pop(best_fit_index)
        else:
            candidates = (length for length in costs if length >= size)
            capacity, sequence = min(
                candidates, key=lambda length: costs[length] / min(length, remaining)
            ), len(loads)
            loads.append(0)
        assignments.append((sequence, loads[sequence]))
        loads[sequence] += size
        remaining -= size
        if capacity > size:
            insort(open_sequences, (capacity - size, sequence))

    final_lengths = [
        min((length for length in costs if length >= load), key=costs.get)
        for load in loads
    ]
    placements = [
        Placement(first_id + sequence, offset, final_lengths[sequence])
        for sequence, offset in assignments
    ]
    return placements + [Placement(None, None, None)] * (len(sizes) - len(placements))
