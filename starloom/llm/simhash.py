"""Shared SimHash utilities: 64-bit majority voting and fingerprint comparison within cells.

A search buckets fingerprints into cells so that any two within the search radius share at least one.
Within a cell, members marked as probes are compared with all members.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import skew_join
from starloom.session import register_pickle_by_value
from starloom.workspace import has_rows, materialize

register_pickle_by_value(__name__)

HASH_SEED = 42

_HASH_BATCH_SIZE = 1 << 15
_PAIR_BATCH_SIZE = 1 << 20

# Builds output rows from a batch of members and the probe and target indexes of each matching pair.
PairReporter = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch]


class CellLimits(NamedTuple):
    """Maximum probes and members per cell. Larger cells count as skewed and are split before comparison."""

    probes: int = 2048
    members: int = 262_144


def bitwise_majority(hashes: np.ndarray, weights: np.ndarray | None = None) -> int:
    """Return a signed 64-bit integer with the bits that are set in a strict weighted majority of the hashes."""
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        batch_slice = slice(start, start + _HASH_BATCH_SIZE)
        bits = np.unpackbits(hashes[batch_slice].view(np.uint8)).reshape(-1, 64)
        bit_counts += (
            bits.sum(0, np.uint16)
            if weights is None
            else (weights[batch_slice].astype(float) @ bits).astype(int)
        )
    total_weight = len(hashes) if weights is None else weights.sum()
    return np.packbits(2 * bit_counts > total_weight).view(np.int64).item()


def hamming_distance(left: Column, right: Column) -> Column:
    return F.bit_count(left.bitwiseXOR(right))


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def split_skewed_cells(
    members: DataFrame, limits: CellLimits
) -> tuple[DataFrame, DataFrame | None]:
    """Return the members of unskewed cells and of skewed cells (``None`` if no cell exceeds the limits).

    Expects ``cell``, ``fingerprint`` and ``is_probe`` columns. Skewed rows also get ``probe_parts``
    and ``member_parts``, the split counts needed to bring their cell within the limits.
    """
    split_counts = members.groupBy("cell").agg(
        F.ceil(F.count_if("is_probe") / limits.probes).alias("probe_parts"),
        F.ceil(F.count("*") / limits.members).alias("member_parts"),
    )
    skewed_cells = materialize(
        split_counts.filter("probe_parts > 1 or member_parts > 1"), "crowded-cells"
    )
    if not has_rows(skewed_cells):
        return members, None
    cells_with_probes = skewed_cells.filter("probe_parts > 0")
    return skew_join(members, skewed_cells, "cell", "left_anti"), skew_join(
        members, cells_with_probes, "cell"
    )


def compare_in_cells(
    unskewed_df: DataFrame,
    skewed_df: DataFrame | None,
    radius: int,
    report: PairReporter,
    output_schema: str,
) -> DataFrame:
    """Find probe-member pairs within each cell at a Hamming distance of 1 to ``radius``.

    Pairs stay local to the task and are passed to ``report`` in bounded batches. Skewed cells are split
    into tiles, one per combination of probe split and member split, so no pair is missed.
    """
    tiled_df = unskewed_df.withColumns(
        {"tile": F.lit(0).cast("long"), "is_target": F.lit(True)}
    )
    if skewed_df is not None:
        tiled_df = tiled_df.unionByName(_split_into_tiles(skewed_df))
    sorted_df = tiled_df.repartition("cell", "tile").sortWithinPartitions(
        "cell", "tile", "fingerprint", "is_probe"
    )
    return sorted_df.mapInArrow(
        partial(_compare_batches, radius, report), output_schema
    )


def _split_into_tiles(skewed_df: DataFrame) -> DataFrame:
    grid_rows = F.col("probe_parts")
    grid_cols = F.col("member_parts")
    row_index, col_index = (
        F.pmod(F.xxhash64("fingerprint"), num_splits)
        for num_splits in (grid_rows, grid_cols)
    )

    def tag_with_role(tiles: Column, is_probe: bool) -> Column:
        return F.transform(
            tiles,
            lambda tile: F.struct(tile.alias("tile"), F.lit(is_probe).alias("probes")),
        )

    target_roles = tag_with_role(
        F.sequence(col_index, grid_rows * grid_cols - 1, grid_cols), False
    )
    probe_roles = tag_with_role(
        F.sequence(row_index * grid_cols, (row_index + 1) * grid_cols - 1), True
    )
    role = F.explode(
        F.when(F.col("is_probe"), F.concat(target_roles, probe_roles)).otherwise(
            target_roles
        )
    )
    role_cols = {
        "tile": F.col("role.tile"),
        "is_probe": F.col("role.probes"),
        "is_target": ~F.col("role.probes"),
    }
    return (
        skewed_df.withColumn("role", role)
        .withColumns(role_cols)
        .drop("role", "probe_parts", "member_parts")
    )


def _compare_batches(
    radius: int, report: PairReporter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for members in _align_batches_to_tiles(batches):
        buffer, num_pairs = [], 0
        for pairs in _find_pairs_within_radius(members, radius):
            buffer.append(pairs)
            num_pairs += pairs.shape[1]
            if num_pairs >= _PAIR_BATCH_SIZE:
                yield report(members, *np.hstack(buffer))
                buffer, num_pairs = [], 0
        if buffer:
            yield report(members, *np.hstack(buffer))


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile spans multiple batches."""
    pending = []
    for batch in batches:
        members = pa.concat_batches([*pending, batch])
        last_tile_start = _tile_starts(members)[-1]
        pending = [members[last_tile_start:]]
        if last_tile_start:
            yield members[:last_tile_start]
    yield from pending


def _tile_starts(members: pa.RecordBatch) -> np.ndarray:
    cell = members["cell"].to_numpy()
    tile = members["tile"].to_numpy()
    return np.flatnonzero(
        np.append(True, (cell[1:] != cell[:-1]) | (tile[1:] != tile[:-1]))
    )


def _find_pairs_within_radius(
    members: pa.RecordBatch, radius: int
) -> Iterator[np.ndarray]:
    fingerprints = members["fingerprint"].to_numpy().view(np.uint64)
    is_probe = members["is_probe"].to_numpy(False)
    is_target = members["is_target"].to_numpy(False)
    starts = _tile_starts(members)
    ends = np.append(starts[1:], len(members))
    has_candidates = (ends - starts > 1) & np.logical_or.reduceat(is_probe, starts)
    for start, end in zip(
        starts[has_candidates].tolist(), ends[has_candidates].tolist(), strict=True
    ):
        probes = start + is_probe[start:end].nonzero()[0]
        targets = start + is_target[start:end].nonzero()[0]
        batch_size = max(1, _PAIR_BATCH_SIZE // (end - start))
        for offset in range(0, len(probes), batch_size):
            probe_batch = probes[offset : offset + batch_size]
            distances = np.bitwise_count(
                fingerprints[probe_batch, None] ^ fingerprints[targets]
            ).ravel()
            if len(matches := np.flatnonzero((distances > 0) & (distances <= radius))):
                yield np.stack(
                    [
                        probe_batch[matches // len(targets)],
                        targets[matches % len(targets)],
                    ]
                )
