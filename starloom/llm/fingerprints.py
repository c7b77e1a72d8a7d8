"""Weighted SimHash document fingerprints and exact Hamming-radius search.

The search splits the 64 bits into blocks. Fingerprints that differ in at most ``radius`` bits differ
in at most ``radius`` blocks, so one table is built for each combination of ``blocks - radius``
blocks, keyed on their concatenation (Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web
Crawling", 2007). Six blocks at radius 3 give 20 tables with 32-bit keys.
"""

import string
from collections import Counter
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starloom.llm.rows import temp_column_name
from starloom.llm.simhash import (
    HASH_SEED,
    CellLimits,
    PairReporter,
    hamming_distance,
    compare_in_cells,
    split_skewed_cells,
    bitwise_majority,
)
from starloom.llm.texts import map_texts
from starloom.operators.joins import skew_join
from starloom.session import register_pickle_by_value
from starloom.workspace import materialize

register_pickle_by_value(__name__)

_PUNCTUATION_AS_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_FULL_WEIGHT_BYTES = 12


def term_simhash(text: Column | str) -> Column:
    """Compute a 64-bit SimHash fingerprint as the weighted bitwise majority of the term hashes.

    Text is lowercased and split into terms on ASCII whitespace and punctuation. A term's weight is
    the bit length of its count times its byte length (capped at 12). Length is a proxy for rarity,
    so no corpus statistics are needed. Tied bits are 0, and a text that is null or has no terms
    gets fingerprint 0.
    """
    return map_texts(
        text,
        lambda texts: pa.array(map(_compute_fingerprint, texts), pa.int64()),
        "bigint",
    )


def bit_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, slightly above 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / 64


@dataclass(frozen=True)
class BlockTables:
    """Hamming search within ``radius`` bits. More ``blocks`` mean more tables but fewer comparisons per table."""

    radius: int = 3
    blocks: int = 6
    limits: CellLimits = CellLimits()

    def __post_init__(self) -> None:
        if not 0 <= self.radius < self.blocks <= 64:
            raise ValueError(
                "There must be more blocks than bits of radius, and at most 64"
            )

    def near_pairs(self, df: DataFrame, fingerprint: str = "fingerprint") -> DataFrame:
        """Return ``fingerprint, other, distance`` once for each pair of distinct fingerprints within the radius.

        Fingerprints are deduplicated first, and nulls are ignored.
        """
        pairs = self._search(
            _count_fingerprints(df, fingerprint),
            _list_pairs,
            "fingerprint long, other long",
        )
        return pairs.withColumn(
            "distance", hamming_distance(F.col("fingerprint"), F.col("other"))
        )

    def count_near(
        self, df: DataFrame, fingerprint: str = "fingerprint", output: str = "n_near"
    ) -> DataFrame:
        """Add the number of other rows within the radius, including exact matches (0 for a null fingerprint).

        Pairs are aggregated within each task and never shuffled. ``df`` is read twice, so materialize
        computed fingerprints first.
        """
        fingerprint_counts = _count_fingerprints(df, fingerprint)
        neighbor_counts = self._search(
            fingerprint_counts, _sum_neighbor_counts, "fingerprint long, copies long"
        )
        count_column = temp_column_name("near")
        totals = (
            fingerprint_counts.unionByName(neighbor_counts)
            .groupBy("fingerprint")
            .agg(F.sum("copies") - 1)
        )
        joined = skew_join(
            df, totals.toDF(fingerprint, count_column), fingerprint, "left"
        )
        return joined.withColumn(output, F.coalesce(count_column, F.lit(0))).drop(
            count_column
        )

    def _search(
        self, fingerprint_counts: DataFrame, report: PairReporter, output_schema: str
    ) -> DataFrame:
        boundaries = [64 * block // self.blocks for block in range(self.blocks + 1)]
        tables = list(combinations(pairwise(boundaries), self.blocks - self.radius))
        keys = F.array(
            *(_build_table_key(F.col("fingerprint"), blocks) for blocks in tables)
        )
        entries = fingerprint_counts.select(
            "*", F.posexplode(keys).alias("table", "key")
        )
        # Keys from different tables may collide in a cell; cross-table pairs are filtered out when reporting.
        cell = F.col("key").bitwiseXOR(F.shiftleft(F.col("table").cast("long"), 48))
        entries = entries.withColumns({"cell": cell, "is_probe": F.lit(True)}).drop(
            "key"
        )

        masks = np.array(
            [
                sum((1 << end) - (1 << start) for start, end in blocks)
                for blocks in tables
            ],
            np.uint64,
        )
        report_once = partial(_report_in_first_table, masks, report)
        return compare_in_cells(
            *split_skewed_cells(entries, self.limits),
            self.radius,
            report_once,
            output_schema
        )


def _compute_fingerprint(text: str) -> int:
    counts = Counter(text.lower().encode().translate(_PUNCTUATION_AS_SPACE).split())
    hashes = np.fromiter(map(xxh64_intdigest, counts, repeat(HASH_SEED)), np.uint64)
    _, bit_lengths = np.frexp(np.fromiter(counts.values(), np.int64))
    return bitwise_majority(
        hashes,
        bit_lengths
        * np.minimum(np.fromiter(map(len, counts), np.int64), _FULL_WEIGHT_BYTES),
    )


def _count_fingerprints(df: DataFrame, fingerprint: str) -> DataFrame:
    grouped = (
        df.select(F.col(fingerprint).alias("fingerprint"))
        .dropna()
        .groupBy("fingerprint")
    )
    return materialize(
        grouped.agg(F.count("*").alias("copies")), "distinct-fingerprints"
    )


def _build_table_key(
    fingerprint: Column, blocks: tuple[tuple[int, int], ...]
) -> Column:
    """Concatenate the given bit blocks of a fingerprint into a table key."""
    key = F.lit(0).cast("long")
    for start, end in blocks:
        block = F.shiftrightunsigned(
            F.shiftleft(fingerprint, 64 - end), 64 - end + start
        )
        key = F.shiftleft(key, end - start).bitwiseOR(block)
    return key


def _report_in_first_table(
    masks: np.ndarray,
    report: PairReporter,
    entries: pa.RecordBatch,
    probes: np.ndarray,
    neighbors: np.ndarray,
) -> pa.RecordBatch:
    """Deduplicate pairs across tables by reporting each only in the first table where its keys match."""
    fingerprints = entries["fingerprint"].to_numpy().view(np.uint64)
    tables = entries["table"].to_numpy()
    diff_bits = fingerprints[probes] ^ fingerprints[neighbors]
    first_table = np.zeros(len(probes), np.int32)
    for table in reversed(range(len(masks))):
        first_table[diff_bits & masks[table] == 0] = table
    in_first_table = (tables[probes] == first_table) & (
        tables[neighbors] == first_table
    )
    return report(entries, probes[in_first_table], neighbors[in_first_table])


def _list_pairs(
    entries: pa.RecordBatch, probes: np.ndarray, neighbors: np.ndarray
) -> pa.RecordBatch:
    left, right = entries["fingerprint"].to_numpy()[np.stack([probes, neighbors])]
    return pa.record_batch(
        {"fingerprint": left[left < right], "other": right[left < right]}
    )


def _sum_neighbor_counts(
    entries: pa.RecordBatch, probes: np.ndarray, neighbors: np.ndarray
) -> pa.RecordBatch:
    totals = np.zeros(len(entries), np.int64)
    np.add.at(totals, probes, entries["copies"].to_numpy()[neighbors])
    return pa.record_batch(
        {"fingerprint": entries["fingerprint"], "copies": totals}
    ).filter(totals > 0)
