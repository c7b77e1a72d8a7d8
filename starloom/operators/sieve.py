"""Bloom filter prefiltering, so that only candidate duplicates and orphans need a shuffle.

Duplicate keys and orphaned foreign keys are rare and can be detected from the key columns alone.
A Bloom filter of those keys matches every affected row plus some false positives, so an exact
operator must follow. Rows with equal keys always end up on the same side of the split.

The filter is a table of at most ``WORDS`` (word index, bitmask) pairs regardless of the key count,
so it is safe to broadcast. More keys only raise the false positive rate, at worst matching all rows.

The input is read once for its keys and once per output, so it should be materialized and must not change.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.dedup import find_duplicate_keys

# Filter size in 64-bit words. The false positive rate is 0.5% at two million keys and 25% at ten million.
WORDS = 1 << 19

_BITS_PER_KEY = 4
_MASK_BITS = 6 * _BITS_PER_KEY


def prefilter_duplicates(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a guaranteed unique key and candidate duplicates. Null keys compare equal."""
    hashes_df = rows.select(_bloom_hash(key).alias("_sieve_code"))
    return _split_by_bloom_filter(
        rows, {key: find_duplicate_keys(hashes_df, "_sieve_code")}
    )


def prefilter_orphans(
    rows: DataFrame, /, **parents: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose given foreign keys are all null or known to match, and candidate orphans."""

    def find_orphan_hashes(key: str) -> DataFrame:
        keys_df = rows.select(key).filter(F.isnotnull(key)).distinct()
        return keys_df.join(parents[key].select(key), key, "left_anti").select(
            _bloom_hash(key).alias("_sieve_code")
        )

    return _split_by_bloom_filter(
        rows, {key: find_orphan_hashes(key) for key in parents}
    )


def _bloom_hash(key: str) -> Column:
    """Hash a key to its word index (high bits) and its bit positions within that word (low bits)."""
    return F.pmod(F.xxhash64(key), F.lit(WORDS << _MASK_BITS))


def _split_by_bloom_filter(
    rows: DataFrame, hashes_by_key: dict[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    word_index = F.shiftright("_sieve_code", _MASK_BITS)
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(_sieve_code, {offset}) & 63))"
        for offset in range(0, _MASK_BITS, 6)
    )
    mask = F.expr(" | ".join(bit_exprs))

    def flag_candidates(rows: DataFrame, key: str) -> DataFrame:
        bloom_df = (
            hashes_by_key[key]
            .groupBy(word_index.alias("_sieve_word"))
            .agg(F.bit_or(mask).alias("_sieve_bits"))
        )
        return (
            rows.withColumn("_sieve_code", _bloom_hash(key))
            .join(F.broadcast(bloom_df), word_index == F.col("_sieve_word"), "left")
            .withColumn(
                "_in_sieve",
                F.col("_in_sieve")
                | (F.zeroifnull("_sieve_bits").bitwiseAND(mask) == mask),
            )
            .drop("_sieve_code", "_sieve_word", "_sieve_bits")
        )

    rows = reduce(
        flag_candidates, hashes_by_key, rows.withColumn("_in_sieve", F.lit(False))
    )
    return rows.filter("NOT _in_sieve").drop("_in_sieve"), rows.filter(
        "_in_sieve"
    ).drop("_in_sieve")
