"""Deduplicate rows, find duplicates and label groups by key.

Every operator reduces each key's rows map-side before the shuffle, so a hot key with billions of
rows is never concentrated in one partition. Nulls are treated as a single key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import Keys, to_key_list, skew_join
from starloom.operators.ranking import top_k_per_group


def deduplicate_keep_first(
    df: DataFrame, keys: Keys, order_by: Column | str
) -> DataFrame:
    """Keep the entire first row per key by ``order_by``. ``dropDuplicates`` would keep an arbitrary row."""
    return top_k_per_group(df, keys, [order_by], 1, place="_place").drop("_place")


def find_duplicate_keys(df: DataFrame, keys: Keys, *aggregates: Column) -> DataFrame:
    """Return one row per duplicate key, with ``occurrences`` and any additional ``aggregates``."""
    occurrences = F.count("*").alias("occurrences")
    return (
        df.groupBy(to_key_list(keys))
        .agg(occurrences, *aggregates)
        .filter("occurrences > 1")
    )


def find_duplicate_rows(df: DataFrame, keys: Keys) -> DataFrame:
    """Return all rows with a duplicate key, including the first occurrence."""
    duplicate_keys = find_duplicate_keys(df, keys).drop("occurrences")
    return skew_join(df, duplicate_keys, keys, "left_semi", match_nulls=True)


def with_group_minimum(
    df: DataFrame, keys: Keys, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` containing the minimum of ``value_col`` across rows with the same key."""
    group_minimums = df.groupBy(to_key_list(keys)).agg(
        F.min(value_col).alias(output_col)
    )
    return skew_join(df, group_minimums, keys, "left", match_nulls=True)
