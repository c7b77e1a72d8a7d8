"""Equi-joins for tables with skewed join keys.

No broadcast hints are used. Spark broadcasts a side that is small enough, and otherwise shuffles
both sides and splits the skewed partitions across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.salting import (
    SALT_COLUMN,
    SaltingPlan,
    is_aqe_skew_join_enabled,
)

Keys = str | Sequence[str]


def to_key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def skew_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Keys,
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join two DataFrames on ``keys``, distributing the rows of each hot key across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle and no later step relies on the join's partitioning. A plain join does not qualify if
    ``right_df`` was grouped or deduplicated by the join key, as dimensions usually are, so one task
    processes the entire hot key. Null-safe equality partitions by its own derived expressions, so
    both conditions hold regardless of the surrounding plan. If AQE skew join handling is disabled,
    the hot keys are salted instead.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``, with ``left_df`` as the skewed
    side. Null keys never match unless ``match_nulls`` is set.
    """
    keys = to_key_list(keys)
    if not match_nulls:
        for key in keys:
            right_df = right_df.filter(F.isnotnull(key))
    if is_aqe_skew_join_enabled(left_df.sparkSession):
        return _null_safe_join(left_df, right_df, keys, how)
    salting = SaltingPlan(left_df, keys)
    return _null_safe_join(
        salting.spread(left_df), salting.replicate(right_df), [*keys, SALT_COLUMN], how
    ).drop(SALT_COLUMN)


def lookup_or_default(
    df: DataFrame, dimension_df: DataFrame, key: str, default: str
) -> DataFrame:
    """Replace foreign keys that are null or missing from the dimension with a default.

    The key must be unique in ``dimension_df``.
    """
    dimension_keys_df = dimension_df.select(key, F.lit(True).alias("_is_member"))
    return (
        skew_join(df, dimension_keys_df, key, "left")
        .withColumn(key, F.when(F.col("_is_member"), F.col(key)).otherwise(default))
        .drop("_is_member")
    )


def find_orphans(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose non-null foreign key has no parent. The key must be unique in ``parent_df``."""
    return skew_join(
        df.filter(F.isnotnull(key)), parent_df.select(key), key, "left_anti"
    )


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    right_keys = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        F.equal_null(key, right_key) for key, right_key in right_keys.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_keys), join_conditions, how
    ).drop(*right_keys.values())
