"""Ranking and row numbering without a single-partition sort."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import Keys, to_key_list
from starloom.session import create_small_dataframe
from starloom.workspace import materialize


def build_descending_order(measure_col: str, tiebreaker_col: str) -> list[Column]:
    """Build the sort order for rankings: measure descending with nulls last, then tiebreaker ascending."""
    return [F.desc_nulls_last(measure_col), F.asc_nulls_first(tiebreaker_col)]


def top_k(df: DataFrame, measure_col: str, tiebreaker_col: str, k: int) -> DataFrame:
    """Return the ``k`` rows with the largest measure, in order. Each task emits only its local top ``k``."""
    return df.orderBy(build_descending_order(measure_col, tiebreaker_col)).limit(k)


def top_k_per_group(
    df: DataFrame,
    keys: Keys,
    order_by: Sequence[Column | str],
    k: int,
    place: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in the ``place`` column.

    Spark applies the limit within each task before the shuffle, as long as ``k`` is within
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), so large groups do not cause skew.
    """
    window = Window.partitionBy(to_key_list(keys)).orderBy(*order_by)
    return df.withColumn(place, F.row_number().over(window)).filter(F.col(place) <= k)


def top_fraction(
    df: DataFrame, measure_col: str, tiebreaker_col: str, fraction: float
) -> DataFrame:
    """Return exactly the top ``ceil(n * fraction)`` of ``n`` rows by measure.

    Rows are range-partitioned on both the measure and the tiebreaker, so even a large number of
    ties is distributed across tasks. The fraction is treated as an exact decimal to avoid
    floating-point error, so 0.07 of 100 rows is 7.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie between 0 and 1, not {fraction}")
    ranked_df = rank_rows(
        df, build_descending_order(measure_col, tiebreaker_col), "_rank"
    )
    max_rank = math.ceil(ranked_df.count() * Fraction(str(fraction)))
    return ranked_df.filter(F.col("_rank") <= max_rank).drop("_rank")


def rank_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Assign 1-based ranks using a range-partitioned sort. The ordering must have no ties."""
    sorted_df = df.orderBy(*order_by).withColumns(
        {"_range": F.spark_partition_id(), "_position": F.monotonically_increasing_id()}
    )
    materialized_df = materialize(sorted_df, "ranking")
    return add_row_numbers(
        materialized_df, F.col("_range"), F.col("_position"), output_col
    ).drop("_range", "_position")


def add_row_numbers(
    df: DataFrame, block: Column, position: Column, output_col: str
) -> DataFrame:
    """Add 1-based row numbers, ordered by block and then by position.

    A block is the output of one task, such as a file split or a range partition. As in
    ``zipWithIndex``, per-block counts are collected and converted to offsets. Blocks are shuffled
    and renumbered only if positions have gaps. The input is read twice, so materialize it first.
    """
    df = df.withColumn("_block", block)
    block_stats = (
        df.groupBy("_block")
        .agg(F.count("*"), F.min(position), F.max(position))
        .collect()
    )
    has_gaps = any(
        max_pos - min_pos >= row_count for _, row_count, min_pos, max_pos in block_stats
    )
    if has_gaps:
        position = F.row_number().over(Window.partitionBy("_block").orderBy(position))
    offsets, cumulative_count = [], 0
    for block_id, row_count, _, max_pos in sorted(block_stats):
        cumulative_count += row_count
        offsets.append(
            (block_id, cumulative_count - (row_count if has_gaps else max_pos))
        )
    schema = f"_block {df.schema['_block'].dataType.simpleString()}, _shift long"
    return (
        df.join(create_small_dataframe(df.sparkSession, offsets, schema), "_block")
        .withColumn(output_col, position + F.col("_shift"))
        .drop("_block", "_shift")
    )
