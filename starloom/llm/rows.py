"""Row numbering and deduplication for tables whose ids may be null or duplicated."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import skew_join
from starloom.workspace import materialize

# ``monotonically_increasing_id`` stores the row number in this many low bits, with the partition id above.
_ROW_BITS = 33


def temp_column_name(purpose: str) -> str:
    """Return a temporary column name that will not collide with the caller's columns."""
    return f"_{purpose}_{uuid.uuid4().hex[:8]}"


def with_row_numbers(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive zero-based row numbers within each group, in the given order.

    Unlike a window function, this does not require a group to fit in one partition. Rows are range
    partitioned, sorted and numbered locally, then shifted by an offset per partition and group. Ties
    also span partitions and are numbered in arbitrary order. Intended for a small number of groups.
    """
    row_id_col = temp_column_name("place")
    partition_col = temp_column_name("task")
    offset_col = temp_column_name("shift")
    # Materialize both sets of row ids before use so that task retries cannot change them.
    indexed_df = materialize(
        df.withColumn(row_id_col, F.monotonically_increasing_id()), "unsorted"
    )
    sort_keys = [*within, *order_by, row_id_col]
    sorted_df = indexed_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    numbered_df = materialize(
        sorted_df.withColumn(row_id_col, F.monotonically_increasing_id()), "sorted"
    )
    numbered_df = numbered_df.withColumn(
        partition_col, F.shiftright(row_id_col, _ROW_BITS)
    )

    row_count = F.count("*")
    preceding_rows = (
        F.sum(row_count).over(Window.partitionBy(*within).orderBy(partition_col))
        - row_count
    )
    offsets_df = numbered_df.groupBy(*within, partition_col).agg(
        (preceding_rows - F.min(row_id_col)).alias(offset_col)
    )
    joined_df = skew_join(
        numbered_df, offsets_df, [*within, partition_col], match_nulls=True
    )
    return joined_df.withColumn(output_col, F.col(row_id_col) + F.col(offset_col)).drop(
        row_id_col, partition_col, offset_col
    )


def document_key(id_col: str, text_col: str) -> Column:
    """Build a composite key that disambiguates duplicate ids by text hash and sorts by id, nulls last."""
    return F.struct(
        F.isnull(id_col).alias("is_anonymous"),
        F.col(id_col).alias("id"),
        F.unhex(F.sha2(F.col(text_col).cast("string"), 256)).alias("digest"),
    )


def select_one_row_per_key(
    documents: DataFrame, key: Column, keys_df: DataFrame
) -> DataFrame:
    """Return one full row per key in ``keys_df``, a single column of distinct keys, using one shuffle.

    Rows are deduplicated within each partition first. Among rows that share a key, the choice is
    arbitrary but deterministic.
    """
    key_col = temp_column_name("key")
    rank_col = temp_column_name("rank")
    dedup_window = Window.partitionBy(key_col).orderBy(rank_col)
    # The window and the join share a shuffle only if the join key needs no cast between them. Avoid a
    # semi join for the same reason: Spark would push it below the window.
    key = key.cast(keys_df.schema[0].dataType)
    return (
        documents.withColumns(
            {key_col: key, rank_col: F.xxhash64(F.struct("*").cast("string"))}
        )
        .withColumn(rank_col, F.row_number().over(dedup_window))
        .filter(F.col(rank_col) == 1)
        .join(keys_df.toDF(key_col), key_col)
        .drop(key_col, rank_col)
    )
