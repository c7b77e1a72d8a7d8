"""Track the original order of records in their source files.

DataFrames are unordered, but deduplication keeps the *first* row per key. Every reader therefore
adds a ``src_order`` struct that sorts by file name and then by position in the file. It is computed
within the scan task, so it requires no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.cleaning import SOURCE_ORDER
from starloom.operators.columns import quote_identifier
from starloom.operators.ranking import add_row_numbers
from starloom.workspace import materialize


def src_order_from_position(
    file: Column, position: Column, split: Column | None = None
) -> Column:
    """Build the ``src_order`` column from a record's position within a file or file split."""
    split = F.lit(0) if split is None else split
    return F.struct(
        file.alias("file"),
        split.cast("long").alias("split"),
        position.cast("long").alias("position"),
    ).alias(SOURCE_ORDER)


def src_order_from_scan() -> Column:
    """Build the ``src_order`` column for a file scan. Select it before any filter or shuffle."""
    return src_order_from_position(
        F.col("_metadata.file_path"),
        F.monotonically_increasing_id(),
        split=F.col("_metadata.file_block_start"),
    )


def materialize_with_row_numbers(df: DataFrame, output_column: str) -> DataFrame:
    """Materialize a reader's output and add 1-based row numbers in source order."""
    src_order = F.col(SOURCE_ORDER)
    return add_row_numbers(
        materialize(df, "records"),
        src_order.dropFields("position"),
        src_order["position"],
        output_column,
    )


def with_row_numbers(df: DataFrame, output_column: str = "row_no") -> DataFrame:
    """Replace ``src_order`` in a reader's output with a 1-based row number as the first column."""
    data_columns = [
        quote_identifier(column) for column in df.columns if column != SOURCE_ORDER
    ]
    return materialize_with_row_numbers(df, output_column).select(
        output_column, *data_columns
    )
