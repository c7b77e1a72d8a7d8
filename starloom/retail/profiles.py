"""Column-level profiling of the raw exports, before cleaning masks data quality issues."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import safe_timestamp
from starloom.functions.numbers import safe_numeric, safe_quantity
from starloom.functions.text import strip
from starloom.operators.sets import union_all
from starloom.retail.feeds import FEEDS
from starloom.session import create_small_dataframe

# Maps each converter that can fail to a parser that returns null on that failure.
_PARSERS = {
    safe_numeric: safe_numeric,
    safe_quantity: safe_numeric,
    safe_timestamp: safe_timestamp,
}


def profile_exports(raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact null, blank, unparseable and distinct counts, and the mode, per table and column.

    Values are compared after trimming whitespace. Ties for ``top_value`` go to the smallest value.
    ``unreadable_count`` is null unless the column is numeric or a timestamp. Each table is scanned
    once, and each distinct value in a column is parsed once.
    """
    converters = {
        (FEEDS[name].raw_name, *item)
        for name in raw_dfs
        for item in FEEDS[name].rules.converters.items()
    }
    unpivoted_df = union_all(
        df.unpivot(
            [], list(FEEDS[name].rules.converters), "column_name", "value"
        ).select(
            F.lit(FEEDS[name].raw_name).alias("table_name"),
            "column_name",
            strip("value").alias("value"),
        )
        for name, df in raw_dfs.items()
    )
    # Add a zero-count row per column so that empty tables still appear in the result.
    zero_count_rows = [(table, column, None, 0) for table, column, _ in converters]
    counts_df = unpivoted_df.groupBy(unpivoted_df.columns).count()
    counts_df = counts_df.union(
        create_small_dataframe(
            unpivoted_df.sparkSession,
            zero_count_rows,
            "t string, c string, v string, n long",
        )
    )

    value, count = F.col("value"), F.col("count")
    is_non_empty = value != ""
    is_unparseable = F.lit(None)
    for parser in (safe_numeric, safe_timestamp):
        parsed_columns = [
            f"{table}.{column}"
            for table, column, converter in converters
            if _PARSERS.get(converter) is parser
        ]
        uses_parser = F.concat_ws(".", "table_name", "column_name").isin(parsed_columns)
        is_unparseable = F.when(
            uses_parser, is_non_empty.eqNullSafe(True) & parser(value).isNull()
        ).otherwise(is_unparseable)

    most_frequent = F.min(
        F.when(is_non_empty, F.struct((-count).alias("rarity"), value))
    )
    return counts_df.groupBy("table_name", "column_name").agg(
        F.sum(count).alias("row_count"),
        F.sum(F.when(value.isNull(), count).otherwise(0)).alias("null_count"),
        F.sum(F.when(value == "", count).otherwise(0)).alias("blank_count"),
        F.sum(is_unparseable.cast("long") * count).alias("unreadable_count"),
        F.count_if(is_non_empty).alias("distinct_values"),
        most_frequent["value"].alias("top_value"),
        F.zeroifnull(-most_frequent["rarity"]).alias("top_count"),
    )
