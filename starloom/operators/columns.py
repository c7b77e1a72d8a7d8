"""Helpers for standardising columns and conforming them to an expected schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import register_pickle_by_value

register_pickle_by_value(__name__)


def standardize_name(name: str) -> str:
    """Lowercase and trim a name, replacing each remaining space with an underscore."""
    return name.lower().strip().replace(" ", "_")


def standardize_columns(rows: DataFrame) -> DataFrame:
    """Standardise all column names, so that `` Order ID`` becomes ``order_id``."""
    names = [standardize_name(name) for name in rows.columns]
    if len(set(names)) < len(names):
        raise ValueError(f"Column names collide once standardised: {rows.columns}")
    return rows if names == rows.columns else rows.toDF(*names)


def conform_columns(rows: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast the columns in ``schema``, in order. Missing columns are filled with nulls."""
    existing_cols = set(rows.columns)
    return rows.selectExpr(
        *(
            f"CAST({quote_identifier(name) if name in existing_cols else 'NULL'} AS {dtype}) AS {quote_identifier(name)}"
            for name, dtype in schema.items()
        )
    )


def with_columns_no_pushdown(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Apply ``withColumns`` and block predicate pushdown, for expensive expressions used in filters or joins.

    Spark pushes a filter below a projection by inlining the expressions, which evaluates them
    twice. It never does so if part of the projection is non-deterministic, hence the always-true
    predicate on the partition id. Unused columns are still pruned.
    """
    projected_df = rows.withColumns({**columns, "_partition": F.spark_partition_id()})
    return projected_df.filter("_partition >= 0").drop("_partition")


def zero_if_null(rows: DataFrame, *names: str) -> DataFrame:
    """Replace nulls with zeros of the same type, e.g. in counts and sums after an outer join."""
    return rows.withColumns({name: F.zeroifnull(name) for name in names})


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so Spark treats it literally, even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"
