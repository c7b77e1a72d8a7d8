"""Primary and foreign key checks for the stored star schema, since Parquet does not enforce constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.sets import union_all
from starloom.retail import star
from starloom.retail.tables import DIM_DATE, FACTS, STAR_SCHEMA
from starloom.sources.store import Store, Table


def check_integrity(store: Store) -> DataFrame:
    """Return ``(table_name, column_name, rule, rows_checked, violations)`` for every key in the schema.

    A row violates ``primary_key`` if its key is null or duplicated, and ``foreign_key`` if it has no
    matching dimension row. The loads never cause either, so a violation means that another process
    wrote to the store, or that two jobs wrote concurrently.
    """

    def count_by_value(table: Table, column: str) -> DataFrame:
        return store.read(table).groupBy(column).agg(F.count("*").alias("rows"))

    def summarize_check(
        counts_df: DataFrame, violation_expr: str, table: Table, column: str, rule: str
    ) -> DataFrame:
        return counts_df.agg(
            F.lit(table.name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"),
            F.zeroifnull(F.sum("rows")).alias("rows_checked"),
            F.zeroifnull(F.sum(F.when(F.expr(violation_expr), F.col("rows")))).alias(
                "violations"
            ),
        )

    summaries = []
    for table in STAR_SCHEMA:
        (key,) = table.key
        counts_df = count_by_value(table, key)
        summaries.append(
            summarize_check(
                counts_df, f"{key} IS NULL OR rows > 1", table, key, "primary_key"
            )
        )
    for fact_table in FACTS:
        for key, dimension in {
            **star.get_referenced_dimensions(fact_table),
            "date_id": DIM_DATE,
        }.items():
            dimension_counts_df = count_by_value(dimension, key).withColumnRenamed(
                "rows", "members"
            )
            counts_df = count_by_value(fact_table, key).join(
                dimension_counts_df, key, "left"
            )
            summaries.append(
                summarize_check(
                    counts_df, "members IS NULL", fact_table, key, "foreign_key"
                )
            )
    return union_all(summaries)
