"""Transformations from cleaned rows to star schema dimensions and facts. These functions do not write data."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_parts, timestamp_literal
from starloom.functions.numbers import line_total, to_money
from starloom.operators.joins import lookup_or_default, skew_join
from starloom.operators.sets import union_all
from starloom.operators.sieve import prefilter_orphans
from starloom.retail.tables import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_EVENT,
    FACT_ORDER,
    FACT_PAYMENT,
)
from starloom.session import create_small_dataframe
from starloom.sources.store import Table

# Key of the dimension member that a fact references when its customer or product cannot be resolved.
UNKNOWN = "UNKNOWN"
UNKNOWN_MEMBERS = {
    DIM_CUSTOMER: {"customer_id": UNKNOWN, "full_name": "Unknown Customer"},
    DIM_PRODUCT: {"product_id": UNKNOWN, "product_name": "Unknown Product"},
}

# Tables loaded incrementally by watermark, mapped to the staging column compared against it.
TIME_COLUMNS = {
    DIM_CUSTOMER: "created_at",
    FACT_ORDER: "order_timestamp",
    FACT_PAYMENT: "payment_timestamp",
    FACT_EVENT: "event_timestamp",
}
INITIAL_WATERMARK = datetime(1900, 1, 1)


def is_after_watermark(table: Table, watermark: datetime = INITIAL_WATERMARK) -> Column:
    """Return a predicate for staged rows strictly after the watermark; always true if the table has none."""
    if table not in TIME_COLUMNS:
        return F.lit(True)
    return F.col(TIME_COLUMNS[table]) > timestamp_literal(watermark)


def is_known(key: str) -> Column:
    return F.col(key) != UNKNOWN


def get_referenced_dimensions(fact_table: Table) -> dict[str, Table]:
    """Map each of the fact table's foreign keys that may reference ``UNKNOWN`` to its dimension."""
    return {
        key: dimension
        for dimension in UNKNOWN_MEMBERS
        for key in dimension.key
        if key in fact_table.columns
    }


def build_unknown_member(spark: SparkSession, dimension: Table) -> DataFrame:
    row = [UNKNOWN_MEMBERS[dimension].get(name) for name in dimension.columns]
    return create_small_dataframe(spark, [row], dimension.schema)


def with_unknown_member(members_df: DataFrame, dimension: Table) -> DataFrame:
    """Add the ``UNKNOWN`` member to a dimension, replacing any source row that uses its key."""
    known_df = members_df.filter(is_known(*dimension.key))
    return known_df.unionByName(
        build_unknown_member(members_df.sparkSession, dimension)
    )


def build_customer_members(customers_df: DataFrame) -> DataFrame:
    return customers_df.select(*DIM_CUSTOMER.columns)


def build_product_members(products_df: DataFrame) -> DataFrame:
    return products_df.withColumn("price", to_money(F.col("price"))).select(
        *DIM_PRODUCT.columns
    )


def build_date_dimension(date_dfs: Iterable[DataFrame]) -> DataFrame:
    """Build one dimension row per distinct date from single-column DataFrames of dates or timestamps."""
    all_dates_df = union_all(
        df.select(F.to_date(*df.columns).alias("date_id")) for df in date_dfs
    )
    return (
        all_dates_df.filter(F.isnotnull("date_id"))
        .distinct()
        .withColumns(date_parts("date_id"))
    )


def build_order_facts(orders_df: DataFrame) -> DataFrame:
    """Build order facts, leaving foreign keys unresolved."""
    return orders_df.withColumns(
        {
            "date_id": F.to_date("order_timestamp"),
            "unit_price": to_money(F.col("unit_price")),
            "total_amount": line_total(F.col("quantity"), F.col("unit_price")),
        }
    ).select(*FACT_ORDER.columns)


def build_payment_facts(payments_df: DataFrame) -> DataFrame:
    """Build payment facts without ``customer_id``, which ``with_order_customer`` adds."""
    return payments_df.withColumns(
        {"date_id": F.to_date("payment_timestamp"), "amount": to_money(F.col("amount"))}
    ).select(*(name for name in FACT_PAYMENT.columns if name != "customer_id"))


def with_order_customer(payments_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Add ``customer_id`` to each payment fact from its order, leaving the key unresolved."""
    order_customers_df = orders_df.select("order_id", "customer_id")
    return skew_join(payments_df, order_customers_df, "order_id", "left").select(
        *FACT_PAYMENT.columns
    )


def build_event_facts(events_df: DataFrame) -> DataFrame:
    """Build event facts, leaving foreign keys unresolved."""
    return events_df.withColumn("date_id", F.to_date("event_timestamp")).select(
        *FACT_EVENT.columns
    )


def resolve_keys(facts: DataFrame, **dimension_dfs: DataFrame) -> DataFrame:
    """Set each named foreign key to ``UNKNOWN`` where its dimension has no match, so no fact is dropped."""
    for key, dimension_df in dimension_dfs.items():
        facts = lookup_or_default(facts, dimension_df, key, UNKNOWN)
    return facts


def resolve_stored_keys(facts: DataFrame, **dimension_dfs: DataFrame) -> DataFrame:
    """Like ``resolve_keys``, but shuffle only potential orphans. Use for tables that are cheap to rescan."""
    matched_df, candidates_df = prefilter_orphans(facts, **dimension_dfs)
    return matched_df.fillna(UNKNOWN, list(dimension_dfs)).unionByName(
        resolve_keys(candidates_df, **dimension_dfs)
    )


def aggregate_by_member(
    facts: DataFrame,
    members_df: DataFrame,
    dimension: Table,
    aggregations: Sequence[Column],
    how: str = "left",
) -> DataFrame:
    """Aggregate facts by dimension member, including the columns of ``members_df``. Keys need not be resolved.

    Facts are pre-aggregated by key, so the dimension is joined once, against one row per key. Unmatched
    keys are then grouped under ``UNKNOWN`` using the same aggregations, which must therefore support
    re-aggregation, as sum and max do. ``how="full"`` keeps members without facts.
    """
    (key,) = dimension.key
    joined_df = (
        facts.groupBy(key)
        .agg(*aggregations)
        .join(members_df.withColumn("_is_member", F.lit(True)), key, how)
    )
    resolved_columns = (
        F.when(F.col("_is_member"), F.col(name))
        .otherwise(UNKNOWN_MEMBERS[dimension].get(name))
        .alias(name)
        for name in members_df.columns
    )
    return joined_df.groupBy(*resolved_columns).agg(*aggregations)
