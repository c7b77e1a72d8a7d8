"""Analytics that span multiple tables of the star schema.

Each fact table is pre-aggregated to the result grain before it is joined to another, which avoids
fan-out and reduces a hot customer or order key to a single row in the join.
"""

from collections.abc import Iterable
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import MONEY_TYPE, MONEY_TOTAL_TYPE, sum_money
from starloom.operators.columns import zero_if_null
from starloom.operators.joins import skew_join
from starloom.retail.star import is_known, aggregate_by_member
from starloom.retail.tables import DIM_CUSTOMER

ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A KLL sketch of this size is exact up to this many values; beyond that, rank error is within 0.1%.
QUANTILE_SKETCH_SIZE = 4096

# Maps each customer profile column to the function that aggregates its row-level values.
_PROFILE_AGGREGATIONS = {
    "order_count": F.sum,
    "total_spent": sum_money,
    "last_order_date": F.max,
    "total_paid": sum_money,
    "event_count": F.sum,
    "last_activity_date": F.max,
}


def order_payment_reconciliation(
    fact_order: DataFrame, fact_payment: DataFrame
) -> DataFrame:
    """Reconcile each order against its payments as ``settled``, ``unpaid``, ``underpaid`` or ``overpaid``."""
    payment_totals = fact_payment.groupBy("order_id").agg(
        F.count("*").alias("payment_count"), sum_money("amount").alias("paid")
    )
    balance = F.col("balance")
    settlement = (
        F.when(balance == 0, "settled")
        .when(F.col("payment_count") == 0, "unpaid")
        .when(balance > 0, "underpaid")
        .when(balance < 0, "overpaid")
    )
    return (
        fact_order.select("order_id", "total_amount")
        .join(payment_totals, "order_id", "left")
        .transform(zero_if_null, "payment_count", "paid")
        .withColumn(
            "balance", (F.col("total_amount") - F.col("paid")).cast(MONEY_TOTAL_TYPE)
        )
        .withColumn("settlement", settlement)
    )


def with_order_metrics(fact_order: DataFrame) -> DataFrame:
    """Add row-level customer profile metrics to the order facts."""
    metrics = {
        "order_count": F.lit(1),
        "total_spent": F.col("total_amount"),
        "last_order_date": F.col("date_id"),
    }
    return fact_order.withColumns(metrics)


def with_activity_metrics(fact_event: DataFrame) -> DataFrame:
    """Add row-level customer profile metrics to the event facts."""
    return fact_event.withColumns(
        {"event_count": F.lit(1), "last_activity_date": F.col("date_id")}
    )


def aggregate_customer_metrics(
    dim_customer: DataFrame, metric_dfs: Iterable[DataFrame], how: str = "left"
) -> DataFrame:
    """Aggregate the profile columns present in any of ``metric_dfs`` by customer. See ``aggregate_by_member``."""
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )
    aggregations = [
        agg_func(name).alias(name)
        for name, agg_func in _PROFILE_AGGREGATIONS.items()
        if name in combined_df.columns
    ]
    return aggregate_by_member(
        combined_df, dim_customer.select("customer_id"), DIM_CUSTOMER, aggregations, how
    )


def customer_summary(
    dim_customer: DataFrame,
    fact_order: DataFrame,
    fact_payment: DataFrame,
    fact_event: DataFrame,
) -> DataFrame:
    """Return one profile row per customer with order, payment and event metrics."""
    payment_metrics = fact_payment.withColumnRenamed("amount", "total_paid")
    return build_customer_profiles(
        dim_customer,
        [
            with_order_metrics(fact_order),
            payment_metrics,
            with_activity_metrics(fact_event),
        ],
    )


def build_customer_profiles(
    dim_customer: DataFrame, metric_dfs: Iterable[DataFrame]
) -> DataFrame:
    """Build the ``customer_summary`` result from DataFrames that together provide every profile column."""
    totals = aggregate_customer_metrics(dim_customer, metric_dfs, "full")
    return zero_if_null(
        totals, "order_count", "total_spent", "total_paid", "event_count"
    )


def category_city_revenue(
    fact_order: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Aggregate orders, units, revenue and distinct customers by quarter, product category and city.

    Customers missing from the dimension count as a single ``UNKNOWN`` customer with a null city.
    """
    quarter_columns = [
        F.year("date_id").alias("year"),
        F.quarter("date_id").alias("quarter"),
    ]
    customer_totals = (
        skew_join(
            fact_order,
            dim_product.select("product_id", "category"),
            "product_id",
            "left",
        )
        .groupBy(*quarter_columns, "category", "customer_id")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("quantity").alias("units"),
            sum_money("total_amount").alias("revenue"),
        )
    )
    known_customers = dim_customer.filter(is_known("customer_id")).select(
        "customer_id", "city", F.lit(1).alias("known")
    )
    return (
        skew_join(customer_totals, known_customers, "customer_id", "left")
        .groupBy("year", "quarter", "category", "city")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.sum("units").alias("units"),
            sum_money("revenue").alias("revenue"),
            (F.count("known") + F.max(F.isnull("known").cast("long"))).alias(
                "customers"
            ),
        )
    )


def product_conversion(fact_event: DataFrame, fact_order: DataFrame) -> DataFrame:
    """Return the fraction of each viewed product's known viewers who ordered it on or after their first view."""
    join_keys = ["product_id", "customer_id"]
    has_known_keys = is_known("product_id") & is_known("customer_id")
    views = fact_event.filter(has_known_keys & (F.col("event_type") == "view"))
    first_views = views.groupBy(join_keys).agg(F.min("date_id").alias("first_view"))
    last_orders = (
        fact_order.filter(has_known_keys)
        .groupBy(join_keys)
        .agg(F.max("date_id").alias("last_order"))
    )
    return (
        first_views.join(last_orders, join_keys, "left")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("viewers"),
            F.count_if(F.col("last_order") >= F.col("first_view")).alias("buyers"),
        )
        .withColumn("conversion", F.col("buyers") / F.col("viewers"))
    )


def order_value_quantiles(
    fact_order: DataFrame, sketch_size: int = QUANTILE_SKETCH_SIZE
) -> DataFrame:
    """Return the order count and the approximate median and upper quantiles of order value per month.

    The sketch stores integer cents, so every estimate is an actual order total from that month.
    """
    cents = (F.col("total_amount") * 100).cast("long")
    quantiles = {
        name: (
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)) * Decimal("0.01")
        ).cast(MONEY_TYPE)
        for name, rank in ORDER_VALUE_QUANTILES.items()
    }
    return (
        fact_order.filter(F.isnotnull("total_amount"))
        .groupBy(F.year("date_id").alias("year"), F.month("date_id").alias("month"))
        .agg(
            F.count("*").alias("order_count"),
            F.kll_sketch_agg_bigint(cents, sketch_size).alias("sketch"),
        )
        .withColumns(quantiles)
        .drop("sketch")
    )
