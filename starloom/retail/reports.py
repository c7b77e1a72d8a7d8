"""The five standard sales reports over the star schema.

All statuses and currencies are included, with no currency conversion. Unless ``exclude_unknown`` is
set, ``UNKNOWN`` is ranked like any other member, which shows how much business is unattributed.

Facts are aggregated before the dimension join to avoid skew: even a customer or product with a third
of all orders joins as one row. Foreign keys need not be resolved, since unmatched keys are grouped
under ``UNKNOWN`` after the join. Every input is scanned once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import month_name
from starloom.functions.numbers import sum_money
from starloom.operators.ranking import top_k
from starloom.retail import analytics
from starloom.retail.star import is_known, aggregate_by_member
from starloom.retail.tables import DIM_CUSTOMER, DIM_PRODUCT


def top_customers(
    fact_order: DataFrame,
    dim_customer: DataFrame,
    k: int = 10,
    *,
    exclude_unknown: bool = False,
) -> DataFrame:
    """Return the top ``k`` customers by total spend."""
    orders_df = fact_order.withColumnRenamed("total_amount", "total_spent")
    customers_df = dim_customer.select("customer_id", "full_name")
    spend_df = aggregate_by_member(
        orders_df,
        customers_df,
        DIM_CUSTOMER,
        [sum_money("total_spent").alias("total_spent")],
    )
    return _select_top_k(spend_df, "total_spent", "customer_id", k, exclude_unknown)


def monthly_revenue(fact_order: DataFrame) -> DataFrame:
    """Return revenue for each calendar month that has orders, sorted chronologically."""
    return aggregate_revenue_by_month(fact_order).orderBy("year", "month")


def aggregate_revenue_by_month(fact_order: DataFrame) -> DataFrame:
    """Return the same rows as ``monthly_revenue``, unsorted."""
    return (
        fact_order.groupBy(
            F.year("date_id").alias("year"), F.month("date_id").alias("month")
        )
        .agg(sum_money("total_amount").alias("revenue"))
        .select(
            "year", "month", month_name(F.col("month")).alias("month_name"), "revenue"
        )
    )


def top_products(
    fact_order: DataFrame,
    dim_product: DataFrame,
    k: int = 10,
    *,
    exclude_unknown: bool = False,
) -> DataFrame:
    """Return the top ``k`` products by units sold, with their order counts."""
    # The fact table's grain is one row per order, so the row count equals the distinct order count.
    measures = {"total_quantity_sold": F.col("quantity"), "number_of_orders": F.lit(1)}
    products_df = dim_product.select("product_id", "product_name", "category")
    aggregations = [F.sum(name).alias(name) for name in measures]
    sales_df = aggregate_by_member(
        fact_order.withColumns(measures), products_df, DIM_PRODUCT, aggregations
    )
    return _select_top_k(
        sales_df, "total_quantity_sold", "product_id", k, exclude_unknown
    )


def top_customer_activity(
    fact_order: DataFrame,
    fact_event: DataFrame,
    dim_customer: DataFrame,
    k: int = 5,
    *,
    exclude_unknown: bool = False,
) -> DataFrame:
    """Return the latest event date for each of the top ``k`` customers, ranked by total spend."""
    metric_dfs = [
        analytics.with_order_metrics(fact_order),
        analytics.with_activity_metrics(fact_event),
    ]
    buyers_df = analytics.aggregate_customer_metrics(dim_customer, metric_dfs).filter(
        "order_count > 0"
    )
    top_spenders_df = _select_top_k(
        buyers_df, "total_spent", "customer_id", k, exclude_unknown
    )
    return top_spenders_df.select("customer_id", "last_activity_date")


def customers_without_orders(
    dim_customer: DataFrame, fact_order: DataFrame
) -> DataFrame:
    """Return the known customers with no orders, sorted by ``customer_id``."""
    return (
        dim_customer.filter(is_known("customer_id"))
        .join(fact_order.select("customer_id").distinct(), "customer_id", "left_anti")
        .select("customer_id", "full_name", "email", "created_at")
        .orderBy("customer_id")
    )


def _select_top_k(
    totals_df: DataFrame, measure: str, key: str, k: int, exclude_unknown: bool
) -> DataFrame:
    return top_k(
        totals_df.filter(is_known(key)) if exclude_unknown else totals_df,
        measure,
        key,
        k,
    )
