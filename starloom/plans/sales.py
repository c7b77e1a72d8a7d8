"""Sales reports and analytics, computed directly from the shop's raw exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.numbers import line_total, sum_money
from starloom.plans.shop import ShopTables
from starloom.retail import analytics, reports, star
from starloom.retail.tables import FACT_ORDER


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten customers by total spend."""
    shop = ShopTables(spark, folder)
    return reports.top_customers(shop.fact_order(), shop.dim_customer)


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per calendar month."""
    return reports.monthly_revenue(ShopTables(spark, folder).fact_order())


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by units sold."""
    shop = ShopTables(spark, folder)
    return reports.top_products(shop.fact_order(), shop.dim_product)


def top_customer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last activity date for each of the top five customers by total spend."""
    shop = ShopTables(spark, folder)
    return reports.top_customer_activity(
        shop.fact_order(), shop.fact_event(), shop.dim_customer
    )


def customers_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers who have never placed an order."""
    shop = ShopTables(spark, folder)
    return reports.customers_without_orders(shop.dim_customer, shop.fact_order())


def order_payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile orders against payments to find unpaid, underpaid and overpaid orders."""
    shop = ShopTables(spark, folder)
    return analytics.order_payment_reconciliation(
        shop.fact_order(), shop.fact_payment()
    )


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return one profile row per customer with order, payment and event metrics.

    Payments are attributed to customers through the cleaned orders, including those excluded from the
    facts by the watermark. They are summed per order and joined to it, so orders are read and cleaned once.
    """
    shop = ShopTables(spark, folder)
    payment_totals = (
        shop.fact_payment()
        .groupBy("order_id")
        .agg(sum_money("amount").alias("total_paid"))
    )
    is_fact = star.is_after_watermark(FACT_ORDER)
    orders_with_payments = shop.cleaned("orders").join(
        payment_totals, "order_id", "full"
    )
    order_metrics = orders_with_payments.select(
        "customer_id",
        F.when(is_fact, 1).alias("order_count"),
        F.when(is_fact, line_total(F.col("quantity"), F.col("unit_price"))).alias(
            "total_spent"
        ),
        F.when(is_fact, F.to_date("order_timestamp")).alias("last_order_date"),
        "total_paid",
    )
    return analytics.build_customer_profiles(
        shop.dim_customer,
        [order_metrics, analytics.with_activity_metrics(shop.fact_event())],
    )


def category_city_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return quarterly sales by product category and customer city."""
    shop = ShopTables(spark, folder)
    return analytics.category_city_revenue(
        shop.fact_order(), shop.dim_customer, shop.dim_product
    )


def product_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Return the view-to-order conversion rate for each product."""
    shop = ShopTables(spark, folder)
    first_events = shop.fact_event().groupBy("customer_id", "product_id", "event_type")
    first_events = first_events.agg(F.min("date_id").alias("date_id"))
    first_events = star.resolve_keys(
        first_events, customer_id=shop.dim_customer, product_id=shop.dim_product
    )
    return analytics.product_conversion(first_events, shop.fact_order())


def order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate median and upper quantiles of order value per month."""
    return analytics.order_value_quantiles(ShopTables(spark, folder).fact_order())
