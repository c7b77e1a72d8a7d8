"""Find duplicate products listed under multiple product ids.

Two cleaned products are duplicates if their name and category match exactly. The category
comparison is null-safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import sum_money
from starloom.operators.columns import zero_if_null
from starloom.operators.pairs import generate_pairs_within_groups
from starloom.retail.star import is_known

PRODUCT_MATCH_COLUMNS = ("product_name", "category")


def find_duplicate_pairs(products: DataFrame) -> DataFrame:
    """Return ``(id1, id2, category)`` for each pair of duplicate listings, with ``id1 < id2``."""
    pairs = generate_pairs_within_groups(products, PRODUCT_MATCH_COLUMNS, "product_id")
    return pairs.select(
        F.col("first").alias("id1"), F.col("second").alias("id2"), "category"
    )


def aggregate_duplicate_sales(products: DataFrame, fact_order: DataFrame) -> DataFrame:
    """Sum units and revenue for each group of duplicate listings, keyed by its minimum product id."""
    sales = fact_order.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), sum_money("total_amount").alias("revenue")
    )
    return (
        products.filter(is_known("product_id"))
        .join(sales, "product_id", "left")
        .groupBy(*PRODUCT_MATCH_COLUMNS)
        .agg(
            F.min("product_id").alias("master_id"),
            F.count("*").alias("listings"),
            F.sum("units").alias("units"),
            sum_money("revenue").alias("revenue"),
        )
        .filter("listings > 1")
        .select("master_id", *PRODUCT_MATCH_COLUMNS, "listings", "units", "revenue")
        .transform(zero_if_null, "units", "revenue")
    )
