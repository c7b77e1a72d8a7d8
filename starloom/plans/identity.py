"""Queries that resolve user ids from the ``id_links`` table and deduplicate shop customers and products."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.identity import customers, links, products
from starloom.plans.inputs import read_table
from starloom.plans.shop import ShopTables
from starloom.sources.store import Store


def resolve_linked_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Build the identity map, excluding unmigrated accounts. In all other rows, 0 is a regular id."""
    is_unmigrated = _is_account_row() & F.col("id2").eqNullSafe(links.SENTINEL_ID)
    return links.resolve_ids(
        read_table(spark, folder, "id_links").filter(~is_unmigrated)
    )


def resolve_all_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Build the identity map for all user ids, including unlinked ones. 0 always means no link."""
    return links.resolve_ids(
        read_table(spark, folder, "id_links"), sentinel=links.SENTINEL_ID
    )


def merge_observed_links(spark: SparkSession, folder: str) -> DataFrame:
    """Store the account migration map, merge in observed links, and return each id's old and new mapping."""
    links_df = read_table(spark, folder, "id_links")
    identity_map = links.IdentityMap(Store.scratch(spark))
    initial_version = identity_map.merge(links_df.filter(_is_account_row()))
    identity_map.merge(links_df.filter(~_is_account_row()))
    old_ids_df = identity_map.read(initial_version).withColumnRenamed(
        "new_id", "old_id"
    )
    return (
        identity_map.read()
        .join(old_ids_df, "id", "left")
        .select("id", "old_id", "new_id")
    )


def monthly_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Count monthly listeners by resolved identity rather than by account."""
    plays_df = read_table(spark, folder, "listening_logs")
    return links.count_monthly_listeners(plays_df, resolve_all_ids(spark, folder))


def merge_lookalike_names(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the same id to raw customer rows whose names differ only in case or homoglyphs."""
    names_df = (
        ShopTables(spark, folder).raw("customers").select("src_order", "full_name")
    )
    return customers.resolve_ids_by_name(names_df.toDF("id", "name"))


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customer accounts into identities by shared email, phone or homoglyph-normalized name."""
    return customers.build_identity_clusters(
        ShopTables(spark, folder).cleaned("customers")
    )


def merged_customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate spend per customer after merging accounts with the same homoglyph-normalized name."""
    shop = ShopTables(spark, folder)
    return customers.aggregate_spend_by_name(shop.dim_customer, shop.fact_order())


def duplicate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find all pairs of products with the same name and category."""
    return products.find_duplicate_pairs(ShopTables(spark, folder).cleaned("products"))


def duplicate_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales of products listed under multiple product ids."""
    shop = ShopTables(spark, folder)
    return products.aggregate_duplicate_sales(
        shop.cleaned("products"), shop.fact_order()
    )


def _is_account_row() -> Column:
    return F.col("origin") == "users"
