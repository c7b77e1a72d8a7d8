"""Queries that clean the shop's exports."""

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.shop import ShopTables
from starloom.retail import staging
from starloom.retail.feeds import EVENTS, ORDERS, PAYMENTS
from starloom.retail.tables import QUARANTINE
from starloom.session import map_concurrently
from starloom.sources.sql import CatalogDatabase
from starloom.sources.store import Store
from starloom.workspace import materialize

DAILY_VOLUMES_SQL = """
SELECT CAST(moment AS DATE) AS date_id,
       count_if(kind = 'order') AS order_count,
       count_if(kind = 'payment') AS payment_count,
       count_if(kind = 'event') AS event_count
FROM (
    SELECT order_timestamp AS moment, 'order' AS kind FROM stg_orders
    UNION ALL SELECT payment_timestamp, 'payment' FROM stg_payments
    UNION ALL SELECT event_timestamp, 'event' FROM stg_events
)
GROUP BY ALL
"""


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Stage customers, casting the columns and keeping the first row per id."""
    return _build_staging_table(spark, folder, "customers")


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """Stage products, keeping the first row per id if it has a name."""
    return _build_staging_table(spark, folder, "products")


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Stage orders, keeping the first row per id if it has a product, a timestamp and no negative amount."""
    return _build_staging_table(spark, folder, "orders")


def clean_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Stage payments, keeping the first row per id if it has a timestamp and a non-negative amount."""
    return _build_staging_table(spark, folder, "payments")


def clean_events(spark: SparkSession, folder: str) -> DataFrame:
    """Stage events not marked as bad, keeping the first row per id if it has a timestamp."""
    return _build_staging_table(spark, folder, "events")


def cleaning_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows read, kept and dropped by cleaning for each export."""
    return staging.cleaning_counts(ShopTables(spark, folder).raw_tables())


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the rows dropped by cleaning and return each with its rejection reason."""
    store = Store.scratch(spark)
    staging.quarantine(store, ShopTables(spark, folder).raw_tables())
    return store.read(QUARANTINE).drop("raw_data")


def recoverable_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find keys that were dropped because of an invalid first row but have a later valid row."""
    return staging.recoverable_keys(ShopTables(spark, folder).raw_tables())


def canonical_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order, customer and product ids of each raw order row, normalized as join keys."""
    orders_df = ShopTables(spark, folder).converted("orders")
    return orders_df.select("src_order", "order_id", "customer_id", "product_id")


def parsed_order_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parsed unit price and quantity of each raw order row."""
    return (
        ShopTables(spark, folder)
        .converted("orders")
        .select("src_order", "unit_price", "quantity")
    )


def parsed_event_times(spark: SparkSession, folder: str) -> DataFrame:
    """The time that every raw event row's text stands for, null if it is unreadable."""
    return (
        ShopTables(spark, folder)
        .converted("events")
        .select("src_order", "event_timestamp")
    )


def daily_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Load staged orders, payments and events into a SQL database and count their rows per date."""
    shop = ShopTables(spark, folder)
    with CatalogDatabase.scratch(spark) as database:
        map_concurrently(
            spark,
            lambda feed: database.replace(feed.staging.name, shop.cleaned(feed.name)),
            (ORDERS, PAYMENTS, EVENTS),
        )
        return materialize(database.query(DAILY_VOLUMES_SQL), "daily-volumes")


def _build_staging_table(spark: SparkSession, folder: str, feed_name: str) -> DataFrame:
    return staging.stage(
        Store.scratch(spark), feed_name, ShopTables(spark, folder).raw(feed_name)
    )
