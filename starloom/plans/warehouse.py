"""Queries that stage the shop's exports and load them into a new, persisted warehouse."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.shop import ShopTables
from starloom.retail.integrity import check_integrity
from starloom.retail.tables import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    ETL_CONTROL,
    FACT_EVENT,
    FACT_ORDER,
    FACT_PAYMENT,
)
from starloom.retail.warehouse import TableLoadResult, Warehouse
from starloom.session import create_small_dataframe
from starloom.sources.store import Table


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the full star schema and return each table's inserted row count, total row count and watermark."""
    load_results = ShopTables(spark, folder).staged().load()
    return create_small_dataframe(
        spark, map(astuple, load_results), TableLoadResult.SCHEMA
    )


def load_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Load the customer dimension: the unknown member and every customer with a sign-up timestamp."""
    return _load_and_read_table(
        ShopTables(spark, folder).staged("customers"), DIM_CUSTOMER
    )


def load_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Load the product dimension: the unknown member and every cleaned product."""
    return _load_and_read_table(
        ShopTables(spark, folder).staged("products"), DIM_PRODUCT
    )


def load_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Load the date dimension: every date with an order, payment or event."""
    return _load_and_read_table(
        ShopTables(spark, folder).staged("orders", "payments", "events"), DIM_DATE
    )


def load_fact_order(spark: SparkSession, folder: str) -> DataFrame:
    """Load the order facts, with line totals and resolved customer and product keys."""
    warehouse = ShopTables(spark, folder).staged("customers", "products", "orders")
    return _load_and_read_table(warehouse, FACT_ORDER, DIM_CUSTOMER, DIM_PRODUCT)


def load_fact_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Load the payment facts, looking up each customer key from the staged order."""
    warehouse = ShopTables(spark, folder).staged("customers", "orders", "payments")
    return _load_and_read_table(warehouse, FACT_PAYMENT, DIM_CUSTOMER)


def load_fact_event(spark: SparkSession, folder: str) -> DataFrame:
    """Load the event facts, with resolved customer and product keys."""
    warehouse = ShopTables(spark, folder).staged("customers", "products", "events")
    return _load_and_read_table(warehouse, FACT_EVENT, DIM_CUSTOMER, DIM_PRODUCT)


def load_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full load and return the watermarks stored for the next run, with loaded row counts.

    Products have no timestamp, so their watermark is the run time, set here to the latest export date.
    """
    shop = ShopTables(spark, folder)
    latest_export_date = (
        shop.raw("products").agg(F.max("export_date").cast("timestamp_ntz")).first()[0]
    )
    warehouse = shop.staged()
    warehouse.load(run_time=latest_export_date)
    return warehouse.store.read(ETL_CONTROL)


def warehouse_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star schema, then validate every primary and foreign key in the stored tables."""
    warehouse = ShopTables(spark, folder).staged()
    warehouse.load()
    return check_integrity(warehouse.store)


def _load_and_read_table(
    warehouse: Warehouse, table: Table, *dimensions: Table
) -> DataFrame:
    warehouse.load([*dimensions, table])
    return warehouse.store.read(table)
