"""Access to a folder of shop exports at each stage of the warehouse pipeline."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import cleaning
from starloom.plans.inputs import read_table
from starloom.retail import staging, star
from starloom.retail.feeds import FEEDS
from starloom.retail.tables import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_EVENT,
    FACT_ORDER,
    FACT_PAYMENT,
)
from starloom.retail.warehouse import Warehouse
from starloom.session import map_concurrently
from starloom.sources.store import Store


class ShopTables:
    """The raw tables in a folder (``raw_customers``, ``raw_orders``, etc.) and those derived from them.

    Dimensions and facts are what an initial load would store, but as lazy DataFrames, so a report
    on them is a single Spark plan that reads and cleans only the columns it needs. Fact keys are cleaned
    but unresolved, so reports can resolve them after aggregating. Payment facts have no customer key.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, FEEDS[name].raw_name)

    def raw_tables(self, *names: str) -> dict[str, DataFrame]:
        """Return the raw tables for the named feeds (all five by default)."""
        return {name: self.raw(name) for name in names or FEEDS}

    def converted(self, name: str) -> DataFrame:
        return cleaning.convert(self.raw(name), FEEDS[name].rules)

    def cleaned(self, name: str) -> DataFrame:
        return cleaning.clean(self.raw(name), FEEDS[name].rules).select(
            *FEEDS[name].staging.columns
        )

    def staged(self, *names: str) -> Warehouse:
        """Stage the named feeds (all five by default) in a new temporary warehouse and return it."""
        store = Store.scratch(self.spark)
        map_concurrently(
            self.spark,
            lambda name: staging.stage(store, name, self.raw(name)),
            names or FEEDS,
        )
        return Warehouse(store)

    @cached_property
    def dim_customer(self) -> DataFrame:
        customers = self.cleaned("customers").filter(
            star.is_after_watermark(DIM_CUSTOMER)
        )
        return star.with_unknown_member(
            star.build_customer_members(customers), DIM_CUSTOMER
        )

    @cached_property
    def dim_product(self) -> DataFrame:
        return star.with_unknown_member(
            star.build_product_members(self.cleaned("products")), DIM_PRODUCT
        )

    def fact_order(self) -> DataFrame:
        return star.build_order_facts(
            self.cleaned("orders").filter(star.is_after_watermark(FACT_ORDER))
        )

    def fact_payment(self) -> DataFrame:
        return star.build_payment_facts(
            self.cleaned("payments").filter(star.is_after_watermark(FACT_PAYMENT))
        )

    def fact_event(self) -> DataFrame:
        return star.build_event_facts(
            self.cleaned("events").filter(star.is_after_watermark(FACT_EVENT))
        )
