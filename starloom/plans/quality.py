"""Data quality queries over the shop's exports."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.cleaning import SOURCE_ORDER
from starloom.plans.shop import ShopTables
from starloom.retail import audits, profiles, quality
from starloom.retail.feeds import FEEDS
from starloom.retail.tables import ERROR_LOG
from starloom.retail.warehouse import utc_now


def error_log(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the exports, run all data quality checks and return the resulting error log."""
    feed_names = ("customers", "orders", "payments", "events")
    store = ShopTables(spark, folder).staged(*feed_names).store
    quality.log_violations(
        store, {name: store.read(FEEDS[name].staging) for name in feed_names}, utc_now()
    )
    return store.read(ERROR_LOG)


def export_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each raw export column for missing, unparseable, distinct and most frequent values."""
    return profiles.profile_exports(ShopTables(spark, folder).raw_tables())


def invalid_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Find cleaned customers whose email is missing or has no ``@``."""
    return _run_check_after_cleaning(ShopTables(spark, folder), quality.INVALID_EMAIL)


def orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Find cleaned orders that reference a nonexistent customer."""
    return _run_check_after_cleaning(ShopTables(spark, folder), quality.ORPHAN_ORDER)


def orphan_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Find cleaned payments that reference a nonexistent order."""
    return _run_check_after_cleaning(ShopTables(spark, folder), quality.ORPHAN_PAYMENT)


def orphan_events(spark: SparkSession, folder: str) -> DataFrame:
    """Find cleaned events that reference a nonexistent customer."""
    return _run_check_after_cleaning(ShopTables(spark, folder), quality.ORPHAN_EVENT)


def duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find all rows with a duplicate customer id, before cleaning deduplicates them."""
    return _run_checks_before_cleaning(
        ShopTables(spark, folder), quality.DUPLICATE_CUSTOMER
    )


def negative_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find negative order prices and payment amounts, before cleaning drops them."""
    return _run_checks_before_cleaning(
        ShopTables(spark, folder), quality.NEGATIVE_PRICE, quality.NEGATIVE_AMOUNT
    )


def business_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find negative quantities, invalid order statuses and events that reference unknown products."""
    return audits.find_business_rule_violations(
        ShopTables(spark, folder).raw_tables("orders", "events", "products")
    )


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw rows that violate a relational key, not-null or size constraint."""
    return audits.find_constraint_violations(ShopTables(spark, folder).raw_tables())


def monthly_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly rate of rejected and flagged rows for each export."""
    return audits.monthly_error_rates(ShopTables(spark, folder).raw_tables())


def _run_check_after_cleaning(shop: ShopTables, check: quality.Check) -> DataFrame:
    return quality.violations(
        {feed.name: shop.cleaned(feed.name) for feed in check.inputs}, [check]
    )


def _run_checks_before_cleaning(shop: ShopTables, *checks: quality.Check) -> DataFrame:
    tables = {
        feed.name: shop.converted(feed.name)
        for check in checks
        for feed in check.inputs
    }
    return quality.violations(tables, checks, carry=[SOURCE_ORDER])
