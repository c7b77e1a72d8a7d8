"""Data quality audits of the raw exports, before cleaning masks their errors.

Each audit takes ``raw_tables``, a mapping from feed name to raw table.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import truncate_to_month, year_month
from starloom.operators.cleaning import SOURCE_ORDER, clean, convert
from starloom.operators.dedup import find_duplicate_rows
from starloom.operators.joins import find_orphans
from starloom.operators.sets import union_all
from starloom.retail import quality
from starloom.retail.feeds import CUSTOMERS, EVENTS, FEEDS, ORDERS, PRODUCTS, Feed
from starloom.session import map_concurrently
from starloom.workspace import materialize

ORDER_STATUSES = ("placed", "shipped", "delivered", "cancelled", "returned")

# Column constraints that a relational version of the warehouse would enforce.
NOT_NULL = ("order_timestamp", "payment_timestamp", "event_timestamp")
FOREIGN_KEYS = {"customer_id": CUSTOMERS, "product_id": PRODUCTS}
MAGNITUDE_LIMITS = {"price": 10**8, "unit_price": 10**8, "amount": 10**8}
MAX_LENGTHS = {
    "customer_id": 50,
    "product_id": 50,
    "order_id": 50,
    "payment_id": 50,
    "event_id": 50,
    "full_name": 255,
    "email": 255,
    "phone": 50,
    "city": 255,
    "product_name": 255,
    "category": 100,
    "currency": 10,
    "status": 50,
    "payment_method": 50,
    "event_type": 50,
}


def find_business_rule_violations(
    raw_tables: Mapping[str, DataFrame], valid_statuses: Sequence[str] = ORDER_STATUSES
) -> DataFrame:
    """Return ``(table_name, src_order, rule, record_id, bad_value)`` for each order or event violation.

    The rules are ``negative_quantity``, ``invalid_status`` (null or not in ``valid_statuses``, ignoring
    case) and ``unknown_product`` (an event whose product is missing from the cleaned products).
    """
    orders = convert(raw_tables["orders"], ORDERS.rules)
    events = convert(raw_tables["events"], EVENTS.rules)
    products = clean(raw_tables["products"], PRODUCTS.rules)
    is_valid_status = F.lower("status").isin(
        *(status.lower() for status in valid_statuses)
    )
    order_rules = {
        ("quantity", "negative_quantity"): F.col("quantity") < 0,
        ("status", "invalid_status"): F.isnull("status") | ~is_valid_status,
    }
    bad_order_value = F.when(
        F.col("column_name") == "status", F.col("status")
    ).otherwise(F.col("quantity").cast("string"))

    def format_violations(
        feed: Feed, violations: DataFrame, bad_value: Column
    ) -> DataFrame:
        return violations.select(
            F.lit(feed.raw_name).alias("table_name"),
            SOURCE_ORDER,
            "rule",
            F.col(feed.rules.key).alias("record_id"),
            bad_value.alias("bad_value"),
        )

    orphan_events = _label_violations(
        find_orphans(events, products, "product_id"), "product_id", "unknown_product"
    )
    return format_violations(
        ORDERS,
        _explode_violations(orders, _encode_violations(order_rules)),
        bad_order_value,
    ).unionByName(format_violations(EVENTS, orphan_events, F.col("product_id")))


def find_constraint_violations(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(table_name, src_order, column_name, rule)`` for each database constraint violation.

    The rules are ``not_null``, ``primary_key``, ``foreign_key``, ``length`` and ``range``. Parquet
    enforces none of them, so they are audited instead.
    """
    checked_tables = _materialize_feeds(raw_tables, _with_row_violations)
    return union_all(
        violations.select(
            F.lit(FEEDS[name].raw_name).alias("table_name"),
            SOURCE_ORDER,
            "column_name",
            "rule",
        )
        for name in checked_tables
        for violations in _find_feed_violations(FEEDS[name], checked_tables)
    )


def monthly_error_rates(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return read, rejected and flagged row counts and the error rate per feed and ``export_date`` month.

    Rejected rows are dropped during cleaning. Flagged rows pass cleaning but fail a quality check.
    """

    def label_outcome(name: str, df: DataFrame, outcome: str) -> DataFrame:
        return df.select(
            F.lit(FEEDS[name].raw_name).alias("table_name"),
            truncate_to_month("export_date").alias("month"),
            F.lit(outcome).alias("outcome"),
        )

    cleaned_tables = _materialize_feeds(
        raw_tables, lambda df, feed: clean(df, feed.rules)
    )
    outcome_dfs = []
    for name in raw_tables:
        outcome_dfs += [
            label_outcome(name, raw_tables[name], "read"),
            label_outcome(name, cleaned_tables[name], "kept"),
        ]
        if checks := [
            check
            for check in quality.get_runnable_checks(cleaned_tables)
            if check.inputs[0].name == name
        ]:
            violations = quality.violations(
                cleaned_tables, checks, carry=["export_date"]
            )
            outcome_dfs.append(
                label_outcome(
                    name,
                    violations.select("record_id", "export_date").distinct(),
                    "flagged",
                )
            )

    read_count, cleaned_count, flagged_count = (
        F.count_if(F.col("outcome") == outcome)
        for outcome in ("read", "kept", "flagged")
    )
    return (
        union_all(outcome_dfs)
        .groupBy("table_name", "month")
        .agg(
            year_month("month").alias("export_month"),
            read_count.alias("rows_read"),
            (read_count - cleaned_count).alias("rows_rejected"),
            flagged_count.alias("rows_flagged"),
            ((read_count - cleaned_count + flagged_count) / read_count).alias(
                "error_rate"
            ),
        )
        .drop("month")
    )


def _materialize_feeds(
    raw_tables: Mapping[str, DataFrame],
    transform: Callable[[DataFrame, Feed], DataFrame],
) -> dict[str, DataFrame]:
    """Transform and materialize each feed once, since parsing strings costs more than all the checks."""
    spark = next(iter(raw_tables.values())).sparkSession
    return map_concurrently(
        spark,
        lambda name: materialize(transform(raw_tables[name], FEEDS[name]), name),
        raw_tables,
    )


def _with_row_violations(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return each row's keys and a ``findings`` column listing its row-level constraint violations."""
    df, rules = convert(raw_df, feed.rules), {}
    for column in df.columns:
        if column == feed.rules.key or column in NOT_NULL:
            rules[column, "not_null"] = F.isnull(column)
        if column in MAX_LENGTHS:
            rules[column, "length"] = F.length(column) > MAX_LENGTHS[column]
        if column in MAGNITUDE_LIMITS:
            rules[column, "range"] = F.abs(column) >= MAGNITUDE_LIMITS[column]
    keys = [
        column
        for column in df.columns
        if column == feed.rules.key or column in FOREIGN_KEYS
    ]
    return df.select(SOURCE_ORDER, *keys, _encode_violations(rules).alias("findings"))


def _find_feed_violations(
    feed: Feed, checked_tables: Mapping[str, DataFrame]
) -> Iterator[DataFrame]:
    df = checked_tables[feed.name]
    key = feed.rules.key
    yield _explode_violations(df, F.col("findings"))
    yield _label_violations(
        find_duplicate_rows(df.filter(F.isnotnull(key)), key), key, "primary_key"
    )
    for column, parent in FOREIGN_KEYS.items():
        if (
            column in df.columns
            and parent is not feed
            and parent.name in checked_tables
        ):
            parent_keys = checked_tables[parent.name].select(column).distinct()
            yield _label_violations(
                find_orphans(df, parent_keys, column), column, "foreign_key"
            )


def _encode_violations(rules: Mapping[tuple[str, str], Column]) -> Column:
    """Encode a row's violations as a space-separated string of ``column:rule`` labels."""
    return F.concat_ws(
        " ",
        *(F.when(is_violated, ":".join(label)) for label, is_violated in rules.items()),
    )


def _explode_violations(df: DataFrame, encoded_violations: Column) -> DataFrame:
    """Explode to one row per violation, adding ``column_name`` and ``rule`` columns."""
    parts = F.split("finding", ":")
    exploded_df = df.withColumn(
        "finding", F.explode(F.split(F.nullif(encoded_violations, F.lit("")), " "))
    )
    return exploded_df.withColumns({"column_name": parts[0], "rule": parts[1]})


def _label_violations(violations: DataFrame, column: str, rule: str) -> DataFrame:
    return violations.withColumns({"column_name": F.lit(column), "rule": F.lit(rule)})
