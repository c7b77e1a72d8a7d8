"""Definitions of the five retail feeds: their readers, cleaning rules, and staging and target tables."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from starloom.functions.dates import safe_timestamp
from starloom.functions.numbers import clean_id, safe_numeric, safe_quantity
from starloom.functions.text import clean_lower, clean_text, clean_upper, parse_flag
from starloom.operators.cleaning import SOURCE_ORDER, CleaningRules
from starloom.retail import tables
from starloom.sources.extract import Source
from starloom.sources.store import Table
from starloom.sources.text_files import read_csv, read_json, read_json_lines, read_xml
from starloom.sources.xlsx import read_xlsx


@dataclass(frozen=True, eq=False)
class Feed:
    """Configuration for one export. ``file_name`` is a file or directory inside the source directory.

    ``line_reader`` reads the line-delimited variant of the format, if there is one.
    """

    name: str
    file_name: str
    reader: Callable[..., DataFrame]
    rules: CleaningRules
    staging: Table
    target: Table
    line_reader: Callable[..., DataFrame] | None = None

    @property
    def raw_name(self) -> str:
        return f"raw_{self.name}"

    @property
    def raw_schema(self) -> str:
        """DDL schema of the raw table: source position, export date, then the staging columns as strings."""
        fields = ", ".join(f"{name} string" for name in self.staging.columns)
        return f"{SOURCE_ORDER} bigint, export_date date, {fields}"

    def source(
        self, *, line_per_record: bool = False, fixed_columns: bool = False
    ) -> Source:
        """Build the feed's ``Source``, with inferred columns or, if ``fixed_columns``, the staging columns."""
        reader = self.line_reader if line_per_record else self.reader
        if reader is None:
            raise ValueError(f"{self.file_name} has no layout with one record per line")
        columns = list(self.staging.columns) if fixed_columns else None
        return Source(
            self.name,
            self.file_name,
            reader,
            columns,
            (self.rules.key, *self.rules.required),
        )


CUSTOMERS = Feed(
    name="customers",
    file_name="customers.csv",
    reader=read_csv,
    rules=CleaningRules(
        key="customer_id",
        converters={
            "customer_id": clean_id,
            "full_name": clean_text,
            "email": clean_lower,
            "phone": clean_text,
            "city": clean_text,
            "created_at": safe_timestamp,
        },
    ),
    staging=tables.STG_CUSTOMERS,
    target=tables.DIM_CUSTOMER,
    line_reader=partial(read_csv, multiline=False),
)
PRODUCTS = Feed(
    name="products",
    file_name="products.xlsx",
    reader=partial(read_xlsx, sheet="products"),
    rules=CleaningRules(
        key="product_id",
        converters={
            "product_id": clean_id,
            "product_name": clean_text,
            "category": clean_text,
            "price": safe_numeric,
            "currency": clean_upper,
            "is_active": parse_flag,
        },
        required=("product_name",),
    ),
    staging=tables.STG_PRODUCTS,
    target=tables.DIM_PRODUCT,
)
ORDERS = Feed(
    name="orders",
    file_name="orders.json",
    reader=read_json,
    rules=CleaningRules(
        key="order_id",
        converters={
            "order_id": clean_id,
            "customer_id": clean_id,
            "product_id": clean_id,
            "quantity": safe_quantity,
            "unit_price": safe_numeric,
            "currency": clean_upper,
            "order_timestamp": safe_timestamp,
            "status": clean_text,
        },
        required=("product_id", "order_timestamp"),
        non_negative=("quantity", "unit_price"),
        always_present=("customer_id",),
    ),
    staging=tables.STG_ORDERS,
    target=tables.FACT_ORDER,
    line_reader=read_json_lines,
)
PAYMENTS = Feed(
    name="payments",
    file_name="payments.csv",
    reader=partial(read_csv, separator="^"),
    rules=CleaningRules(
        key="payment_id",
        converters={
            "payment_id": clean_id,
            "order_id": clean_id,
            "payment_method": clean_text,
            "amount": safe_numeric,
            "currency": clean_upper,
            "payment_timestamp": safe_timestamp,
        },
        required=("amount", "payment_timestamp"),
        non_negative=("amount",),
    ),
    staging=tables.STG_PAYMENTS,
    target=tables.FACT_PAYMENT,
    line_reader=partial(read_csv, separator="^", multiline=False),
)
EVENTS = Feed(
    name="events",
    file_name="events.xml",
    reader=partial(read_xml, element="event"),
    rules=CleaningRules(
        key="event_id",
        converters={
            "event_id": clean_id,
            "customer_id": clean_id,
            "event_type": clean_lower,
            "event_timestamp": safe_timestamp,
            "product_id": clean_id,
        },
        required=("event_timestamp",),
        bad_key="BAD_ID",
    ),
    staging=tables.STG_EVENTS,
    target=tables.FACT_EVENT,
)

ALL_FEEDS = (CUSTOMERS, PRODUCTS, ORDERS, PAYMENTS, EVENTS)
FEEDS = {feed.name: feed for feed in ALL_FEEDS}


def sources(
    line_per_record: Collection[str] = (), fixed_columns: bool = False
) -> tuple[Source, ...]:
    """Build all five sources. For feeds named in ``line_per_record``, large files are split across tasks.

    ``fixed_columns`` skips the schema inference pass for JSON, XML and Excel, but a field missing
    from the source is then read as a null column instead of being absent.
    """
    return tuple(
        feed.source(
            line_per_record=feed.name in line_per_record, fixed_columns=fixed_columns
        )
        for feed in ALL_FEEDS
    )


SOURCES = sources()
