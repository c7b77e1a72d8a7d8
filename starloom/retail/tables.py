"""Table definitions for the retail warehouse: staging, logs and the star schema."""

from starloom.functions.numbers import EXACT_DECIMAL_TYPE, MONEY_TYPE
from starloom.sources.store import Table

_YEAR_PARTITION = {"year": "year(date_id)"}

STG_CUSTOMERS = Table(
    "stg_customers",
    {
        "customer_id": "string",
        "full_name": "string",
        "email": "string",
        "phone": "string",
        "city": "string",
        "created_at": "timestamp_ntz",
    },
    key=("customer_id",),
    maxima=("created_at",),
    is_open=True,
)
STG_PRODUCTS = Table(
    "stg_products",
    {
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "price": EXACT_DECIMAL_TYPE,
        "currency": "string",
        "is_active": "boolean",
    },
    key=("product_id",),
    is_open=True,
)
STG_ORDERS = Table(
    "stg_orders",
    {
        "order_id": "string",
        "customer_id": "string",
        "product_id": "string",
        "quantity": "int",
        "unit_price": EXACT_DECIMAL_TYPE,
        "currency": "string",
        "order_timestamp": "timestamp_ntz",
        "status": "string",
    },
    key=("order_id",),
    maxima=("order_timestamp",),
    is_open=True,
)
STG_PAYMENTS = Table(
    "stg_payments",
    {
        "payment_id": "string",
        "order_id": "string",
        "payment_method": "string",
        "amount": EXACT_DECIMAL_TYPE,
        "currency": "string",
        "payment_timestamp": "timestamp_ntz",
    },
    key=("payment_id",),
    maxima=("payment_timestamp",),
    is_open=True,
)
STG_EVENTS = Table(
    "stg_events",
    {
        "event_id": "string",
        "customer_id": "string",
        "event_type": "string",
        "event_timestamp": "timestamp_ntz",
        "product_id": "string",
    },
    key=("event_id",),
    maxima=("event_timestamp",),
    is_open=True,
)

DIM_CUSTOMER = Table(
    "dim_customer",
    {
        "customer_id": "string",
        "full_name": "string",
        "email": "string",
        "city": "string",
        "created_at": "timestamp_ntz",
    },
    key=("customer_id",),
    bucketed_by=("customer_id",),
)
DIM_PRODUCT = Table(
    "dim_product",
    {**STG_PRODUCTS.columns, "price": MONEY_TYPE},
    key=("product_id",),
    bucketed_by=("product_id",),
)
DIM_DATE = Table(
    "dim_date",
    {
        "date_id": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "day": "int",
        "day_of_week": "int",
        "day_name": "string",
        "month_name": "string",
    },
    key=("date_id",),
)
FACT_ORDER = Table(
    "fact_order",
    {
        "order_id": "string",
        "customer_id": "string",
        "product_id": "string",
        "date_id": "date",
        "quantity": "int",
        "unit_price": MONEY_TYPE,
        "total_amount": MONEY_TYPE,
        "status": "string",
    },
    key=("order_id",),
    partitions=_YEAR_PARTITION,
    bucketed_by=("order_id",),
)
FACT_PAYMENT = Table(
    "fact_payment",
    {
        "payment_id": "string",
        "order_id": "string",
        "customer_id": "string",
        "date_id": "date",
        "amount": MONEY_TYPE,
        "currency": "string",
        "payment_method": "string",
    },
    key=("payment_id",),
    partitions=_YEAR_PARTITION,
    bucketed_by=("payment_id",),
)
FACT_EVENT = Table(
    "fact_event",
    {
        "event_id": "string",
        "customer_id": "string",
        "product_id": "string",
        "date_id": "date",
        "event_type": "string",
    },
    key=("event_id",),
    partitions=_YEAR_PARTITION,
    bucketed_by=("event_id",),
)

# SCD Type 2: each version covers ``[valid_from, valid_to)``; the current one has a null ``valid_to``.
# Closed versions are in a separate partition, so closing more versions does not rewrite them.
CUSTOMER_HISTORY = Table(
    "customer_history",
    {
        "customer_id": "string",
        "valid_from": "date",
        "valid_to": "date",
        "full_name": "string",
        "email": "string",
        "city": "string",
    },
    key=("customer_id", "valid_from"),
    partitions={"is_latest": "valid_to IS NULL"},
    bucketed_by=("customer_id",),
)

# One row each time a table's watermark is saved, with the cumulative number of rows loaded.
ETL_CONTROL = Table(
    "etl_control",
    {
        "table_name": "string",
        "last_load_date": "timestamp_ntz",
        "rows_loaded": "bigint",
    },
)
ERROR_LOG = Table(
    "error_log",
    {
        "id": "bigint",
        "table_name": "string",
        "record_id": "string",
        "error_message": "string",
        "error_timestamp": "timestamp_ntz",
        "raw_data": "string",
    },
)
QUARANTINE = Table(
    "quarantine",
    {
        "table_name": "string",
        "src_order": "bigint",
        "record_id": "string",
        "reason": "string",
        "raw_data": "string",
    },
)

STAGING_TABLES = (STG_CUSTOMERS, STG_PRODUCTS, STG_ORDERS, STG_PAYMENTS, STG_EVENTS)
DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT, DIM_DATE)
FACTS = (FACT_ORDER, FACT_PAYMENT, FACT_EVENT)
STAR_SCHEMA = DIMENSIONS + FACTS
