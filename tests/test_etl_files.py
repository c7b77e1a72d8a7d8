"""Tests for the daily ETL job on export files. All files, including the corrupt ones, are synthetic."""

import json
from decimal import Decimal

import pytest

from starloom.retail import etl, staging, tables
from starloom.retail.feeds import FEEDS, sources
from starloom.sources.store import Store
from tests.support import column, make_export, collect_sorted, write_workbook

VALID_ORDER = {
    "order_id": 1,
    "product_id": 1,
    "quantity": 1,
    "unit_price": 5,
    "order_timestamp": "2024-01-01",
}
ORDER_JSON = json.dumps(VALID_ORDER)
MANY_CUSTOMERS = "".join(f"{key},Ann\n" for key in range(2, 25_000))


def workbook_row(*texts: str) -> str:
    return (
        "<row>"
        + "".join(f'<c t="inlineStr"><is><t>{text}</t></is></c>' for text in texts)
        + "</row>"
    )


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory) -> Store:
    store = Store(spark, tmp_path_factory.mktemp("staged"))
    for name in ("customers", "orders"):
        staging.stage(store, name, make_export(spark, name, "old"))
    return store


def test_loads_all_formats_with_unnormalized_missing_and_extra_columns(
    spark, store, tmp_path
):
    (tmp_path / "customers.csv").write_text(
        "Customer ID,Full Name,Created At\n7.0,Ann,2024-01-01\n"
    )
    write_workbook(
        tmp_path / "products.xlsx",
        workbook_row("PRODUCT ID", "Product Name") + workbook_row("3", "Lamp"),
    )
    (tmp_path / "orders.json").write_text(
        '[{"Order ID": 1, "Customer ID": 7, "Product ID": 3, "Quantity": 2, "Unit Price": 1.25,'
        ' "Order Timestamp": "13.03.2024", "Load": "heavy", "gift.note": "hi"}]'
    )
    (tmp_path / "payments.csv").write_text(
        "payment_id^order_id^amount^payment_timestamp\n9^1^2.50^2024-03-14\n"
    )
    (tmp_path / "events.xml").write_text(
        "<log><event EVENT_ID='4'><Customer_Id>007</Customer_Id><product_id>8</product_id>"
        "<EVENT_TIMESTAMP>2024-03-12</EVENT_TIMESTAMP></event></log>"
    )

    assert sorted(etl.run_etl(spark, tmp_path, store.root).sources_read) == sorted(
        FEEDS
    )
    orders, payments, events = map(store.read, tables.FACTS)
    assert collect_sorted(orders, "customer_id", "product_id", "total_amount") == [
        ("7", "3", Decimal("2.50"))
    ]
    assert collect_sorted(payments, "customer_id", "amount") == [("7", Decimal("2.50"))]
    assert collect_sorted(events, "customer_id", "product_id", "event_type") == [
        ("7", "UNKNOWN", None)
    ]
    assert store.read_as_stored(tables.STG_PRODUCTS).columns == [
        "product_id",
        "product_name",
    ]
    assert collect_sorted(
        store.read_as_stored(tables.STG_ORDERS), "load", "`gift.note`"
    ) == [("heavy", "hi")]


def test_keeps_orders_without_amount_columns_but_rejects_null_prices(
    spark, store, tmp_path
):
    minimal_order = {
        name: VALID_ORDER[name]
        for name in ("order_id", "product_id", "order_timestamp")
    }
    overrides = [
        {"currency": "usd"},
        {"product_id": 9},
        {"order_id": 2, "order_timestamp": "?"},
        {"order_id": 3},
    ]
    (tmp_path / "orders.json").write_text(
        json.dumps([minimal_order | override for override in overrides])
    )
    etl.run_etl(spark, tmp_path, store.root)
    staged_rows = collect_sorted(
        store.read(tables.STG_ORDERS), "order_id", "product_id", "currency", "quantity"
    )
    assert staged_rows == [("1", "1", "USD", None), ("3", "1", None, None)]
    assert collect_sorted(
        store.read(tables.FACT_ORDER), "order_id", "total_amount"
    ) == [("1", None), ("3", None)]

    (tmp_path / "orders.json").write_text(
        json.dumps([VALID_ORDER | {"unit_price": None}])
    )
    assert etl.stage_sources(store, tmp_path)["orders"].count() == 0


def test_missing_required_column_fails_job_before_any_write(spark, staged, tmp_path):
    (tmp_path / "customers.csv").write_text("customer_id\n1\n")
    (tmp_path / "orders.json").write_text(
        '[{"order_id": 1, "order_timestamp": "2024-01-01"}]'
    )
    with pytest.raises(ValueError, match="orders lacks required columns: product_id"):
        etl.run_etl(spark, tmp_path, staged.root)
    assert column(staged.read(tables.STG_CUSTOMERS), "customer_id") == ["old"]


CORRUPT_FILE_CASES = {
    "unclosed quote": (
        "customers",
        False,
        f'customer_id,full_name\n"1,Ann\n{MANY_CUSTOMERS}',
    ),
    "unclosed quote in the last column": (
        "customers",
        False,
        f'customer_id,full_name\n1,"Ann\n{MANY_CUSTOMERS}',
    ),
    "unclosed quote in the last line": (
        "customers",
        False,
        f'customer_id,full_name\n{MANY_CUSTOMERS}1,"An',
    ),
    "surplus field": (
        "customers",
        False,
        f"customer_id,full_name\n{MANY_CUSTOMERS}1,Ann,x\n",
    ),
    "repeated column": ("customers", False, "customer_id,Customer ID\n1,2\n"),
    "surplus field in single lines": (
        "customers",
        True,
        f"customer_id,full_name\n{MANY_CUSTOMERS}1,Ann,x\n",
    ),
    "line break in single lines": (
        "customers",
        True,
        'customer_id,full_name\n2,Bo\n1,"A\nnn"\n',
    ),
    "second array": ("orders", False, f"[{ORDER_JSON}][{ORDER_JSON}]"),
    "text after the array": ("orders", False, f"[{ORDER_JSON}] x"),
    "object as the root": ("orders", False, ORDER_JSON),
    "lines instead of an array": ("orders", False, f"{ORDER_JSON}\n{ORDER_JSON}\n"),
    "bracket for a comma": ("orders", False, f"[{ORDER_JSON}[{ORDER_JSON}]"),
    "comma for a bracket": ("orders", False, f",{ORDER_JSON},{ORDER_JSON}]"),
    "number in the array": ("orders", False, f"[{ORDER_JSON}, 1]"),
    "two objects in a line": (
        "orders",
        True,
        f"{ORDER_JSON}\n{ORDER_JSON}{ORDER_JSON}\n",
    ),
    "array instead of lines": ("orders", True, f"[{ORDER_JSON}]"),
}


@pytest.mark.parametrize("damage", CORRUPT_FILE_CASES)
def test_corrupt_export_is_skipped_entirely(staged, tmp_path, caplog, damage):
    name, line_per_record, text = CORRUPT_FILE_CASES[damage]
    feed = FEEDS[name]
    (tmp_path / feed.file_name).write_text(text)
    assert (
        etl.stage_sources(staged, tmp_path, sources([name] if line_per_record else []))
        == {}
    )
    assert f"{feed.file_name} is unreadable" in caplog.text
    assert column(staged.read(feed.staging), feed.rules.key) == ["old"]
