"""Tests for the cleaning rules of the five exports. All records, including invalid ones, are synthetic."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from starloom.operators import cleaning
from starloom.operators.columns import conform_columns, standardize_columns
from starloom.retail import staging
from starloom.retail.feeds import FEEDS
from starloom.retail.tables import QUARANTINE, STG_ORDERS
from starloom.session import create_small_dataframe
from tests.support import column, make_export, collect_sorted


@pytest.fixture
def clean(spark):
    return lambda name, *rows: cleaning.clean(
        make_export(spark, name, *rows), FEEDS[name].rules
    )


def test_standardizes_column_names(spark):
    df = spark.range(1).selectExpr(
        "1 AS `Customer ID`", "2 AS `Full  Name`", "3 AS ` E.mail `"
    )
    assert standardize_columns(df).columns == ["customer_id", "full__name", "e.mail"]
    with pytest.raises(ValueError, match="collide"):
        standardize_columns(df.toDF("A b", "a_b", "c"))


def test_conform_columns_selects_casts_and_adds_columns(spark):
    conformed_df = conform_columns(
        spark.range(1).selectExpr("1 AS a", "2 AS b"), {"c": "date", "a": "string"}
    )
    assert conformed_df.dtypes == [("c", "date"), ("a", "string")]
    assert collect_sorted(conformed_df) == [(None, "1")]


def test_normalizes_customer_values(clean):
    row = {
        "customer_id": "1.0",
        "full_name": " Ivan ",
        "email": " IVAN@EXAMPLE.TEST ",
        "city": " ",
    }
    assert collect_sorted(clean("customers", row).drop("export_date")) == [
        ("1", "Ivan", "ivan@example.test", None, None, datetime(2024, 1, 1))
    ]


def test_customer_id_is_required_and_created_at_is_optional(clean):
    cleaned_df = clean(
        "customers", None, " ", {"customer_id": "2", "created_at": "2025-99-99"}
    )
    assert collect_sorted(cleaned_df, "customer_id", "created_at") == [
        ("", datetime(2024, 1, 1)),
        ("2", None),
    ]


@pytest.mark.parametrize("name", FEEDS)
def test_deduplication_keeps_first_source_row_regardless_of_physical_order(spark, name):
    raw_df = make_export(spark, name, "1", "1.0", "2", "01").selectExpr(
        "*", "src_order AS origin"
    )
    shuffled_df = raw_df.orderBy(raw_df.src_order.desc()).repartition(3)
    assert column(cleaning.clean(shuffled_df, FEEDS[name].rules), "origin") == [1, 3]


@pytest.mark.parametrize(
    ("name", "flaw", "reason"),
    [
        ("orders", {"product_id": None}, "missing_value"),
        ("orders", {"order_timestamp": "2025-99-99"}, "missing_value"),
        ("orders", {"unit_price": "N/A", "quantity": "-1"}, "missing_value"),
        ("orders", {"quantity": "-1"}, "negative"),
        ("orders", {"unit_price": "-5"}, "negative"),
        ("products", {"product_name": " "}, "missing_value"),
        ("payments", {"amount": "error_amount"}, "missing_value"),
        ("payments", {"payment_timestamp": None}, "missing_value"),
        ("payments", {"amount": "-50"}, "negative"),
        ("events", {"event_timestamp": None}, "missing_value"),
    ],
)
def test_rejects_all_rows_for_key_when_first_row_is_invalid(spark, name, flaw, reason):
    rules = FEEDS[name].rules
    raw_df = make_export(spark, name, {rules.key: "1", **flaw}, "1", "2", None, None)
    assert column(cleaning.clean(raw_df, rules), rules.key) == ["2"]
    assert collect_sorted(cleaning.count_outcomes(raw_df, rules)) == [(5, 1, 4)]
    assert collect_sorted(
        cleaning.get_rejected_rows(raw_df, rules), "src_order", "reason"
    ) == [
        (1, reason),
        (2, "duplicate"),
        (4, "missing_key"),
        (5, "missing_key"),
    ]


def test_keeps_order_with_unparseable_quantity_zero_price_and_null_customer(clean):
    row = {
        "order_id": "1",
        "customer_id": None,
        "quantity": "x",
        "unit_price": "0",
        "currency": " usd",
    }
    cleaned_df = clean("orders", row | {"status": " Placed"})
    assert collect_sorted(
        cleaned_df, "quantity", "unit_price", "currency", "status"
    ) == [(0, 0, "USD", "Placed")]


def test_keeps_product_with_negative_or_unparseable_price(clean):
    cleaned_df = clean(
        "products",
        {"product_id": "1", "price": "-1.5"},
        {"product_id": "2", "price": "x"},
    )
    assert collect_sorted(cleaned_df, "price", "is_active") == [
        (Decimal("-1.5"), False),
        (None, False),
    ]


def test_drops_event_only_on_exact_bad_id_match(spark):
    raw_df = make_export(spark, "events", "BAD_ID", " BAD_ID", "bad_id", "BAD_ID")
    rules = FEEDS["events"].rules
    assert column(cleaning.clean(raw_df, rules), "event_id") == ["BAD_ID", "bad_id"]
    assert collect_sorted(
        cleaning.get_rejected_rows(raw_df, rules), "src_order", "reason"
    ) == [(1, "bad_id"), (4, "bad_id")]


def test_cleans_typed_columns_like_string_columns(spark):
    timestamp = datetime(2024, 1, 1, 5)
    rows = [(1, 123.0, timestamp), (2, float("nan"), timestamp), (3, 1e10, None)]
    raw_df = create_small_dataframe(
        spark, rows, "src_order long, customer_id double, created_at timestamp_ntz"
    )
    assert collect_sorted(cleaning.clean(raw_df, FEEDS["customers"].rules)) == [
        ("10000000000", None),
        ("123", timestamp),
    ]


def test_missing_columns_raise_only_when_required(spark):
    raw_df = make_export(spark, "orders", "1")
    rules = FEEDS["orders"].rules
    cleaned_df = cleaning.clean(raw_df.drop("customer_id", "unit_price"), rules)
    assert "unit_price" not in cleaned_df.columns
    assert collect_sorted(cleaned_df, "order_id", "customer_id") == [("1", None)]
    with pytest.raises(ValueError, match="absent: product_id"):
        cleaning.clean(raw_df.drop("product_id"), rules)


def test_staging_is_overwritten_unless_all_rows_are_rejected(spark, store):
    staging.stage(store, "orders", make_export(spark, "orders", "1", "2"))
    staging.stage(store, "orders", make_export(spark, "orders", "3"))
    assert (
        staging.stage(store, "orders", make_export(spark, "orders", None)).count() == 0
    )
    assert column(store.read(STG_ORDERS), "order_id") == ["3"]


def test_staging_logs_row_counts(spark, store, caplog):
    with caplog.at_level("INFO", "starloom"):
        staging.stage(store, "orders", make_export(spark, "orders", "1", "1", None))
    assert "Staged 1 rows in stg_orders, out of 3 read" in caplog.text


def test_quarantine_preserves_raw_values(spark, store):
    raw_df = make_export(spark, "payments", {"payment_id": "07", "amount": " 12,50"})
    assert staging.quarantine(store, {"payments": raw_df}) == 1
    row = store.read(QUARANTINE).first()
    assert (row.table_name, row.record_id, row.reason) == (
        "raw_payments",
        "7",
        "missing_value",
    )
    assert (
        json.loads(row.raw_data).items()
        >= {"payment_id": "07", "amount": " 12,50"}.items()
    )
