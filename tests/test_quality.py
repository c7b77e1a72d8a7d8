"""Tests for the data quality checks and the error log. All records are synthetic."""

import json
from datetime import datetime
from pathlib import Path

from starloom.operators.cleaning import convert
from starloom.retail import quality
from starloom.retail.feeds import FEEDS
from starloom.retail.tables import ERROR_LOG
from tests.support import column, make_export, collect_sorted

RUN_TIME = datetime(2025, 1, 2, 3, 4)


def make_typed_exports(spark, **exports):
    return {
        name: convert(make_export(spark, name, *rows), FEEDS[name].rules)
        for name, rows in exports.items()
    }


def test_every_check_reports_violations(spark):
    tables = make_typed_exports(
        spark,
        customers=[
            "1",
            {"customer_id": "1.0", "email": None},
            {"customer_id": "2", "email": "100%s"},
        ],
        orders=[
            {"order_id": "1", "customer_id": None},
            {"order_id": "2", "customer_id": "9", "unit_price": "-5"},
        ],
        payments=["1", {"payment_id": "2", "order_id": "8", "amount": "-12.3450"}],
        events=["1", {"event_id": "2", "customer_id": "7"}],
    )
    assert collect_sorted(
        quality.violations(tables, quality.CHECKS).drop("raw_data")
    ) == [
        ("stg_customers", "1", "Duplicate customer_id: 1"),
        ("stg_customers", "1", "Duplicate customer_id: 1"),
        ("stg_customers", "1", "Invalid email: null"),
        ("stg_customers", "2", "Invalid email: 100%s"),
        ("stg_events", "2", "customer_id 7 not found in customers"),
        ("stg_orders", "2", "Negative unit_price: -5.0"),
        ("stg_orders", "2", "customer_id 9 not found in customers"),
        ("stg_payments", "2", "Negative amount: -12.345"),
        ("stg_payments", "2", "order_id 8 not found in orders"),
    ]


def test_error_log_appends_each_run_with_full_records(spark, store):
    tables = make_typed_exports(
        spark, customers=["2"], events=["1", {"event_id": "2", "event_type": None}]
    )
    assert quality.log_violations(store, tables, RUN_TIME) == 2
    assert quality.log_violations(store, tables, RUN_TIME.replace(day=3)) == 2
    error_log_df = store.read(ERROR_LOG)
    assert len(set(collect_sorted(error_log_df, "error_timestamp", "id"))) == 4
    assert min(column(error_log_df, "error_timestamp")) == RUN_TIME
    assert json.loads(error_log_df.filter("record_id = '2'").first().raw_data) == {
        "event_id": "2",
        "customer_id": "1",
        "event_type": None,
        "event_timestamp": "2024-04-01T00:00:00.000000",
        "product_id": "1",
    }


def test_checks_with_missing_inputs_are_skipped_and_write_nothing(spark, store):
    assert (
        quality.log_violations(store, make_typed_exports(spark, events=["1"]), RUN_TIME)
        == 0
    )
    assert (
        quality.log_violations(
            store, make_typed_exports(spark, orders=["1"], events=["1"]), RUN_TIME
        )
        == 0
    )
    assert not list(Path(store.root).rglob("*.parquet"))


def test_error_log_write_failure_is_logged_without_raising(spark, store, caplog):
    Path(store.root).mkdir()
    Path(store.location(ERROR_LOG)).write_text("a file where the folder should be")
    assert (
        quality.log_violations(
            store, make_typed_exports(spark, customers=["1", "1"]), RUN_TIME
        )
        is None
    )
    assert "Could not write the error log" in caplog.text
