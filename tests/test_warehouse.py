"""Tests for the daily ETL job and repairs across multiple runs on one store. All data is synthetic."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starloom.plans import sales_sql, warehouse_sql
from starloom.plans.shop import ShopTables
from starloom.retail import (
    analytics,
    compaction,
    etl,
    history,
    integrity,
    repair,
    reports,
    sql_reports,
    staging,
    tables,
)
from starloom.retail.feeds import ORDERS
from starloom.retail.tables import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_EVENT,
    FACT_ORDER,
    FACT_PAYMENT,
)
from starloom.retail.warehouse import LoadPolicy, Warehouse
from starloom.session import override_settings
from starloom.sources.store import BUCKETS_CONFIG_KEY, Store
from starloom.streaming.arrivals import LandingZone
from starloom.streaming.retail import load_new_records
from tests.support import (
    Interrupted,
    InterruptedStore,
    assert_matches_sql,
    column,
    make_export,
    collect_sorted,
)


def make_order(order_id: str, day: int, **fields: str | None) -> dict:
    return {"order_id": order_id, "order_timestamp": f"2024-02-{day}", **fields}


def load_orders(warehouse: Warehouse, *orders: dict):
    staging.stage(
        warehouse.store, "orders", make_export(warehouse.store.spark, "orders", *orders)
    )
    return warehouse.load([FACT_ORDER])[0]


def make_exports_up_to(spark, last_day: int) -> dict:
    """Build five exports with one record per day. Facts reference the next day's customer and product."""
    rows = [
        dict.fromkeys(["customer_id", "product_id"], str(day + 1))
        | dict.fromkeys(["order_id", "payment_id", "event_id"], str(day))
        | {
            f"{entity}_timestamp": f"2024-05-{day}"
            for entity in ("order", "payment", "event")
        }
        for day in range(1, last_day + 1)
    ]
    customers = [
        {"customer_id": row["order_id"], "created_at": row["order_timestamp"]}
        for row in rows
    ]
    return {
        "customers": make_export(spark, "customers", *customers),
        "products": make_export(spark, "products", *(row["order_id"] for row in rows)),
        **{
            name: make_export(spark, name, *rows)
            for name in ("orders", "payments", "events")
        },
    }


def state(store: Store) -> dict:
    watermarks = {
        table.name: watermark
        for table, watermark in Warehouse(store).marks().items()
        if table is not DIM_PRODUCT
    }
    return {
        "marks": watermarks,
        **{
            table.name: collect_sorted(store.read(table))
            for table in tables.STAR_SCHEMA
        },
    }


@pytest.fixture(scope="module")
def undisturbed(spark, tmp_path_factory) -> Store:
    store = Store(spark, tmp_path_factory.mktemp("undisturbed"))
    for day in (1, 3):
        etl.run_etl_on_tables(make_exports_up_to(spark, day), Warehouse(store))
    return store


def test_facts_keep_foreign_keys_resolved_at_load_time(undisturbed):
    for table in tables.FACTS:
        keys = collect_sorted(undisturbed.read(table), *table.key, "customer_id")
        assert keys == [("1", "UNKNOWN"), ("2", "3"), ("3", "UNKNOWN")]


def test_rerun_is_idempotent_except_for_log(spark, undisturbed):
    before = state(undisturbed)
    run = etl.run_etl_on_tables(make_exports_up_to(spark, 3), Warehouse(undisturbed))
    assert [load.inserted for load in run.loads] == [0] * 6
    assert run.violations == 2
    assert state(undisturbed) == before


@pytest.mark.parametrize(
    "table", ["stg_orders", "dim_customer", "dim_date", "fact_order", "etl_control"]
)
def test_rerun_after_interruption_matches_uninterrupted_run(
    spark, store, undisturbed, table
):
    etl.run_etl_on_tables(make_exports_up_to(spark, 1), Warehouse(store))
    failing_warehouse = Warehouse(InterruptedStore(store, after_writing=table))
    with pytest.raises(Interrupted):
        etl.run_etl_on_tables(make_exports_up_to(spark, 3), failing_warehouse)
    etl.run_etl_on_tables(make_exports_up_to(spark, 3), Warehouse(store))
    assert state(store) == state(undisturbed)


def test_loads_only_new_keys_strictly_after_watermark(store):
    load_orders(Warehouse(store), make_order("1", 10))
    load = load_orders(
        Warehouse(store),
        make_order("1", 20),
        make_order("2", 9),
        make_order("3", 10),
        make_order("4", 11),
    )
    assert (load.inserted, load.mark) == (1, datetime(2024, 2, 20))
    stored_rows = collect_sorted(store.read(FACT_ORDER), "order_id", "date_id")
    assert stored_rows == [("1", date(2024, 2, 10)), ("4", date(2024, 2, 11))]


def test_watermark_is_unchanged_without_inserts_even_after_backfill(store):
    warehouse = Warehouse(store)
    load_orders(warehouse, make_order("1", 10))
    load_orders(warehouse, make_order("2", 5), make_order("3", 10))
    skipped_rows = collect_sorted(
        repair.find_skipped_rows(warehouse), "record_id", "reason"
    )
    assert skipped_rows == [("2", "before_mark"), ("3", "at_mark")]

    assert column(repair.backfill(warehouse, FACT_ORDER), "order_id") == ["2", "3"]
    assert date(2024, 2, 5) in column(store.read(DIM_DATE), "date_id")
    assert (
        repair.backfill(warehouse, FACT_ORDER).count()
        == repair.find_skipped_rows(warehouse).count()
        == 0
    )

    load = load_orders(warehouse, make_order("1", 20))
    assert (load.inserted, load.row_count, load.mark) == (0, 3, datetime(2024, 2, 10))


def test_streaming_inserts_do_not_advance_watermark(spark, store, tmp_path):
    warehouse = Warehouse(store)
    make_export(spark, "orders", make_order("1", 20)).write.parquet(
        str(tmp_path / "landing" / "orders")
    )
    load_new_records(LandingZone(str(tmp_path / "landing")), warehouse, [ORDERS])

    load = load_orders(warehouse, make_order("1", 20))
    assert (load.inserted, load.row_count, load.mark) == (0, 1, datetime(1900, 1, 1))
    load = load_orders(warehouse, make_order("2", 10))
    assert (load.inserted, load.row_count, load.mark) == (1, 2, datetime(2024, 2, 10))


def test_compaction_recovers_from_interruption_and_changes_only_file_count(
    spark, store, undisturbed
):
    with override_settings(spark, {BUCKETS_CONFIG_KEY: "1"}):
        for day in (1, 3):
            etl.run_etl_on_tables(make_exports_up_to(spark, day), Warehouse(store))
    with pytest.raises(Interrupted):
        compaction.compact_table(
            InterruptedStore(store, before_publishing="fact_order"), FACT_ORDER
        )
    assert collect_sorted(store.read(FACT_ORDER)) == collect_sorted(
        undisturbed.read(FACT_ORDER)
    )

    assert compaction.compact_warehouse(spark, store.root) == []
    assert [
        len(list(Path(store.location(table)).rglob("part-*"))) for table in tables.FACTS
    ] == [1, 1, 1]
    etl.run_etl_on_tables(make_exports_up_to(spark, 3), Warehouse(store))
    assert state(store) == state(undisturbed)


def test_incremental_history_merge_matches_full_load(spark, store, folder):
    raw_df = ShopTables(spark, folder).raw("customers")
    for batch_filter in (
        "export_date < '2024-01-01'",
        "year(export_date) = 2024",
        "export_date >= '2025-01-01'",
    ):
        history.merge_customer_history(store, raw_df.filter(batch_filter))
    assert_matches_sql(
        store.read(tables.CUSTOMER_HISTORY), warehouse_sql.CUSTOMER_HISTORY, folder
    )
    before = store.contents(tables.CUSTOMER_HISTORY)
    history.merge_customer_history(store, raw_df)
    assert store.contents(tables.CUSTOMER_HISTORY) == before


def test_reverting_to_earlier_values_creates_new_version(spark, store):
    for day, cities in enumerate([["A", "ignored"], [" A "], [None], ["A"]], start=1):
        export_df = make_export(
            spark,
            "customers",
            *({"customer_id": "7.0", "city": city} for city in cities),
        )
        history.merge_customer_history(
            store, export_df.withColumn("export_date", F.lit(date(2024, 1, day)))
        )
    assert collect_sorted(
        store.read(tables.CUSTOMER_HISTORY),
        "customer_id",
        "valid_from",
        "valid_to",
        "city",
    ) == [
        ("7", date(2024, 1, 1), date(2024, 1, 3), "A"),
        ("7", date(2024, 1, 3), date(2024, 1, 4), None),
        ("7", date(2024, 1, 4), None, "A"),
    ]


def test_lookback_loads_late_rows_without_rewinding_watermark(store):
    warehouse = Warehouse(store, LoadPolicy(lookback=timedelta(days=3)))
    load_orders(warehouse, make_order("1", 10))
    assert load_orders(
        warehouse, make_order("2", 7), make_order("3", 8)
    ).mark == datetime(2024, 2, 10)
    assert column(store.read(FACT_ORDER), "order_id") == ["1", "3"]


@pytest.mark.parametrize(
    ("include_undated", "loaded"), [(False, []), (True, [("1", "Ann")])]
)
def test_undated_customers_are_opt_in_and_unknown_member_is_preserved(
    spark, store, include_undated, loaded
):
    customers_df = make_export(
        spark, "customers", {"customer_id": "1", "created_at": "?"}, "UNKNOWN"
    )
    staging.stage(store, "customers", customers_df)
    Warehouse(store, LoadPolicy(include_undated=include_undated)).load([DIM_CUSTOMER])
    stored_rows = collect_sorted(store.read(DIM_CUSTOMER), "customer_id", "full_name")
    assert stored_rows == [*loaded, ("UNKNOWN", "Unknown Customer")]


def test_product_watermark_is_time_of_last_run_with_inserts(spark, store):
    staging.stage(store, "products", make_export(spark, "products", "1"))
    for day in (1, 2):
        Warehouse(store).load([DIM_PRODUCT], run_time=datetime(2025, 1, day))
    assert Warehouse(store).marks()[DIM_PRODUCT].time == datetime(2025, 1, 1)


@pytest.mark.parametrize(
    "table", [FACT_ORDER, FACT_EVENT, FACT_PAYMENT], ids=lambda table: table.name
)
def test_rekey_resolves_late_arriving_dimension_keys(spark, store, table):
    warehouse = Warehouse(store)
    for day in (1, 2):
        etl.run_etl_on_tables(make_exports_up_to(spark, day), warehouse)
    other_columns = collect_sorted(store.read(table).drop("customer_id", "product_id"))
    assert collect_sorted(
        repair.rekey_unknown(warehouse, table), *table.key, "customer_id"
    ) == [("1", "2")]
    assert repair.rekey_unknown(warehouse, table).count() == 0
    assert collect_sorted(store.read(table), *table.key, "customer_id") == [
        ("1", "2"),
        ("2", "UNKNOWN"),
    ]
    assert (
        collect_sorted(store.read(table).drop("customer_id", "product_id"))
        == other_columns
    )


def test_integrity_check_detects_primary_and_foreign_key_violations(spark, store):
    etl.run_etl_on_tables(make_exports_up_to(spark, 2), Warehouse(store))
    assert set(column(integrity.check_integrity(store), "violations")) == {0}
    duplicate_df = store.read(FACT_ORDER).filter("order_id = '1'")
    store.append(
        FACT_ORDER,
        duplicate_df.withColumns({"customer_id": F.lit("99"), "date_id": F.lit(None)}),
    )
    assert collect_sorted(
        integrity.check_integrity(store).filter("violations > 0")
    ) == [
        ("fact_order", "customer_id", "foreign_key", 3, 1),
        ("fact_order", "date_id", "foreign_key", 3, 1),
        ("fact_order", "order_id", "primary_key", 3, 2),
    ]


def test_unreadable_export_leaves_staging_table_unchanged(spark, store, tmp_path):
    record = '{"order_id": 1.0, "product_id": 2, "unit_price": 5, "order_timestamp": "2024-01-01"}'
    (tmp_path / "orders.json").mkdir()
    (tmp_path / "orders.json" / "1.json").write_text(f"[{record}]")
    assert etl.run_etl(spark, tmp_path, store.root).sources_read == ["orders"]

    (tmp_path / "orders.json" / "2.json").write_text("[{")
    (tmp_path / "customers.csv").write_text(
        "Customer ID,Full Name\n1,First\n1.0,Second\n"
    )
    assert etl.run_etl(spark, tmp_path, store.root).sources_read == ["customers"]
    assert column(store.read(tables.STG_ORDERS), "order_id") == ["1"]
    assert column(store.read(tables.STG_CUSTOMERS), "full_name") == ["First"]


def test_writes_nothing_without_source_data(spark, store, tmp_path):
    (tmp_path / "customers.csv").write_text("customer_id\n")
    assert etl.run_etl(spark, tmp_path, store.root) == etl.EtlRun()
    assert not Path(store.root).exists()


def test_staging_write_error_fails_run(spark, store, tmp_path):
    (tmp_path / "customers.csv").write_text("customer_id\n1\n")
    Path(store.root).write_text("a file where the folder should be")
    with pytest.raises(Exception, match="not a directory"):
        etl.run_etl(spark, tmp_path, store.root)


def test_sql_reports_match_dataframe_reports(spark, awkward_folder):
    warehouse = ShopTables(spark, awkward_folder).staged()
    warehouse.load()
    customers_df, products_df, _, orders_df, payments_df, events_df = map(
        warehouse.store.read, tables.STAR_SCHEMA
    )
    expected_dfs = [
        reports.top_customers(orders_df, customers_df),
        reports.monthly_revenue(orders_df),
        reports.top_products(orders_df, products_df),
        reports.top_customer_activity(orders_df, events_df, customers_df),
        reports.customers_without_orders(customers_df, orders_df),
    ]
    session = warehouse.store.sql_session(tables.STAR_SCHEMA)
    for name, expected_df in zip(sql_reports.SALES_REPORTS, expected_dfs, strict=True):
        actual_df = session.sql(sql_reports.get_sales_report_sql(name))
        assert (actual_df.dtypes, actual_df.collect()) == (
            expected_df.dtypes,
            expected_df.collect(),
        )
    assert not spark.catalog.tableExists("fact_order")
    summary_df = analytics.customer_summary(
        customers_df, orders_df, payments_df, events_df
    )
    assert_matches_sql(summary_df, sales_sql.CUSTOMER_SUMMARY, awkward_folder)


def test_rankings_can_exclude_unknown_member(spark, awkward_folder):
    shop = ShopTables(spark, awkward_folder)
    orders_df = shop.fact_order()
    for report_fn, other_dfs in [
        (reports.top_customers, [shop.dim_customer]),
        (reports.top_products, [shop.dim_product]),
        (reports.top_customer_activity, [shop.fact_event(), shop.dim_customer]),
    ]:
        all_rows = report_fn(orders_df, *other_dfs, k=1000).collect()
        known_rows = report_fn(
            orders_df, *other_dfs, k=1000, exclude_unknown=True
        ).collect()
        assert (
            known_rows == [row for row in all_rows if row[0] != "UNKNOWN"] != all_rows
        )
