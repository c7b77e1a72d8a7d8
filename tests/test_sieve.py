"""Tests that the daily job shuffles full rows only for keys flagged by the prefilter. All data is synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from starloom.operators import cleaning, sieve
from starloom.retail import etl, quality, staging, star
from starloom.retail.feeds import ORDERS
from starloom.retail.tables import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    ERROR_LOG,
    FACT_ORDER,
    STG_ORDERS,
)
from starloom.retail.warehouse import Warehouse
from starloom.session import override_settings
from starloom.sources.store import Store
from tests.support import VALID_ROWS, column, make_export, collect_sorted

ROWS, WIDTH = 1000, 2000
MAX_SHUFFLE_BYTES = ROWS * WIDTH / 10

WIDE_ORDERS = [
    *(
        {"order_id": str(order_id), "status": "x" * WIDTH}
        for order_id in range(1, ROWS + 1)
    ),
    {"order_id": "007", "status": "sent again"},
    {"order_id": "guest", "customer_id": None},
    {"order_id": "stranger", "customer_id": "2"},
    {"order_id": "unlisted", "product_id": "2"},
]


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute the query and return the total size of its shuffled data in bytes."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes += map(node.children().apply, range(node.children().size()))
    return sum(
        node.metrics().apply("dataSize").value()
        for node in nodes
        if node.nodeName() == "Exchange"
    )


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Record the shuffle bytes of the latest write by table name, with automatic broadcast joins disabled."""
    bytes_by_table = {}
    original_write_load = Store.write_load

    def measure_and_write(store, table, df, *args, **kwargs):
        bytes_by_table[table.name] = measure_shuffle_bytes(df)
        return original_write_load(store, table, df, *args, **kwargs)

    monkeypatch.setattr(Store, "write_load", measure_and_write)
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield bytes_by_table


@pytest.mark.parametrize("words", [1, 64, sieve.WORDS])
def test_prefilter_preserves_results_at_any_saturation(spark, monkeypatch, words):
    monkeypatch.setattr(sieve, "WORDS", words)
    keys = [
        *map(str, range(900)),
        *(f"0{number}.0" for number in range(0, 900, 3)),
        None,
        None,
        " ",
        " ",
    ]
    raw_df = make_export(
        spark,
        "orders",
        *({"order_id": key, "quantity": str(n % 7 - 1)} for n, key in enumerate(keys)),
    )
    raw_df = raw_df.union(raw_df.filter("src_order % 10 = 0"))
    assert collect_sorted(
        cleaning.clean(raw_df, ORDERS.rules, sift=True)
    ) == collect_sorted(cleaning.clean(raw_df, ORDERS.rules))

    facts_df = spark.range(900).selectExpr(
        "id", "string(nullif(id % 400, 7)) AS a", "string(nullif(id % 90, 7)) AS b"
    )
    dims = {
        key: spark.range(0, end, 2).selectExpr(f"string(id) AS {key}")
        for key, end in (("a", 400), ("b", 80))
    }
    assert collect_sorted(star.resolve_stored_keys(facts_df, **dims)) == collect_sorted(
        star.resolve_keys(facts_df, **dims)
    )


def test_staging_shuffles_only_candidate_duplicates(spark, store, shuffled):
    staged_df = staging.stage(
        store, "orders", make_export(spark, "orders", *WIDE_ORDERS)
    )
    assert staged_df.count() == len(WIDE_ORDERS) - 1
    assert column(staged_df.filter("order_id = '7'"), "status") == ["x" * WIDTH]
    assert shuffled[STG_ORDERS.name] < MAX_SHUFFLE_BYTES


@pytest.mark.parametrize("table", [STG_ORDERS, FACT_ORDER], ids=["plain", "bucketed"])
def test_stored_tables_use_zstd_compression(spark, store, table):
    store.append(table, spark.range(10).toDF("order_id"))
    footers = map(pq.read_metadata, Path(store.location(table)).rglob("*.parquet"))
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_quality_checks_shuffle_only_candidate_violations(spark, store, shuffled):
    raw_dfs = {
        "orders": make_export(spark, "orders", *WIDE_ORDERS),
        "customers": make_export(spark, "customers", "1"),
    }
    quality.log_violations(
        store, staging.stage_all(store, raw_dfs), datetime(2025, 1, 1)
    )
    assert column(store.read(ERROR_LOG), "record_id") == ["stranger"]
    assert shuffled[ERROR_LOG.name] < MAX_SHUFFLE_BYTES


def test_initial_load_looks_up_only_candidate_orphan_facts(spark, store, shuffled):
    dims = {name: make_export(spark, name, "1") for name in ("customers", "products")}
    staging.stage_all(
        store, {**dims, "orders": make_export(spark, "orders", *WIDE_ORDERS)}
    )
    Warehouse(store).load([DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDER])
    assert store.count(FACT_ORDER) == len(WIDE_ORDERS) - 1
    unresolved_df = store.read(
        FACT_ORDER, "NOT (customer_id <=> '1' AND product_id <=> '1')"
    )
    assert collect_sorted(unresolved_df, "order_id", "customer_id", "product_id") == [
        ("guest", "UNKNOWN", "1"),
        ("stranger", "UNKNOWN", "1"),
        ("unlisted", "1", "UNKNOWN"),
    ]
    assert shuffled[FACT_ORDER.name] < MAX_SHUFFLE_BYTES


def test_export_file_is_staged_without_full_shuffle(store, tmp_path, shuffled):
    (tmp_path / "orders.json").write_text(
        json.dumps([VALID_ROWS["orders"] | order for order in WIDE_ORDERS])
    )
    assert (
        etl.stage_sources(store, str(tmp_path))["orders"].count()
        == len(WIDE_ORDERS) - 1
    )
    assert shuffled[STG_ORDERS.name] < MAX_SHUFFLE_BYTES
