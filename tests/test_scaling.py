"""Tests for physical plan properties that affect scalability on a cluster."""

import re
from collections.abc import Iterator
from itertools import takewhile

import pytest
from pyspark.sql import functions as F

from starloom.operators import components, dedup, joins, pairs
from starloom.operators.cleaning import clean
from starloom.plans import cleaning, forecast, identity, music, quality, sales
from starloom.retail import staging
from starloom.retail.feeds import ORDERS
from starloom.retail.tables import DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDER
from starloom.retail.warehouse import Warehouse
from starloom.session import override_settings
from starloom.sources.store import Table
from starloom.workspace import checkpoint
from tests.support import column, get_executed_plan, make_export, collect_sorted

NUM_ROWS = 300_000

# Simulate cluster-scale data: disable automatic broadcast joins and target partitions of a few kilobytes.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture(params=["true", "false"], ids=["adaptive", "salted"])
def cluster(request, spark):
    with override_settings(
        spark, {**CLUSTER_CONF, "spark.sql.adaptive.enabled": request.param}
    ):
        yield


@pytest.fixture(params=[1, None], ids=["hot key", "hot null"])
def hot(request, spark, cluster):
    """Return a skewed ``(k, v)`` DataFrame in which a third of the rows share one key."""
    key = F.when(F.col("id") % 3 == 0, request.param).otherwise(F.col("id"))
    return spark.range(0, NUM_ROWS, 1, 16).select(
        key.alias("k"), F.xxhash64("id").alias("v")
    )


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    task_df = df.select(
        F.spark_partition_id().alias("task"), F.hash(*df.columns).alias("content")
    )
    row_counts = [
        row[1]
        for row in task_df.groupBy("task").agg(F.count("*"), F.max("content")).collect()
    ]
    return max(row_counts) / sum(row_counts)


def test_skew_join_splits_hot_key_unlike_plain_join(spark, hot):
    dim_df = (
        spark.range(NUM_ROWS).select((F.col("id") + 1).alias("k")).groupBy("k").count()
    )
    assert max_partition_fraction(hot.join(dim_df, "k", "left")) > 1 / 3
    assert max_partition_fraction(joins.skew_join(hot, dim_df, "k", "left")) < 0.1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, hot, how):
    right_df = spark.range(NUM_ROWS).selectExpr("CAST(id div 2 AS INT) AS k", "id AS w")
    actual, expected = (
        joined_df.agg(F.count("*"), F.sum(F.hash(*joined_df.columns))).first()
        for joined_df in (
            joins.skew_join(hot, right_df, "k", how),
            hot.join(right_df, "k", how),
        )
    )
    assert actual == expected


def test_connected_components_handles_high_degree_vertex(spark, cluster):
    edges_df = spark.range(0, NUM_ROWS, 1, 16).selectExpr(
        f"{NUM_ROWS}L AS a", "id AS b"
    )
    labels_df = components.connected_components(
        edges_df, "a", "b", edges_in_memory=20_000
    )
    assert collect_sorted(labels_df.groupBy("component").count()) == [(0, NUM_ROWS + 1)]


def test_group_minimum_and_duplicate_detection_avoid_skew(hot):
    assert (
        max_partition_fraction(dedup.with_group_minimum(hot, "k", "v", "least")) < 0.1
    )
    assert max_partition_fraction(dedup.find_duplicate_rows(hot, "k")) < 0.1


def test_duplicates_are_dropped_before_shuffle(hot):
    before_shuffle = get_executed_plan(
        dedup.deduplicate_keep_first(hot, "k", "v")
    ).partition("Exchange")[2]
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)


def test_pair_generation_distributes_large_group_across_tasks(spark):
    with override_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        group_df = spark.range(2000).selectExpr("id", "id div 2000 AS g")
        assert (
            max_partition_fraction(
                pairs.generate_pairs_within_groups(group_df, "g", "id", tile_size=100)
            )
            < 0.1
        )


def test_connected_components_converges_quickly_on_long_chain(spark, monkeypatch):
    passes = []
    run_pass = components._roots_per_vertex
    monkeypatch.setattr(
        components,
        "_roots_per_vertex",
        lambda *args: passes.append(1) or run_pass(*args),
    )
    chain_df = spark.range(50_000).selectExpr(
        "xxhash64(id) AS x", "xxhash64(id + 1) AS y"
    )
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}
    ):
        labels_df = components.connected_components(chain_df, "x", "y")
        assert [
            row["count"] for row in labels_df.groupBy("component").count().collect()
        ] == [50_001]
    assert 2 < len(passes) < 15


def test_components_pass_is_deterministic_regardless_of_edge_order(spark):
    chain_df = spark.range(2000).selectExpr("id AS a", "id + 1 AS b").coalesce(1)
    with override_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        first_df, second_df = (
            components._roots_per_vertex(
                checkpoint(chain_df.orderBy(sort_key)), edges_in_memory=100
            )
            for sort_key in (F.asc("a"), F.hash("a"))
        )
        assert collect_sorted(first_df) == collect_sorted(second_df)


@pytest.mark.parametrize(
    "query", [forecast.backtest, forecast.anomalies, forecast.forecast_intervals]
)
def test_each_series_is_fitted_once(spark, sample_folder, query):
    assert get_executed_plan(query(spark, sample_folder)).count("ArrowEvalPython") == 1


def find_table_shuffles(table: Table, plan: str) -> list[str]:
    """Return the Exchange nodes between each scan of a stored table and the join it feeds."""
    nodes, exchanges = split_plan_nodes(plan), []
    scan_indices = [
        index
        for index, node in enumerate(nodes)
        if "FileScan" in node and f"/{table.name}/" in node
    ]
    assert scan_indices
    for index in scan_indices:
        ancestors = takewhile(
            lambda node: "Join" not in node, iter_ancestors(nodes, index)
        )
        exchanges += [node for node in ancestors if "Exchange" in node]
    return exchanges


def split_plan_nodes(plan: str) -> list[str]:
    """Split a plan string into nodes, ignoring line breaks inside literals."""
    return re.split(r"\n(?=[ :]*[+:]- )", plan)


def iter_ancestors(nodes: list[str], index: int) -> Iterator[str]:
    depths = [len(node) - len(node.lstrip(" :+-")) for node in nodes]
    for candidate in reversed(range(index)):
        if depths[candidate] < depths[index]:
            yield nodes[index := candidate]


@pytest.mark.parametrize("partitions", [4, 32])
def test_incremental_load_does_not_shuffle_stored_tables(spark, store, partitions):
    ids_df = spark.range(10_000).select(F.col("id").cast("string"))
    store.append(DIM_CUSTOMER, ids_df.toDF("customer_id"))
    store.append(DIM_PRODUCT, ids_df.toDF("product_id"))
    for year in (1999, 2024):
        existing_df = ids_df.where(f"id % 2 = {year % 2}").toDF("order_id")
        store.append(
            FACT_ORDER, existing_df.withColumn("date_id", F.lit(f"{year}-01-01"))
        )
    orders_df = make_export(
        spark,
        "orders",
        "5",
        "6",
        "a",
        {"order_id": "b", "customer_id": "7", "product_id": "none"},
    )

    extra_conf = {
        "spark.sql.maxMetadataStringLength": "9999",
        "spark.sql.shuffle.partitions": partitions,
    }
    with override_settings(spark, CLUSTER_CONF | extra_conf):
        facts_df = Warehouse(store).rows_for(
            FACT_ORDER, store.unstored(FACT_ORDER, clean(orders_df, ORDERS.rules))
        )
        plan = get_executed_plan(facts_df)
    assert collect_sorted(facts_df, "order_id", "customer_id", "product_id") == [
        ("a", "1", "1"),
        ("b", "7", "UNKNOWN"),
    ]
    assert [
        find_table_shuffles(table, plan)
        for table in (FACT_ORDER, DIM_CUSTOMER, DIM_PRODUCT)
    ] == [[], [], []]


def test_incremental_load_is_correct_without_auto_broadcast(spark, store):
    with override_settings(spark, CLUSTER_CONF):
        for end in (2, 4):
            orders = (
                {"order_id": str(n), "order_timestamp": f"2024-01-{n}"}
                for n in range(1, end)
            )
            staging.stage(store, "orders", make_export(spark, "orders", *orders))
            Warehouse(store).load([FACT_ORDER])
    assert column(store.read(FACT_ORDER), "order_id") == ["1", "2", "3"]


@pytest.mark.parametrize(
    ("query", "dimension", "facts"),
    [
        (sales.top_customers, "customers", ["orders"]),
        (sales.top_products, "products", ["orders"]),
        (sales.top_customer_activity, "customers", ["orders", "events"]),
        (sales.customer_summary, "customers", ["orders", "payments", "events"]),
        (sales.category_city_revenue, "customers", ["orders", "products"]),
    ],
)
def test_reports_scan_each_table_once_and_aggregate_before_join(
    spark, sample_folder, query, dimension, facts
):
    with override_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        plan = get_executed_plan(query(spark, sample_folder))
    assert not re.search("Python|InArrow|InPandas|Cartesian|Broadcast", plan)
    assert sorted(re.findall(r"raw_(\w+)\.parquet", plan)) == sorted(
        [dimension, *facts]
    )

    nodes = split_plan_nodes(plan)
    scan_indices = {
        name: index
        for index, node in enumerate(nodes)
        for name in re.findall(r"raw_(\w+)\.parquet", node)
    }
    join = next(
        node
        for node in iter_ancestors(nodes, scan_indices[dimension])
        if "Join" in node
    )
    for name in facts:
        assert any(
            "Aggregate" in node
            for node in takewhile(
                join.__ne__, iter_ancestors(nodes, scan_indices[name])
            )
        )


def test_scans_prune_unused_columns(spark, sample_folder):
    with override_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        listens_plan = get_executed_plan(music.monthly_listens(spark, sample_folder))
        revenue_plan = get_executed_plan(sales.monthly_revenue(spark, sample_folder))
    assert "ReadSchema: struct<listen_time:timestamp_ntz>" in listens_plan
    assert not re.search(
        "ReadSchema: .*(customer_id|currency|status|export_date)", revenue_plan
    )


@pytest.mark.parametrize(
    "query",
    [
        cleaning.cleaning_counts,
        quality.business_rule_violations,
        sales.customers_without_orders,
        sales.customer_summary,
        sales.category_city_revenue,
        sales.product_conversion,
        music.top_albums_per_genre,
        music.artist_monthly_listens,
        music.artist_collaboration_pairs,
        music.genre_listeners,
        identity.merge_lookalike_names,
        identity.duplicate_pairs,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(
    spark, sample_folder, query
):
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(query(spark, sample_folder))
    assert not re.search("Python|InArrow|InPandas|Cartesian|Broadcast", plan)
