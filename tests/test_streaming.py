"""Tests that each streaming job matches its batch query, even after a failure partway through a micro-batch."""

import os
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starloom.plans import music_sql, quality_sql, sales_sql, warehouse_sql
from starloom.plans.inputs import read_table
from starloom.plans.shop import ShopTables
from starloom.retail.feeds import EVENTS, FEEDS, ORDERS
from starloom.retail.tables import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    ERROR_LOG,
    FACT_EVENT,
    FACT_ORDER,
    FACT_PAYMENT,
)
from starloom.retail.warehouse import Warehouse
from starloom.streaming import listening, retail, retail_sql
from starloom.streaming.arrivals import LandingZone
from starloom.streaming.cleaning import process_cleaned_batches
from tests.support import InterruptedStore, assert_matches_sql, column, make_export

NUM_PARTS = 3


class LandingZoneWriter:
    """Write a folder's tables to a landing zone in parts, preserving source order."""

    def __init__(self, source_folder: str, target: Path) -> None:
        self.folder = Path(source_folder)
        self.target = target
        self.clock = 1_000_000_000
        self.landing = LandingZone(str(target), files_per_batch=1)

    def land(self, feed: str, *parts: int) -> None:
        if feed == listening.PLAY_FEED:
            table = pq.read_table(self.folder / "listening_logs.parquet")
        else:
            table = pq.read_table(self.folder / f"raw_{feed}.parquet").sort_by(
                "src_order"
            )
        rows_per_part = table.num_rows // NUM_PARTS + 1
        (self.target / feed).mkdir(parents=True, exist_ok=True)
        for part in parts:
            path = self.target / feed / f"{part}.parquet"
            pq.write_table(table.slice(part * rows_per_part, rows_per_part), path)
            self.clock += 1
            os.utime(path, (self.clock, self.clock))

    def run_with_a_stop(self, job, store, feeds, stop_after: str):
        """Run a job on the first part, inject a failure after a write in the second, then rerun to completion."""
        for feed in feeds:
            self.land(feed, 0)
        job(self.landing, store)
        for feed in feeds:
            self.land(feed, *range(1, NUM_PARTS))
        with pytest.raises(StreamingQueryException, match="Interrupted"):
            job(self.landing, InterruptedStore(store, after_writing=stop_after))
        job(self.landing, store)
        return job(self.landing, store)


@pytest.fixture
def deliveries(awkward_folder, tmp_path):
    return LandingZoneWriter(awkward_folder, tmp_path / "landing")


@pytest.fixture
def store_with_dimensions(spark, awkward_folder):
    warehouse = ShopTables(spark, awkward_folder).staged("customers", "products")
    warehouse.load([DIM_CUSTOMER, DIM_PRODUCT])
    return warehouse.store


def test_facts(deliveries, store_with_dimensions, awkward_folder):
    def load_facts(landing, store):
        retail.load_new_records(landing, Warehouse(store), [ORDERS, EVENTS])

    store = store_with_dimensions
    deliveries.run_with_a_stop(
        load_facts, store, ["orders", "events"], stop_after="fact_order"
    )
    assert_matches_sql(store.read(FACT_ORDER), warehouse_sql.FACT_ORDER, awkward_folder)
    assert_matches_sql(store.read(FACT_EVENT), warehouse_sql.FACT_EVENT, awkward_folder)
    dates = {
        day
        for table in (FACT_ORDER, FACT_EVENT)
        for day in column(store.read(table), "date_id")
    }
    assert column(store.read(DIM_DATE), "date_id") == sorted(dates)


def test_streaming_loads_full_star_schema(deliveries, store, awkward_folder):
    for feeds in (FEEDS.keys() - {"payments"}, ["payments"]):
        for feed in feeds:
            deliveries.land(feed, *range(NUM_PARTS))
        retail.load_new_records(
            LandingZone(deliveries.landing.folder), Warehouse(store)
        )
    for table, sql in [
        (DIM_CUSTOMER, warehouse_sql.DIM_CUSTOMER),
        (DIM_PRODUCT, warehouse_sql.DIM_PRODUCT),
        (FACT_ORDER, warehouse_sql.FACT_ORDER),
        (FACT_EVENT, warehouse_sql.FACT_EVENT),
        (FACT_PAYMENT, retail_sql.PAYMENTS_OF_STORED_ORDERS),
    ]:
        assert_matches_sql(store.read(table), sql, awkward_folder)


def test_orphan_events(deliveries, store_with_dimensions, awkward_folder):
    deliveries.run_with_a_stop(
        retail.log_orphan_events, store_with_dimensions, ["events"], "error_log"
    )
    errors_df = store_with_dimensions.read(ERROR_LOG).select(
        "table_name", "record_id", "error_message"
    )
    assert_matches_sql(errors_df, quality_sql.ORPHAN_EVENTS, awkward_folder)


def test_monthly_revenue(deliveries, store, awkward_folder):
    report_df = deliveries.run_with_a_stop(
        retail.update_monthly_revenue, store, ["orders"], "monthly_revenue"
    )
    assert_matches_sql(
        report_df, sales_sql.MONTHLY_REVENUE, awkward_folder, ordered=True
    )


def test_last_activity(deliveries, store_with_dimensions, awkward_folder):
    job = retail.update_last_activity
    activity_df = deliveries.run_with_a_stop(
        job, store_with_dimensions, ["events"], "last_activity"
    )
    assert_matches_sql(activity_df, retail_sql.LAST_ACTIVITY, awkward_folder)


@pytest.mark.parametrize("stop_after", ["matched_payments", "waiting_payments"])
def test_payment_matching(deliveries, store, awkward_folder, stop_after):
    payments_df = deliveries.run_with_a_stop(
        retail.match_payments, store, ["orders", "payments"], stop_after
    )
    assert_matches_sql(payments_df, retail_sql.MATCHED_PAYMENTS, awkward_folder)
    pending_df = payments_df.filter("NOT matched AND order_id IS NOT NULL")
    assert column(store.read(retail.WAITING_PAYMENTS), "payment_id") == column(
        pending_df, "payment_id"
    )


def test_stream_limits_folders_read_and_recovers_from_failed_compaction(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr("starloom.sources.store.MOST_LOADS", 3)
    landing = LandingZone(str(tmp_path / "landing"), files_per_batch=1)
    ids_by_batch = {}
    folder_counts = []
    (tmp_path / "landing" / "orders").mkdir(parents=True)
    for index in range(8):
        path = tmp_path / "landing" / "orders" / f"{index}.parquet"
        pq.write_table(
            make_export(
                spark, "orders", "0", str(index // 2), str(index), start=3 * index
            ).toArrow(),
            path,
        )
        os.utime(path, (1_000_000_000 + index,) * 2)

    def record_batch(batch):
        ids_by_batch[batch.number] = column(batch.new(ORDERS), "order_id")
        files = batch.so_far(ORDERS, make_export(spark, "orders", "0")).inputFiles()
        folder_counts.append(len({Path(file).parent for file in files}))

    with pytest.raises(StreamingQueryException, match="Interrupted"):
        process_cleaned_batches(
            landing,
            [ORDERS],
            InterruptedStore(store, before_publishing="first_orders", spare=4),
            record_batch,
        )
    process_cleaned_batches(landing, [ORDERS], store, record_batch)
    assert ids_by_batch == {index: [str(index)] for index in range(8)}
    assert max(folder_counts[:3] + folder_counts[4:]) == 3


def test_each_input_file_is_read_once(spark, store, tmp_path):
    make_export(spark, "orders", "1", "2").write.parquet(
        str(tmp_path / "landing" / "orders")
    )
    make_export(spark, "events", *map(str, range(100))).write.parquet(
        str(tmp_path / "landing" / "events")
    )
    active_queries = []
    landing = LandingZone(str(tmp_path / "landing"))
    process_cleaned_batches(
        landing,
        [ORDERS, EVENTS],
        store,
        lambda _: active_queries.extend(spark.streams.active),
    )
    assert (
        sum(progress.numInputRows for progress in active_queries[0].recentProgress)
        == 102
    )


def test_payments_match_late_arriving_orders(deliveries, store, awkward_folder):
    deliveries.land("payments", *range(NUM_PARTS))
    assert set(column(retail.match_payments(deliveries.landing, store), "matched")) == {
        False
    }
    deliveries.land("orders", *range(NUM_PARTS))
    payments_df = retail.match_payments(deliveries.landing, store)
    assert_matches_sql(payments_df, retail_sql.MATCHED_PAYMENTS, awkward_folder)


def test_monthly_listens(deliveries, store, awkward_folder):
    report_df = deliveries.run_with_a_stop(
        listening.update_monthly_listens, store, ["plays"], "monthly_listens"
    )
    assert_matches_sql(
        report_df, music_sql.MONTHLY_LISTENS, awkward_folder, ordered=True
    )


def test_genre_region_listens(spark, deliveries, store, awkward_folder):
    job = partial(
        listening.update_genre_region_listens,
        songs=read_table(spark, awkward_folder, "songs"),
    )
    report_df = deliveries.run_with_a_stop(
        job, store, ["plays"], "genre_region_listens"
    )
    assert_matches_sql(
        report_df, music_sql.GENRE_REGION_LISTENS, awkward_folder, ordered=True
    )
