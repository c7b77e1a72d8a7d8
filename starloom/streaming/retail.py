"""Streaming jobs for the retail warehouse.

New records are identified by arrival rather than by an event-time watermark, so late data is processed
regardless of age. Each job processes the available data and stops; schedule it, or rerun it after any failure.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import EXACT_DECIMAL_TYPE, MONEY_TOTAL_TYPE, sum_money
from starloom.operators.joins import skew_join
from starloom.retail import analytics, quality, reports, star
from starloom.retail.feeds import ALL_FEEDS, EVENTS, ORDERS, PAYMENTS, Feed
from starloom.retail.tables import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    ERROR_LOG,
    FACTS,
    FACT_EVENT,
    FACT_ORDER,
    FACT_PAYMENT,
    STG_CUSTOMERS,
)
from starloom.retail.warehouse import Warehouse, utc_now
from starloom.session import map_concurrently
from starloom.sources.batches import BatchTable, UpsertTable
from starloom.sources.store import Store, Table
from starloom.streaming.arrivals import LandingZone, get_state_store
from starloom.streaming.cleaning import CleanedBatch, process_cleaned_batches
from starloom.workspace import temporary_table

MONTHLY_REVENUE = Table(
    "monthly_revenue",
    {
        "year": "int",
        "month": "int",
        "month_name": "string",
        "revenue": MONEY_TOTAL_TYPE,
    },
    key=("year", "month", "month_name"),
)
LAST_ACTIVITY = Table(
    "last_activity",
    {"customer_id": "string", "event_count": "bigint", "last_activity_date": "date"},
    key=("customer_id",),
)
# Payments whose order has arrived, plus those with a null order_id.
MATCHED_PAYMENTS = Table(
    "matched_payments",
    {
        "payment_id": "string",
        "order_id": "string",
        "amount": EXACT_DECIMAL_TYPE,
        "matched": "boolean",
        "customer_id": "string",
        "order_timestamp": "timestamp_ntz",
    },
    key=("payment_id",),
)
WAITING_PAYMENTS = Table(
    "waiting_payments",
    {"payment_id": "string", "order_id": "string", "amount": EXACT_DECIMAL_TYPE},
    key=("payment_id",),
)


def load_new_records(
    landing: LandingZone, warehouse: Warehouse, feeds: Sequence[Feed] = ALL_FEEDS
) -> None:
    """Incrementally load the given feeds into the star schema, dimensions first.

    Fact keys are resolved against the dimensions as stored at load time. A micro-batch is not a full
    export, so a payment's customer is looked up in all stored orders rather than in staging.
    """
    spark = warehouse.store.spark

    def process_batch(batch: CleanedBatch) -> None:
        new_records = {
            feed.target: batch.new(feed).filter(star.is_after_watermark(feed.target))
            for feed in feeds
        }

        def load_table(table: Table) -> None:
            warehouse.insert(table, new_records[table], orders=FACT_ORDER)

        if timestamp_dfs := [
            new_records[fact].select(star.TIME_COLUMNS[fact])
            for fact in FACTS
            if fact in new_records
        ]:
            warehouse.insert_dates(timestamp_dfs)
        for table_group in (
            [DIM_CUSTOMER, DIM_PRODUCT],
            [FACT_ORDER, FACT_EVENT],
            [FACT_PAYMENT],
        ):
            map_concurrently(
                spark,
                load_table,
                (table for table in table_group if table in new_records),
            )

    process_cleaned_batches(
        landing, feeds, get_state_store(warehouse.store, "star_schema"), process_batch
    )


def log_orphan_events(landing: LandingZone, store: Store) -> None:
    """Append new events with no matching staged customer to the error log, exactly once."""

    def process_batch(batch: CleanedBatch) -> None:
        tables = {"events": batch.new(EVENTS), "customers": store.read(STG_CUSTOMERS)}
        violations_df = quality.violations(tables, [quality.ORPHAN_EVENT])
        BatchTable(store, ERROR_LOG, "events").append(
            quality.to_error_log_entries(violations_df, utc_now()), batch.number
        )

    process_cleaned_batches(
        landing, [EVENTS], get_state_store(store, "orphan_events"), process_batch
    )


def update_monthly_revenue(landing: LandingZone, store: Store) -> DataFrame:
    """Add new orders to the stored monthly revenue totals and return the report."""
    revenue_table = UpsertTable(store, MONTHLY_REVENUE, snapshot_every=1)

    def process_batch(batch: CleanedBatch) -> None:
        facts_df = star.build_order_facts(
            batch.new(ORDERS).filter(star.is_after_watermark(FACT_ORDER))
        )
        revenue_df = reports.aggregate_revenue_by_month(facts_df)
        revenue_table.accumulate(
            revenue_df, batch.number, sum_money("revenue").alias("revenue")
        )

    process_cleaned_batches(
        landing, [ORDERS], get_state_store(store, MONTHLY_REVENUE.name), process_batch
    )
    return revenue_table.read().orderBy("year", "month")


def update_last_activity(landing: LandingZone, store: Store) -> DataFrame:
    """Upsert the event count and last activity date for customers with new events."""
    activity_table = UpsertTable(store, LAST_ACTIVITY)

    def process_batch(batch: CleanedBatch) -> None:
        facts_df = star.build_event_facts(
            batch.new(EVENTS).filter(star.is_after_watermark(FACT_EVENT))
        )
        customers_df = store.matching(DIM_CUSTOMER, facts_df).select("customer_id")
        agg_exprs = F.sum("event_count").alias("event_count"), F.max(
            "last_activity_date"
        ).alias("last_activity_date")
        activity_df = star.aggregate_by_member(
            analytics.with_activity_metrics(facts_df),
            customers_df,
            DIM_CUSTOMER,
            agg_exprs,
        )
        activity_table.accumulate(activity_df, batch.number, *agg_exprs)

    process_cleaned_batches(
        landing, [EVENTS], get_state_store(store, LAST_ACTIVITY.name), process_batch
    )
    return activity_table.read()


def match_payments(landing: LandingZone, store: Store) -> DataFrame:
    """Store and return all payments, enriched with the order's customer and timestamp once it arrives.

    A payment stays in a pending table, with no timeout, until its order arrives. Spark's
    stream-stream outer join cannot do this because it requires a watermark to evict state.
    """

    def join_orders(
        payments_df: DataFrame, orders_df: DataFrame, how: str
    ) -> DataFrame:
        order_details_df = orders_df.select(
            "order_id", "customer_id", "order_timestamp"
        )
        return skew_join(
            payments_df.select(*WAITING_PAYMENTS.columns),
            order_details_df,
            "order_id",
            how,
        )

    def process_batch(batch: CleanedBatch) -> None:
        new_payments_df = batch.new(PAYMENTS)
        enriched_df = join_orders(
            new_payments_df, batch.so_far(ORDERS, new_payments_df), "left"
        )
        late_matches_df = join_orders(
            store.read(WAITING_PAYMENTS), batch.new(ORDERS), "inner"
        )
        combined_df = enriched_df.unionByName(
            late_matches_df.withColumn("has_waited", F.lit(True)),
            allowMissingColumns=True,
        )
        is_pending = ~F.col("matched") & F.isnotnull("order_id")
        with temporary_table(
            combined_df.withColumn("matched", F.isnotnull("order_timestamp")), "matches"
        ) as changes_df:
            BatchTable(store, MATCHED_PAYMENTS).append(
                changes_df.filter(~is_pending), batch.number
            )
            pending_table = BatchTable(store, WAITING_PAYMENTS)
            pending_table.exchange(
                changes_df.filter("has_waited"),
                changes_df.filter(is_pending),
                batch.number,
            )

    process_cleaned_batches(
        landing,
        [ORDERS, PAYMENTS],
        get_state_store(store, MATCHED_PAYMENTS.name),
        process_batch,
    )
    store.discard_unused(WAITING_PAYMENTS)
    unmatched_df = store.read(WAITING_PAYMENTS).withColumn("matched", F.lit(False))
    return store.read(MATCHED_PAYMENTS).unionByName(
        unmatched_df, allowMissingColumns=True
    )
