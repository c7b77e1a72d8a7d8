"""Incremental load from staging into the star schema.

A load inserts staged rows that are newer than the target table's watermark and whose key does not
exist yet. Existing rows are never updated. Rows are committed before the watermark, with the pending
watermark recorded in the table metadata. A load is therefore safe to retry after a failure at any
point: the key check skips rows already written, and the watermark advances to the pending value.
Rows inserted by a stream or a repair record no pending watermark and do not advance it.
"""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.retail import star, tables
from starloom.retail.feeds import ALL_FEEDS
from starloom.retail.tables import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    ETL_CONTROL,
    FACT_ORDER,
    FACT_PAYMENT,
)
from starloom.session import map_concurrently, create_small_dataframe
from starloom.sources.store import COMPRESSION, Metadata, Store, Table
from starloom.workspace import RowCounter, materialize, temporary_table

log = logging.getLogger(__name__)

STAGING_BY_TARGET = {feed.target: feed.staging for feed in ALL_FEEDS}

_PENDING_WATERMARK = "due_mark"


@dataclass(frozen=True)
class LoadPolicy:
    """Controls which staged rows are eligible in addition to those after the watermark.

    Attributes:
        lookback: How far behind the watermark a late-arriving row can be and still be loaded.
        include_undated: Whether to load customers with a missing or unparseable ``created_at``.
    """

    lookback: timedelta = timedelta(0)
    include_undated: bool = False


STRICT_POLICY = LoadPolicy()


@dataclass(frozen=True)
class Watermark:
    """A table's high watermark and the total number of rows loaded when it was saved."""

    time: datetime = star.INITIAL_WATERMARK
    rows_loaded: int = 0


@dataclass(frozen=True)
class TableLoadResult:
    """Load result for one table. ``row_count`` includes the unknown member; ``inserted`` does not.

    ``mark`` is the watermark after the load, or ``None`` for a table without a time filter.
    """

    table_name: str
    inserted: int
    row_count: int
    mark: datetime | None

    SCHEMA = "table_name string, inserted bigint, row_count bigint, mark timestamp_ntz"


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


class Warehouse:
    """A star schema loaded from staging tables in the same store."""

    def __init__(self, store: Store, policy: LoadPolicy = STRICT_POLICY) -> None:
        self.store = store
        self.policy = policy

    def create(self) -> None:
        """Create the staging, error log, star schema and control tables if they do not exist."""
        self.store.create(
            [*tables.STAGING_TABLES, tables.ERROR_LOG, *tables.STAR_SCHEMA, ETL_CONTROL]
        )

    def load(
        self,
        targets: Iterable[Table] = tables.STAR_SCHEMA,
        run_time: datetime | None = None,
    ) -> list[TableLoadResult]:
        """Load the dimensions in ``targets``, then the facts, and finally update the watermarks."""
        targets, run_time = list(targets), run_time or utc_now()
        self.store.create([*targets, ETL_CONTROL])
        watermarks = self.marks()
        spark, inserted_counts = self.store.spark, {}

        def load_table(table: Table) -> int:
            return self._insert_due_rows(
                table, self._due_mark(table, watermarks[table]), run_time
            )

        for group in (tables.DIMENSIONS, tables.FACTS):
            inserted_counts |= map_concurrently(
                spark, load_table, (table for table in group if table in targets)
            )

        results, updated_watermarks = [], {}
        for table, inserted_count in inserted_counts.items():
            row_count = self.store.count(table)
            watermark = self._due_mark(table, watermarks[table])
            if table is not DIM_DATE and (
                inserted_count or watermark > watermarks[table].time
            ):
                updated_watermarks[table] = Watermark(
                    watermark, row_count - (table in star.UNKNOWN_MEMBERS)
                )
            log.info("Loaded %d new rows into %s", inserted_count, table.name)
            results.append(
                TableLoadResult(
                    table.name,
                    inserted_count,
                    row_count,
                    watermark if table in star.TIME_COLUMNS else None,
                )
            )
        if updated_watermarks:
            self.store_marks(updated_watermarks)
        return results

    def marks(self) -> dict[Table, Watermark]:
        """Return the watermark of each star schema table, defaulting to 1900-01-01."""
        watermarks_by_name = {}
        if self.store.has_rows(ETL_CONTROL):
            grouped = self.store.read(ETL_CONTROL).groupBy("table_name")
            latest_rows = grouped.agg(
                F.max("last_load_date"), F.max("rows_loaded")
            ).collect()
            watermarks_by_name = {
                name: Watermark(time, rows_loaded)
                for name, time, rows_loaded in latest_rows
            }
        return {
            table: watermarks_by_name.get(table.name, Watermark())
            for table in tables.STAR_SCHEMA
        }

    def store_marks(self, watermarks: Mapping[Table, Watermark]) -> None:
        rows = [
            (table.name, watermark.time, watermark.rows_loaded)
            for table, watermark in watermarks.items()
        ]
        self.store.append(
            ETL_CONTROL,
            create_small_dataframe(self.store.spark, rows, ETL_CONTROL.schema).coalesce(
                1
            ),
        )

    def staged(self, table: Table) -> DataFrame:
        """Read the staging table for a dimension or fact table."""
        return self.store.read(STAGING_BY_TARGET[table])

    def rows_for(
        self, table: Table, cleaned_df: DataFrame, orders: Table = tables.STG_ORDERS
    ) -> DataFrame:
        """Transform cleaned rows to the target schema. Payments look up their customer in ``orders``."""
        if table is DIM_CUSTOMER:
            return star.build_customer_members(cleaned_df)
        if table is DIM_PRODUCT:
            return star.build_product_members(cleaned_df)
        is_incremental = self.store.has_rows(table)

        def read_lookup(lookup_table: Table, keys_df: DataFrame) -> DataFrame:
            """Read a lookup table. If bucketed, incremental loads read only matching keys to avoid a full shuffle."""
            if is_incremental and lookup_table.bucketed_by:
                return self.store.matching(lookup_table, keys_df)
            return self.store.read(lookup_table)

        if table is FACT_PAYMENT:
            facts_df = star.with_order_customer(
                star.build_payment_facts(cleaned_df), read_lookup(orders, cleaned_df)
            )
            facts_df = materialize(facts_df, "payments", COMPRESSION)
        else:
            facts_df = (
                star.build_order_facts(cleaned_df)
                if table is FACT_ORDER
                else star.build_event_facts(cleaned_df)
            )
        dimension_dfs = {
            key: read_lookup(dimension, facts_df)
            for key, dimension in star.get_referenced_dimensions(table).items()
        }
        return (star.resolve_keys if is_incremental else star.resolve_stored_keys)(
            facts_df, **dimension_dfs
        )

    def insert(
        self,
        table: Table,
        cleaned_df: DataFrame,
        orders: Table = tables.STG_ORDERS,
        notes: Metadata | None = None,
    ) -> int:
        """Insert cleaned rows with new keys, ignoring the watermark, and return the inserted count."""
        if not self.store.has_rows(table):
            return self.append(table, cleaned_df, orders, notes)
        counter = RowCounter()
        with temporary_table(
            counter.attach(self.store.unstored(table, cleaned_df)), "new-rows"
        ) as new_df:
            return self.append(table, new_df, orders, notes) if counter.count else 0

    def append(
        self,
        table: Table,
        cleaned_df: DataFrame,
        orders: Table = tables.STG_ORDERS,
        notes: Metadata | None = None,
    ) -> int:
        """Append cleaned rows known to be new. An empty dimension is first seeded with its unknown member."""
        df = self.rows_for(table, cleaned_df, orders)
        if table in star.UNKNOWN_MEMBERS:
            if not self.store.has_rows(table):
                self.store.append(
                    table, star.build_unknown_member(self.store.spark, table)
                )
            df = df.filter(star.is_known(*table.key))
        return self.store.append(table, df, notes)

    def insert_dates(self, timestamp_dfs: Iterable[DataFrame]) -> int:
        """Insert new dates from single-column timestamp DataFrames into the date dimension."""
        return self.store.insert_if_absent(
            DIM_DATE, star.build_date_dimension(timestamp_dfs)
        )

    def _insert_due_rows(
        self, table: Table, watermark: datetime, run_time: datetime
    ) -> int:
        if table is DIM_DATE:
            timestamp_dfs = (
                self.staged(fact).select(star.TIME_COLUMNS[fact])
                for fact in tables.FACTS
            )
            return self.insert_dates(timestamp_dfs)
        is_eligible = star.is_after_watermark(
            table, max(watermark - self.policy.lookback, star.INITIAL_WATERMARK)
        )
        if table is DIM_CUSTOMER and self.policy.include_undated:
            is_eligible |= F.isnull(star.TIME_COLUMNS[table])
        latest_time = (
            self._noted(STAGING_BY_TARGET[table], star.TIME_COLUMNS[table])
            if table in star.TIME_COLUMNS
            else run_time
        )
        return self.insert(
            table,
            self.staged(table).filter(is_eligible),
            notes={_PENDING_WATERMARK: str(max(watermark, latest_time))},
        )

    def _due_mark(self, table: Table, saved_watermark: Watermark) -> datetime:
        """Return the effective watermark, which is ahead of the saved one if a load has only committed its rows."""
        return max(saved_watermark.time, self._noted(table, _PENDING_WATERMARK))

    def _noted(self, table: Table, metadata_key: str) -> datetime:
        timestamp = self.store.contents(table).notes.get(metadata_key)
        return (
            datetime.fromisoformat(timestamp) if timestamp else star.INITIAL_WATERMARK
        )
