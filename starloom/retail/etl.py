"""Daily ETL job: extract the source exports, stage them, log quality violations and load the warehouse."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.numbers import MONEY_TOTAL_TYPE
from starloom.operators.sets import union_all
from starloom.retail import quality, staging, star, tables
from starloom.retail.feeds import SOURCES
from starloom.retail.warehouse import (
    STRICT_POLICY,
    LoadPolicy,
    TableLoadResult,
    Warehouse,
    utc_now,
)
from starloom.session import run_concurrently
from starloom.sources.extract import Source, extract_all
from starloom.sources.store import COMPRESSION, Store, Table
from starloom.workspace import temporary_table

log = logging.getLogger(__name__)

_AMOUNT_COLUMNS = {tables.FACT_ORDER: "total_amount", tables.FACT_PAYMENT: "amount"}


@dataclass(frozen=True)
class EtlRun:
    """Summary of an ETL run. ``violations`` is ``None`` if the error log could not be written."""

    sources_read: list[str] = field(default_factory=list)
    violations: int | None = 0
    loads: list[TableLoadResult] = field(default_factory=list)


def run_etl(
    spark: SparkSession,
    source_dir: str,
    store_dir: str,
    policy: LoadPolicy = STRICT_POLICY,
    sources: Iterable[Source] = SOURCES,
) -> EtlRun:
    """Run the daily job, loading the export files in ``source_dir`` into the store at ``store_dir``.

    A missing, empty or unreadable export is skipped: its previous staging table is retained, and the
    checks that depend on it do not run. If no export is readable, nothing is written. Cleaning rules
    for missing optional columns are skipped, and extra columns are staged too. A missing required
    column fails the job before any table changes. The job is safe to rerun after a failure; no
    warehouse rows are lost or duplicated.
    """
    store = Store(spark, store_dir)
    if not (staged_dfs := stage_sources(store, source_dir, sources)):
        log.error("No source could be read, so there is nothing to load")
        return EtlRun()
    return _check_and_load(staged_dfs, Warehouse(store, policy))


def stage_sources(
    store: Store, source_dir: str, sources: Iterable[Source] = SOURCES
) -> dict[str, DataFrame]:
    """Read, clean and stage the export files, and return the cleaned DataFrames keyed by feed name.

    Files are parsed once into a temporary table, which staging can rescan with column pruning.
    """

    def stage_source(name: str, source_df: DataFrame) -> DataFrame:
        with temporary_table(source_df, name, compression=COMPRESSION) as raw_df:
            return staging.stage(store, name, raw_df)

    return extract_all(store.spark, source_dir, sources, sink=stage_source).loaded


def run_etl_on_tables(raw_dfs: Mapping[str, DataFrame], warehouse: Warehouse) -> EtlRun:
    """Stage, check and load raw DataFrames keyed by feed name. Each must have a ``src_order`` column."""
    return _check_and_load(staging.stage_all(warehouse.store, raw_dfs), warehouse)


def compute_control_totals(store: Store) -> DataFrame:
    """Return control totals for reconciliation: ``(table_name, row_count, amount, unknown_customers)``.

    ``amount`` is summed for the order and payment facts. ``unknown_customers`` counts the facts that
    reference the ``UNKNOWN`` customer.
    """

    def compute_table_totals(table: Table) -> DataFrame:
        amount = (
            F.sum(_AMOUNT_COLUMNS[table]) if table in _AMOUNT_COLUMNS else F.lit(None)
        )
        unknown_count = (
            F.count_if(~star.is_known("customer_id"))
            if table in tables.FACTS
            else F.lit(None)
        )
        return store.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            amount.cast(MONEY_TOTAL_TYPE).alias("amount"),
            unknown_count.cast("long").alias("unknown_customers"),
        )

    return union_all(
        map(
            compute_table_totals,
            [*tables.STAGING_TABLES, tables.ERROR_LOG, *tables.STAR_SCHEMA],
        )
    )


def _check_and_load(
    staged_dfs: Mapping[str, DataFrame], warehouse: Warehouse
) -> EtlRun:
    warehouse.create()
    run_time = utc_now()
    check_task = partial(quality.log_violations, warehouse.store, staged_dfs, run_time)
    load_task = partial(warehouse.load, run_time=run_time)
    violation_count, load_results = run_concurrently(
        warehouse.store.spark, [check_task, load_task]
    )
    return EtlRun(list(staged_dfs), violation_count, load_results)
