"""Repair jobs that find and backfill rows excluded from the warehouse by watermarks.

The daily load skips late-arriving rows and never updates a stored fact. These jobs are the
deliberate exceptions. They are idempotent and do not change any watermark.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import timestamp_literal
from starloom.operators.sets import union_all
from starloom.retail import star
from starloom.retail.tables import DIM_CUSTOMER, FACTS
from starloom.retail.warehouse import Watermark, Warehouse
from starloom.sources.store import Table
from starloom.workspace import materialize


def find_skipped_rows(
    warehouse: Warehouse, watermarks: Mapping[Table, Watermark] | None = None
) -> DataFrame:
    """Return ``(table_name, record_id, record_time, mark, reason)`` for staged rows a watermark excludes.

    The reason is ``undated``, ``at_mark`` or ``before_mark``. Defaults to the current watermarks; pass
    the last load's starting watermarks to see the rows as that load saw them.
    """
    watermarks = watermarks or warehouse.marks()

    def find_skipped_in_table(table: Table) -> DataFrame:
        record_time = F.col(star.TIME_COLUMNS[table])
        watermark = timestamp_literal(watermarks[table].time)
        excluded_df = warehouse.staged(table).filter(
            record_time.isNull() | (record_time <= watermark)
        )
        reason = (
            F.when(record_time.isNull(), "undated")
            .when(record_time == watermark, "at_mark")
            .otherwise("before_mark")
        )
        return warehouse.store.unstored(table, excluded_df).select(
            F.lit(table.name).alias("table_name"),
            F.col(*table.key).alias("record_id"),
            record_time.alias("record_time"),
            watermark.alias("mark"),
            reason.alias("reason"),
        )

    return union_all(map(find_skipped_in_table, star.TIME_COLUMNS))


def backfill(warehouse: Warehouse, table: Table) -> DataFrame:
    """Insert and return all staged rows missing from the table, including late and undated ones."""
    store = warehouse.store
    key_columns = list(table.key)
    missing_df = materialize(store.unstored(table, warehouse.staged(table)), "backfill")
    if table in FACTS:
        warehouse.insert_dates([missing_df.select(star.TIME_COLUMNS[table])])
    warehouse.append(table, missing_df)
    return store.read(table).join(
        missing_df.select(key_columns), key_columns, "left_semi"
    )


def rekey_unknown(warehouse: Warehouse, table: Table) -> DataFrame:
    """Re-resolve the customer and product keys of stored facts that reference ``UNKNOWN``.

    Late and undated customers are backfilled into their dimension first. A key is updated only if
    the staged record now resolves to a dimension member. Returns the updated rows as stored.
    """
    backfill(warehouse, DIM_CUSTOMER)
    store = warehouse.store
    key_columns = list(table.key)
    foreign_keys = list(star.get_referenced_dimensions(table))

    unresolved_df = store.read(table).filter(
        reduce(or_, (~star.is_known(fk) for fk in foreign_keys))
    )
    lookup_df = warehouse.rows_for(
        table, warehouse.staged(table).join(unresolved_df, key_columns, "left_semi")
    )
    lookup_df = lookup_df.select(*key_columns, F.struct(*foreign_keys).alias("now"))
    can_resolve = {
        fk: ~star.is_known(fk) & star.is_known(f"now.{fk}") for fk in foreign_keys
    }
    rekeyed_df = (
        unresolved_df.join(lookup_df, key_columns)
        .filter(reduce(or_, can_resolve.values()))
        .withColumns(
            {
                fk: F.when(can_resolve[fk], F.col("now")[fk]).otherwise(F.col(fk))
                for fk in can_resolve
            }
        )
    )
    rekeyed_df = materialize(rekeyed_df.select(*table.columns), "rekeyed")

    store.update(table, rekeyed_df)
    return store.read(table).join(
        rekeyed_df.select(key_columns), key_columns, "left_semi"
    )
