"""Clean the exports into staging tables and report on rejected rows.

Functions that process several exports take ``raw_dfs``, a mapping from feed name to raw DataFrame.
"""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import row_to_json
from starloom.operators import cleaning
from starloom.operators.sets import union_all
from starloom.retail.feeds import FEEDS
from starloom.retail.tables import QUARANTINE
from starloom.session import map_concurrently
from starloom.sources.store import Store
from starloom.workspace import RowCounter, has_rows

log = logging.getLogger(__name__)


def stage(store: Store, feed_name: str, raw_df: DataFrame) -> DataFrame:
    """Clean one export, overwrite its staging table and return the staged rows.

    The table is written with the export's own columns but read with the declared schema. If cleaning
    rejects every row, the previous staging table is retained and the result is empty. ``raw_df`` is
    scanned more than once, so it should be materialized.
    """
    feed = FEEDS[feed_name]
    input_counter = RowCounter()
    staged_count = store.replace(
        feed.staging,
        cleaning.clean(input_counter.attach(raw_df), feed.rules, sift=True),
    )
    if not staged_count:
        log.warning(
            "No usable row in %s; keeping the previous %s", feed_name, feed.staging.name
        )
        return store.read(feed.staging).limit(0)
    log.info(
        "Staged %d rows in %s, out of %d read",
        staged_count,
        feed.staging.name,
        input_counter.count,
    )
    return store.read(feed.staging)


def stage_all(store: Store, raw_dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Stage the exports and return their cleaned rows, skipping any that are missing or empty."""

    def stage_if_present(feed_name: str) -> DataFrame | None:
        if feed_name in raw_dfs and has_rows(raw_dfs[feed_name]):
            return stage(store, feed_name, raw_dfs[feed_name])
        log.warning(
            "Skipping the source %s: it is %s",
            feed_name,
            "empty" if feed_name in raw_dfs else "missing",
        )
        return None

    staged_dfs = map_concurrently(store.spark, stage_if_present, FEEDS)
    return {feed_name: df for feed_name, df in staged_dfs.items() if df is not None}


def cleaning_counts(raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(table_name, rows_read, rows_kept, rows_dropped)`` for each export."""
    return _union_export_reports(raw_dfs, cleaning.count_outcomes)


def recoverable_keys(raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the keys dropped because their first row was invalid, although a later duplicate was valid."""
    return _union_export_reports(raw_dfs, cleaning.find_recoverable_keys)


def find_rejected_rows(raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return every row rejected by cleaning, with the reason and its raw values as JSON."""

    def build_rejection_report(
        df: DataFrame, rules: cleaning.CleaningRules
    ) -> DataFrame:
        rejected_df = cleaning.get_rejected_rows(df, rules)
        return rejected_df.withColumn("raw_data", row_to_json(["raw_record.*"])).drop(
            "raw_record"
        )

    return _union_export_reports(raw_dfs, build_rejection_report)


def quarantine(store: Store, raw_dfs: Mapping[str, DataFrame]) -> int:
    """Append the rejected rows to the quarantine table for the source owners to fix.

    ``src_order`` must be numeric here; for records read from files, see ``with_row_numbers``.
    """
    return store.append(QUARANTINE, find_rejected_rows(raw_dfs))


def _union_export_reports(
    raw_dfs: Mapping[str, DataFrame],
    build_report: Callable[[DataFrame, cleaning.CleaningRules], DataFrame],
) -> DataFrame:
    return union_all(
        build_report(df, FEEDS[feed_name].rules).select(
            F.lit(FEEDS[feed_name].raw_name).alias("table_name"), "*"
        )
        for feed_name, df in raw_dfs.items()
    )
