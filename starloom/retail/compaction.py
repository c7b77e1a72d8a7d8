"""Compaction of the small files that incremental loads create in the fact tables."""

import logging

from pyspark.sql import SparkSession

from starloom.retail.tables import FACTS
from starloom.session import map_concurrently
from starloom.sources.store import Store, Table

log = logging.getLogger(__name__)

SMALL_FILE_BYTES = 64 << 20


def compact_warehouse(
    spark: SparkSession, store_folder: str, small_file_bytes: int = SMALL_FILE_BYTES
) -> list[str]:
    """Compact a store's three fact tables and return the remaining unused folders.

    Rows, watermarks and dimensions are unchanged. If interrupted at any point, every table stays fully
    readable and a rerun completes the work. Replaced and orphaned folders are deleted if this application
    wrote them. Those written by earlier applications are returned, so the store's owner can delete them
    once no report is reading them.
    """
    store = Store(spark, store_folder)
    unused_folders = map_concurrently(
        spark, lambda table: compact_table(store, table, small_file_bytes), FACTS
    )
    return [
        store.location(table, folder)
        for table in FACTS
        for folder in unused_folders[table]
    ]


def compact_table(
    store: Store, table: Table, small_file_bytes: int = SMALL_FILE_BYTES
) -> list[str]:
    """Compact load folders with small files within each partition. Folders with large files are not read."""
    contents = store.contents(table)
    small_folders_by_partition = {}
    for folder, size in contents.folders.items():
        if size < small_file_bytes * max(contents.buckets, 1):
            small_folders_by_partition.setdefault(folder.partition("/")[2], []).append(
                folder
            )
    if folders_to_compact := [
        folder
        for folders in small_folders_by_partition.values()
        if len(folders) > 1
        for folder in folders
    ]:
        store.compact(table, folders_to_compact)
        log.info("Merged %d folders of %s", len(folders_to_compact), table.name)
    store.discard_unused(table)
    return store.unused_folders(table)
