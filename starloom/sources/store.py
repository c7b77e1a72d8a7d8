"""A directory of Parquet tables with declared schemas.

Each write goes to its own ``load=<id>`` folder and is then committed with a single small marker
file. A write that fails, is empty or is interrupted by an application crash leaves the table unchanged.

A store assumes a single writer job at a time. It only deletes folders written by the current
application; ``unused_folders`` lists the other folders that can be cleaned up.
"""

import threading
import uuid
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom import filesystem
from starloom.operators.columns import conform_columns, quote_identifier
from starloom.session import create_small_dataframe
from starloom.sources.buckets import read_bucketed, write_bucketed
from starloom.sources.contents import Contents
from starloom.workspace import new_scratch_folder

LOAD_COLUMN = "load"

# Above this many loads, a table's small loads are compacted to bound the number that a read opens.
MOST_LOADS = 16

# Config key for the bucket count of a new table. Falls back to the number of shuffle partitions
# if that was set explicitly, and otherwise to the default parallelism.
BUCKETS_CONFIG_KEY = "spark.starloom.store.buckets"

# Tables are fully rewritten on every run or retained indefinitely, so smaller files justify a slower codec.
COMPRESSION = "zstd"

# An overwrite-only table alternates between these two load IDs.
_SLOTS = ("a", "b")

_PUBLISH_LOCK = threading.Lock()
_loads_written_here: set[str] = set()

Metadata = Mapping[str, str | int | None]


@dataclass(frozen=True, eq=False)
class Table:
    """The definition of a stored table.

    Attributes:
        name: Table name, also used as its folder name.
        columns: Mapping of column name to SQL type.
        key: Primary key columns.
        partitions: Partition columns for pruning, each mapped to the SQL expression that computes it.
        bucketed_by: Bucket columns, which allow lookups without shuffling the table.
        maxima: Columns whose maximum in the latest write is stored as a string in the ``notes`` metadata.
        is_open: Whether an overwrite may evolve the schema by adding or dropping columns.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partitions: Mapping[str, str] = field(default_factory=dict)
    bucketed_by: tuple[str, ...] = ()
    maxima: tuple[str, ...] = ()
    is_open: bool = False

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{quote_identifier(name)} {dtype}" for name, dtype in self.columns.items()
        )


class Store:
    """A collection of tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty temporary store that lasts until the application exits."""
        return cls(spark, new_scratch_folder(spark, "store"))

    def location(self, table: Table, *parts: str) -> str:
        return filesystem.join(self.root, table.name, *parts)

    def contents(self, table: Table) -> Contents:
        return Contents.read(self.spark, self.location(table))

    def publish(self, table: Table, manifest: Contents) -> None:
        """Commit a new manifest. This is the only operation that makes a table change visible."""
        manifest.write(self.spark, self.location(table))

    def create(self, tables: Iterable[Table]) -> None:
        """Create any missing tables. Raise on a schema mismatch unless the table allows schema evolution."""
        for table in tables:
            manifest = self.contents(table)
            if not manifest.version:
                self.publish(table, Contents(version=1, schema=table.schema))
            elif manifest.schema != table.schema and not table.is_open:
                raise ValueError(
                    f"{table.name} is stored as ({manifest.schema}), not as ({table.schema})"
                )

    def count(self, table: Table) -> int:
        return self.contents(table).rows

    def has_rows(self, table: Table) -> bool:
        return self.count(table) > 0

    def read(self, table: Table, where: Column | str | None = None) -> DataFrame:
        """Read the current snapshot with the declared schema. ``where`` may reference partition columns."""
        df = self.read_with_partitions(table)
        return (df if where is None else df.filter(where)).drop(
            LOAD_COLUMN, *table.partitions
        )

    def read_with_partitions(
        self, table: Table, folders: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the table, or only the given folders, with ``load`` and the partition columns appended."""
        schema = ", ".join(
            [
                table.schema,
                *(f"{name} string" for name in (LOAD_COLUMN, *table.partitions)),
            ]
        )
        folders = self.contents(table).folders if folders is None else folders
        if not (paths := [self.location(table, folder) for folder in folders]):
            return create_small_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.location(table))
            .parquet(*paths)
        )

    def read_as_stored(self, table: Table) -> DataFrame:
        """Read a table that allows schema evolution, using the schema it was written with."""
        manifest = self.contents(table)
        if not manifest.folders:
            return self.read(table)
        return self.spark.read.schema(manifest.schema).parquet(
            self.location(table, *manifest.folders)
        )

    def read_by_bucket(self, table: Table) -> DataFrame:
        """Read a bucketed table so that joins and aggregations on its bucket columns avoid a shuffle."""
        manifest = self.contents(table)
        if not manifest.folders:
            return self.read(table)
        layout = table.schema, table.bucketed_by, manifest.buckets
        return read_bucketed(
            self.spark, self.location(table), manifest.folders, *layout
        )

    def matching(self, table: Table, rows: DataFrame) -> DataFrame:
        """Semi-join the table to ``rows`` on its bucket columns. Only ``rows`` is shuffled."""
        join_keys = list(table.bucketed_by)
        lookup_df = self._in_buckets_of(table, rows.select(join_keys).distinct())
        return (
            self.read_by_bucket(table)
            .join(lookup_df, join_keys, "left_semi")
            .select(*table.columns)
        )

    def unstored(self, table: Table, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table. A bucketed table is not shuffled."""
        if not self.has_rows(table):
            return rows
        existing_df = (
            self.read_by_bucket(table) if table.bucketed_by else self.read(table)
        )
        keys_df = existing_df.select(*table.key, F.lit(True).alias("_is_stored"))
        # Spark would push an anti join below the repartition and shuffle both sides.
        new_df = (
            self._in_buckets_of(table, rows)
            .join(keys_df, list(table.key), "left")
            .filter(keys_df["_is_stored"].isNull())
        )
        return new_df.select(*map(quote_identifier, rows.columns))

    def append(
        self,
        table: Table,
        rows: DataFrame,
        notes: Metadata | None = None,
        load_id: str | None = None,
    ) -> int:
        """Append rows and return the count. ``notes`` are saved in the same commit, unless there are no rows."""
        if row_count := self.write_load(
            table, rows, load_id or _generate_load_id(), notes=notes
        ):
            self._merge_small_loads(table)
        return row_count

    def insert_if_absent(self, table: Table, rows: DataFrame) -> int:
        """Insert rows with new keys and return the count. ``rows`` must already be deduplicated by key."""
        return self.append(table, self.unstored(table, rows))

    def replace(self, table: Table, rows: DataFrame) -> int:
        """Overwrite the table and return the number of rows written. Empty input leaves it unchanged.

        Only unpartitioned, overwrite-only tables are supported.
        """
        folders = self.contents(table).folders
        load_ids = {parse_load_id(folder) for folder in folders}
        if table.partitions or not load_ids <= set(_SLOTS):
            raise ValueError(
                f"{table.name} is partitioned or appended to, so cannot be replaced"
            )
        if table.is_open:
            table = replace(
                table,
                columns={
                    name: table.columns.get(name, dtype) for name, dtype in rows.dtypes
                },
            )
        return self.write_load(
            table, rows, next(slot for slot in _SLOTS if slot not in load_ids), folders
        )

    def write_load(
        self,
        table: Table,
        rows: DataFrame,
        load_id: str,
        old_folders: Collection[str] = (),
        notes: Metadata | None = None,
    ) -> int:
        """Write and commit rows under ``load_id``, replacing ``old_folders``, and return the row count.

        This is a no-op if there are no rows or the table already contains that load.
        """
        manifest = self.contents(table)
        if load_id in map(parse_load_id, manifest.folders):
            return 0
        staged = self._write(table, rows, load_id, manifest.buckets)
        if staged.rows:
            self._swap(table, old_folders, staged, notes)
        return staged.rows

    def exchange(
        self,
        table: Table,
        deletes_df: DataFrame,
        inserts_df: DataFrame,
        notes: Metadata | None = None,
    ) -> None:
        """Atomically delete the rows whose keys are in ``deletes_df`` and insert ``inserts_df``.

        Only folders containing a deleted row are rewritten. ``deletes_df`` is read twice, so materialise it.
        """
        manifest = self.contents(table)
        join_keys = list(table.key)
        matched_df = self.read_with_partitions(table, manifest.folders).join(
            deletes_df.select(join_keys), join_keys, "left_semi"
        )
        affected_folders = [
            _partition_path(row.asDict())
            for row in matched_df.select(LOAD_COLUMN, *table.partitions)
            .distinct()
            .collect()
        ]
        retained_df = self.read_with_partitions(table, affected_folders).join(
            deletes_df.select(join_keys), join_keys, "left_anti"
        )
        output_df = retained_df.select(*table.columns).unionByName(
            conform_columns(inserts_df, table.columns)
        )
        staged = self._write(table, output_df, _generate_load_id(), manifest.buckets)
        if affected_folders or staged.rows:
            self._swap(table, affected_folders, staged, notes)
            self._merge_small_loads(table)

    def update(self, table: Table, updates_df: DataFrame) -> None:
        """Update existing rows by key from ``updates_df``, which should be materialised."""
        self.exchange(
            table,
            updates_df,
            updates_df.join(self.read(table), list(table.key), "left_semi"),
        )
        self.discard_unused(table)

    def compact(self, table: Table, folders: Collection[str]) -> None:
        """Compact the given folders into a single load without changing the data."""
        manifest = self.contents(table)
        df = self.read_with_partitions(table, folders)
        if not table.bucketed_by:
            df = df.hint("rebalance", *table.partitions)
        staged = self._write(table, df, _generate_load_id(), manifest.buckets)
        self._swap(table, folders, replace(staged, notes={}))

    def unused_folders(self, table: Table) -> list[str]:
        """List superseded or orphaned folders. They are safe to delete when no job is running."""
        active, unused = self.contents(table).folders, []
        queue = [
            name
            for name in filesystem.list_names(self.spark, self.location(table))
            if "=" in name
        ]
        for folder in queue:
            if any(name.startswith(f"{folder}/") for name in active):
                queue += self._subfolders(table, folder)
            elif folder not in active:
                unused.append(folder)
        return sorted(unused)

    def discard_unused(self, table: Table) -> None:
        """Delete the unused folders written by this application."""
        for folder in self.unused_folders(table):
            if self.location(table, folder.partition("/")[0]) in _loads_written_here:
                filesystem.remove(self.spark, self.location(table, folder))

    def sql_session(self, tables: Iterable[Table]) -> SparkSession:
        """Create a session with the same config and a temp view of each table's current snapshot.

        The session is isolated, so its views neither shadow nor collide with existing ones.
        """
        session = self.spark.newSession()
        for name, value in self.spark.conf.getAll.items():
            if session.conf.isModifiable(name):
                session.conf.set(name, value)
        for table in tables:
            Store(session, self.root).read(table).createTempView(table.name)
        return session

    def _in_buckets_of(self, table: Table, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` to match the buckets. If it had more partitions, Spark might shuffle the table."""
        num_buckets = self.contents(table).buckets
        return (
            rows.repartition(num_buckets, *table.bucketed_by) if num_buckets else rows
        )

    def _buckets_for_new_table(self) -> int:
        settings = (
            self.spark.conf.get(name, None)
            for name in (BUCKETS_CONFIG_KEY, "spark.sql.shuffle.partitions")
        )
        return int(
            next(filter(None, settings), self.spark.sparkContext.defaultParallelism)
        )

    def _write(
        self, table: Table, rows: DataFrame, load_id: str, num_buckets: int
    ) -> Contents:
        """Stage a load's files without committing them, and return their manifest."""
        folders = [_partition_path({LOAD_COLUMN: load_id})]
        location = self.location(table, *folders)
        _loads_written_here.add(location)
        rows = conform_columns(rows, table.columns)
        if table.bucketed_by:
            num_buckets = num_buckets or self._buckets_for_new_table()
            rows = rows.repartition(num_buckets, *table.bucketed_by)
        # Count rows after the last shuffle so that a stage retry cannot double-count them.
        observation = Observation()
        max_exprs = (
            F.max(name).cast("string").alias(name)
            for name in table.maxima
            if name in table.columns
        )
        rows = rows.observe(observation, F.count("*").alias("rows"), *max_exprs)
        rows = rows.withColumns(
            {name: F.expr(sql) for name, sql in table.partitions.items()}
        )
        if table.bucketed_by:
            write_bucketed(
                rows,
                location,
                table.bucketed_by,
                num_buckets,
                table.partitions,
                COMPRESSION,
            )
        else:
            rows.write.parquet(
                location, "overwrite", list(table.partitions), COMPRESSION
            )

        metrics = dict.fromkeys(table.maxima) | observation.get
        if not (row_count := metrics.pop("rows", 0)):
            filesystem.remove(self.spark, location)
            return Contents(buckets=num_buckets)
        for _ in table.partitions:
            folders = [
                subfolder
                for folder in folders
                for subfolder in self._subfolders(table, folder)
            ]
        sizes = {
            folder: filesystem.total_size(self.spark, self.location(table, folder))
            for folder in folders
        }
        return Contents(
            rows=row_count, buckets=num_buckets, folders=sizes, notes=metrics
        )

    def _swap(
        self,
        table: Table,
        old_folders: Collection[str],
        staged: Contents,
        notes: Metadata | None = None,
    ) -> None:
        """Commit a staged load, replacing ``old_folders``. Thread-safe within a single job."""
        is_partial = old_folders and self.contents(table).folders.keys() - set(
            old_folders
        )
        removed_count = (
            self.read_with_partitions(table, old_folders).count() if is_partial else 0
        )
        with _PUBLISH_LOCK:
            current = self.contents(table)
            if not current.folders.keys() >= set(old_folders):
                raise RuntimeError(
                    f"Another writer has replaced folders of {table.name}"
                )
            retained_folders = {
                folder: size
                for folder, size in current.folders.items()
                if folder not in old_folders
            }
            updated = Contents(
                version=current.version + 1,
                schema=table.schema,
                rows=staged.rows
                + (current.rows - removed_count if retained_folders else 0),
                buckets=staged.buckets,
                folders={**retained_folders, **staged.folders},
                notes={**current.notes, **staged.notes, **(notes or {})},
            )
            self.publish(table, updated)

    def _merge_small_loads(self, table: Table) -> None:
        """Run size-tiered compaction when the table has more than ``MOST_LOADS`` loads.

        Merges the smaller half of the loads, plus each further load no larger than the running total,
        so large loads are rewritten less and less often. The latest load is excluded so that its
        writer can read it back.
        """
        folders = self.contents(table).folders
        load_sizes = {}
        for folder, size in folders.items():
            load_sizes[parse_load_id(folder)] = (
                load_sizes.get(parse_load_id(folder), 0) + size
            )
        if len(load_sizes) <= MOST_LOADS:
            return
        load_sizes.popitem()
        small_loads = []
        for load_id in sorted(load_sizes, key=load_sizes.get):
            if len(small_loads) < max(2, MOST_LOADS // 2) or load_sizes[load_id] <= sum(
                map(load_sizes.get, small_loads)
            ):
                small_loads.append(load_id)
        self.compact(
            table,
            [folder for folder in folders if parse_load_id(folder) in small_loads],
        )

    def _subfolders(self, table: Table, folder: str) -> list[str]:
        names = filesystem.list_names(self.spark, self.location(table, folder))
        return sorted(f"{folder}/{name}" for name in names if "=" in name)


def parse_load_id(folder: str) -> str:
    return folder.partition("/")[0].removeprefix(f"{LOAD_COLUMN}=")


def _partition_path(values: Mapping[str, str | None]) -> str:
    """Build a Hive-style partition path as Spark would. Values must not require escaping."""
    return "/".join(
        f"{name}={value or '__HIVE_DEFAULT_PARTITION__'}"
        for name, value in values.items()
    )


def _generate_load_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
