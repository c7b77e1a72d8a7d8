"""Tables with idempotent writes keyed by batch ID.

A table commits a batch's rows and its batch ID atomically. Replaying a batch after a failure at
any point therefore produces the same table, which gives the streams exactly-once semantics.
Reads open a bounded number of folders regardless of how many batches have been written.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.dedup import deduplicate_keep_first
from starloom.sources.store import LOAD_COLUMN, Store, Table, parse_load_id
from starloom.workspace import materialize

# Number of snapshots an ``UpsertTable`` retains for time travel reads.
KEPT_SNAPSHOTS = 8


class BatchTable:
    """A table that applies each batch from a given ``writer`` at most once."""

    def __init__(self, store: Store, table: Table, writer: str = "batch") -> None:
        self.store = store
        self.table = table
        self.writer = writer

    def has(self, batch_id: int) -> bool:
        return self.store.contents(self.table).notes.get(self.writer, -1) >= batch_id

    def append(self, rows: DataFrame, batch_id: int) -> None:
        if not self.has(batch_id):
            self.store.append(
                self.table, rows, {self.writer: batch_id}, self._load(batch_id)
            )

    def exchange(
        self, deletes_df: DataFrame, inserts_df: DataFrame, batch_id: int
    ) -> None:
        if not self.has(batch_id):
            self.store.exchange(
                self.table, deletes_df, inserts_df, {self.writer: batch_id}
            )

    def appended_by(self, batch_id: int) -> DataFrame:
        """Return the rows appended by the current batch. Earlier batches may already be compacted."""
        folders = (
            name
            for name in self.store.contents(self.table).folders
            if parse_load_id(name) == self._load(batch_id)
        )
        return self.store.read_with_partitions(self.table, folders).select(
            *self.table.columns
        )

    def _load(self, batch_id: int) -> str:
        return f"{self.writer}-{batch_id}"


class UpsertTable:
    """An unpartitioned merge-on-read table: batches write changed rows and reads take the latest per key.

    Write cost scales with the changes rather than the table size. To keep reads cheap, the first
    batch with changes in each interval of ``snapshot_every`` batches writes a full snapshot, and
    reads skip folders older than the latest snapshot. Use 1 for a small report and ``None`` for a
    table that receives few batches.
    """

    def __init__(
        self, store: Store, table: Table, snapshot_every: int | None = 16
    ) -> None:
        self.store = store
        self.table = table
        self.snapshot_every = snapshot_every

    def batches(self, before: int | None = None) -> list[int]:
        """Return the sorted IDs of the batches that wrote rows."""
        contents = self.store.contents(self.table)
        if before is not None and before <= contents.notes.get("oldest", -1):
            raise ValueError(
                f"{self.table.name} is no longer kept as it was before batch {before}"
            )
        batch_ids = sorted(int(parse_load_id(folder)) for folder in contents.folders)
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def rows_of(self, first_id: int, last_id: int) -> DataFrame:
        """Return the rows written by batches ``first_id`` through ``last_id``, inclusive."""
        return self._read(
            batch_id for batch_id in self.batches() if first_id <= batch_id <= last_id
        ).drop(LOAD_COLUMN)

    def entries(self) -> DataFrame:
        """Return the current rows, possibly with superseded versions, avoiding the shuffle in ``read``."""
        return self._read(self._since_snapshot()).drop(LOAD_COLUMN)

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally before a given batch or filtered to ``keys``."""
        key_columns = list(self.table.key)
        batch_ids = self._since_snapshot(before)
        df = self._read(batch_ids)
        if keys is not None:
            df = df.join(
                keys,
                [df[name].eqNullSafe(keys[name]) for name in key_columns],
                "left_semi",
            )
        if len(batch_ids) > 1:
            df = deduplicate_keep_first(
                df, key_columns, F.col(LOAD_COLUMN).cast("long").desc()
            )
        return df.drop(LOAD_COLUMN)

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert new and changed rows. ``updates_df`` must have at most one row per key."""
        if self._needs_snapshot(batch_id):
            existing_df = self.read(before=batch_id).withColumn("_age", F.lit(1))
            combined_df = existing_df.unionByName(
                updates_df.withColumn("_age", F.lit(0))
            )
            updates_df = deduplicate_keep_first(combined_df, self.table.key, "_age")
        self._write(updates_df, batch_id)

    def accumulate(
        self, partial_df: DataFrame, batch_id: int, *merge_exprs: Column
    ) -> None:
        """Merge a batch's partial aggregates into the stored ones using ``merge_exprs``, such as sums."""
        if self.batches(before=batch_id):
            if self._needs_snapshot(batch_id):
                existing_df = self.read(before=batch_id)
            else:
                partial_df = materialize(partial_df, "partial-aggregates")
                existing_df = self.read(before=batch_id, keys=partial_df)
            partial_df = (
                existing_df.unionByName(partial_df)
                .groupBy(*self.table.key)
                .agg(*merge_exprs)
            )
        self._write(partial_df, batch_id)

    def _run_of(self, batch_id: int) -> int:
        return batch_id // self.snapshot_every if self.snapshot_every else 0

    def _needs_snapshot(self, batch_id: int) -> bool:
        return any(
            self._run_of(last_id) < self._run_of(batch_id)
            for last_id in self.batches(before=batch_id)[-1:]
        )

    def _since_snapshot(self, before: int | None = None) -> list[int]:
        batch_ids = self.batches(before)
        return [
            batch_id
            for batch_id in batch_ids
            if self._run_of(batch_id) == self._run_of(batch_ids[-1])
        ]

    def _read(self, batch_ids: Iterable[int]) -> DataFrame:
        return self.store.read_with_partitions(
            self.table, (f"{LOAD_COLUMN}={batch_id}" for batch_id in batch_ids)
        )

    def _write(self, rows: DataFrame, batch_id: int) -> None:
        batch_ids = [*self.batches(before=batch_id), batch_id]
        retained_intervals = sorted(set(map(self._run_of, batch_ids)))[-KEPT_SNAPSHOTS:]
        oldest_id = next(
            load_id
            for load_id in batch_ids
            if self._run_of(load_id) in retained_intervals
        )
        expired_folders = [
            f"{LOAD_COLUMN}={load_id}" for load_id in batch_ids if load_id < oldest_id
        ]
        self.store.write_load(
            self.table,
            rows,
            str(batch_id),
            expired_folders,
            {"oldest": oldest_id} if expired_folders else None,
        )
