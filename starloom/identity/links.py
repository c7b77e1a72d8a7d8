"""Resolve linked user ids to one canonical id per person.

Links are undirected edges ``(id1, id2)`` between ids of the same person. An identity map has one
``(id, new_id)`` row per id, where ``new_id`` is the minimum id in its connected component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import truncate_to_month, year_month
from starloom.operators.components import connected_components
from starloom.operators.joins import skew_join
from starloom.sources.batches import UpsertTable
from starloom.sources.store import Store, Table
from starloom.workspace import materialize

# Placeholder id that the account list uses for accounts that have not migrated.
SENTINEL_ID = 0

IDENTITY_MAP = Table("identity_map", {"id": "bigint", "new_id": "bigint"}, key=("id",))


def resolve_ids(links: DataFrame, sentinel: int | None = None) -> DataFrame:
    """Build an identity map by resolving links transitively.

    An endpoint that is null or equal to ``sentinel`` means "no link": it creates no edge and is
    excluded from the result, but the row's other id is still included.
    """
    return connected_components(
        _nullify_sentinel_ids(links, sentinel), "id1", "id2"
    ).toDF("id", "new_id")


class IdentityMap:
    """A persisted, incrementally updated identity map. Each merge creates a version."""

    def __init__(self, store: Store, sentinel: int | None = SENTINEL_ID) -> None:
        self.table = UpsertTable(store, IDENTITY_MAP)
        self.sentinel = sentinel

    def read(self, version: int | None = None) -> DataFrame:
        """Read the map as of ``version``, defaulting to the latest."""
        return self.table.read(before=None if version is None else version + 1)

    def merge(self, links: DataFrame) -> int:
        """Merge links into the map and return the resulting version.

        Historical links are not needed because each stored component acts as a single vertex. Only
        new ids and ids whose canonical id changed are upserted.
        """
        version = self._version() + 1
        links = _nullify_sentinel_ids(links, self.sentinel)
        self.table.upsert(
            self._changes(links) if version else resolve_ids(links), version
        )
        return self._version()

    def _version(self) -> int:
        return max(self.table.batches(), default=-1)

    def _changes(self, links: DataFrame) -> DataFrame:
        incoming_ids = links.select(
            F.explode(F.array("id1", "id2")).alias("id")
        ).distinct()
        existing = materialize(self.table.read(keys=incoming_ids), "known-ids")
        merged = resolve_ids(links.unionByName(existing.toDF("id1", "id2")))
        merged = materialize(merged, "merged-ids")

        existing_ids = existing.select(
            F.explode(F.array("id", "new_id")).alias("id")
        ).distinct()
        inserts = merged.join(existing_ids, "id", "left_anti")
        # Superseded entries reference components that were already merged, so they never match a current one.
        remaps = (
            merged.filter("new_id < id")
            .toDF("new_id", "moved_to")
            .join(existing, "new_id", "left_semi")
        )
        updates = skew_join(
            self.table.entries(), materialize(remaps, "moves"), "new_id"
        ).select("id", "moved_to")
        return inserts.union(updates)


def count_monthly_listeners(plays: DataFrame, identity_map: DataFrame) -> DataFrame:
    """Return ``(year_month, plays, accounts, people)``, excluding plays with a null user id or timestamp."""
    return (
        plays.filter(F.isnotnull("user_id") & F.isnotnull("listen_time"))
        .groupBy(
            F.col("user_id").alias("id"),
            truncate_to_month("listen_time").alias("month"),
        )
        .count()
        .join(identity_map, "id", "left")
        .groupBy("month")
        .agg(
            year_month("month").alias("year_month"),
            F.sum("count").alias("plays"),
            F.count("*").alias("accounts"),
            F.count_distinct(F.coalesce("new_id", "id")).alias("people"),
        )
        .drop("month")
    )


def _nullify_sentinel_ids(links: DataFrame, sentinel: int | None) -> DataFrame:
    if sentinel is None:
        return links.select("id1", "id2")
    return links.select(
        *(F.nullif(column, F.lit(sentinel)).alias(column) for column in ("id1", "id2"))
    )
