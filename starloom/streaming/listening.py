"""Listening reports updated incrementally from play events, including late and out-of-order data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.music import reports, tables
from starloom.sources.batches import UpsertTable
from starloom.sources.store import Store, Table
from starloom.streaming.arrivals import (
    LandingZone,
    process_available,
    refresh_aggregate,
    get_state_store,
)

PLAY_FEED = "plays"

MONTHLY_LISTENS = Table(
    "monthly_listens",
    {"year_month": "string", "total_listens": "bigint"},
    key=("year_month",),
)
GENRE_REGION_LISTENS = Table(
    "genre_region_listens",
    {"genre": "string", "region": "string", "total_listens": "bigint"},
    key=("genre", "region"),
)


def update_monthly_listens(landing: LandingZone, store: Store) -> DataFrame:
    """Add new plays to the monthly listen counts and return the report.

    The state is one counter per month, so no watermark is needed and late events are never dropped.
    """
    counts_df = reports.listens_per_month(
        landing.stream(store.spark, PLAY_FEED, tables.PLAYS_SCHEMA)
    )
    refresh_aggregate(counts_df, store, MONTHLY_LISTENS, state_partitions=4)
    return store.read(MONTHLY_LISTENS).orderBy("year_month")


def update_genre_region_listens(
    landing: LandingZone, store: Store, songs: DataFrame
) -> DataFrame:
    """Add new plays to the listen counts by genre and region and return the report.

    Each micro-batch reuses the batch report, which pre-aggregates by song before joining the catalogue.
    A streaming aggregation would have to join first, with no way to split a partition skewed by a popular song.
    """
    report = UpsertTable(store, GENRE_REGION_LISTENS, snapshot_every=1)

    def upsert_counts(plays_df: DataFrame, batch_id: int) -> None:
        counts_df = reports.listens_per_genre(plays_df, songs, "region")
        report.accumulate(
            counts_df, batch_id, F.sum("total_listens").alias("total_listens")
        )

    process_available(
        landing.stream(store.spark, PLAY_FEED, tables.PLAYS_SCHEMA),
        get_state_store(store, report.table.name),
        upsert_counts,
    )
    return report.read().orderBy("genre", "region")
