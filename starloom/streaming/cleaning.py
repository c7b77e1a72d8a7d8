"""Clean the retail feeds as streams, using the same rules as the daily batch job.

Deduplication permanently keeps the first row per key, even if it is invalid, so no watermark can
bound the state. First-seen rows are therefore kept in a Parquet table rather than Spark's state store,
where ``dropDuplicates`` would also pick an arbitrary row within a batch. The table is bucketed by
key and compacted automatically, so a batch neither shuffles it nor lists one folder per earlier batch.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.cleaning import (
    SOURCE_ORDER,
    deduplicate_and_convert,
    filter_valid_rows,
)
from starloom.retail.feeds import Feed
from starloom.session import map_concurrently
from starloom.sources.batches import BatchTable
from starloom.sources.store import Store, Table
from starloom.streaming.arrivals import LandingZone, process_available
from starloom.workspace import temporary_table


@dataclass(frozen=True)
class CleanedBatch:
    """A micro-batch of cleaned records. Each key appears in at most one batch."""

    state: Store
    number: int

    def new(self, feed: Feed) -> DataFrame:
        """Return the feed's valid records first seen in this batch."""
        return filter_valid_rows(
            BatchTable(self.state, _first_seen_table(feed)).appended_by(self.number),
            feed.rules,
        )

    def so_far(self, feed: Feed, keys_df: DataFrame) -> DataFrame:
        """Return the feed's valid records matching ``keys_df``, from this or any earlier batch."""
        return filter_valid_rows(
            self.state.matching(_first_seen_table(feed), keys_df), feed.rules
        )


def process_cleaned_batches(
    landing: LandingZone,
    feeds: Sequence[Feed],
    state_store: Store,
    process_batch: Callable[[CleanedBatch], object],
) -> None:
    """Clean the feed data that arrived since the last run and pass each batch to ``process_batch``.

    Input files contain a feed's columns as strings, plus ``src_order``. All feeds run in one query,
    so they share a checkpoint and a sequence of batch IDs.
    """
    streams = [
        landing.stream(state_store.spark, feed.name, feed.raw_schema).withColumn(
            "feed", F.lit(feed.name)
        )
        for feed in feeds
    ]
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), streams
    )

    def clean_and_process(batch_df: DataFrame, batch_id: int) -> None:
        if len(feeds) == 1:
            _store_first_seen_rows(batch_df, *feeds, state_store, batch_id)
        else:
            # Filters on a micro-batch are not pushed down, so without staging each feed would scan all feeds' files.
            with temporary_table(
                batch_df, "arrivals", partition_by="feed"
            ) as partitioned_df:
                map_concurrently(
                    state_store.spark,
                    lambda feed: _store_first_seen_rows(
                        partitioned_df, feed, state_store, batch_id
                    ),
                    feeds,
                )
        process_batch(CleanedBatch(state_store, batch_id))

    process_available(combined_df, state_store, clean_and_process)
    for feed in feeds:
        state_store.discard_unused(_first_seen_table(feed))


def _store_first_seen_rows(
    batch_df: DataFrame, feed: Feed, state_store: Store, batch_id: int
) -> None:
    """Append the first row for each key not seen in an earlier batch."""
    raw_df = batch_df.filter(F.col("feed") == feed.name).select(
        SOURCE_ORDER, *feed.staging.columns
    )
    table = _first_seen_table(feed)
    BatchTable(state_store, table).append(
        state_store.unstored(table, deduplicate_and_convert(raw_df, feed.rules)),
        batch_id,
    )


def _first_seen_table(feed: Feed) -> Table:
    return Table(
        f"first_{feed.name}",
        feed.staging.columns,
        feed.staging.key,
        bucketed_by=feed.staging.key,
    )
