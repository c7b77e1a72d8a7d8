"""Schemas and readers for the predefined queries' input tables, stored as ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from starloom import filesystem
from starloom.music import tables as music
from starloom.retail.feeds import FEEDS

SCHEMAS = {
    **{feed.raw_name: feed.raw_schema for feed in FEEDS.values()},
    "listening_logs": music.PLAYS_SCHEMA,
    "songs": music.SONGS_SCHEMA,
    "albums": music.ALBUMS_SCHEMA,
    "artists": music.ARTISTS_SCHEMA,
    "song_artists": music.CREDITS_SCHEMA,
    "id_links": "id1 bigint, id2 bigint, origin string",
    "monthly_series": "series_id bigint, year int, month int, target double, c1 double, cat1 string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        filesystem.join(folder, f"{name}.parquet")
    )


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]
