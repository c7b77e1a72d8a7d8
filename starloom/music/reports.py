"""Exact reports on listening activity.

Each log row represents one play. Where possible, plays are aggregated per song before joining the
catalogue, which avoids shuffling the raw log and prevents popular songs from skewing the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import truncate_to_month, year_month
from starloom.operators.columns import zero_if_null
from starloom.operators.joins import skew_join
from starloom.operators.pairs import generate_pairs_within_groups
from starloom.operators.ranking import (
    build_descending_order,
    top_fraction,
    top_k,
    top_k_per_group,
)

HIT_FRACTION = 0.2


def top_album_in_genre(
    plays: DataFrame,
    songs: DataFrame,
    albums: DataFrame,
    artists: DataFrame,
    genre: str = "Rock",
) -> DataFrame:
    """Return ``(album, artist, listens)`` for the album with the most plays of songs in ``genre``."""
    genre_songs = songs.filter(F.array_contains("genres", genre))
    listens = _count_album_listens(plays, genre_songs).filter(F.col("genre") == genre)
    top_album = top_k(
        _with_album_names(listens, albums, artists), "listens", "album_id", 1
    )
    return top_album.select("album", "artist", "listens")


def top_albums_per_genre(
    plays: DataFrame,
    songs: DataFrame,
    albums: DataFrame,
    artists: DataFrame,
    k: int = 10,
) -> DataFrame:
    """Return the ``k`` most played albums per genre, with their rank in ``place``."""
    listens = _with_album_names(_count_album_listens(plays, songs), albums, artists)
    top_albums = top_k_per_group(
        listens, "genre", build_descending_order("listens", "album_id"), k
    )
    return top_albums.select("genre", "place", "album_id", "album", "artist", "listens")


def hit_songs(plays: DataFrame, fraction: float = HIT_FRACTION) -> DataFrame:
    """Return ``(song_id, listens)`` for the top ``fraction`` of played songs, ranked by signed-in plays."""
    listens = plays.groupBy("song_id").agg(F.count("user_id").alias("listens"))
    return top_fraction(listens, "listens", "song_id", fraction)


def top_artist_by_hits(
    plays: DataFrame,
    credits: DataFrame,
    artists: DataFrame,
    fraction: float = HIT_FRACTION,
) -> DataFrame:
    """Return ``(artist, top_songs)`` for the artist with the most hit song credits, grouping by name, not id."""
    hit_credits = (
        skew_join(credits, hit_songs(plays, fraction), "song_id", "left_semi")
        .groupBy("artist_id")
        .count()
        .join(artists, "artist_id")
        .groupBy(F.col("name").alias("artist"))
        .agg(F.sum("count").alias("top_songs"))
    )
    return top_k(hit_credits, "top_songs", "artist", 1)


def top_collaboration_album(
    songs: DataFrame, credits: DataFrame, albums: DataFrame, artists: DataFrame
) -> DataFrame:
    """Return ``(album, artist, collab_count)`` for the album with the most songs that have multiple credits."""
    credit_counts = credits.groupBy("song_id").agg(
        F.count("artist_id").alias("credits")
    )
    collab_counts = (
        songs.join(credit_counts.filter("credits > 1"), "song_id", "left_semi")
        .groupBy("album_id")
        .agg(F.count("*").alias("collab_count"))
    )
    top_album = top_k(
        _with_album_names(collab_counts, albums, artists), "collab_count", "album_id", 1
    )
    return top_album.select("album", "artist", "collab_count")


def monthly_listens(plays: DataFrame) -> DataFrame:
    """Count plays per month in chronological order. Undated plays, if any, are counted in the first row."""
    return listens_per_month(plays).orderBy("year_month")


def listens_per_month(plays: DataFrame) -> DataFrame:
    """Return the rows of ``monthly_listens`` unsorted. ``plays`` may be a streaming DataFrame."""
    monthly_counts = plays.groupBy(
        truncate_to_month("listen_time").alias("month")
    ).count()
    return monthly_counts.select(
        year_month("month").alias("year_month"), F.col("count").alias("total_listens")
    )


def genre_region_listens(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Count plays per genre and region, sorted by both columns."""
    return listens_per_genre(plays, songs, "region").orderBy("genre", "region")


def listens_per_genre(
    plays: DataFrame, songs: DataFrame, *group_cols: str
) -> DataFrame:
    """Return ``(genre, group_cols..., total_listens)``, counting each play once per genre tag on its song."""
    song_listens = plays.groupBy("song_id", *group_cols).count()
    return (
        _explode_genres(
            skew_join(song_listens, songs.select("song_id", "genres"), "song_id")
        )
        .groupBy("genre", *group_cols)
        .agg(F.sum("count").alias("total_listens"))
    )


def artist_monthly_listens(
    plays: DataFrame, credits: DataFrame, artists: DataFrame
) -> DataFrame:
    """Count plays and distinct listeners per credited artist and month.

    Distinct counts are not additive across songs, so plays are joined to credits without pre-aggregation.
    """
    dated_plays = plays.filter(F.isnotnull("listen_time"))
    dated_plays = dated_plays.select(
        "song_id", "user_id", truncate_to_month("listen_time").alias("month")
    )
    return (
        skew_join(
            dated_plays, credits.select("song_id", "artist_id").distinct(), "song_id"
        )
        .groupBy("artist_id", "month")
        .agg(
            F.count("*").alias("listens"),
            F.count_distinct("user_id").alias("listeners"),
        )
        .join(artists.select("artist_id", F.col("name").alias("artist")), "artist_id")
        .select(
            "artist_id",
            year_month("month").alias("year_month"),
            "artist",
            "listens",
            "listeners",
        )
    )


def artist_collaboration_pairs(credits: DataFrame, plays: DataFrame) -> DataFrame:
    """Count shared songs and their total plays for each pair of artists credited together."""
    listens = plays.groupBy("song_id").agg(F.count("*").alias("listens"))
    song_artists = credits.select("song_id", "artist_id").dropna().distinct()
    song_artists = zero_if_null(
        skew_join(song_artists, listens, "song_id", "left"), "listens"
    )
    return (
        generate_pairs_within_groups(song_artists, ["song_id", "listens"], "artist_id")
        .groupBy(
            F.col("first").alias("artist_id1"), F.col("second").alias("artist_id2")
        )
        .agg(F.count("*").alias("shared_songs"), F.sum("listens").alias("listens"))
    )


def _count_album_listens(plays: DataFrame, songs: DataFrame) -> DataFrame:
    song_listens = plays.groupBy("song_id").count().join(songs, "song_id")
    return (
        _explode_genres(song_listens)
        .groupBy("genre", "album_id")
        .agg(F.sum("count").alias("listens"))
    )


def _explode_genres(df: DataFrame) -> DataFrame:
    return df.withColumn("genre", F.explode("genres")).filter(F.isnotnull("genre"))


def _with_album_names(
    df: DataFrame, albums: DataFrame, artists: DataFrame
) -> DataFrame:
    """Add ``album`` and ``artist``, dropping rows with no matching album or album artist."""
    joined_df = df.join(
        albums.select("album_id", F.col("title").alias("album"), "artist_id"),
        "album_id",
    )
    return skew_join(
        joined_df,
        artists.select("artist_id", F.col("name").alias("artist")),
        "artist_id",
    )
