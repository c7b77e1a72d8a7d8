"""Denormalise the music catalogue into the schema the reports expect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import skew_join


def with_genres(
    songs: DataFrame, song_genres: DataFrame, genres: DataFrame
) -> DataFrame:
    """Add a ``genres`` array from a ``(song_id, genre_id)`` bridge table and a ``(genre_id, name)`` lookup.

    Duplicate bridge rows produce duplicate tags, so each is counted, as it would be in a join.
    """
    tags = skew_join(
        song_genres.select("song_id", "genre_id"),
        genres.select("genre_id", "name"),
        "genre_id",
    )
    genres_per_song = tags.groupBy("song_id").agg(
        F.sort_array(F.collect_list("name")).alias("genres")
    )
    return songs.join(genres_per_song, "song_id", "left")
