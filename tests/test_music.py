"""Tests for the listening reports, using a small normalised catalogue."""

import pytest

from starloom.music import reports, tables
from starloom.music.catalogue import with_genres
from starloom.session import create_small_dataframe
from tests.support import collect_sorted


@pytest.fixture
def songs(spark):
    return with_genres(
        create_small_dataframe(
            spark, [(1, 20), (2, 10), (3, 10)], "song_id long, album_id long"
        ),
        create_small_dataframe(
            spark,
            [(1, 1), (1, 1), (2, 1), (2, 2), (3, 99)],
            "song_id long, genre_id long",
        ),
        create_small_dataframe(
            spark, [(1, "Rock"), (2, "Jazz")], "genre_id long, name string"
        ),
    )


@pytest.fixture
def plays(spark):
    rows = [
        (7, 1, "North"),
        (None, 2, "North"),
        (None, 2, None),
        (7, 3, "North"),
        (None, None, "North"),
    ]
    return create_small_dataframe(
        spark,
        [(user, song, None, region) for user, song, region in rows],
        tables.PLAYS_SCHEMA,
    )


def test_play_is_counted_once_per_genre_tag(plays, songs):
    rows = [tuple(row) for row in reports.genre_region_listens(plays, songs).collect()]
    assert rows == [
        ("Jazz", None, 1),
        ("Jazz", "North", 1),
        ("Rock", None, 1),
        ("Rock", "North", 3),
    ]


@pytest.mark.parametrize(
    ("genre", "best"), [("Rock", [("Early", "Duo", 2)]), ("rock", [])]
)
def test_top_album_breaks_ties_by_smallest_id(spark, plays, songs, genre, best):
    albums = create_small_dataframe(
        spark, [(20, "Late", 1), (10, "Early", 1)], tables.ALBUMS_SCHEMA
    )
    artists = create_small_dataframe(spark, [(1, "Duo")], tables.ARTISTS_SCHEMA)
    assert (
        collect_sorted(reports.top_album_in_genre(plays, songs, albums, artists, genre))
        == best
    )


def test_hits_exclude_anonymous_plays_and_aggregate_by_artist_name(spark, plays):
    credits = create_small_dataframe(
        spark, [(1, 1), (3, 2), (3, 3), (2, 3), (2, 3)], tables.CREDITS_SCHEMA
    )
    artists = create_small_dataframe(
        spark, [(1, "Duo"), (2, "Duo"), (3, "Band")], tables.ARTISTS_SCHEMA
    )
    assert collect_sorted(reports.hit_songs(plays, 0.5)) == [(1, 1), (3, 1)]
    assert collect_sorted(reports.top_artist_by_hits(plays, credits, artists, 0.5)) == [
        ("Duo", 2)
    ]
