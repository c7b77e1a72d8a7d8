"""Schemas for the play log and the catalogue.

Songs, albums and artists have unique primary keys. No other constraints are assumed: any other column
may be null, rows may be duplicated, and foreign keys may have no match.
"""

PLAYS_SCHEMA = (
    "user_id bigint, song_id bigint, listen_time timestamp_ntz, region string"
)
SONGS_SCHEMA = "song_id bigint, album_id bigint, genres array<string>"
ALBUMS_SCHEMA = "album_id bigint, title string, artist_id bigint"
ARTISTS_SCHEMA = "artist_id bigint, name string"
CREDITS_SCHEMA = "song_id bigint, artist_id bigint"
