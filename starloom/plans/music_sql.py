"""DuckDB reference SQL for the exact music queries."""

PLAYS_WITH_GENRE = """
    SELECT * FROM listening_logs
    JOIN (SELECT song_id, album_id, unnest(genres) AS genre FROM songs) USING (song_id)
    WHERE genre IS NOT NULL"""

TOP_ALBUMS_PER_GENRE = f"""
    SELECT genre,
        row_number() OVER (PARTITION BY genre ORDER BY count(*) DESC, album_id)::INT AS place,
        album_id, title AS album, name AS artist, count(*) AS listens
    FROM ({PLAYS_WITH_GENRE}) JOIN albums USING (album_id) JOIN artists USING (artist_id)
    GROUP BY genre, album_id, title, name QUALIFY place <= 10"""

TOP_ALBUM_IN_GENRE = f"""
    SELECT album, artist, listens FROM ({TOP_ALBUMS_PER_GENRE}) WHERE genre = 'Rock' AND place = 1"""

HIT_SONGS = """
    SELECT song_id, count(user_id) AS listens FROM listening_logs GROUP BY song_id
    QUALIFY row_number() OVER (ORDER BY count(user_id) DESC, song_id NULLS FIRST)
        <= (count(*) OVER () + 4) // 5"""

TOP_ARTIST_BY_HITS = f"""
    SELECT name AS artist, count(*) AS top_songs
    FROM ({HIT_SONGS}) JOIN song_artists USING (song_id) JOIN artists USING (artist_id)
    GROUP BY ALL ORDER BY top_songs DESC, artist NULLS FIRST LIMIT 1"""

TOP_COLLABORATION_ALBUM = """
    SELECT title AS album, name AS artist, count(*) AS collab_count
    FROM songs JOIN albums USING (album_id) JOIN artists USING (artist_id)
    WHERE 1 < (SELECT count(credit.artist_id) FROM song_artists credit
               WHERE credit.song_id = songs.song_id)
    GROUP BY album_id, title, name ORDER BY collab_count DESC, album_id LIMIT 1"""

MONTHLY_LISTENS = """
    SELECT strftime(listen_time, '%Y-%m') AS year_month, count(*) AS total_listens
    FROM listening_logs GROUP BY ALL ORDER BY ALL NULLS FIRST"""

GENRE_REGION_LISTENS = f"""
    SELECT genre, region, count(*) AS total_listens
    FROM ({PLAYS_WITH_GENRE}) GROUP BY ALL ORDER BY ALL NULLS FIRST"""

EXPORTED_REPORT_TOTALS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS report, count(*) AS row_count,
        coalesce(sum({measure_col}), 0)::BIGINT AS measure_sum
    FROM ({report_sql})"""
    for name, report_sql, measure_col in [
        ("top_album_in_genre", TOP_ALBUM_IN_GENRE, "listens"),
        ("top_artist_by_hits", TOP_ARTIST_BY_HITS, "top_songs"),
        ("top_collaboration_album", TOP_COLLABORATION_ALBUM, "collab_count"),
        ("monthly_listens", MONTHLY_LISTENS, "total_listens"),
        ("genre_region_listens", GENRE_REGION_LISTENS, "total_listens"),
    ]
)

ARTIST_MONTHLY_LISTENS = """
    SELECT artist_id, strftime(listen_time, '%Y-%m') AS year_month, name AS artist,
        count(*) AS listens, count(DISTINCT user_id) AS listeners
    FROM listening_logs
    JOIN (SELECT DISTINCT song_id, artist_id FROM song_artists) USING (song_id)
    JOIN artists USING (artist_id)
    WHERE listen_time IS NOT NULL GROUP BY ALL"""

ARTIST_COLLABORATION_PAIRS = """
    SELECT artist_id1, artist_id2, count(*) AS shared_songs,
        coalesce(sum(plays), 0)::BIGINT AS listens
    FROM (SELECT DISTINCT song_id, one.artist_id AS artist_id1, other.artist_id AS artist_id2
          FROM song_artists one JOIN song_artists other USING (song_id)
          WHERE one.artist_id < other.artist_id)
    LEFT JOIN (SELECT song_id, count(*) AS plays FROM listening_logs GROUP BY ALL) USING (song_id)
    GROUP BY ALL"""

FREQUENT_SONGS = """
    SELECT song_id, count(*) AS listens, (sum(count(*)) OVER ())::BIGINT AS total_listens
    FROM listening_logs WHERE song_id IS NOT NULL
    GROUP BY song_id QUALIFY listens * 1000 >= total_listens"""

# Exact results used to validate the approximate queries.
EXACT_GENRE_LISTENERS = f"""
    SELECT genre, coalesce(month, 'all') AS period, count(DISTINCT user_id) AS listeners
    FROM (SELECT *, strftime(listen_time, '%Y-%m') AS month FROM ({PLAYS_WITH_GENRE}))
    WHERE user_id IS NOT NULL AND listen_time IS NOT NULL GROUP BY genre, ROLLUP (month)"""

PLAY_COUNTS_PER_REGION = """
    SELECT region, list(plays ORDER BY plays) AS play_counts
    FROM (SELECT region, song_id, count(*) AS plays FROM listening_logs
          WHERE song_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL)
    GROUP BY region"""
