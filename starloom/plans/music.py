"""Queries over the tables ``listening_logs``, ``songs``, ``albums``, ``artists`` and ``song_artists``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.music import estimates, job, reports
from starloom.operators.sets import union_all
from starloom.plans.inputs import read_table, read_tables
from starloom.workspace import new_scratch_folder

MUSIC_TABLES = ("listening_logs", "songs", "albums", "artists", "song_artists")


def top_album_in_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Return the album with the most plays of Rock songs."""
    tables = read_tables(spark, folder, "listening_logs", "songs", "albums", "artists")
    return reports.top_album_in_genre(*tables)


def top_albums_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most played albums in each genre."""
    tables = read_tables(spark, folder, "listening_logs", "songs", "albums", "artists")
    return reports.top_albums_per_genre(*tables)


def hit_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact top 20% of played songs by play count."""
    return reports.hit_songs(read_table(spark, folder, "listening_logs"))


def top_artist_by_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the artist with the most credits on the top 20% of played songs."""
    tables = read_tables(spark, folder, "listening_logs", "song_artists", "artists")
    return reports.top_artist_by_hits(*tables)


def top_collaboration_album(spark: SparkSession, folder: str) -> DataFrame:
    """Return the album with the most songs that have multiple artist credits."""
    tables = read_tables(spark, folder, "songs", "song_artists", "albums", "artists")
    return reports.top_collaboration_album(*tables)


def monthly_listens(spark: SparkSession, folder: str) -> DataFrame:
    """Count plays per calendar month."""
    return reports.monthly_listens(read_table(spark, folder, "listening_logs"))


def genre_region_listens(spark: SparkSession, folder: str) -> DataFrame:
    """Count plays per genre and region."""
    return reports.genre_region_listens(
        *read_tables(spark, folder, "listening_logs", "songs")
    )


def artist_monthly_listens(spark: SparkSession, folder: str) -> DataFrame:
    """Count monthly plays and distinct listeners for each credited artist."""
    tables = read_tables(spark, folder, "listening_logs", "song_artists", "artists")
    return reports.artist_monthly_listens(*tables)


def artist_collaboration_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pair of artists credited together, with their shared song and play counts."""
    return reports.artist_collaboration_pairs(
        *read_tables(spark, folder, "song_artists", "listening_logs")
    )


def exported_report_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Export the five standard reports and return the row count and measure sum of each."""
    tables = read_tables(spark, folder, *MUSIC_TABLES)
    exported_reports = job.export_listening_reports(
        *tables, new_scratch_folder(spark, "listening-reports")
    )
    return union_all(
        report_df.agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum(report_df.columns[-1])).alias("measure_sum"),
        )
        for name, report_df in exported_reports.items()
    )


def genre_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly and all-time distinct listeners per genre."""
    return estimates.estimate_genre_listeners(
        *read_tables(spark, folder, "listening_logs", "songs")
    )


def frequent_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Find songs that account for at least 0.1% of all plays."""
    return estimates.find_frequent_songs(read_table(spark, folder, "listening_logs"))


def hit_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the play count a song needs to reach the top 20% in each region."""
    return estimates.estimate_hit_threshold(read_table(spark, folder, "listening_logs"))
