"""Export job for the five standard listening reports."""

from functools import partial

from pyspark.sql import DataFrame

from starloom.music import reports
from starloom.session import map_concurrently
from starloom.sources.export import export_csv, read_export


def export_listening_reports(
    plays: DataFrame,
    songs: DataFrame,
    albums: DataFrame,
    artists: DataFrame,
    credits: DataFrame,
    folder: str,
) -> dict[str, DataFrame]:
    """Write each report to ``folder/<name>.csv``, and return the saved exports by name."""
    spark = plays.sparkSession
    builders = {
        "top_album_in_genre": partial(
            reports.top_album_in_genre, plays, songs, albums, artists
        ),
        "top_artist_by_hits": partial(
            reports.top_artist_by_hits, plays, credits, artists
        ),
        "top_collaboration_album": partial(
            reports.top_collaboration_album, songs, credits, albums, artists
        ),
        "monthly_listens": partial(reports.monthly_listens, plays),
        "genre_region_listens": partial(reports.genre_region_listens, plays, songs),
    }

    def export_report(name: str) -> DataFrame:
        report = builders[name]()
        export_csv(report, folder, name)
        return read_export(spark, folder, name, report.schema)

    return map_concurrently(spark, export_report, builders)
