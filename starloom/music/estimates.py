"""Approximate aggregations over the play log that shuffle small sketches instead of every distinct value."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import truncate_to_month, year_month
from starloom.music.reports import HIT_FRACTION
from starloom.operators.joins import skew_join

ALL_TIME = "all"

# A HyperLogLog sketch with 2^14 registers has a standard error of about 0.8%.
LISTENER_SKETCH_BITS = 14


def estimate_genre_listeners(
    plays: DataFrame, songs: DataFrame, sketch_bits: int = LISTENER_SKETCH_BITS
) -> DataFrame:
    """Estimate distinct users per genre, monthly and for ``all`` time, as ``(genre, period, listeners)``.

    The all-time estimate is the union of the monthly sketches, so the log is scanned once.
    """
    user_plays = plays.filter(F.isnotnull("user_id") & F.isnotnull("listen_time"))
    user_plays = user_plays.select(
        "song_id", "user_id", truncate_to_month("listen_time").alias("month")
    )
    song_genres = songs.select(
        "song_id", F.array_distinct(F.array_compact("genres")).alias("genres")
    )
    return (
        skew_join(user_plays, song_genres, "song_id")
        .withColumn("genre", F.explode("genres"))
        .groupBy("genre", "month")
        .agg(F.hll_sketch_agg("user_id", sketch_bits).alias("sketch"))
        .withColumn("period", F.explode(F.array(year_month("month"), F.lit(ALL_TIME))))
        .groupBy("genre", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("listeners"))
    )


def find_frequent_songs(plays: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return ``(song_id, listens, total_listens)`` for songs with at least ``min_share`` of all plays.

    The first pass builds a frequent-items summary with ``2 / min_share`` counters per task, which is
    guaranteed to include every qualifying song. The second pass computes exact counts for those
    candidates only. Neither pass stores or shuffles a count for every song.
    """
    song_plays = plays.filter(F.isnotnull("song_id")).select("song_id")
    candidates = song_plays.stat.freqItems(["song_id"], min_share / 2).first()[0]
    is_candidate = F.expr(f"song_id IN ({', '.join(map(str, candidates)) or 'NULL'})")
    counts = song_plays.groupBy(
        F.when(is_candidate, F.col("song_id")).alias("song_id")
    ).agg(F.count("*").alias("listens"))
    threshold = Fraction(str(min_share))
    # The collected list is bounded: one count per candidate, plus one for all other songs combined.
    return (
        counts.agg(
            F.collect_list(F.struct("*")).alias("songs"),
            F.sum("listens").alias("total_listens"),
        )
        .select(F.inline("songs"), "total_listens")
        .filter(F.isnotnull("song_id"))
        .filter(
            F.col("listens") * threshold.denominator
            >= F.col("total_listens") * threshold.numerator
        )
    )


def estimate_hit_threshold(
    plays: DataFrame, fraction: float = HIT_FRACTION
) -> DataFrame:
    """Count distinct songs played per region and estimate the plays needed to reach the top ``fraction``."""
    return (
        plays.filter(F.isnotnull("song_id") & F.isnotnull("user_id"))
        .groupBy("region", "song_id")
        .count()
        .groupBy("region")
        .agg(
            F.count("*").alias("song_count"),
            F.percentile_approx("count", 1 - fraction).alias("threshold"),
        )
    )
