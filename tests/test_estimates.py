"""Tests that compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from starloom.music import estimates
from starloom.plans import music, music_sql, sales, sales_sql
from starloom.retail import analytics
from tests.support import column, connect_duckdb, collect_sorted


def query_exact_values(folder: str, sql: str) -> dict:
    return {
        tuple(key): value
        for *key, value in connect_duckdb(folder).execute(sql).fetchall()
    }


def assert_is_quantile(
    estimate, sorted_values: list, quantile: float, tolerance: float
) -> None:
    assert estimate in sorted_values
    assert bisect_left(sorted_values, estimate) <= (quantile + tolerance) * len(
        sorted_values
    )
    assert bisect_right(sorted_values, estimate) >= (quantile - tolerance) * len(
        sorted_values
    )


def test_genre_listeners(spark, folder):
    exact_counts = query_exact_values(folder, music_sql.EXACT_GENRE_LISTENERS)
    rows = collect_sorted(music.genre_listeners(spark, folder))
    assert [row[:2] for row in rows] == sorted(exact_counts)
    for genre, period, listeners in rows:
        assert abs(listeners - exact_counts[genre, period]) <= max(
            1, 0.03 * exact_counts[genre, period]
        )


def test_hit_threshold(spark, folder):
    play_counts = query_exact_values(folder, music_sql.PLAY_COUNTS_PER_REGION)
    rows = collect_sorted(music.hit_threshold(spark, folder))
    assert len(rows) == len(play_counts)
    for region, song_count, threshold in rows:
        assert song_count == len(play_counts[region,])
        assert_is_quantile(threshold, play_counts[region,], 0.8, 0.001)


def test_order_value_quantiles(spark, folder):
    totals = query_exact_values(folder, sales_sql.ORDER_VALUES_PER_MONTH)
    rows = sales.order_value_quantiles(spark, folder).collect()
    assert len(rows) == len(totals)
    for row in rows:
        assert row.order_count == len(totals[row.year, row.month])
        for name, quantile in analytics.ORDER_VALUE_QUANTILES.items():
            assert_is_quantile(row[name], totals[row.year, row.month], quantile, 0.002)


def test_quantiles_return_input_values_beyond_sketch_size_and_double_precision(spark):
    orders = spark.range(200_000).selectExpr(
        "DATE '2024-01-01' AS date_id",
        "CAST(9000000000000000 + id * 0.01 AS DECIMAL(18, 2)) AS total_amount",
    )
    totals = column(orders, "total_amount")
    row = analytics.order_value_quantiles(orders).first()
    for name, quantile in analytics.ORDER_VALUE_QUANTILES.items():
        assert_is_quantile(row[name], totals, quantile, 0.002)


def test_listener_estimates_stay_within_tolerance_beyond_sketch_size(spark):
    plays = spark.range(600_000).selectExpr(
        "id div 2 AS user_id",
        "1L AS song_id",
        "make_date(2024, 1 + CAST(id % 2 AS INT), 1) AS listen_time",
    )
    songs = spark.sql("SELECT 1L AS song_id, array('Rock', 'Rock') AS genres")
    rows = estimates.estimate_genre_listeners(plays, songs).collect()
    assert len(rows) == 3
    assert all(abs(row.listeners - 300_000) < 9_000 for row in rows)


def test_finds_frequent_songs_when_cardinality_far_exceeds_sketch_size(spark):
    row_id = F.col("id")
    song_id = (
        F.when(row_id < 200, -1)
        .when(row_id < 399, -2)
        .when(row_id % 1000 == 999, -3)
        .when(row_id % 3 == 0, -4)
        .otherwise(row_id)
    )
    frequent_songs = estimates.find_frequent_songs(
        spark.range(200_000).select(song_id.alias("song_id"))
    )
    assert collect_sorted(frequent_songs) == [
        (-4, 66_467, 200_000),
        (-3, 200, 200_000),
        (-1, 200, 200_000),
    ]
