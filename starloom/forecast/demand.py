"""Build series tables of retail revenue and music plays for forecasting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.forecast.series import build_series_from_totals
from starloom.functions.dates import truncate_to_month
from starloom.music.reports import listens_per_genre


def build_category_revenue_series(
    fact_order: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Build a monthly revenue series per product category. Unknown and uncategorised products share one series."""
    monthly_revenue = (
        fact_order.groupBy("product_id", truncate_to_month("date_id").alias("month"))
        .agg(F.sum("total_amount").alias("revenue"))
        .join(dim_product, "product_id", "left")
        .groupBy("category", "month")
        .agg(F.sum("revenue").alias("revenue"))
    )
    return build_series_from_totals(monthly_revenue, ["category"], "month", "revenue")


def build_genre_region_series(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Build a monthly play count series per genre and region, excluding plays with a null time or region."""
    valid_plays = plays.dropna(subset=["listen_time", "region"]).withColumn(
        "month", truncate_to_month("listen_time")
    )
    monthly_listens = listens_per_genre(valid_plays, songs, "region", "month")
    return build_series_from_totals(
        monthly_listens, ["genre", "region"], "month", "total_listens"
    )
