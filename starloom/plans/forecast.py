"""Forecasting queries over the table ``monthly_series``, the shop's revenue and the play log."""

from pyspark.sql import DataFrame, SparkSession

from starloom.forecast import demand, evaluation, holt_winters, series
from starloom.plans.inputs import read_table, read_tables
from starloom.plans.shop import ShopTables

# Smoothing parameters (alpha, beta, gamma) for forecasts that skip the parameter search.
STANDARD_WEIGHTS = (0.3, 0.1, 0.2)


def monthly_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Align each series to a gap-free monthly grid and mark its last 24 months as the test set."""
    return series.build_monthly_grid(_read_reported_series(spark, folder))


def series_status(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each series can be forecast and backtested."""
    return series.get_series_status(_read_reported_series(spark, folder))


def fitted_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a Holt-Winters model to each eligible series, tuning its smoothing parameters."""
    return holt_winters.fit(_read_reported_series(spark, folder))


def standard_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the next 12 months of each eligible series using the standard smoothing parameters."""
    models_df = holt_winters.fit(_read_reported_series(spark, folder), STANDARD_WEIGHTS)
    return holt_winters.predict(models_df).select("series_id", "date", "forecast")


def next_year_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the next 12 months of each eligible series as integers, using fitted parameters."""
    return holt_winters.forecast_counts(_read_reported_series(spark, folder))


def forecast_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the next 12 months of each eligible series with 95% prediction intervals."""
    predictions_df = holt_winters.with_prediction_intervals(
        holt_winters.predict(fitted_models(spark, folder))
    )
    return predictions_df.select("series_id", "date", "forecast", "lower", "upper")


def backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest each series on its last 24 months, training on the preceding months."""
    return evaluation.backtest(_read_reported_series(spark, folder))


def baseline_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the errors of a seasonal naive baseline over the last 24 months of each series."""
    return evaluation.compute_baseline_errors(_read_reported_series(spark, folder))


def model_skill(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's skill score against the seasonal naive baseline over the last 24 months."""
    return evaluation.compute_skill_scores(_read_reported_series(spark, folder))


def anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find the months in which a series deviates sharply from its fitted model."""
    return holt_winters.detect_anomalies(_read_reported_series(spark, folder))


def category_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the next 12 months of revenue for each product category."""
    shop = ShopTables(spark, folder)
    revenue_df = demand.build_category_revenue_series(
        shop.fact_order(), shop.dim_product
    )
    return holt_winters.forecast(revenue_df)


def genre_region_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the next 12 months of plays for each genre and region."""
    plays_df, songs_df = read_tables(spark, folder, "listening_logs", "songs")
    return holt_winters.forecast(demand.build_genre_region_series(plays_df, songs_df))


def _read_reported_series(spark: SparkSession, folder: str) -> DataFrame:
    return series.build_series_from_history(
        read_table(spark, folder, "monthly_series"), ["series_id"]
    )
