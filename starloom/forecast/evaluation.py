"""Evaluate forecast accuracy on a holdout period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.forecast.holt_winters import SMOOTHING_PARAMS, fit, predict
from starloom.forecast.series import (
    HOLDOUT,
    SEASON,
    holdout_split,
    count_missing_months,
    get_series_keys,
)
from starloom.workspace import materialize


def compute_forecast_errors(
    df: DataFrame,
    keys: Sequence[str],
    actual_col: str = "actual",
    forecast_col: str = "forecast",
) -> DataFrame:
    """Return ``(keys..., n_scored, mae, rmse, mape)`` over rows with a non-null actual and forecast.

    MAPE is a percentage. It excludes zero actuals, and is null if all actuals are zero.
    """
    error = F.col(actual_col) - F.col(forecast_col)
    return (
        df.filter(F.isnotnull(error))
        .groupBy(*keys)
        .agg(
            F.count("*").cast("int").alias("n_scored"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            (100 * F.avg(F.abs(F.try_divide(error, actual_col)))).alias("mape"),
        )
        .filter("n_scored > 0")
    )


def backtest(
    series: DataFrame, holdout: int = HOLDOUT, season: int = SEASON
) -> DataFrame:
    """Fit each gap-free series on its training period and evaluate it on the last ``holdout`` months.

    Returns ``(keys..., n_train, alpha, beta, gamma, mae, rmse, mape)``.
    """
    train_series = holdout_split(series.filter(count_missing_months() == 0), holdout)
    predictions = predict(fit(train_series, season=season), holdout).withColumns(
        {
            "n_train": F.col("n_months"),
            "actual": F.element_at("held_out", F.col("step")),
        }
    )
    return compute_forecast_errors(
        predictions, [*get_series_keys(series), "n_train", *SMOOTHING_PARAMS]
    ).drop("n_scored")


def compute_baseline_errors(
    series: DataFrame, holdout: int = HOLDOUT, season: int = SEASON
) -> DataFrame:
    """Evaluate the seasonal naive baseline, which repeats the last training season.

    Gaps are allowed: a holdout month is scored if both it and the matching training month are non-null.
    """
    seasonal_index = F.size("values") - season + F.col("offset") % season
    predictions = (
        holdout_split(series, holdout)
        .select("*", F.posexplode("held_out").alias("offset", "actual"))
        .withColumn("forecast", F.get("values", seasonal_index))
    )
    return compute_forecast_errors(predictions, get_series_keys(series))


def compute_skill_scores(
    series: DataFrame, holdout: int = HOLDOUT, season: int = SEASON
) -> DataFrame:
    """Return ``(keys..., model_mae, baseline_mae, skill)`` for every series that can be backtested.

    ``skill`` is the relative reduction in MAE compared with the seasonal naive baseline. It is
    negative if the baseline outperforms the model, and null if the baseline MAE is zero.
    """
    keys = get_series_keys(series)
    series = materialize(series, "series")
    model_errors = backtest(series, holdout, season).select(
        *keys, F.col("mae").alias("model_mae")
    )
    baseline_errors = compute_baseline_errors(series, holdout, season).select(
        *keys, F.col("mae").alias("baseline_mae")
    )
    return (
        model_errors.unionByName(baseline_errors, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.max("model_mae").alias("model_mae"),
            F.max("baseline_mae").alias("baseline_mae"),
        )
        .filter(F.isnotnull("model_mae"))
        .withColumn("skill", 1 - F.try_divide("model_mae", "baseline_mae"))
    )
