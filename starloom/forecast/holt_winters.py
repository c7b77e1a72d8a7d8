"""Holt-Winters models with additive trend and seasonality, one per row of a series table.

Series with gaps or fewer than two full seasons are skipped without an error; use
``get_series_status`` to identify them. The initial state is chosen so that a noise-free series
with linear trend and seasonality is extrapolated exactly.
"""

from statistics import NormalDist

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.forecast.series import (
    SEASON,
    last_date,
    count_missing_months,
    get_series_keys,
)
from starloom.forecast.smoothing import MODEL_SCHEMA, SmoothingParams, fit_batch

SMOOTHING_PARAMS = ("alpha", "beta", "gamma")
HORIZON = 12

# Minimum anomaly threshold. Residuals this small are rounding error, even in a low-variance series.
NOISE_FLOOR = 0.001


def fit(
    series: DataFrame, params: SmoothingParams | None = None, season: int = SEASON
) -> DataFrame:
    """Fit a model to each eligible series, tuning the smoothing parameters unless ``params`` is given.

    Returns the keys, ``n_months``, ``last_date``, the smoothing parameters, the final ``level`` and
    ``trend``, the next season's ``seasonals``, and ``sse``, the sum of squared one-step-ahead errors.
    """
    return _with_models(series, params, season, keep_fitted=False).select(
        *get_series_keys(series),
        F.size("values").alias("n_months"),
        last_date().alias("last_date"),
        *(
            f"model.{name}"
            for name in (*SMOOTHING_PARAMS, "level", "trend", "seasonals", "sse")
        ),
    )


def predict(models: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Explode the output of ``fit`` to one row per future month, adding ``step`` (from 1), ``date`` and ``forecast``."""
    if horizon < 1:
        raise ValueError(f"The horizon must be at least one month, not {horizon}")
    step = F.col("step")
    seasonal = F.get("seasonals", (step - 1) % F.size("seasonals"))
    return models.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    ).withColumns(
        {
            "date": F.add_months("last_date", step),
            "forecast": F.col("level") + step * F.col("trend") + seasonal,
        }
    )


def forecast(
    series: DataFrame, horizon: int = HORIZON, season: int = SEASON
) -> DataFrame:
    """Fit each series on its full history and return ``(keys..., date, n_months, forecast, alpha, beta, gamma)``."""
    predictions = predict(fit(series, season=season), horizon)
    return predictions.select(
        *get_series_keys(series), "date", "n_months", "forecast", *SMOOTHING_PARAMS
    )


def forecast_counts(series: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecast count series as ``(keys..., date, target, alpha, beta, gamma)``, rounding half to even."""
    return forecast(series, horizon).select(
        *get_series_keys(series),
        "date",
        F.bround("forecast").alias("target"),
        *SMOOTHING_PARAMS,
    )


def with_prediction_intervals(
    predictions: DataFrame, coverage: float = 0.95
) -> DataFrame:
    """Add ``lower`` and ``upper`` bounds to the output of ``predict``, assuming normal one-step-ahead errors.

    The error at lag ``j`` enters the forecast with coefficient ``alpha * (1 + j * beta)``, plus
    ``gamma`` at seasonal lags, so the interval widens with the forecast step.

    Fitting consumes one degree of freedom per month of the first season, one for the initial trend
    estimated from the second, and one per smoothing parameter. The variance is estimated with the
    residual degrees of freedom. Short series have few, so the margin uses Student's t-distribution.
    """
    season = F.size("seasonals")

    def add_variance_term(acc: Column, lag: Column) -> Column:
        seasonal_term = F.when(lag % season == 0, F.col("gamma")).otherwise(0)
        coef = F.when(lag == 0, 1).otherwise(
            F.col("alpha") * (1 + lag * F.col("beta")) + seasonal_term
        )
        return acc + coef * coef

    variance_factor = F.aggregate(
        F.sequence(F.lit(0), F.col("step") - 1), F.lit(0.0), add_variance_term
    )
    dof = F.greatest(F.col("n_months") - season - 1 - len(SMOOTHING_PARAMS), F.lit(1))
    margin = _student_t_quantile((1 + coverage) / 2, dof) * F.sqrt(
        F.col("sse") / dof * variance_factor
    )
    return predictions.withColumns(
        {"lower": F.col("forecast") - margin, "upper": F.col("forecast") + margin}
    )


def detect_anomalies(
    series: DataFrame, n_sigmas: float = 3.0, season: int = SEASON
) -> DataFrame:
    """Return ``(keys..., date, target, fitted, is_anomaly, alpha, beta, gamma)`` from the second season on.

    A month is flagged if its absolute one-step-ahead residual exceeds ``n_sigmas`` times the
    series' RMSE. The first season is excluded because the initial state fits it exactly.
    """
    n_scored = F.size("values") - season
    target, fitted = (
        F.slice(name, season + 1, n_scored) for name in ("values", "model.fitted")
    )
    squared_errors = F.zip_with(
        target, fitted, lambda actual, predicted: F.pow(actual - predicted, 2)
    )
    rmse = F.sqrt(
        F.aggregate(squared_errors, F.lit(0.0), lambda acc, x: acc + x) / n_scored
    )
    fitted_series = _with_models(series, None, season, keep_fitted=True).select(
        *get_series_keys(series),
        "first_date",
        *(f"model.{name}" for name in SMOOTHING_PARAMS),
        F.greatest(n_sigmas * rmse, F.lit(NOISE_FLOOR)).alias("limit"),
        F.arrays_zip(target.alias("target"), fitted.alias("fitted")).alias("months"),
    )
    return fitted_series.select(
        "*", F.posexplode("months").alias("offset", "month")
    ).select(
        *get_series_keys(series),
        F.add_months("first_date", F.col("offset") + season).alias("date"),
        "month.*",
        (F.abs(F.col("month.target") - F.col("month.fitted")) > F.col("limit")).alias(
            "is_anomaly"
        ),
        *SMOOTHING_PARAMS,
    )


def _student_t_quantile(probability: float, dof: Column) -> Column:
    """Approximate the t quantile by Fisher's expansion of the normal quantile (within 0.1% at 95% for dof >= 5)."""
    z = NormalDist().inv_cdf(probability)
    terms = (
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
    )
    return z + sum(term / dof**power for power, term in enumerate(terms, start=1))


def _with_models(
    series: DataFrame, params: SmoothingParams | None, season: int, keep_fitted: bool
) -> DataFrame:
    if params is not None and not all(0 <= param <= 1 for param in params):
        raise ValueError(f"Smoothing weights must lie between 0 and 1, not {params}")

    @F.arrow_udf(MODEL_SCHEMA)
    def fit_models(values: pa.Array) -> pa.Array:
        return fit_batch(values, season, params, keep_fitted)

    eligible_series = series.filter(
        (F.size("values") >= 2 * season) & (count_missing_months() == 0)
    )
    # The UDF is deterministic, but is marked nondeterministic so that the optimizer does not inline
    # it into downstream filters on the model, which would fit each series twice.
    return eligible_series.withColumn(
        "model", fit_models.asNondeterministic()("values")
    )
