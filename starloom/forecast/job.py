"""Forecasting job that reads monthly history and exports backtest metrics and forecasts."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.forecast import evaluation, holt_winters
from starloom.forecast.series import (
    HOLDOUT,
    build_series_from_history,
    get_series_status,
)
from starloom.session import run_concurrently
from starloom.sources.export import export_csv, read_export
from starloom.sources.text_files import read_csv
from starloom.workspace import materialize

log = logging.getLogger(__name__)

SERIES_ID = {"series_id": "bigint"}
HISTORY_COLUMNS = {"year": "int", "month": "int", "target": "double"}


@dataclass(frozen=True)
class ForecastRun:
    """Results of a forecast run. ``forecasts`` holds the exported columns plus the smoothing parameters."""

    forecasts: DataFrame
    backtest: DataFrame
    status: DataFrame


def read_history(
    spark: SparkSession,
    path: str,
    key_types: Mapping[str, str] = SERIES_ID,
    *,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV history by column name. Values that cannot be cast to their declared type become null."""
    column_types = {**key_types, **HISTORY_COLUMNS}
    raw_df = read_csv(spark, path, list(column_types), multiline=multiline)
    return raw_df.select(
        *(
            F.col(name).try_cast(dtype).alias(name)
            for name, dtype in column_types.items()
        )
    )


def run_forecast(
    spark: SparkSession,
    history_path: str,
    output_dir: str,
    key_types: Mapping[str, str] = SERIES_ID,
    horizon: int = holt_winters.HORIZON,
    holdout: int = HOLDOUT,
    *,
    multiline: bool = False,
) -> ForecastRun:
    """Backtest each series, refit it on its full history and export the forecasts.

    ``key_types`` maps the series key columns to their data types; if empty, the file is treated as
    a single series. Writes three exports: ``forecast.csv`` with whole-number forecasts (rounded
    half to even), ``backtest.csv`` with the holdout error metrics, and ``status.csv``, which also
    explains why a series has no forecast. Large history files are split across tasks unless
    ``multiline`` is set to allow line breaks within fields.
    """
    history = read_history(spark, history_path, key_types, multiline=multiline)
    series = materialize(build_series_from_history(history, list(key_types)), "series")

    def export_forecasts() -> DataFrame:
        forecasts = materialize(
            holt_winters.forecast_counts(series, horizon), "forecasts"
        )
        row_count = export_csv(
            forecasts.drop(*holt_winters.SMOOTHING_PARAMS), output_dir, "forecast"
        )
        log.info("Forecast %d series for %d months", row_count // horizon, horizon)
        return forecasts

    def export_and_reload(name: str, df: DataFrame) -> DataFrame:
        export_csv(df, output_dir, name)
        return read_export(spark, output_dir, name, df.schema)

    export_jobs = [
        export_forecasts,
        lambda: export_and_reload("backtest", evaluation.backtest(series, holdout)),
        lambda: export_and_reload("status", get_series_status(series, holdout=holdout)),
    ]
    return ForecastRun(*run_concurrently(spark, export_jobs))
