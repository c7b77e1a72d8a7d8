"""Tests for the forecasts against a pure-Python Holt-Winters reference implementation and holdout data."""

import csv
import math
from collections import defaultdict
from dataclasses import dataclass
from datetime import date
from itertools import accumulate, product
from pathlib import Path
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F

from starloom.forecast import evaluation, holt_winters, job, series
from starloom.plans import forecast, forecast_sql
from starloom.plans.inputs import read_table
from starloom.session import override_settings, create_small_dataframe
from tests.support import column, connect_duckdb, collect_sorted

SEASONALS = [5, -3, 8, 0, -10, 2, 7, -6, 1, 4, -9, 1]


@dataclass
class Textbook:
    level: float
    trend: float
    seasonals: list[float]
    fitted: list[float]
    sse: float

    @classmethod
    def of(cls, y: list[float], alpha: float, beta: float, gamma: float) -> "Textbook":
        trend = (fmean(y[12:24]) - fmean(y[:12])) / 12
        level = fmean(y[:12]) - 6.5 * trend
        seasonals = [y[i] - level - (i + 1) * trend for i in range(12)]
        fitted = []
        for value in y:
            seasonal, previous_level = seasonals.pop(0), level
            fitted.append(level + trend + seasonal)
            seasonals.append(gamma * (value - level - trend) + (1 - gamma) * seasonal)
            level = alpha * (value - seasonal) + (1 - alpha) * (level + trend)
            trend = beta * (level - previous_level) + (1 - beta) * trend
        return cls(
            level,
            trend,
            seasonals,
            fitted,
            sum((a - b) ** 2 for a, b in zip(y, fitted, strict=True)),
        )

    def ahead(self, horizon: int) -> list[float]:
        return [
            self.level + (h + 1) * self.trend + self.seasonals[h % 12]
            for h in range(horizon)
        ]


def build_and_check_reference_model(y: list[float], row) -> Textbook:
    """Build the reference model from a row's smoothing parameters and assert its SSE matches or beats a grid search."""
    params = (row.alpha, row.beta, row.gamma)
    assert all(0 <= param <= 1 for param in params)
    model = Textbook.of(y, *params)
    best_grid_sse = min(
        Textbook.of(y, *candidate).sse
        for candidate in product((0, 0.1, 0.3, 0.5, 0.8), repeat=3)
    )
    assert model.sse <= best_grid_sse * (1 + 1e-6) + 1e-9
    return model


def student_t_quantile(probability: float, dof: int, step: float = 1e-4) -> float:
    """Approximate a Student's t quantile by numerically integrating the density upward from zero."""
    peak_density = math.exp(
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
    ) / math.sqrt(dof * math.pi)
    quantile, cdf = 0.0, 0.5
    while cdf < probability:
        cdf += (
            step
            * peak_density
            * (1 + (quantile + step / 2) ** 2 / dof) ** (-(dof + 1) / 2)
        )
        quantile += step
    return quantile


def approx(values):
    return pytest.approx(values, rel=1e-7, abs=1e-6)


def load_complete_series(folder: str, min_months: int) -> dict[int, list[float]]:
    sql = f"""SELECT series_id, list(target ORDER BY date) FROM ({forecast_sql.MONTHLY_GRID})
        GROUP BY ALL HAVING count(target) = count(*) AND count(*) >= {min_months}"""
    return dict(connect_duckdb(folder).execute(sql).fetchall())


def group_by_series(df, *keys: str) -> dict:
    groups = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: row.date):
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def make_noise_free_values(months: int, season: int = 12) -> list[float]:
    return [100.0 + 3 * n + SEASONALS[n % season] for n in range(months)]


def make_series(spark, values: list[float]):
    rows = [(2020 + n // 12, n % 12 + 1, value) for n, value in enumerate(values)]
    return series.build_series_from_history(
        create_small_dataframe(spark, rows, "year int, month int, target double")
    )


def test_fitted_models(spark, folder):
    history = load_complete_series(folder, 24)
    models = forecast.fitted_models(spark, folder).collect()
    assert sorted(row.series_id for row in models) == sorted(history)
    for row in models:
        model = build_and_check_reference_model(history[row.series_id], row)
        assert row.n_months == len(history[row.series_id])
        expected = [model.level, model.trend, model.sse, *model.seasonals]
        assert [row.level, row.trend, row.sse, *row.seasonals] == approx(expected)


def test_backtest(spark, folder):
    history = load_complete_series(folder, 48)
    scores = forecast.backtest(spark, folder).collect()
    assert sorted(row.series_id for row in scores) == sorted(history)
    for row in scores:
        train, test = history[row.series_id][:-24], history[row.series_id][-24:]
        errors = [
            abs(a - f)
            for a, f in zip(
                test, build_and_check_reference_model(train, row).ahead(24), strict=True
            )
        ]
        pct_errors = [
            100 * error / abs(actual)
            for error, actual in zip(errors, test, strict=True)
            if actual
        ]
        assert row.n_train == len(train)
        assert [row.mae, row.rmse] == approx(
            [fmean(errors), math.sqrt(fmean(e * e for e in errors))]
        )
        assert row.mape == (approx(fmean(pct_errors)) if pct_errors else None)


def test_anomalies(spark, folder):
    history = load_complete_series(folder, 24)
    groups = group_by_series(forecast.anomalies(spark, folder), "series_id")
    assert len(groups) == len(history)
    for (key,), rows in groups.items():
        fitted = build_and_check_reference_model(history[key], rows[0]).fitted[12:]
        assert [row.target for row in rows] == history[key][12:]
        assert [row.fitted for row in rows] == approx(fitted)
        abs_residuals = [abs(row.target - row.fitted) for row in rows]
        threshold = max(0.001, 3 * math.sqrt(fmean(r * r for r in abs_residuals)))
        assert [row.is_anomaly for row in rows] == [
            residual > threshold for residual in abs_residuals
        ]


@pytest.mark.parametrize(
    ("query", "totals_sql"),
    [
        (forecast.category_revenue_forecast, forecast_sql.MONTHLY_CATEGORY_REVENUE),
        (forecast.genre_region_forecast, forecast_sql.MONTHLY_GENRE_REGION_LISTENS),
    ],
    ids=["revenue", "listens"],
)
def test_monthly_total_forecasts(spark, folder, query, totals_sql):
    totals = defaultdict(dict)
    for *key, month, total in connect_duckdb(folder).execute(totals_sql).fetchall():
        totals[tuple(key)][month.year * 12 + month.month - 1] = float(total or 0)
    result = query(spark, folder)
    forecasts = group_by_series(result, *result.columns[: result.columns.index("date")])
    assert forecasts.keys() == totals.keys()
    for key, rows in forecasts.items():
        month_range = range(
            min(map(min, totals.values())), max(map(max, totals.values())) + 1
        )
        model = build_and_check_reference_model(
            [totals[key].get(month, 0.0) for month in month_range], rows[0]
        )
        dates = [
            date(month // 12, month % 12 + 1, 1)
            for month in range(month_range.stop, month_range.stop + 12)
        ]
        assert [(row.date, row.n_months) for row in rows] == [
            (day, len(month_range)) for day in dates
        ]
        assert [row.forecast for row in rows] == approx(model.ahead(12))


def test_model_beats_seasonal_naive_baseline_on_holdout(spark, sample_folder):
    baseline_maes = dict(
        collect_sorted(
            forecast.baseline_errors(spark, sample_folder), "series_id", "mae"
        )
    )
    model_maes = dict(
        collect_sorted(forecast.backtest(spark, sample_folder), "series_id", "mae")
    )
    assert (
        median(
            model_maes[key] / baseline_maes[key]
            for key in model_maes
            if baseline_maes[key]
        )
        < 1
    )


def test_skill_score_compares_backtest_mae_to_baseline(spark, folder):
    baseline_maes = dict(
        collect_sorted(forecast.baseline_errors(spark, folder), "series_id", "mae")
    )
    model_maes = dict(
        collect_sorted(forecast.backtest(spark, folder), "series_id", "mae")
    )
    rows = forecast.model_skill(spark, folder).collect()
    assert sorted(row.series_id for row in rows) == sorted(model_maes)
    for key, model_mae, baseline_mae, skill in rows:
        assert [model_mae, baseline_mae] == approx(
            [model_maes[key], baseline_maes[key]]
        )
        assert skill == (approx(1 - model_mae / baseline_mae) if baseline_mae else None)


def test_next_year_forecast_is_rounded_to_whole_numbers(spark, awkward_folder):
    history = load_complete_series(awkward_folder, 24)
    forecasts = group_by_series(
        forecast.next_year_forecast(spark, awkward_folder), "series_id"
    )
    assert len(forecasts) == len(history)
    for (key,), rows in forecasts.items():
        expected = build_and_check_reference_model(history[key], rows[0]).ahead(12)
        assert [row.target for row in rows] == approx(
            [round(value) for value in expected]
        )


def test_prediction_intervals_match_impulse_response_variance(spark, awkward_folder):
    history = load_complete_series(awkward_folder, 24)
    models = {
        row.series_id: row
        for row in forecast.fitted_models(spark, awkward_folder).collect()
    }
    intervals = group_by_series(
        forecast.forecast_intervals(spark, awkward_folder), "series_id"
    )
    assert len(intervals) == len(history)
    for (key,), rows in intervals.items():
        model = models[key]
        impulse_response = [
            1,
            *Textbook.of([0] * 24 + [1], model.alpha, model.beta, model.gamma).ahead(
                11
            ),
        ]
        dof = model.n_months - 16
        variances = accumulate(
            weight**2 * model.sse / dof for weight in impulse_response
        )
        quantile = student_t_quantile(0.975, dof)
        margins = pytest.approx(
            [quantile * math.sqrt(variance) for variance in variances],
            rel=1e-3,
            abs=1e-6,
        )
        assert [row.upper - row.forecast for row in rows] == margins
        assert [row.forecast - row.lower for row in rows] == margins


@pytest.mark.parametrize("months", [24, 30, 36, 48, 72])
def test_prediction_interval_coverage_across_history_lengths(
    spark, sample_folder, months
):
    larger_sample = Path(sample_folder).with_name("sf0.1")
    history = series.build_series_from_history(
        read_table(spark, larger_sample, "monthly_series"), ["series_id"]
    )
    history = history.withColumn("values", F.slice("values", 1, months + 12))
    complete_df = history.filter(
        (series.count_missing_months() == 0) & (F.size("values") == months + 12)
    )
    models = holt_winters.fit(series.holdout_split(complete_df, 12))
    rows = holt_winters.with_prediction_intervals(
        holt_winters.predict(models)
    ).collect()
    covered = [
        row.lower - 1e-6 <= row.held_out[row.step - 1] <= row.upper + 1e-6
        for row in rows
    ]
    assert len(covered) > 500 * 12
    assert 0.935 < fmean(covered) < 0.965


def test_fitted_models_are_independent_of_arrow_batch_size(spark, sample_folder):
    batched_models = collect_sorted(forecast.fitted_models(spark, sample_folder))
    with override_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    ):
        assert (
            collect_sorted(forecast.fitted_models(spark, sample_folder))
            == batched_models
        )


@pytest.mark.parametrize("season", [12, 4])
def test_noise_free_series_is_forecast_exactly(spark, season):
    series_df = make_series(spark, make_noise_free_values(53, season))
    forecasts = collect_sorted(
        holt_winters.forecast(series_df, 30, season), "date", "forecast"
    )
    assert forecasts[0][0] == date(2024, 6, 1)
    assert [value for _, value in forecasts] == approx(
        make_noise_free_values(83, season)[53:]
    )
    assert evaluation.backtest(series_df, season=season).first().rmse == approx(0)
    assert not any(
        column(holt_winters.detect_anomalies(series_df, season=season), "is_anomaly")
    )


def test_spike_is_flagged_as_anomaly(spark):
    values = make_noise_free_values(72)
    values[40] += 500
    anomalies_df = holt_winters.detect_anomalies(make_series(spark, values)).filter(
        "is_anomaly"
    )
    assert column(anomalies_df, "date") == [date(2023, 5, 1)]


def test_job_outputs_rounded_forecasts_scores_and_statuses(spark, tmp_path):
    history = {1: [2.5] * 48, 2: [3.5] * 24, 3: [1.0] * 23, 4: [1.0] * 30 + ["junk"]}
    lines = [
        f"{value},x,{n % 12 + 1},{2020 + n // 12},{key}"
        for key, values in history.items()
        for n, value in enumerate(values)
    ]
    (tmp_path / "history.csv").write_text(
        "\n".join(["target,note,month,year,series_id", *lines])
    )

    run = job.run_forecast(spark, str(tmp_path / "history.csv"), str(tmp_path))

    texts = [path.read_text() for path in (tmp_path / "forecast.csv").glob("part-*")]
    assert all(text.startswith("series_id,date,target\n") for text in texts)
    assert sorted(
        record for text in texts for record in csv.reader(text.splitlines()[1:])
    ) == [
        *(["1", f"2024-{month:02}-01", "2.0"] for month in range(1, 13)),
        *(["2", f"2022-{month:02}-01", "4.0"] for month in range(1, 13)),
    ]
    assert collect_sorted(run.backtest, "series_id", "mae") == [(1, 0)]
    statuses = collect_sorted(run.status, "series_id", "status")
    assert statuses == [(1, "ready"), (2, "no_backtest"), (3, "short"), (4, "gaps")]
