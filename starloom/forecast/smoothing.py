"""Holt-Winters recursion, run on executors and vectorized over series and candidate parameters.

Given the one-step-ahead error ``e = y - (level + trend + seasonal)``, each time step updates the
level by ``trend + alpha * e``, the trend by ``alpha * beta * e`` and the current seasonal component
by ``gamma * e``. Each step depends on the previous one, so Spark expressions would interpret the
loop element by element; NumPy instead vectorizes each step over a block of series.
"""

from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

SmoothingParams = tuple[float, float, float]

MODEL_SCHEMA = (
    "alpha double, beta double, gamma double, level double, trend double, "
    "seasonals array<double>, sse double, fitted array<double>"
)

# Grid search over all (alpha, beta, gamma) combinations, then refine around the best at each step size.
PARAM_GRID = (0.0, 0.1, 0.3, 0.5, 0.8)
REFINEMENT_STEP_SIZES = (0.1, 0.05, 0.025)

_SERIES_PER_BLOCK = 128


def fit_batch(
    values: pa.Array, season: int, params: SmoothingParams | None, keep_fitted: bool
) -> pa.Array:
    """Return one fitted ``MODEL_SCHEMA`` struct per series. Series must be gap-free and span at least two seasons."""
    lengths = pc.list_value_length(values).to_numpy()
    sort_indices = np.argsort(-lengths, kind="stable")
    blocks = np.split(
        sort_indices, range(_SERIES_PER_BLOCK, len(values), _SERIES_PER_BLOCK)
    )
    with np.errstate(over="ignore", invalid="ignore"):
        models = [
            _fit_block(values.take(block), season, params, keep_fitted)
            for block in blocks
        ]
    return pa.concat_arrays(models).take(np.argsort(sort_indices))


def _fit_block(
    values: pa.Array, season: int, params: SmoothingParams | None, keep_fitted: bool
) -> pa.Array:
    lengths = pc.list_value_length(values).to_numpy()
    observed_mask = np.arange(lengths[0]) < lengths[:, None]
    y = np.zeros(observed_mask.shape)
    y[observed_mask] = values.flatten().to_numpy()

    selected_params = (
        _search(y, lengths, season)
        if params is None
        else np.full((len(y), 3), params, float)
    )
    fitted = np.zeros(y.shape)
    level, trend, seasonals, sse = _smooth(
        y, lengths, season, selected_params[:, None, :], fitted
    )
    seasonal_indices = (lengths[:, None] + np.arange(season)) % season
    next_seasonals = np.take_along_axis(seasonals[:, :, 0].T, seasonal_indices, axis=1)
    fields = {
        "alpha": selected_params[:, 0],
        "beta": selected_params[:, 1],
        "gamma": selected_params[:, 2],
        "level": level[:, 0],
        "trend": trend[:, 0],
        "seasonals": _to_list_array(
            next_seasonals, np.ones(next_seasonals.shape, bool)
        ),
        "sse": sse[:, 0],
        "fitted": _to_list_array(fitted, observed_mask & keep_fitted),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _search(y: np.ndarray, lengths: np.ndarray, season: int) -> np.ndarray:
    """Return the lowest-SSE smoothing parameters found for each series by grid search and local refinement."""

    def select_best(candidates: np.ndarray) -> np.ndarray:
        sse = _smooth(y, lengths, season, candidates)[-1]
        sse[np.isnan(sse)] = np.inf
        # Break ties within floating-point tolerance (e.g. on noise-free series) by taking the first candidate.
        within_tolerance = sse <= sse.min(axis=1, keepdims=True) * (1 + 1e-9) + 1e-12
        return candidates[np.arange(len(y)), within_tolerance.argmax(axis=1)]

    best_params = select_best(
        np.tile(list(product(PARAM_GRID, repeat=3)), (len(y), 1, 1))
    )
    directions = np.array(list(product((0, -1, 1), repeat=3)))
    for step_size in REFINEMENT_STEP_SIZES:
        best_params = select_best(
            (best_params[:, None, :] + step_size * directions).clip(0, 1).round(6)
        )
    return best_params


def _smooth(
    y: np.ndarray,
    lengths: np.ndarray,
    season: int,
    params: np.ndarray,
    fitted: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the final level, trend, seasonal components and SSE per series and candidate parameter set.

    Series must be sorted by descending length so that the active ones are always the leading rows.
    If given, ``fitted`` is filled in place with the one-step-ahead predictions of each series' first candidate.
    """
    alpha, beta, gamma = np.ascontiguousarray(np.moveaxis(params, -1, 0))
    trend_gain = alpha * beta
    level, trend, seasonals = (
        np.repeat(component[..., None], params.shape[1], axis=-1)
        for component in _initialize_state(y, season)
    )
    sse = np.zeros(level.shape)
    for month in range(y.shape[1]):
        active = slice(np.count_nonzero(lengths > month))
        seasonal = seasonals[month % season, active]
        level[active] += trend[active]
        predicted = level[active] + seasonal
        error = y[active, month, None] - predicted
        level[active] += alpha[active] * error
        trend[active] += trend_gain[active] * error
        seasonal += gamma[active] * error
        sse[active] += error * error
        if fitted is not None:
            fitted[active, month] = predicted[:, 0]
    return level, trend, seasonals, sse


def _initialize_state(
    y: np.ndarray, season: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Estimate level and trend from the first two season means, and seasonals from the detrended first season."""
    first_mean = sum(y.T[:season]) / season
    second_mean = sum(y.T[season : 2 * season]) / season
    trend = (second_mean - first_mean) / season
    level = first_mean - trend * (season + 1) / 2
    return (
        level,
        trend,
        y.T[:season] - level - np.arange(1, season + 1)[:, None] * trend,
    )


def _to_list_array(matrix: np.ndarray, mask: np.ndarray) -> pa.ListArray:
    """Convert a matrix to one Arrow list per row, keeping the elements where ``mask`` is true."""
    offsets = np.concatenate([[0], mask.sum(axis=1).cumsum()])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), matrix[mask])
