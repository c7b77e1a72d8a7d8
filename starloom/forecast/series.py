"""Resample dated rows into regular monthly time series.

A *series table* has one row per series: its key columns, ``first_date``, and ``values``, an array
with one element per month starting at that date. Rows are aggregated by month before they are
collected, so array size is bounded by the date range regardless of the input row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import month_start, calendar_months_between
from starloom.workspace import materialize

SEASON = 12
HOLDOUT = 24
VALID_YEAR_RANGE = (1900, 2100)

_SERIES_COLUMNS = ("first_date", "values")


def get_series_keys(series: DataFrame) -> list[str]:
    return [name for name in series.columns if name not in _SERIES_COLUMNS]


def last_date() -> Column:
    """Return the last month of each series in a series table."""
    return F.add_months("first_date", F.size("values") - 1)


def count_missing_months() -> Column:
    """Count the months with a null value for each series in a series table."""
    return F.size("values") - F.size(F.array_compact("values"))


def build_series_from_history(
    history: DataFrame, keys: Sequence[str] = (), target_col: str = "target"
) -> DataFrame:
    """Build a series table from rows with ``year``, ``month`` and target columns.

    Each series spans its first to its last valid month. A month gets a value only if it has exactly
    one distinct finite target; missing or conflicting values are left null rather than imputed.
    If ``keys`` is empty, all rows form a single series.
    """
    year = F.col("year")
    value = F.col(target_col).cast("double")
    date = F.when(year.between(*VALID_YEAR_RANGE), month_start(year, F.col("month")))
    finite_value = F.when(F.abs(value) < float("inf"), value)
    unique_value = F.when(
        F.min(finite_value) == F.max(finite_value), F.min(finite_value)
    )
    monthly_df = history.groupBy(*keys, date.alias("date")).agg(
        unique_value.alias("value")
    )
    points_df = _collect_points(monthly_df, keys, F.min("date"), F.max("date"))
    return _fill_missing_months(points_df, keys, F.lit(None).cast("double"))


def build_series_from_totals(
    totals: DataFrame, keys: Sequence[str], month_col: str, total_col: str
) -> DataFrame:
    """Build a series table from monthly totals with one row per key and month start date.

    All series share the same date range, from the earliest to the latest month in the input.
    Missing months had no activity, so they are filled with 0.
    """
    value = F.coalesce(F.col(total_col).cast("double"), F.lit(0.0))
    monthly_df = materialize(
        totals.select(*keys, F.col(month_col).alias("date"), value.alias("value")),
        "totals",
    )
    start, end = (
        F.lit(bound).cast("date")
        for bound in monthly_df.agg(F.min("date"), F.max("date")).first()
    )
    return _fill_missing_months(
        _collect_points(monthly_df, keys, start, end), keys, F.lit(0.0)
    )


def build_monthly_grid(series: DataFrame, holdout: int = HOLDOUT) -> DataFrame:
    """Return ``(keys..., date, target, is_test)`` per month. The last ``holdout`` months are the test set."""
    return series.select(
        *get_series_keys(series),
        "first_date",
        F.size("values").alias("n_months"),
        F.posexplode("values").alias("offset", "target"),
    ).select(
        *get_series_keys(series),
        F.add_months("first_date", "offset").alias("date"),
        "target",
        (F.col("offset") >= F.col("n_months") - holdout).alias("is_test"),
    )


def get_series_status(
    series: DataFrame, season: int = SEASON, holdout: int = HOLDOUT
) -> DataFrame:
    """Return the date range and forecast eligibility of each series.

    The status is ``gaps`` or ``short`` if the series cannot be forecast, ``no_backtest`` if it
    can be forecast but is too short for a holdout, and ``ready`` otherwise.
    """
    n_months = F.size("values")
    status = (
        F.when(count_missing_months() > 0, "gaps")
        .when(n_months < 2 * season, "short")
        .when(n_months < 2 * season + holdout, "no_backtest")
        .otherwise("ready")
    )
    return series.select(
        *get_series_keys(series),
        "first_date",
        last_date().alias("last_date"),
        n_months.alias("n_months"),
        count_missing_months().alias("n_missing"),
        status.alias("status"),
    )


def holdout_split(series: DataFrame, holdout: int = HOLDOUT) -> DataFrame:
    """Move the last ``holdout`` months from ``values`` to ``held_out``, dropping series with no training data."""
    n_train = F.size("values") - holdout
    return series.filter(n_train > 0).withColumns(
        {
            "values": F.slice("values", 1, F.greatest(n_train, F.lit(0))),
            "held_out": F.slice("values", -holdout, holdout),
        }
    )


def _collect_points(
    monthly_df: DataFrame, keys: Sequence[str], start: Column, end: Column
) -> DataFrame:
    point = F.when(F.isnotnull("date"), F.struct("date", "value"))
    return monthly_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(point)).alias("points"),
        start.alias("first_date"),
        end.alias("last_date"),
    )


def _fill_missing_months(
    points_df: DataFrame, keys: Sequence[str], fill_value: Column
) -> DataFrame:
    """Expand each series' sorted points into a dense monthly array, filling gaps with ``fill_value``."""
    month_before_start = F.add_months("first_date", -1)

    def months_since(prev_point: Column, date: Column | str) -> Column:
        return calendar_months_between(
            F.coalesce(prev_point["date"], month_before_start), date
        )

    def fill_gap_before(point: Column, index: Column) -> Column:
        gap = F.array_repeat(
            fill_value, months_since(F.get("points", index - 1), point["date"]) - 1
        )
        return F.concat(gap, F.array(point["value"]))

    tail = F.array_repeat(
        fill_value,
        F.zeroifnull(months_since(F.try_element_at("points", F.lit(-1)), "last_date")),
    )
    is_complete = (
        F.size("points") == calendar_months_between("first_date", "last_date") + 1
    )
    values = F.when(is_complete, F.col("points.value")).otherwise(
        F.concat(F.flatten(F.transform("points", fill_gap_before)), tail)
    )
    return points_df.select(*keys, "first_date", values.alias("values"))
