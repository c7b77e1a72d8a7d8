"""Rule-driven cleaning of a raw table into a typed table with one valid row per key.

Step order affects the result: rows are deduplicated *before* they are validated. A key whose first
row is invalid is therefore dropped even if a later row is valid. ``get_rejected_rows`` reports the
rejection reasons for the source owner.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import lru_cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.columns import standardize_columns, with_columns_no_pushdown
from starloom.operators.dedup import deduplicate_keep_first, find_duplicate_keys
from starloom.operators.joins import skew_join
from starloom.operators.sieve import prefilter_duplicates

SOURCE_ORDER = "src_order"


@dataclass(frozen=True)
class CleaningRules:
    """Conversion and validation rules for one table.

    Attributes:
        key: The business key. It must be present and not null.
        converters: Maps column names to functions that convert a string column to a typed value.
            Columns without a converter pass through.
        required: Additional columns that must be present and not null.
        non_negative: Columns that, if present, must be non-null and non-negative.
        always_present: Optional columns that are added as nulls if missing from the source. Other
            missing optional columns are not added and their rules are skipped.
        bad_key: A sentinel value in the raw key column that marks rows to ignore.
    """

    key: str
    converters: Mapping[str, Callable[[Column], Column]]
    required: tuple[str, ...] = ()
    non_negative: tuple[str, ...] = ()
    always_present: tuple[str, ...] = ()
    bad_key: str | None = None


def clean(
    raw_df: DataFrame,
    rules: CleaningRules,
    order: str = SOURCE_ORDER,
    *,
    sift: bool = False,
) -> DataFrame:
    """Return the converted first row per key, if valid. ``order`` holds each row's unique source position."""
    return filter_valid_rows(
        deduplicate_and_convert(raw_df, rules, order, sift=sift), rules
    ).drop(order)


def convert(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Standardise column names and convert values without dropping any rows."""
    df = _standardize_as_strings(raw_df, rules)
    return df.withColumns(_build_conversions(df, rules))


def deduplicate_and_convert(
    raw_df: DataFrame,
    rules: CleaningRules,
    order: str = SOURCE_ORDER,
    *,
    sift: bool = False,
) -> DataFrame:
    """Return the converted first row per key, whether or not it is valid.

    Only the key is converted before the shuffle. The other columns are converted after deduplication,
    when rows are evenly partitioned regardless of the number or size of the source files.

    ``sift`` prefilters duplicates and is intended for stored tables. The input is scanned three times,
    but only candidate duplicates are sorted and shuffled. Other rows are converted in the scan tasks.
    """
    df = _standardize_as_strings(raw_df, rules).filter(_has_valid_key(rules))
    conversions = _build_conversions(df, rules)
    keyed_df = df.withColumn(rules.key, conversions.pop(rules.key, F.col(rules.key)))
    if sift:
        unique_df, candidates_df = prefilter_duplicates(keyed_df, rules.key)
        deduplicated_df = unique_df.unionByName(
            deduplicate_keep_first(candidates_df, rules.key, order)
        )
    else:
        deduplicated_df = deduplicate_keep_first(keyed_df, rules.key, order)
    return with_columns_no_pushdown(deduplicated_df, conversions).filter(
        F.isnotnull(rules.key)
    )


def filter_valid_rows(converted_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Keep rows that satisfy the ``required`` and ``non_negative`` rules."""
    return converted_df.filter(_is_valid(converted_df, rules))


def count_outcomes(
    raw_df: DataFrame, rules: CleaningRules, order: str = SOURCE_ORDER
) -> DataFrame:
    """Compute one ``(rows_read, rows_kept, rows_dropped)`` row in a single pass that shuffles only the keys."""
    df = _standardize_as_strings(raw_df, rules)
    df = df.withColumns(
        {"_marked": _has_bad_key(rules), **_build_conversions(df, rules)}
    )
    key_stats = df.groupBy(
        F.when(~F.col("_marked"), F.col(rules.key)).alias("key")
    ).agg(
        F.count("*").alias("rows"),
        F.min_by(_is_valid(df, rules), order).alias("first_is_valid"),
    )
    rows_read = F.zeroifnull(F.sum("rows"))
    rows_kept = F.count_if(F.isnotnull("key") & F.col("first_is_valid"))
    return key_stats.agg(
        rows_read.alias("rows_read"),
        rows_kept.alias("rows_kept"),
        (rows_read - rows_kept).alias("rows_dropped"),
    )


def get_rejected_rows(
    raw_df: DataFrame, rules: CleaningRules, order: str = SOURCE_ORDER
) -> DataFrame:
    """Return ``(order, record_id, reason, raw_record)`` for every row that ``clean`` drops.

    ``reason`` is the first match among ``bad_id``, ``missing_key``, ``duplicate``,
    ``missing_value`` and ``negative``. ``raw_record`` is a struct of the unconverted values.
    """
    df = _standardize_as_strings(raw_df, rules)
    raw_cols = {
        "raw_record": F.struct("*").dropFields(order),
        "_marked": _has_bad_key(rules),
    }
    violation = F.when(_has_missing_value(df, rules), "missing_value").when(
        _has_negative_value(df, rules), "negative"
    )
    df = df.withColumns({**raw_cols, **_build_conversions(df, rules)}).select(
        order, F.col(rules.key).alias("record_id"), violation.alias("_flaw"), *raw_cols
    )
    duplicate_keys = find_duplicate_keys(
        df.filter("NOT _marked"), "record_id", F.min(order).alias("_first")
    )
    reason = (
        F.when(F.col("_marked"), "bad_id")
        .when(F.isnull("record_id"), "missing_key")
        .when(F.col(order) > F.col("_first"), "duplicate")
        .otherwise(F.col("_flaw"))
    )
    return (
        skew_join(df, duplicate_keys, "record_id", "left", match_nulls=True)
        .select(order, "record_id", reason.alias("reason"), "raw_record")
        .filter(F.isnotnull("reason"))
    )


def find_recoverable_keys(
    raw_df: DataFrame, rules: CleaningRules, order: str = SOURCE_ORDER
) -> DataFrame:
    """Return ``(record_id, first_row, first_valid_row)`` for keys with an invalid first row but a valid later one."""
    df = convert(
        _standardize_as_strings(raw_df, rules).filter(_has_valid_key(rules)), rules
    )
    first_valid_row = F.min(F.when(_is_valid(df, rules), F.col(order)))
    return (
        df.groupBy(F.col(rules.key).alias("record_id"))
        .agg(F.min(order).alias("first_row"), first_valid_row.alias("first_valid_row"))
        .filter("first_valid_row > first_row")
    )


def _standardize_as_strings(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Standardise column names and cast every column that has a converter to string."""
    df = standardize_columns(raw_df)
    dtypes = dict(df.dtypes)
    missing_cols = [name for name in (rules.key, *rules.required) if name not in dtypes]
    if missing_cols:
        raise ValueError(f"Required columns are absent: {', '.join(missing_cols)}")
    cols_to_cast = {
        name: F.lit(None) for name in rules.always_present if name not in dtypes
    }
    for name in rules.converters.keys() & dtypes.keys():
        if dtypes[name] in ("float", "double"):
            cols_to_cast[name] = F.nanvl(name, F.lit(None))
        elif dtypes[name] != "string":
            cols_to_cast[name] = F.col(name)
    if not cols_to_cast:
        return df
    return df.withColumns(
        {name: value.cast("string") for name, value in cols_to_cast.items()}
    )


def _build_conversions(df: DataFrame, rules: CleaningRules) -> dict[str, Column]:
    spark = df.sparkSession
    return {
        name: _get_cached_conversion(spark, rules.converters[name], name)
        for name in _existing_columns(df, rules.converters)
    }


@lru_cache(maxsize=256)
def _get_cached_conversion(
    spark: SparkSession, converter: Callable[[Column], Column], name: str
) -> Column:
    """Build a conversion expression, cached per session because large ones take hundreds of JVM calls."""
    return converter(F.col(name))


def _has_valid_key(rules: CleaningRules) -> Column:
    return F.isnotnull(rules.key) & ~_has_bad_key(rules)


def _has_bad_key(rules: CleaningRules) -> Column:
    return (
        F.lit(False)
        if rules.bad_key is None
        else F.col(rules.key).eqNullSafe(rules.bad_key)
    )


def _is_valid(df: DataFrame, rules: CleaningRules) -> Column:
    return ~_has_missing_value(df, rules) & ~_has_negative_value(df, rules)


def _has_missing_value(df: DataFrame, rules: CleaningRules) -> Column:
    return _any_of(
        F.isnull(name)
        for name in _existing_columns(df, rules.required + rules.non_negative)
    )


def _has_negative_value(df: DataFrame, rules: CleaningRules) -> Column:
    return _any_of(
        F.col(name) < 0 for name in _existing_columns(df, rules.non_negative)
    )


def _existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    return [name for name in names if name in df.columns]


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))
