"""Data quality checks and violation logging for the daily job.

Violations never block the load. The checks accept any typed DataFrame. The job runs them on staging,
where cleaning has already removed duplicates and negative values; to detect those too, run them on
the output of ``cleaning.convert``.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import timestamp_literal
from starloom.functions.numbers import format_decimal
from starloom.functions.text import row_to_json
from starloom.operators.dedup import find_duplicate_rows
from starloom.operators.joins import find_orphans
from starloom.operators.sets import union_all
from starloom.operators.sieve import prefilter_orphans, prefilter_duplicates
from starloom.retail.feeds import CUSTOMERS, EVENTS, ORDERS, PAYMENTS, Feed
from starloom.retail.tables import ERROR_LOG
from starloom.sources.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Check:
    """A data quality rule that validates the first feed in ``inputs``.

    ``find`` takes one DataFrame per input and returns the violating rows plus ``error_message``.
    ``sift`` is an optional prefilter that takes the same arguments and splits the first DataFrame
    into known-valid rows and candidate violations.
    """

    inputs: tuple[Feed, ...]
    find: Callable[..., DataFrame]
    sift: Callable[..., tuple[DataFrame, DataFrame]] | None = None


def unique_key_check(feed: Feed) -> Check:
    key = feed.rules.key

    def find_violations(df: DataFrame) -> DataFrame:
        return _with_error_message(
            find_duplicate_rows(df, key), f"Duplicate {key}: %s", key
        )

    return Check((feed,), find_violations, lambda df: prefilter_duplicates(df, key))


def valid_email_check(feed: Feed, column: str) -> Check:
    def find_violations(df: DataFrame) -> DataFrame:
        invalid_df = df.filter(F.isnull(column) | ~F.col(column).contains("@"))
        return _with_error_message(invalid_df, f"Invalid {column}: %s", column)

    return Check((feed,), find_violations)


def non_negative_check(feed: Feed, column: str) -> Check:
    def find_violations(df: DataFrame) -> DataFrame:
        value = F.col(column)
        return _with_error_message(
            df.filter(value < 0), f"Negative {column}: %s", format_decimal(value)
        )

    return Check((feed,), find_violations)


def foreign_key_check(feed: Feed, parent: Feed) -> Check:
    key = parent.rules.key

    def find_violations(df: DataFrame, parent_df: DataFrame) -> DataFrame:
        return _with_error_message(
            find_orphans(df, parent_df, key),
            f"{key} %s not found in {parent.name}",
            key,
        )

    return Check(
        (feed, parent),
        find_violations,
        lambda df, parent_df: prefilter_orphans(df, **{key: parent_df}),
    )


DUPLICATE_CUSTOMER = unique_key_check(CUSTOMERS)
INVALID_EMAIL = valid_email_check(CUSTOMERS, "email")
ORPHAN_ORDER = foreign_key_check(ORDERS, CUSTOMERS)
NEGATIVE_PRICE = non_negative_check(ORDERS, "unit_price")
ORPHAN_PAYMENT = foreign_key_check(PAYMENTS, ORDERS)
NEGATIVE_AMOUNT = non_negative_check(PAYMENTS, "amount")
ORPHAN_EVENT = foreign_key_check(EVENTS, CUSTOMERS)

CHECKS = (
    DUPLICATE_CUSTOMER,
    INVALID_EMAIL,
    ORPHAN_ORDER,
    NEGATIVE_PRICE,
    ORPHAN_PAYMENT,
    NEGATIVE_AMOUNT,
    ORPHAN_EVENT,
)


def get_runnable_checks(
    tables: Mapping[str, DataFrame], checks: Iterable[Check] = CHECKS
) -> list[Check]:
    """Return the checks whose inputs are all present in ``tables``, which is keyed by feed name."""
    return [
        check for check in checks if all(feed.name in tables for feed in check.inputs)
    ]


def violations(
    tables: Mapping[str, DataFrame],
    checks: Iterable[Check],
    carry: Sequence[str] = (),
    *,
    sift: bool = False,
) -> DataFrame:
    """Return ``(table_name, carry..., record_id, error_message, raw_data)`` for every violation.

    ``raw_data`` is the violating record as JSON. ``carry`` lists additional passthrough columns.
    ``sift`` is intended for stored tables: it prefilters by key so only candidate rows are shuffled.
    """

    def run_check(check: Check) -> DataFrame:
        feed = check.inputs[0]
        df, *reference_dfs = (tables[input_feed.name] for input_feed in check.inputs)
        if sift and check.sift:
            _, df = check.sift(df, *reference_dfs)
        return check.find(df, *reference_dfs).select(
            F.lit(feed.staging.name).alias("table_name"),
            *carry,
            F.col(feed.rules.key).alias("record_id"),
            "error_message",
            row_to_json(list(feed.staging.columns)).alias("raw_data"),
        )

    return union_all(map(run_check, checks))


def to_error_log_entries(violations_df: DataFrame, run_time: datetime) -> DataFrame:
    """Convert violations to error log rows. ``id`` is unique within a run."""
    return violations_df.withColumns(
        {
            "id": F.monotonically_increasing_id(),
            "error_timestamp": timestamp_literal(run_time),
        }
    )


def log_violations(
    store: Store,
    tables: Mapping[str, DataFrame],
    run_time: datetime,
    checks: Iterable[Check] = CHECKS,
) -> int | None:
    """Run the checks whose inputs exist and append their violations to the error log.

    Returns the violation count, or ``None`` if the log could not be written. Write failures are
    logged rather than raised, because the error log must never block the load.
    """
    checks = get_runnable_checks(tables, checks)
    if not checks:
        return 0
    entries_df = to_error_log_entries(violations(tables, checks, sift=True), run_time)
    try:
        logged_count = store.append(ERROR_LOG, entries_df)
    except (PySparkException, Py4JJavaError, OSError) as error:
        log.error("Could not write the error log: %s", error)
        return None
    log.info("Logged %d violations", logged_count)
    return logged_count


def _with_error_message(df: DataFrame, template: str, value: Column | str) -> DataFrame:
    return df.withColumn("error_message", F.format_string(template, value))
