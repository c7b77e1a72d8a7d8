"""Export results as CSV and run SQL reports."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom import filesystem
from starloom.operators.columns import quote_identifier
from starloom.workspace import RowCounter, checkpoint, has_rows

log = logging.getLogger(__name__)

BYTE_ORDER_MARK = "\ufeff"

# Standard CSV with a header, preserving surrounding whitespace and microsecond precision.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


@dataclass(frozen=True)
class SqlReport:
    """A query to export. The name defaults to ``query_N``, where N is its 1-based list position."""

    sql: str
    name: str | None = None


class ReportOutcome(NamedTuple):
    """The result of running a report. ``status`` is ``written``, ``empty`` or ``failed``."""

    query_no: int
    status: str
    file_name: str | None = None
    row_count: int = 0


def export_csv(
    df: DataFrame,
    folder: str,
    name: str,
    *,
    byte_order_mark: bool = False,
    single_file: bool = False,
) -> int:
    """Write ``df`` to ``folder/name.csv``, overwriting any previous export, and return the row count.

    The export is a folder of UTF-8 part files, each with a header; reading them in name order
    preserves row order. ``single_file`` writes one file from one task and is meant for small results.
    Spreadsheet programs need the ``byte_order_mark`` to recognise UTF-8.
    """
    location = get_export_path(folder, name)
    existing_entries = filesystem.list_names(df.sparkSession, location)
    if not all(
        entry.startswith(("part-", "_SUCCESS", "_temporary"))
        for entry in existing_entries
    ):
        raise ValueError(
            f"{location} exists and is not an earlier export, so it is left alone"
        )
    # Cast timestamps to strings so that fractional seconds are written only when non-zero.
    if timestamp_columns := [
        column for column, dtype in df.dtypes if dtype == "timestamp_ntz"
    ]:
        df = df.withColumns(
            {
                column: F.col(quote_identifier(column)).cast("string")
                for column in timestamp_columns
            }
        )
    if byte_order_mark:
        df = df.toDF(BYTE_ORDER_MARK + df.columns[0], *df.columns[1:])
    if single_file:
        df = df.coalesce(1)
    counter = RowCounter()
    counter.attach(df).write.mode("overwrite").options(**CSV_DIALECT).csv(location)
    return counter.count


def read_export(
    spark: SparkSession, folder: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read a CSV export written by ``export_csv``."""
    reader = spark.read.schema(schema).options(**CSV_DIALECT, multiLine=True)
    return reader.csv(get_export_path(folder, name))


def get_export_path(folder: str, name: str) -> str:
    return filesystem.join(folder, _csv_file_name(name))


def run_reports(
    spark: SparkSession,
    reports: Iterable[SqlReport],
    folder: str,
    *,
    single_file: bool = False,
) -> list[ReportOutcome]:
    """Run SQL reports in order and export each non-empty result with a byte order mark.

    Failures are logged and do not stop the remaining reports. Failed and empty reports leave
    their previous export unchanged.
    """
    filesystem.make_folder(spark, folder)
    return [
        _run_report(spark, query_no, report, folder, single_file)
        for query_no, report in enumerate(reports, start=1)
    ]


def load_sql_reports(spark: SparkSession, folder: str) -> list[SqlReport]:
    """Load each ``.sql`` file in ``folder`` as a report named after the file, sorted by file name."""
    return [
        SqlReport(
            filesystem.read_text(spark, filesystem.join(folder, name)),
            name[: -len(".sql")],
        )
        for name in sorted(filesystem.list_names(spark, folder))
        if name.endswith(".sql")
    ]


def _run_report(
    spark: SparkSession,
    query_no: int,
    report: SqlReport,
    folder: str,
    single_file: bool,
) -> ReportOutcome:
    name = report.name or f"query_{query_no}"
    try:
        result_df = checkpoint(spark.sql(report.sql))
        if not has_rows(result_df):
            log.info("The report %s has no rows", name)
            return ReportOutcome(query_no, "empty")
        row_count = export_csv(
            result_df, folder, name, byte_order_mark=True, single_file=single_file
        )
    except (PySparkException, Py4JJavaError, ValueError) as error:
        log.error("The report %s failed: %s", name, error)
        return ReportOutcome(query_no, "failed")
    log.info("Wrote %d rows of the report %s", row_count, name)
    return ReportOutcome(query_no, "written", _csv_file_name(name), row_count)


def _csv_file_name(name: str) -> str:
    if not name or any(separator in name for separator in "/\\:"):
        raise ValueError(f"An export needs a plain name, not {name!r}")
    return name if name.endswith(".csv") else f"{name}.csv"
