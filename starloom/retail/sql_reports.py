"""SQL reports against the stored warehouse, for analysts who prefer SQL to Python."""

from collections.abc import Iterable
from importlib.resources import files

from starloom.retail import tables
from starloom.sources.export import ReportOutcome, SqlReport, run_reports
from starloom.sources.store import Store

SALES_REPORTS = (
    "top_customers",
    "monthly_revenue",
    "top_products",
    "top_customer_activity",
    "customers_without_orders",
)


def get_sales_report_sql(name: str) -> str:
    """Return the SQL for a standard sales report. The query is equivalent to ``reports.<name>``."""
    return (
        files("starloom.retail")
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def export_reports(
    store: Store,
    output_dir: str,
    reports: Iterable[SqlReport] | None = None,
    *,
    single_file: bool = False,
) -> list[ReportOutcome]:
    """Run SQL reports against the store's tables and export the results; see ``run_reports``.

    Queries reference the star schema, staging and error log tables by unqualified name. Defaults to
    the standard sales reports.
    """
    if reports is None:
        reports = [
            SqlReport(get_sales_report_sql(name), name) for name in SALES_REPORTS
        ]
    session = store.sql_session(
        [*tables.STAR_SCHEMA, *tables.STAGING_TABLES, tables.ERROR_LOG]
    )
    return run_reports(session, reports, output_dir, single_file=single_file)
