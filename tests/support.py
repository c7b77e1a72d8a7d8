"""Helpers shared by the tests."""

import zipfile
from collections import Counter
from collections.abc import Iterable
from datetime import date
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from starloom.retail.feeds import FEEDS
from starloom.session import create_small_dataframe
from starloom.sources.contents import Contents
from starloom.sources.store import Store, Table

# Valid default values for each export, which tests override as needed. The contact details are synthetic.
VALID_ROWS = {
    "customers": {
        "full_name": "Ann",
        "email": "ann@example.test",
        "created_at": "2024-01-01",
    },
    "products": {"product_name": "Lamp", "category": "Home", "price": "10"},
    "orders": {
        "customer_id": "1",
        "product_id": "1",
        "quantity": "1",
        "unit_price": "10",
        "order_timestamp": "2024-02-01",
        "status": "placed",
    },
    "payments": {"order_id": "1", "amount": "10", "payment_timestamp": "2024-03-01"},
    "events": {
        "customer_id": "1",
        "event_type": "view",
        "event_timestamp": "2024-04-01",
        "product_id": "1",
    },
}


class Interrupted(Exception):
    pass


class InterruptedStore(Store):
    """A store at the same root that simulates a crash just before or after a given table's rows are published.

    The table's first ``spare`` commits succeed.
    """

    def __init__(
        self,
        store: Store,
        after_writing: str = "",
        before_publishing: str = "",
        spare: int = 0,
    ) -> None:
        super().__init__(store.spark, store.root)
        self.after_writing = after_writing
        self.before_publishing = before_publishing
        self.spare = spare

    def publish(self, table: Table, contents: Contents) -> None:
        is_target = contents.folders and table.name in (
            self.after_writing,
            self.before_publishing,
        )
        self.spare -= bool(is_target)
        should_fail = is_target and self.spare < 0
        if not should_fail or table.name == self.after_writing:
            super().publish(table, contents)
        if should_fail:
            raise Interrupted


def make_export(
    spark: SparkSession, feed_name: str, *rows: str | dict | None, start: int = 1
) -> DataFrame:
    """Build a raw export with rows in the given order. Each row is a key or a dict of ``VALID_ROWS`` overrides."""
    feed = FEEDS[feed_name]
    records = (
        VALID_ROWS[feed_name]
        | (row if isinstance(row, dict) else {feed.rules.key: row})
        for row in rows
    )
    values = (
        (src_order, date(2024, 6, 1), *map(record.get, feed.staging.columns))
        for src_order, record in enumerate(records, start)
    )
    return create_small_dataframe(spark, values, feed.raw_schema)


def write_workbook(
    path: Path, rows_xml: str, shared_strings_xml: str = "", sheet: str = "products"
) -> None:
    parts = [
        ("worksheet", "worksheets/a.xml"),
        ("worksheet", "/xl/b.xml"),
        ("sharedStrings", "s.xml"),
    ]
    relationships_xml = "".join(
        f'<Relationship Id="r{n}" Type="urn:x/{part_type}" Target="{target}"/>'
        for n, (part_type, target) in enumerate(parts)
    )
    sheets_xml = (
        f'<sheet name="notes" r:id="r0"/><sheet name="{sheet}" sheetId="9" r:id="r1"/>'
    )
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships_xml}</Relationships>",
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="urn:m" xmlns:r="urn:r">{sheets_xml}</workbook>',
        )
        archive.writestr(
            "xl/worksheets/a.xml", "<worksheet><row><c><v>1</v></c></row></worksheet>"
        )
        archive.writestr(
            "xl/b.xml",
            f'<worksheet xmlns="urn:m"><sheetData>{rows_xml}</sheetData></worksheet>',
        )
        archive.writestr("xl/s.xml", f'<sst xmlns="urn:m">{shared_strings_xml}</sst>')


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls last, optionally selecting only ``columns``."""
    return _sort_nulls_last(
        map(tuple, (df.select(*columns) if columns else df).collect())
    )


def column(df: DataFrame, name: str) -> list:
    return [value for (value,) in collect_sorted(df, name)]


def reference_connected_components(edges: list[tuple]) -> dict:
    components = {
        vertex: {vertex} for edge in edges for vertex in edge if vertex is not None
    }
    for src, dst in edges:
        if (
            src is not None
            and dst is not None
            and components[src] is not components[dst]
        ):
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {vertex: min(component) for vertex, component in components.items()}


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def assert_matches_sql(
    df: DataFrame, sql: str, folder: str, *, ordered: bool = False
) -> None:
    cursor = connect_duckdb(folder).execute(sql)
    assert df.columns == [description[0] for description in cursor.description]
    expected = cursor.fetchall()
    actual = [tuple(row) for row in df.collect()]
    if ordered:
        assert actual == expected
    elif "double" in dict(df.dtypes).values():
        assert _sort_nulls_last(actual) == [
            tuple(map(_approx_if_float, row)) for row in _sort_nulls_last(expected)
        ]
    else:
        assert Counter(actual) == Counter(expected)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def _sort_nulls_last(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: [
            (value is None, 0 if value is None else value) for value in row
        ],
    )


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-8, abs=1e-8) if isinstance(value, float) else value
    )
