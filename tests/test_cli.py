"""End-to-end tests for the CLI commands. All records are synthetic."""

import csv
from pathlib import Path

import pytest

from starloom.cli import main
from starloom.identity.links import IdentityMap
from starloom.retail.tables import CUSTOMER_HISTORY, FACT_ORDER
from starloom.session import create_small_dataframe
from tests.support import column, make_export, collect_sorted


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args])


def read_csv_records(folder: Path) -> list[list[str]]:
    texts = (
        path.read_text(encoding="utf-8-sig") for path in sorted(folder.glob("part-*"))
    )
    return [record for text in texts for record in csv.reader(text.splitlines()[1:])]


def test_etl_repair_and_reports(run, tmp_path):
    store_dir = tmp_path / "store"
    output_dir = tmp_path / "reports"
    assert run("etl", tmp_path, store_dir) == 1

    (tmp_path / "customers.csv").write_text(
        "customer_id,full_name,created_at\n1,Ann,never\n"
    )
    (tmp_path / "orders.json").write_text(
        '[{"order_id": 1, "customer_id": 1.0, "product_id": 1, "quantity": 2, "unit_price": 1.25,'
        ' "order_timestamp": "13.03.2024"}]'
    )
    assert run("etl", tmp_path, store_dir) == run("reports", store_dir, output_dir) == 0
    assert read_csv_records(output_dir / "top_customers.csv") == [
        ["UNKNOWN", "Unknown Customer", "2.50"]
    ]
    assert run("repair", store_dir) == run("compact", store_dir) == 0
    assert run("reports", store_dir, output_dir, "--single-file") == 0
    assert read_csv_records(output_dir / "top_customers.csv") == [["1", "Ann", "2.50"]]

    (tmp_path / "broken.sql").write_text("SELECT nothing FROM fact_order")
    (tmp_path / "days.sql").write_text("SELECT day_name FROM dim_date;")
    assert run("reports", store_dir, output_dir, "--queries", tmp_path) == 1
    assert read_csv_records(output_dir / "days.csv") == [["Wednesday"]]


def test_line_per_record_option_reads_json_lines(run, store, tmp_path):
    lines = (
        f'{{"order_id": {order_id}, "product_id": 1, "order_timestamp": "2024-03-13"}}\n'
        for order_id in (1, 2)
    )
    (tmp_path / "orders.json").write_text("".join(lines))
    assert run("etl", tmp_path, store.root) == 1
    assert run("etl", tmp_path, store.root, "--line-per-record", "orders") == 0
    assert column(store.read(FACT_ORDER), "order_id") == ["1", "2"]


def test_customer_history(spark, run, store, tmp_path):
    make_export(spark, "customers", "1").write.parquet(str(tmp_path / "customers"))
    assert run("customer-history", tmp_path / "customers", store.root) == 0
    assert collect_sorted(store.read(CUSTOMER_HISTORY), "full_name", "valid_to") == [
        ("Ann", None)
    ]


def test_stream(spark, run, store, tmp_path):
    make_export(spark, "orders", "1", "2").write.parquet(
        str(tmp_path / "landing" / "orders")
    )
    assert run("stream", tmp_path / "landing", store.root) == 0
    assert column(store.read(FACT_ORDER), "order_id") == ["1", "2"]


def test_forecast_single_series(run, tmp_path):
    csv_rows = "".join(f"{2020 + n // 12},{n % 12 + 1},{10 * n}\n" for n in range(48))
    (tmp_path / "history.csv").write_text(f"year,month,target\n{csv_rows}")
    assert run("forecast", tmp_path / "history.csv", tmp_path, "--horizon", 2) == 0
    assert read_csv_records(tmp_path / "forecast.csv") == [
        ["2024-01-01", "480.0"],
        ["2024-02-01", "490.0"],
    ]


def test_listening_reports(run, awkward_folder, tmp_path):
    assert run("listening-reports", awkward_folder, tmp_path) == 0
    months = [month for month, _ in read_csv_records(tmp_path / "monthly_listens.csv")]
    assert months == sorted(months) != []
    assert len(list(tmp_path.glob("*.csv"))) == 5


def test_merge_links(spark, run, store, tmp_path):
    create_small_dataframe(spark, [(2, 1), (3, 0)], "id1 long, id2 long").write.parquet(
        str(tmp_path / "links")
    )
    assert run("merge-links", tmp_path / "links", store.root) == 0
    assert collect_sorted(IdentityMap(store).read()) == [(1, 1), (2, 1), (3, 3)]
