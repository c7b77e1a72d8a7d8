"""Tests for file readers and source extraction. All files, including the corrupt ones, are synthetic."""

import csv
import gzip
import json
from functools import partial
from pathlib import Path

import pytest

from starloom.retail.feeds import SOURCES
from starloom.session import override_settings
from starloom.sources import text_files, whole_files
from starloom.sources.extract import extract_all
from starloom.sources.order import with_row_numbers
from starloom.sources.text_files import (
    NULL_TOKENS,
    read_csv,
    read_json,
    read_json_lines,
    read_xml,
)
from starloom.sources.xlsx import read_xlsx
from tests.made_up_tables import EDGE_CASE_TEXTS
from tests.support import write_workbook


def collect_in_file_order(df) -> list[tuple]:
    numbered_rows = sorted(map(tuple, with_row_numbers(df).collect()))
    assert [row[0] for row in numbered_rows] == list(range(1, len(numbered_rows) + 1))
    return [row[1:] for row in numbered_rows]


def write(path: Path, text: str) -> str:
    path.write_bytes(text.encode())
    return str(path)


@pytest.mark.parametrize("separator", [",", "^"])
def test_csv_values_round_trip(spark, tmp_path, separator):
    rows = [(left, right) for left in EDGE_CASE_TEXTS for right in EDGE_CASE_TEXTS]
    for name, file_rows in [("b.csv", rows[100:]), ("a.csv", rows[:100])]:
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file, delimiter=separator, lineterminator="\n")
            writer.writerows([(" Left Side", "RIGHT "), *file_rows])
    df = read_csv(spark, str(tmp_path), separator=separator)
    assert df.columns == ["left_side", "right", "src_order"]
    assert collect_in_file_order(df) == [
        tuple(None if v in NULL_TOKENS else v for v in row) for row in rows
    ]


def test_spreadsheet_csv_columns_are_matched_by_name(spark, tmp_path):
    path = write(tmp_path / "a.csv", "\N{BYTE ORDER MARK}B,,a.x,A\r\n007,0,-,1\r\n")
    assert collect_in_file_order(read_csv(spark, path, ["a", "absent", "b"])) == [
        ("1", "007")
    ]


@pytest.mark.parametrize("kind", ["csv", "json lines"])
def test_row_order_is_preserved_across_file_splits(spark, tmp_path, kind):
    values = [str(number * 7919 % 3001) for number in range(3000)]
    with override_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        if kind == "csv":
            df = read_csv(
                spark, write(tmp_path / "a", "\n".join(["n", *values])), multiline=False
            )
        else:
            lines = "\n".join(f'{{"n": {value}}}' for value in values)
            df = read_json_lines(spark, write(tmp_path / "a", lines), ["n"])
        assert df.rdd.getNumPartitions() > 5
        assert collect_in_file_order(df) == [(value,) for value in values]


def test_json_preserves_number_and_string_text(spark, tmp_path):
    numbers_json = '\N{BYTE ORDER MARK}[\n{"a": 9007199254740993.10, "x": [1]},\n{"b": -1E+2, "a": null}, {}]'
    write(tmp_path / "1.json", numbers_json)
    write(tmp_path / "0.json", "[]")
    write(
        tmp_path / "2.json", '[{"a": NaN, "b": "x: NaN"}, {"x": -Infinity, "a": 1.50}]'
    )
    write(
        tmp_path / "3.json",
        json.dumps(
            [{"a": text, "b": True} for text in [*EDGE_CASE_TEXTS, '\\"7' * 9000]]
        ),
    )
    assert collect_in_file_order(read_json(spark, str(tmp_path), ["a", "b"])) == [
        ("9007199254740993.10", None),
        (None, "-1E+2"),
        (None, None),
        (None, "x: NaN"),
        ("1.50", None),
        *((text, "true") for text in [*EDGE_CASE_TEXTS, '\\"7' * 9000]),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_preserves_quoted_newlines_with_lf_and_crlf(spark, tmp_path, line_end):
    rows = [
        (left, right)
        for left in [*EDGE_CASE_TEXTS, "a\n" * 3000]
        for right in ["x\r\ny", "x\ny", "x\r", "\n\n"]
    ]
    for name, file_rows in [("b.csv", rows[20:]), ("a.csv", rows[:20])]:
        with open(tmp_path / name, "w", newline="", encoding="utf-8-sig") as file:
            csv.writer(file, delimiter="^", lineterminator=line_end).writerows(
                [("A", "b\nb"), [], *file_rows]
            )
    df = read_csv(spark, str(tmp_path), separator="^")
    assert collect_in_file_order(df) == [
        tuple(None if v in NULL_TOKENS else v for v in row) for row in rows
    ]


@pytest.mark.parametrize("multiline", [True, False])
def test_csv_mixed_line_endings_and_unescaped_quotes_do_not_merge_rows(
    spark, tmp_path, multiline
):
    write(tmp_path / "1.csv", 'a,b\r\n5" disk,1\nx,2\n3" disk,3\n')
    write(tmp_path / "2.csv", 'a,b\n"y,z",4\r\nw,"5"\r\n')
    expected = [
        ('5" disk', "1"),
        ("x", "2"),
        ('3" disk', "3"),
        ("y,z", "4"),
        ("w", "5"),
    ]
    assert (
        collect_in_file_order(read_csv(spark, str(tmp_path), multiline=multiline))
        == expected
    )


def test_csv_missing_trailing_fields_are_null(spark, tmp_path):
    assert collect_in_file_order(
        read_csv(spark, write(tmp_path / "a.csv", "a,b\n1\n2,3"))
    ) == [("1", None), ("2", "3")]


@pytest.mark.parametrize("indent", [None, 2])
def test_json_array_is_parsed_across_arbitrary_chunk_boundaries(
    spark, tmp_path, monkeypatch, indent
):
    monkeypatch.setattr(text_files, "_JSON_CHUNK", 7)
    texts = [*EDGE_CASE_TEXTS, "}", "},{", '\\"}', "}\\", "}" * 9000]
    records = [
        {"c": [{"a": 0}], "a": left, "b": right}
        for left in texts
        for right in texts[:-1]
    ]
    write(tmp_path / "1.json", "[ ]\n")
    write(tmp_path / "2.json", json.dumps(records, indent=indent))
    df = read_json(spark, str(tmp_path), ["a", "b"])
    assert collect_in_file_order(df) == [
        (record["a"], record["b"]) for record in records
    ]


@pytest.mark.parametrize("tasks_reach_the_store", [True, False])
def test_reads_gzip_and_special_filenames_on_any_filesystem(
    spark, tmp_path, monkeypatch, tasks_reach_the_store
):
    monkeypatch.setattr(
        whole_files, "_arrow_reaches", lambda uri: tasks_reach_the_store
    )
    (tmp_path / "1.csv.gz").write_bytes(gzip.compress(b"a\n1\n"))
    write(tmp_path / "2 %41#.csv", "a\n2\n")
    assert collect_in_file_order(read_csv(spark, str(tmp_path))) == [("1",), ("2",)]


@pytest.mark.parametrize(
    ("reader", "first", "second"),
    [
        (
            read_json,
            '[{"Order ID": 1, "NOTE": null}]',
            '[{"order_id": 2}, {" Src Order": "x"}]',
        ),
        (
            read_json_lines,
            '{"Order ID": 1, "NOTE": null}',
            '{"order_id": 2}\n\n{" Src Order": "x"}',
        ),
        (
            partial(read_xml, element="e"),
            "<r><e><ORDER_ID>1</ORDER_ID><NOTE/></e></r>",
            "<r><e order_id='2'/><e><Src_Order>x</Src_Order></e></r>",
        ),
    ],
    ids=["json", "json lines", "xml"],
)
def test_column_names_are_inferred_from_all_records_and_standardised(
    spark, tmp_path, reader, first, second
):
    write(tmp_path / "1", first)
    write(tmp_path / "2", second)
    df = reader(spark, str(tmp_path))
    columns = ["order_id", "note", "src_order_", "src_order"]
    assert sorted(df.columns) == sorted(columns)
    assert collect_in_file_order(df.select(columns)) == [
        ("1", None, None),
        ("2", None, None),
        (None, None, "x"),
    ]


def test_xml_reads_children_and_attributes_of_records_at_any_depth(spark, tmp_path):
    document = """<?xml version="1.0" encoding="UTF-8"?>
        <events>
          <event>
            <event_id> 007 </event_id>
            <kind>a &amp; <![CDATA[<event>]]></kind>
          </event>
          <!-- <event><event_id>0</event_id></event> -->
          <day><hour><event event_id="2" kind=" я "/></hour></day>
          <event kind="x"><event_id/><other>1</other></event>
          <event/>
        </events>"""
    df = read_xml(
        spark,
        write(tmp_path / "a.xml", document),
        ["event_id", "kind"],
        element="event",
    )
    assert collect_in_file_order(df) == [
        (" 007 ", "a & <event>"),
        ("2", " я "),
        (None, "x"),
        (None, None),
    ]


def test_xlsx_reads_all_cell_types(spark, tmp_path):
    shared_strings = "<si><t> Name</t></si><si><r><t>La</t></r><r><t>mp_x000D_ </t></r><rPh><t>hint</t></rPh></si>"
    header = '<row><c t="inlineStr"><is><t>ID</t></is></c><c r="AB1" t="s"><v>0</v></c></row>'
    write_workbook(
        tmp_path / "2.xlsx",
        header + '<row><c t="b"><v>1</v></c></row><row/>',
        shared_strings,
    )
    write_workbook(
        tmp_path / "1.xlsx",
        f"""{header}
        <row r="2"><c r="A2"><v>7.0</v></c><c r="AB2" t="s"><v>1</v></c></row>
        <row r="4"><c r="AB4" t="str"><f>X()</f><v>made</v></c></row>
        <row r="5"><c r="A5"><v>60.390000000000001</v></c><c r="AB5" t="e"><v>#N/A</v></c></row>""",
        shared_strings,
    )
    assert collect_in_file_order(
        read_xlsx(spark, str(tmp_path), ["name", "id", "absent"], sheet="products")
    ) == [
        ("Lamp\r ", "7", None),
        (None, None, None),
        ("made", None, None),
        (None, "60.39", None),
        (None, "True", None),
        (None, None, None),
    ]


def test_extraction_skips_missing_empty_and_unreadable_sources(spark, tmp_path, caplog):
    write(tmp_path / "customers.csv", "customer_id\n1\n")
    write(tmp_path / "payments.csv", "payment_id^amount\n")
    write(tmp_path / "products.xlsx", "not a workbook")
    (tmp_path / "events.xml").mkdir()
    write(
        tmp_path / "events.xml" / "1.xml",
        "<events>" + "<event event_id='1'/>" * 99 + "</events>",
    )
    write(tmp_path / "events.xml" / "2.xml", "<events><event event_id='2'/><event>")

    extraction = extract_all(spark, str(tmp_path), SOURCES)

    assert collect_in_file_order(extraction.loaded["customers"]) == [("1",)]
    assert extraction.skipped == {
        "products": "unreadable",
        "orders": "missing",
        "payments": "empty",
        "events": "unreadable",
    }
    assert caplog.text.count("Skipping the source") == 4


def test_extraction_skips_malformed_sources(spark, tmp_path):
    (tmp_path / "customers.csv").mkdir()
    write(tmp_path / "customers.csv" / "1.csv", "customer_id,city\n1,A\n")
    write(tmp_path / "customers.csv" / "2.csv", "city,customer_id\nB,2\n")
    write(tmp_path / "orders.json", '[{"order_id": 1}, {"order_id"')
    write(tmp_path / "payments.csv", "")
    write_workbook(tmp_path / "products.xlsx", "<row/>", sheet="another")
    (tmp_path / "events.xml").mkdir()
    assert extract_all(spark, str(tmp_path), SOURCES).loaded == {}


def test_extraction_propagates_sink_errors(spark, tmp_path):
    path = write(tmp_path / "customers.csv", "customer_id\n1\n")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        extract_all(
            spark, str(tmp_path), SOURCES, sink=lambda name, df: df.write.parquet(path)
        )
