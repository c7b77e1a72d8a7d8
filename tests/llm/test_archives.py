"""Test ARC to WARC conversion with hand-written archives and a reference parser. All captures are synthetic."""

import base64
import gzip
import hashlib
import uuid
import zlib
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starloom.llm.arc import convert_arc, read_arc
from starloom.llm.warc import HTTP_RESPONSE, mark_revisits, read_warc, write_warc
from starloom.session import create_small_dataframe
from tests.llm.support import with_conflicting_columns
from tests.support import get_executed_plan, collect_sorted

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
ADVERSARIAL_PAYLOAD = (
    b"\x00\xff\r\n\r\nWARC/1.1\nhttp://x.test/ 1.2.3.4 19990101000000 text/html 5\n"
)


def make_arc_record(fields: str, block: bytes) -> bytes:
    return f"{fields} {len(block)}\n".encode() + block + b"\n"


ARC_V1_RECORDS = [
    make_arc_record(
        "filedesc://one.arc 0.0.0.0 19960923142103 text/plain",
        b"1 0 Made Up\nURL IP-address Archive-date\n",
    ),
    make_arc_record(
        "http://a.test/a page 192.0.2.1 20111230123000 text/html; charset=x",
        HTTP_HEADER + ADVERSARIAL_PAYLOAD,
    ),
    make_arc_record(
        "dns:a.test 192.0.2.53 199611041421 text/dns", b"a.test. IN A 192.0.2.1"
    ),
    make_arc_record("http://a.test/bare 192.0.2.1 19961399000000 no-type", b""),
]
ARC_V2_RECORDS = [
    make_arc_record(
        "filedesc://two.arc 0.0.0.0 19970101000000 text/plain 200 - - 0 two.arc",
        b"2 0 Made Up\nURL\n",
    ),
    make_arc_record(
        "http://b.test/ 192.0.2.2 19970102030405 text/html 200 abc - 99 two.arc",
        HTTP_HEADER + ADVERSARIAL_PAYLOAD,
    ),
    make_arc_record(
        "http://b.test/old - 19970102030406 text/html 302 - http://b.test/ 250 two.arc",
        b"HTTP/1.0 302 Gone\n\n",
    ),
]


@pytest.fixture
def legacy(tmp_path) -> str:
    (tmp_path / "arc" / "deeper").mkdir(parents=True)
    (tmp_path / "arc" / "one.arc").write_bytes(b"".join(ARC_V1_RECORDS))
    (tmp_path / "arc" / "deeper" / "two.arc.gz").write_bytes(
        b"".join(map(gzip.compress, ARC_V2_RECORDS))
    )
    return str(tmp_path / "arc")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def read_and_validate_warc(folder: Path) -> list[dict]:
    """Parse WARC files, asserting that each gzip member is one complete record with a valid length and block digest."""
    records = []
    for path in folder.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            header, _, body = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            assert decompressor.eof
            remaining = decompressor.unused_data
            if header:
                version, *lines = header.decode().split("\r\n")
                fields = dict(line.split(": ", 1) for line in lines)
                assert (version, body[int(fields["Content-Length"]) :]) == (
                    "WARC/1.1",
                    b"\r\n\r\n",
                )
                assert fields["WARC-Block-Digest"] == digest(body[:-4])
                records.append(fields | {"block": body[:-4]})
    return records


def test_parses_headers_by_arc_version(spark, legacy):
    captures_df = read_arc(spark, legacy).filter("offset > 0")
    assert collect_sorted(
        captures_df,
        "url",
        "version",
        "date",
        "content_type",
        "status",
        "location",
        "payload",
    ) == [
        (
            "dns:a.test",
            1,
            datetime(1996, 11, 4, 14, 21),
            "text/dns",
            None,
            None,
            b"a.test. IN A 192.0.2.1",
        ),
        (
            "http://a.test/a page",
            1,
            datetime(2011, 12, 30, 12, 30),
            "text/html; charset=x",
            None,
            None,
            ADVERSARIAL_PAYLOAD,
        ),
        (
            "http://a.test/bare",
            1,
            datetime(1996, 11, 4, 14, 21),
            "no-type",
            None,
            None,
            b"",
        ),
        (
            "http://b.test/",
            2,
            datetime(1997, 1, 2, 3, 4, 5),
            "text/html",
            "200",
            None,
            ADVERSARIAL_PAYLOAD,
        ),
        (
            "http://b.test/old",
            2,
            datetime(1997, 1, 2, 3, 4, 6),
            "text/html",
            "302",
            "http://b.test/",
            b"",
        ),
    ]


def test_conversion_writes_valid_records_and_deduplicates_payloads(
    spark, legacy, tmp_path
):
    convert_arc(spark, legacy, str(tmp_path / "warc"))
    records = read_and_validate_warc(tmp_path / "warc")
    source_offsets = collect_sorted(read_arc(spark, legacy), "archive", "offset")
    expected_ids = [
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{offset}').urn}>"
        for archive, offset in source_offsets
    ]
    assert sorted(record["WARC-Record-ID"] for record in records) == sorted(
        expected_ids
    )

    records_by_uri = {record.get("WARC-Target-URI"): record for record in records}
    assert {
        uri: (record["WARC-Type"], record["Content-Type"])
        for uri, record in records_by_uri.items()
    } == {
        None: ("warcinfo", "text/plain"),
        "dns:a.test": ("resource", "text/dns"),
        "http://a.test/bare": ("resource", "application/octet-stream"),
        "http://a.test/a%20page": ("revisit", HTTP_RESPONSE),
        "http://b.test/": ("response", HTTP_RESPONSE),
        "http://b.test/old": ("response", HTTP_RESPONSE),
    }
    original = records_by_uri["http://b.test/"]
    revisit = records_by_uri["http://a.test/a%20page"]
    assert (original["block"], revisit["block"]) == (
        HTTP_HEADER + ADVERSARIAL_PAYLOAD,
        HTTP_HEADER,
    )
    assert (
        original["WARC-Payload-Digest"]
        == revisit["WARC-Payload-Digest"]
        == digest(ADVERSARIAL_PAYLOAD)
    )
    assert (revisit["WARC-Date"], revisit["WARC-Refers-To-Date"]) == (
        "2011-12-30T12:30:00Z",
        "1997-01-02T03:04:05Z",
    )
    assert (revisit["WARC-Refers-To"], original["WARC-Warcinfo-ID"]) == (
        original["WARC-Record-ID"],
        expected_ids[0],
    )

    warc_rows = read_warc(spark, str(tmp_path / "warc")).collect()
    blocks = {row.record_id: (row.http_head or b"") + row.payload for row in warc_rows}
    assert blocks == {record["WARC-Record-ID"]: record["block"] for record in records}


def test_edge_case_and_large_records_round_trip(spark, tmp_path):
    rows = [
        ("a", None),
        ("a", None),
        (None, ADVERSARIAL_PAYLOAD),
        ("line\r\nbreak", b""),
        ("huge", b"x" * (1 << 24)),
    ]
    write_warc(
        with_conflicting_columns(
            create_small_dataframe(spark, rows, "target_uri string, payload binary")
        ),
        f"{tmp_path}/w",
    )
    assert len(read_and_validate_warc(tmp_path / "w")) == len(rows)
    expected = [("a", b""), ("a", b""), rows[4], ("line  break", b""), rows[2]]
    assert (
        collect_sorted(read_warc(spark, f"{tmp_path}/w"), "target_uri", "payload")
        == expected
    )


def test_mark_revisits_respects_precedence_and_skips_small_payloads(spark):
    rows = [
        ("a", None, b"xx"),
        ("c", "1", b"xx"),
        ("b", "1", b"xx"),
        ("c", "1", b"xx"),
        ("d", "1", None),
    ]
    records_df = create_small_dataframe(
        spark, [*rows, ("e", "2", b"")], "record_id string, date string, payload binary"
    )
    records_df = with_conflicting_columns(
        records_df.withColumns(
            {"record_type": F.lit("response"), "target_uri": F.lit("u")}
        )
    )
    common_refs = [("a", "b"), ("b", None), ("c", "b"), ("c", "b"), ("d", None)]
    assert collect_sorted(mark_revisits(records_df), "record_id", "refers_to") == [
        *common_refs,
        ("e", "d"),
    ]
    assert collect_sorted(
        mark_revisits(records_df, from_bytes=1), "record_id", "refers_to"
    ) == [*common_refs, ("e", None)]


def test_streams_archives_and_detects_gzip_without_extension(spark, legacy):
    Path(legacy, "an odd name").write_bytes(
        b"".join(map(gzip.compress, ARC_V2_RECORDS))
    )
    records_df = read_arc(spark, legacy)
    assert "content#" not in get_executed_plan(records_df)
    assert records_df.count() == len(ARC_V1_RECORDS) + 2 * len(ARC_V2_RECORDS)


def test_empty_folder_produces_no_records(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    assert read_warc(spark, str(tmp_path / "warc")).collect() == []


CORRUPT_ARCHIVES = {
    "cut short": b"".join(ARC_V1_RECORDS[:2])[:-9],
    "cut short in gzip": gzip.compress(b"".join(ARC_V1_RECORDS))[:-9],
    "too small a length": ARC_V1_RECORDS[0]
    + b"http://a.test/ - 19990101000000 text/html 2\nabc\n",
    "a negative length": ARC_V1_RECORDS[0]
    + b"http://a.test/ - 19990101000000 text/html -1\nabc\n",
    "a length beyond any memory": ARC_V1_RECORDS[0]
    + b"http://a.test/ - 19990101000000 text/html 999999999999999\nabc\n",
    "no version block": ARC_V1_RECORDS[1],
    "a line of the other version": ARC_V2_RECORDS[0] + ARC_V1_RECORDS[2],
}


@pytest.mark.parametrize("damage", CORRUPT_ARCHIVES)
def test_corrupt_archive_raises_with_path_and_writes_no_output(
    spark, legacy, tmp_path, damage
):
    Path(legacy, "bad.arc").write_bytes(CORRUPT_ARCHIVES[damage])
    with pytest.raises(Exception, match=r"DAMAGED_SOURCE\] \S+/bad\.arc"):
        convert_arc(spark, legacy, str(tmp_path / "warc"), revisit_from_bytes=None)
    assert not list((tmp_path / "warc").glob("part-*"))
