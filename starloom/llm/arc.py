"""Convert web archives from the legacy ARC format (versions 1 and 2) to WARC."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import suppress
from datetime import datetime
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.archive_files import read_archives, read_block, split_response
from starloom.llm.warc import HTTP_RESPONSE, mark_revisits, sha1_digest, write_warc
from starloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Record header patterns by ARC version. Legacy crawlers left spaces in URLs and media types.
_COMMON_FIELDS = (
    r"(?P<url>.+?) (?P<ip_address>\S+) (?P<date>\d{8,18}) (?P<content_type>.*)"
)
_VERSION_2_FIELDS = r"(?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) \d+ \S+"
_HEADER_LINES = {
    1: re.compile(rf"{_COMMON_FIELDS} (?P<length>\d+)", re.ASCII),
    2: re.compile(rf"{_COMMON_FIELDS} {_VERSION_2_FIELDS} (?P<length>\d+)", re.ASCII),
}
_VERSION_BLOCK = "filedesc://"

_COLUMNS = """
    offset long, version int, version_offset long, url string, ip_address string, date timestamp_ntz,
    content_type string, status string, checksum string, location string, http_head binary, payload binary
"""


def convert_arc(
    spark: SparkSession,
    source: str,
    destination: str,
    *,
    revisit_from_bytes: int | None = 0,
    precedence: Sequence[Column | str] = ("date",),
) -> None:
    """Convert all ARC files under ``source`` to ``.warc.gz`` files in the new directory ``destination``.

    Payloads of at least ``revisit_from_bytes`` bytes are deduplicated; see ``warc.mark_revisits``.
    Pass None to skip deduplication and convert in a single pass without a shuffle.
    """
    records = to_warc_records(read_arc(spark, source))
    if revisit_from_bytes is not None:
        records = mark_revisits(records, revisit_from_bytes, precedence)
    write_warc(records, destination)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per ARC record, including version blocks, with its ``offset`` in the decompressed file.

    Fields that are ``-`` or absent in version 1 are null. Dates are in UTC; truncated dates are
    zero-padded, and invalid dates fall back to the previous record's date. Payloads are delimited
    only by their declared length, so they may be empty or contain arbitrary bytes.
    """
    return read_archives(spark, path, _parse_records, _COLUMNS)


def to_warc_records(arc_records: DataFrame) -> DataFrame:
    """Convert ARC records to the WARC schema, deriving record ids, dates, types and digests.

    Version blocks map to ``warcinfo``, HTTP responses to ``response``, and the rest to ``resource``.
    Record ids are derived from the file and offset, so they are stable across runs.
    """
    is_warcinfo = F.col("offset") == F.col("version_offset")
    is_response = F.isnotnull("http_head")
    uri = F.replace(
        F.replace("url", F.lit(" "), F.lit("%20")), F.lit("\r"), F.lit("%0D")
    )
    media_type = F.coalesce(
        F.regexp_substr("content_type", F.lit(r"\S+/[ -~]+")),
        F.lit("application/octet-stream"),
    )
    return arc_records.select(
        F.when(is_warcinfo, "warcinfo")
        .when(is_response, "response")
        .otherwise("resource")
        .alias("record_type"),
        _record_id("offset").alias("record_id"),
        F.concat(
            F.replace(F.col("date").cast("string"), F.lit(" "), F.lit("T")), F.lit("Z")
        ).alias("date"),
        F.when(~is_warcinfo, uri).alias("target_uri"),
        F.when(~is_warcinfo, F.nullif("ip_address", F.lit("0.0.0.0"))).alias(
            "ip_address"
        ),
        F.when(~is_warcinfo, _record_id("version_offset")).alias("warcinfo_id"),
        F.when(~is_warcinfo, sha1_digest("payload")).alias("payload_digest"),
        F.when(is_response, HTTP_RESPONSE).otherwise(media_type).alias("content_type"),
        "http_head",
        "payload",
    )


def _record_id(offset_column: str) -> Column:
    """Build a version 5 UUID from the URL ``archive#offset``."""
    digest = F.sha1(
        F.concat(
            F.lit(uuid.NAMESPACE_URL.bytes),
            F.concat_ws("#", "archive", offset_column).cast("binary"),
        )
    )
    variant = F.translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12}).{8}(.)"
    return F.regexp_replace(
        F.concat(digest, variant), pattern, "<urn:uuid:$1-$2-5$3-$6$4-$5>"
    )


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    version = None
    version_offset = None
    date = datetime(1970, 1, 1)
    while raw_line := stream.readline():
        if not (line := raw_line.decode(errors="replace").strip(" \r\n")):
            continue
        offset = stream.tell() - len(raw_line)
        block = read_block(stream, int(line.rpartition(" ")[2]))
        if line.startswith(_VERSION_BLOCK):
            version = int(block.partition(b" ")[0])
            version_offset = offset
        elif stream.read(1) not in b"\r\n":
            raise ValueError(
                f"the record at byte {offset} does not end at its declared length"
            )
        if version not in _HEADER_LINES:
            raise ValueError("it does not start with a block for version 1 or 2")
        if not (header := _HEADER_LINES[version].fullmatch(line)):
            raise ValueError(
                f"the line at byte {offset} is no version {version} header"
            )

        with suppress(ValueError):
            date = datetime.fromisoformat(
                f"{header['date'][:8]}T{header['date'][8:14]:0<6}"
            )
        fields = {
            name: value for name, value in header.groupdict().items() if value != "-"
        }
        metadata = {
            "offset": offset,
            "version": version,
            "version_offset": version_offset,
        }
        yield fields | metadata | {"date": date} | split_response(block)
