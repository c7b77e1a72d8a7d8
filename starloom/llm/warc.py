"""Read and write WARC 1.1 records as DataFrames, and deduplicate their payloads.

Each record has one column per entry in ``HEADER_FIELDS``. Its content block is split into
``http_head`` (null unless the block is an HTTP response) and ``payload``.
"""

from collections.abc import Iterator, Sequence
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.archive_files import (
    FAST_COMPRESSION,
    read_archives,
    read_block,
    split_response,
    write_archives,
)
from starloom.llm.rows import temp_column_name
from starloom.operators.joins import skew_join
from starloom.session import register_pickle_by_value
from starloom.workspace import materialize

register_pickle_by_value(__name__)

# Maps column names to standard WARC header field names.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "warcinfo_id": "WARC-Warcinfo-ID",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "payload_digest": "WARC-Payload-Digest",
    "block_digest": "WARC-Block-Digest",
    "content_type": "Content-Type",
}
HTTP_RESPONSE = "application/http; msgtype=response"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The base-32 alphabets used by ``conv`` and RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_digest(data: Column | str) -> Column:
    """Return the Base32-encoded SHA-1 digest, prefixed with ``sha1:``."""
    hex_chunks = F.regexp_extract_all(F.sha1(data), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    return F.concat(F.lit("sha1:"), F.translate(digits, _CONV_DIGITS, _BASE32_DIGITS))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files under ``path``, one row per record. Missing header fields are null."""
    header_schema = "".join(f"{column} string, " for column in HEADER_FIELDS)
    return read_archives(
        spark, path, _parse_records, f"{header_schema}http_head binary, payload binary"
    )


def write_warc(
    records: DataFrame, folder: str, compression_level: int = FAST_COMPRESSION
) -> None:
    """Write records to a new folder of ``.warc.gz`` files, computing each block's length and digest.

    Null or missing header fields are omitted, null or missing block parts are treated as empty, and
    other columns are ignored.
    """
    fields = [name for name in HEADER_FIELDS if name in records.columns]
    parts = (
        F.coalesce(part, F.lit(b""))
        for part in ("http_head", "payload")
        if part in records.columns
    )
    records = records.select(*fields, F.concat(F.lit(b""), *parts).alias("block"))
    values = {
        HEADER_FIELDS[name]: F.regexp_replace(name, "[\r\n]", " ") for name in fields
    }
    values[HEADER_FIELDS["block_digest"]] = sha1_digest("block")
    values["Content-Length"] = F.length("block").cast("string")
    lines = (F.concat(F.lit(f"{field}: "), value) for field, value in values.items())
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines).cast("binary")
    blank_line = F.lit(b"\r\n\r\n")
    write_archives(
        records,
        F.concat(header, blank_line, "block", blank_line),
        folder,
        ".warc.gz",
        compression_level,
    )


def mark_revisits(
    records: DataFrame,
    from_bytes: int = 0,
    order_by: Sequence[Column | str] = ("date",),
) -> DataFrame:
    """Convert responses with duplicate payloads into ``revisit`` records that refer to the original.

    A revisit keeps its HTTP head and payload digest, but its payload is emptied. Payloads smaller than
    ``from_bytes`` are unchanged; null is treated as empty. The original is the first response in
    ascending ``order_by`` order, with nulls last and ties broken by the smallest record id. Payloads
    are compared by SHA-256 because SHA-1 collisions occur on the web. ``records`` is scanned twice,
    and is shuffled only if there are too many revisits to broadcast.
    """
    payload = F.coalesce("payload", F.lit(b""))
    is_candidate = (F.col("record_type") == "response") & (
        F.length(payload) >= from_bytes
    )
    sort_key = F.struct(
        *(part for key in order_by for part in (F.isnull(key), F.coalesce(key)))
    )
    capture = F.struct(sort_key.alias("order"), "record_id", "target_uri", "date")
    captures = records.filter(is_candidate).select(
        F.sha2(payload, 256).alias("content"), capture.alias("own")
    )
    captures = materialize(captures, "captures")

    originals = captures.groupBy("content").agg(
        F.min("own").alias("first"), F.count("*").alias("copies")
    )
    duplicates = skew_join(captures, originals.filter("copies > 1"), "content").filter(
        "own.record_id != first.record_id"
    )
    original_col = temp_column_name("first")
    revisits = materialize(
        duplicates.groupBy("own.record_id").agg(F.min("first").alias(original_col)),
        "revisits",
    )

    is_revisit = F.isnotnull(original_col)
    updates = {
        "record_type": F.when(is_revisit, "revisit"),
        "profile": F.when(is_revisit, IDENTICAL_PAYLOAD),
        "refers_to": F.col(original_col)["record_id"],
        "refers_to_uri": F.col(original_col)["target_uri"],
        "refers_to_date": F.col(original_col)["date"],
        "payload": F.when(is_revisit, F.lit(b"")),
    }
    updates |= {
        name: F.coalesce(updates[name], name)
        for name in records.columns
        if name in updates
    }
    return (
        records.join(revisits, "record_id", "left")
        .withColumns(updates)
        .drop(original_col)
    )


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    field_to_column = {field.lower(): column for column, field in HEADER_FIELDS.items()}
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record starts at byte {stream.tell() - len(line)}")
        header = _parse_header(stream)
        block = read_block(stream, int(header.get("content-length", "")))
        is_http = header.get("content-type", "").startswith("application/http")
        record = {
            field_to_column[field]: value
            for field, value in header.items()
            if field in field_to_column
        }
        yield record | (split_response(block) if is_http else {"payload": block})


def _parse_header(stream: BinaryIO) -> dict[str, str]:
    """Parse fields up to a blank line, keyed by lowercase name. Indented lines continue the previous field."""
    header, field = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and field:
            header[field] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            header[field := name.lower()] = value.strip()
    return header
