"""I/O for the container format shared by ARC and WARC: length-delimited, individually gzipped records.

Files are listed and written through Spark, so any storage it supports can be used, and failed or
retried tasks leave no partial archives.
"""

import gzip
import io
import re
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom import filesystem
from starloom.llm.texts import MAX_BATCH_SIZE
from starloom.session import register_pickle_by_value
from starloom.sources.whole_files import map_files

register_pickle_by_value(__name__)

FAST_COMPRESSION = 1

_GZIP_MAGIC = b"\x1f\x8b"
_HTTP_HEAD = re.compile(rb"HTTP/\d(?:\.\d)? +\d{3}.*?(?:\n\r?\n|\Z)", re.DOTALL)


def read_archives(
    spark: SparkSession,
    path: str,
    parse_records: Callable[[BinaryIO], Iterator[dict]],
    columns: str,
) -> DataFrame:
    """Read records from all plain or gzipped files under ``path``, prepending the source file as ``archive``.

    Each task streams its files (see ``map_files``) and holds one batch of records in memory at a time.
    A corrupt file fails the read with an error naming the file instead of returning partial results.
    """
    schema = StructType.fromDDL(f"archive string, {columns}")
    arrow_schema = to_arrow_schema(schema)

    def read_batches(archive: str, stream: BinaryIO) -> Iterator[pa.RecordBatch]:
        if stream.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC):
            stream = gzip.open(stream)
        stream = io.BufferedReader(stream, 1 << 16)
        batch, batch_start = [], 0
        for record in parse_records(stream):
            batch.append(record | {"archive": archive})
            if stream.tell() - batch_start > MAX_BATCH_SIZE:
                yield pa.RecordBatch.from_pylist(batch, arrow_schema)
                batch, batch_start = [], stream.tell()
        yield pa.RecordBatch.from_pylist(batch, arrow_schema)

    return map_files(spark, path, read_batches, schema, recursive=True)


def write_archives(
    df: DataFrame,
    record: Column,
    output_dir: str,
    suffix: str,
    level: int = FAST_COMPRESSION,
) -> None:
    """Write each ``record`` as a gzip member to a new directory, with one file per task.

    Spark's text writer preserves raw bytes but appends a line separator to each row. To keep the
    output valid, drop each member's trailing zero byte and use a zero byte as the separator.
    """

    @F.arrow_udf("binary")
    def compress_and_trim(records: pa.Array) -> pa.Array:
        return pa.array(
            (_compress_gzip_member(record.as_py(), level)[:-1] for record in records),
            pa.binary(),
        )

    df.select(compress_and_trim(record).cast("string")).write.text(
        output_dir, "none", lineSep="\0"
    )
    spark = df.sparkSession
    for name in list(filesystem.list_names(spark, output_dir)):
        if name.endswith(".txt"):
            part_path = filesystem.join(output_dir, name)
            filesystem.rename(spark, part_path, part_path.removesuffix(".txt") + suffix)


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read exactly ``length`` bytes in chunks, so a corrupt length cannot allocate more than the file size."""
    if length < 0:
        raise ValueError(f"a record declares {length} bytes")
    chunks, remaining = [], length
    while remaining and (chunk := stream.read(min(remaining, MAX_BATCH_SIZE))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise ValueError(
            f"a record declares {length} bytes, but only {length - remaining} are left"
        )
    return b"".join(chunks)


def split_response(block: bytes) -> dict:
    """Split an HTTP response into ``http_head`` (including the blank line) and ``payload``.

    Non-HTTP blocks are returned entirely as ``payload``.
    """
    head = _HTTP_HEAD.match(block)
    return (
        {"http_head": head[0], "payload": block[head.end() :]}
        if head
        else {"payload": block}
    )


def _compress_gzip_member(record: bytes, level: int) -> bytes:
    """Gzip a record, ensuring that the output ends with a zero byte.

    A member ends with the most significant byte of its uncompressed size, which is zero below
    16 MiB. For larger records, an empty member is appended to supply the zero.
    """
    member = gzip.compress(record, level, mtime=0)
    return member + gzip.compress(b"", mtime=0) if member[-1] else member
