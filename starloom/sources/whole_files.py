"""Readers for non-splittable formats. Spark distributes the files, and each is streamed in full by one task."""

import bz2
import gzip
import io
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from csv import Error as CsvError
from itertools import batched
from typing import BinaryIO
from urllib.parse import quote
from xml.etree.ElementTree import ParseError

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starloom import filesystem
from starloom.operators.cleaning import SOURCE_ORDER
from starloom.operators.columns import quote_identifier, standardize_name
from starloom.session import register_pickle_by_value
from starloom.sources.order import src_order_from_position

register_pickle_by_value(__name__)

DAMAGED_SOURCE = "DAMAGED_SOURCE"

MAX_COLUMNS = 10_000

_ROWS_PER_BATCH = 10_000
_CORRUPTION_ERRORS = (
    *(gzip.BadGzipFile, zipfile.BadZipFile, zlib.error, EOFError),
    *(CsvError, ParseError, LookupError, ValueError),
)
_DECOMPRESSORS = {"gz": gzip.open, "bz2": bz2.open}


class CorruptSourceError(ValueError):
    def __init__(self, path: str, reason: object) -> None:
        super().__init__(f"[{DAMAGED_SOURCE}] {path}: {reason}")


def build_string_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])


def column_name(raw_name: str) -> str:
    """Standardise a field name, appending an underscore if it collides with the reserved ``src_order`` column."""
    name = standardize_name(raw_name)
    return f"{name}_" if name == SOURCE_ORDER else name


def collect_ordered_names(path: str, names: DataFrame) -> list[str]:
    """Collect the distinct, non-empty ``name`` values, ordered by their minimum field position (``place``)."""
    name_positions = (
        names.filter("name != ''").groupBy("name").min("place").take(MAX_COLUMNS + 1)
    )
    if len(name_positions) > MAX_COLUMNS:
        raise CorruptSourceError(path, f"more than {MAX_COLUMNS} different field names")
    return [
        name
        for _, name in sorted((position, name) for name, position in name_positions)
    ]


def infer_columns(
    spark: SparkSession, path: str, extract_names: Callable[[BinaryIO], Iterable[str]]
) -> list[str]:
    """Return the union of standardised field names across all files."""

    def read_field_names(_: str, stream: BinaryIO) -> Iterator[pa.RecordBatch]:
        names = pa.array(
            map(column_name, dict.fromkeys(extract_names(stream))), pa.string()
        )
        yield pa.record_batch(
            {"name": names, "place": pa.array(range(len(names)), pa.int64())}
        )

    return collect_ordered_names(
        path, map_files(spark, path, read_field_names, "name string, place long")
    )


def read_records(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    parse_records: Callable[[BinaryIO], Iterable[Sequence[str | None]]],
) -> DataFrame:
    """Read all files and add ``src_order``. ``parse_records`` must yield values in ``columns`` order."""

    def read_batches(uri: str, stream: BinaryIO) -> Iterator[pa.RecordBatch]:
        offset = 0
        for records in batched(parse_records(stream), _ROWS_PER_BATCH):
            arrays = [
                pa.array(values, pa.string()) for values in zip(*records, strict=True)
            ]
            row_numbers = pa.array(range(offset, offset + len(records)), pa.int64())
            yield pa.record_batch(
                [*arrays, pa.repeat(uri, len(records)), row_numbers],
                [*columns, "_File", "_Row"],
            )
            offset += len(records)

    df = map_files(
        spark,
        path,
        read_batches,
        build_string_schema(columns).add("_File", "string").add("_Row", "long"),
    )
    return df.select(
        *map(quote_identifier, columns),
        src_order_from_position(F.col("_File"), F.col("_Row")),
    )


def map_files(
    spark: SparkSession,
    path: str,
    read_file: Callable[[str, BinaryIO], Iterator[pa.RecordBatch]],
    schema: StructType | str,
    *,
    recursive: bool = False,
) -> DataFrame:
    """Apply ``read_file`` to each file's URI and byte stream, decompressing based on the file extension.

    Tasks open files through Arrow. If Arrow cannot access the filesystem, Spark loads each file's full content.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            with _open_decompressed(**file) as stream:
                try:
                    yield from read_file(file["uri"], stream)
                except _CORRUPTION_ERRORS as error:
                    raise CorruptSourceError(
                        file["uri"], f"{type(error).__name__}: {error}"
                    ) from error

    content_columns = (
        [] if _arrow_reaches(filesystem.qualify_path(spark, path)) else ["content"]
    )
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=recursive)
    return files_df.select(
        F.col("_metadata.file_path").alias("uri"), *content_columns
    ).mapInArrow(read_partition, schema)


def _open_decompressed(uri: str, content: bytes | None = None) -> BinaryIO:
    if content is None:
        fs, location = _resolve_filesystem(uri)
        stream = fs.open_input_file(location)
    else:
        stream = pa.BufferReader(content)
    stream = io.BufferedReader(stream, 1 << 20)
    decompress = _DECOMPRESSORS.get(uri.rpartition(".")[2])
    return decompress(stream) if decompress else stream


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _arrow_reaches(location: str) -> bool:
    try:
        fs, path = _resolve_filesystem(quote(location, safe="/:@"))
        return fs.get_file_info(path).type != pyarrow.fs.FileType.NotFound
    except (OSError, pa.ArrowException):
        return False
