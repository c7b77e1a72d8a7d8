"""Readers for CSV, JSON and XML exports.

Each reader takes a file or folder and returns every field as a raw string, plus ``src_order``.
Casting is deferred to cleaning so that one bad value cannot change a column's type. Column names
are standardised. If ``columns`` is omitted, they are inferred from the files in a separate pass.

A corrupt file fails the whole read. Each file is read by a single task regardless of its size,
unless the caller specifies a line-delimited format, which Spark can split.
"""

import csv
import io
import json
import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import null_if_in
from starloom.operators.cleaning import SOURCE_ORDER
from starloom.operators.columns import quote_identifier
from starloom.session import register_pickle_by_value
from starloom.sources.order import src_order_from_scan
from starloom.sources.whole_files import (
    DAMAGED_SOURCE,
    CorruptSourceError,
    column_name,
    infer_columns,
    collect_ordered_names,
    read_records,
    build_string_schema,
)

register_pickle_by_value(__name__)

# CSV field values that are read as null.
NULL_TOKENS = ("", "N/A", "n/a", "NA", "NaN", "nan", "NULL", "null", "None")

# Maximum characters in a CSV field or JSON record. Anything longer is treated as unterminated.
MAX_RECORD_SIZE = 1 << 26

_JSON_CHUNK = 1 << 20
_FIRST_OBJECT = re.compile(r"\s*\[\s*(?=\{)")
_NEXT_OBJECT = re.compile(r"\s*,\s*(?=\{)")
_EMPTY_ARRAY = re.compile(r"\s*\[\s*\]\s*")
_ARRAY_END = re.compile(r"\s*\]\s*")

_XML_CORRUPT_RECORD_COLUMN = "corrupt record"
_XML_VALUE_TAG = "element text"


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    *,
    separator: str = ",",
    null_tokens: Sequence[str] = NULL_TOKENS,
    multiline: bool = True,
) -> DataFrame:
    """Read UTF-8 CSV files that all have the same header.

    ``columns`` are matched by name rather than position; any missing from the header are omitted.
    Line endings may be LF, CRLF or mixed, and line breaks in quoted fields are preserved. An
    unclosed quote or an extra field fails the read, while missing trailing fields are null.

    Set ``multiline=False`` if no field contains a line break, which makes the files splittable. In
    that mode, a line with too few fields suggests a multiline record and also fails the read.
    """
    if multiline:
        header = infer_columns(
            spark, path, lambda stream: next(_iter_csv_rows(stream, separator), [])
        )
        df = read_records(
            spark,
            path,
            header,
            partial(_iter_csv_records, header=header, separator=separator),
        )
    else:
        df = _read_csv_lines(spark, path, separator)
    source_columns = [name for name in df.columns if name != SOURCE_ORDER]
    output_columns = (
        source_columns
        if columns is None
        else [name for name in columns if name in source_columns]
    )
    return df.select(
        *(
            null_if_in(F.col(quote_identifier(name)), null_tokens).alias(name)
            for name in output_columns
        ),
        SOURCE_ORDER,
    )


def read_json(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read UTF-8 files that each consist of a single JSON array of objects.

    Missing fields and unquoted ``NaN`` values are null, and numbers keep their exact digits.
    """
    if columns is None:
        columns = infer_columns(
            spark, path, lambda stream: chain.from_iterable(_iter_json_objects(stream))
        )
    return read_records(
        spark, path, columns, partial(_iter_json_records, columns=list(columns))
    )


def read_json_lines(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read JSON Lines files with one object per non-blank line. Missing fields are null."""
    lines_df = spark.read.text(path).filter(F.col("value").rlike(r"\S"))
    json_array = F.concat(F.lit("["), "value", F.lit(",{}]"))
    parsed_df = lines_df.select(
        F.from_json(json_array, "array<map<string, string>>").alias("objects")
    )
    is_single_object = (F.size("objects") == 2) & F.isnotnull(F.get("objects", 0))
    parse_error = F.raise_error(
        f"[{DAMAGED_SOURCE}] {path}: a line is not exactly one JSON object"
    )
    keys = F.when(is_single_object, F.map_keys(F.get("objects", 0))).otherwise(
        parse_error
    )
    raw_names = collect_ordered_names(
        path, parsed_df.select(F.posexplode_outer(keys).alias("place", "name"))
    )
    if len({name.lower() for name in raw_names}) < len(raw_names):
        raise CorruptSourceError(
            path, "its lines spell a field name in different cases"
        )
    df = spark.read.schema(build_string_schema(raw_names or ["none"])).json(
        path, mode="FAILFAST"
    )
    return _standardize_columns(df, raw_names, columns)


def read_xml(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    *,
    element: str,
) -> DataFrame:
    """Read one record per ``element``, at any depth. Fields are child elements or attributes.

    Missing or empty fields are null.
    """
    reader = partial(
        spark.read.xml,
        path,
        rowTag=element,
        attributePrefix="",
        valueTag=_XML_VALUE_TAG,
        ignoreSurroundingSpaces=False,
    )
    if columns is None:
        inferred_columns = reader(
            inferSchema=False,
            mode="PERMISSIVE",
            columnNameOfCorruptRecord=_XML_CORRUPT_RECORD_COLUMN,
        ).columns
        if _XML_CORRUPT_RECORD_COLUMN in inferred_columns:
            raise CorruptSourceError(path, "it is not well-formed XML")
        columns = [name for name in inferred_columns if name != _XML_VALUE_TAG]
    df = _standardize_columns(
        reader(schema=build_string_schema(columns or ["none"]), mode="FAILFAST"),
        columns,
    )
    return df.replace("", None)


def _standardize_columns(
    scan_df: DataFrame, raw_names: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Standardise a file scan's column names, coalescing columns that map to the same name."""
    columns_by_name = {}
    for raw_name in raw_names:
        columns_by_name.setdefault(column_name(raw_name), []).append(
            quote_identifier(raw_name)
        )
    null_fallback = [F.lit(None).cast("string")]
    names = filter(None, columns_by_name) if columns is None else columns
    return scan_df.select(
        *(
            F.coalesce(*columns_by_name.get(name, null_fallback)).alias(name)
            for name in names
        ),
        src_order_from_scan(),
    )


def _read_csv_lines(spark: SparkSession, path: str, separator: str) -> DataFrame:
    reader = spark.read.options(
        header=True, sep=separator, escape='"', enforceSchema=False
    )
    header = [
        "" if name == f"_c{index}" else name
        for index, name in enumerate(reader.csv(path).columns)
    ]
    # Disable column pruning: Spark only detects a wrong field count when it parses every field.
    strict_reader = reader.schema(build_string_schema(header)).options(
        mode="FAILFAST", columnPruning=False
    )
    return _standardize_columns(strict_reader.csv(path), header)


def _iter_csv_rows(stream: BinaryIO, separator: str) -> Iterator[list[str]]:
    """Spark's own multi-line parser would rewrite quoted line breaks, and accept an unclosed quote."""
    csv.field_size_limit(MAX_RECORD_SIZE)
    text_stream = io.TextIOWrapper(stream, "utf-8-sig", newline="")
    return filter(None, csv.reader(text_stream, delimiter=separator, strict=True))


def _iter_csv_records(
    stream: BinaryIO, header: list[str], separator: str
) -> Iterator[list[str]]:
    rows = _iter_csv_rows(stream, separator)
    names = [column_name(name) for name in next(rows, header)]
    if list(filter(None, names)) != header:
        raise ValueError(
            f"the header repeats a name, or differs from that of another file: {names}"
        )
    for row_number, row in enumerate(rows, start=1):
        if len(row) > len(names):
            raise ValueError(
                f"record {row_number} has {len(row)} fields, but the header has {len(names)}"
            )
        if len(row) == len(names) == len(header):
            yield row
        else:
            yield [
                row[index] if index < len(row) else None
                for index, name in enumerate(names)
                if name
            ]


def _iter_json_objects(stream: BinaryIO) -> Iterator[dict]:
    """Incrementally parse a JSON array and yield its objects.

    Spark's parser would load the whole array into memory and ignore any trailing content.
    """
    text_stream = io.TextIOWrapper(stream, "utf-8-sig", newline="")
    constants = {"NaN": None, "Infinity": "Infinity", "-Infinity": "-Infinity"}
    decoder = json.JSONDecoder(
        parse_int=str, parse_float=str, parse_constant=constants.get
    )
    buffer = ""
    offset = 0
    prefix_pattern = _FIRST_OBJECT
    end_pattern = _EMPTY_ARRAY
    while len(buffer) - offset <= MAX_RECORD_SIZE and (
        chunk := text_stream.read(max(_JSON_CHUNK, len(buffer) - offset))
    ):
        buffer, offset = buffer[offset:] + chunk, 0
        while prefix_match := prefix_pattern.match(buffer, offset):
            try:
                record, offset = decoder.raw_decode(buffer, prefix_match.end())
            except json.JSONDecodeError:
                break
            prefix_pattern = _NEXT_OBJECT
            end_pattern = _ARRAY_END
            yield record
    if not end_pattern.fullmatch(buffer, offset) or text_stream.read(1):
        raise ValueError(
            f"expected one array of objects, but found {buffer[offset : offset + 40]!r}"
        )


def _iter_json_records(
    stream: BinaryIO, columns: list[str]
) -> Iterator[list[str | None]]:
    keys, raw_names = None, []
    for record in _iter_json_objects(stream):
        if record.keys() != keys:
            keys = record.keys()
            raw_names = list(map({column_name(key): key for key in keys}.get, columns))
        values = map(record.get, raw_names)
        yield [
            value if value is None or type(value) is str else json.dumps(value)
            for value in values
        ]
