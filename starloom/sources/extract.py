"""Extract named sources from a folder, skipping any that cannot be read."""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from starloom import filesystem
from starloom.session import map_concurrently
from starloom.sources.whole_files import DAMAGED_SOURCE, CorruptSourceError
from starloom.workspace import has_rows, materialize

log = logging.getLogger(__name__)

# Error conditions that indicate bad input. Any other failure, such as a full disk, is re-raised.
_READ_FAILURES = (
    "FAILED_READ_FILE",
    "MALFORMED_RECORD_IN_PARSING",
    "UNABLE_TO_INFER_SCHEMA",
    DAMAGED_SOURCE,
)


@dataclass(frozen=True, eq=False)
class Source:
    """A named input dataset.

    Attributes:
        name: The name used in results and logs.
        file_name: A file, or a folder of files, inside the source folder.
        reader: The reader function, called with the session, path and ``columns``.
        columns: The columns to read, or ``None`` for all columns in the files.
        required: The columns that must be present unless the source is empty.
    """

    name: str
    file_name: str
    reader: Callable[[SparkSession, str, Sequence[str] | None], DataFrame]
    columns: Sequence[str] | None = None
    required: Sequence[str] = ()


@dataclass(frozen=True)
class ExtractionResult:
    """Loaded DataFrames and skip reasons (``missing``, ``empty`` or ``unreadable``), by source name."""

    loaded: dict[str, DataFrame]
    skipped: dict[str, str]


Sink = Callable[[str, DataFrame], DataFrame]


def write_to_scratch(name: str, records: DataFrame) -> DataFrame:
    return materialize(records, name)


def extract_all(
    spark: SparkSession,
    folder: str,
    sources: Iterable[Source],
    sink: Sink = write_to_scratch,
) -> ExtractionResult:
    """Read all sources, skipping missing, empty or unreadable ones with a warning.

    All sources are opened first. If a non-empty source lacks a required column, an error is raised
    before any source is written to the ``sink``.

    Any file in a source may be corrupt, so only a full scan confirms that it is readable. The
    ``sink`` performs that scan: it takes a source's name and records, writes them atomically and
    returns the stored DataFrame.
    """

    def open_source(source: Source) -> DataFrame | str:
        return _try_read(source, lambda: _open(spark, folder, source))

    def write_source(source: Source) -> DataFrame | str:
        return _try_read(source, lambda: sink(source.name, opened[source]))

    opened = map_concurrently(spark, open_source, sources)
    written = map_concurrently(
        spark,
        write_source,
        (source for source in opened if isinstance(opened[source], DataFrame)),
    )
    result = ExtractionResult(loaded={}, skipped={})
    for source, outcome in (opened | written).items():
        if isinstance(outcome, DataFrame):
            result.loaded[source.name] = outcome
        else:
            log.warning(
                "Skipping the source %s: %s is %s",
                source.name,
                source.file_name,
                outcome,
            )
            result.skipped[source.name] = outcome
    return result


def _open(spark: SparkSession, folder: str, source: Source) -> DataFrame | str:
    path = filesystem.join(folder, source.file_name)
    if not filesystem.exists(spark, path):
        return "missing"
    df = source.reader(spark, path, source.columns)
    if not has_rows(df):
        return "empty"
    if missing_columns := [name for name in source.required if name not in df.columns]:
        raise ValueError(
            f"The source {source.name} lacks required columns: {', '.join(missing_columns)}"
        )
    return df


def _try_read(
    source: Source, read_func: Callable[[], DataFrame | str]
) -> DataFrame | str:
    try:
        return read_func()
    except (PySparkException, Py4JJavaError, CorruptSourceError) as error:
        for line in str(error).splitlines():
            if any(f"[{condition}" in line for condition in _READ_FAILURES):
                log.error("Cannot read %s: %s", source.file_name, line)
                return "unreadable"
        raise
