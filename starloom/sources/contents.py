"""Commit markers that list the data folders in a table's current version.

New files are written alongside the old ones and become visible only once a marker references them,
so a job that fails at any point leaves either the complete old version or the complete new one.
Commits alternate between two marker files, so a truncated write leaves the previous marker intact.
"""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from starloom import filesystem

_MARKER_FILES = ("_contents-0.json", "_contents-1.json")

# Exceptions raised by Hadoop's local file system when reading a partially written file.
_TRUNCATED_FILE_ERRORS = ("ChecksumException", "EOFException")


@dataclass(frozen=True)
class Contents:
    """Metadata for one version of a stored table.

    Attributes:
        version: Version number, starting at 1; 0 means the table does not exist.
        schema: The stored schema as a DDL string.
        rows: The number of rows.
        buckets: The number of buckets, or 0 if the table is not bucketed.
        folders: Size in bytes of each data folder, keyed by table-relative path, oldest first.
        notes: Small key-value metadata that writers committed together with the rows.
    """

    version: int = 0
    schema: str = ""
    rows: int = 0
    buckets: int = 0
    folders: Mapping[str, int] = field(default_factory=dict)
    notes: Mapping[str, str | int | None] = field(default_factory=dict)

    @classmethod
    def read(cls, spark: SparkSession, location: str) -> "Contents":
        versions = [cls()]
        for marker_path in (filesystem.join(location, name) for name in _MARKER_FILES):
            try:
                if filesystem.exists(spark, marker_path):
                    versions.append(
                        cls(**json.loads(filesystem.read_text(spark, marker_path)))
                    )
            except json.JSONDecodeError:
                continue
            except Py4JJavaError as error:
                if (
                    error.java_exception.getClass().getSimpleName()
                    not in _TRUNCATED_FILE_ERRORS
                ):
                    raise
        return max(versions, key=lambda contents: contents.version)

    def write(self, spark: SparkSession, location: str) -> None:
        marker_path = filesystem.join(location, _MARKER_FILES[self.version % 2])
        filesystem.write_text(
            spark, marker_path, json.dumps(asdict(self)), overwrite=True
        )
