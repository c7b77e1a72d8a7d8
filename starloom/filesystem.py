"""File utilities for any Hadoop-compatible file system (local, HDFS, object stores)."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


def join(directory: str, *parts: str) -> str:
    return "/".join([str(directory).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, which is independent of the default file system and working directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield the names of a directory's direct children in arbitrary order, or nothing if it does not exist."""
    fs, hadoop_path = _resolve(spark, directory)
    if fs.exists(hadoop_path):
        for status in fs.listStatus(hadoop_path):
            yield status.getPath().getName()


def total_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file or directory tree, or 0 if the path does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def make_folder(spark: SparkSession, directory: str) -> None:
    fs, hadoop_path = _resolve(spark, directory)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Cannot create the folder {directory}")


def make_temporary_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory that is deleted on application exit. No-op if it already exists."""
    fs, hadoop_path = _resolve(spark, directory)
    if not fs.exists(hadoop_path):
        make_folder(spark, directory)
        fs.deleteOnExit(hadoop_path)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, hadoop_path = _resolve(spark, src)
    if not fs.rename(hadoop_path, _resolve(spark, dst)[1]):
        raise OSError(f"Cannot rename {src} to {dst}")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a path. Use only for temporary data that the caller created."""
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)


def write_text(
    spark: SparkSession, path: str, text: str, *, overwrite: bool = False
) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, overwrite)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
