"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom import filesystem

_RUN_FOLDER = f"starloom-{uuid.uuid4().hex}"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a folder that goes away with the application.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    local_folder = filesystem.join(tempfile.gettempdir(), _RUN_FOLDER)
    filesystem.make_temporary_folder(spark, local_folder)
    sc.setCheckpointDir(local_folder)
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    run_folder = filesystem.join(get_shared_folder(spark), _RUN_FOLDER)
    filesystem.make_temporary_folder(spark, run_folder)
    return filesystem.join(run_folder, f"{prefix}-{uuid.uuid4().hex[:12]}")


def materialize(
    df: DataFrame, prefix: str, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so that it is computed only once.

    Besides truncating the lineage, this enables column pruning downstream and gives Spark accurate
    size statistics for choosing broadcast joins. Row order is not preserved.
    """
    return _write_and_read_back(
        df, new_scratch_folder(df.sparkSession, prefix), None, compression
    )


@contextmanager
def temporary_table(
    df: DataFrame,
    prefix: str,
    partition_by: str | None = None,
    compression: str | None = None,
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table on context exit. Use it for tables too large to retain."""
    folder = new_scratch_folder(df.sparkSession, prefix)
    try:
        yield _write_and_read_back(df, folder, partition_by, compression)
    finally:
        filesystem.remove(df.sparkSession, folder)


def _write_and_read_back(
    df: DataFrame, folder: str, partition_by: str | None, compression: str | None
) -> DataFrame:
    df.write.parquet(folder, partitionBy=partition_by, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, preserving its partitioning and row order."""
    spark = df.sparkSession
    folder = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()


def has_rows(df: DataFrame) -> bool:
    """Check for rows, stopping at the first non-empty partition; ``isEmpty`` launches a task on every one."""
    return bool(df.select().take(1))


class RowCounter:
    """Count rows during a write to avoid a second pass.

    The count is exact when attached after the last shuffle. Any earlier, stage retries can
    overcount, so the result is only suitable for logging.
    """

    def __init__(self) -> None:
        self._observation = Observation()

    def attach(self, df: DataFrame, condition: str = "true") -> DataFrame:
        return df.observe(
            self._observation, F.count_if(F.expr(condition)).alias("rows")
        )

    @property
    def count(self) -> int:
        return self._observation.get["rows"]
